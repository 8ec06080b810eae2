"""An exact set-overlap join that finds pairs of items with many members in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.joins import lookup
from cardflow.session import shuffle_partitions
from cardflow.sources.scratch import Scratch


def overlapping_pairs(
    memberships: DataFrame, min_shared: int, block_size: int = 128
) -> DataFrame:
    """Return the item pairs ``a < b`` whose ``shared`` member count is at least ``min_shared``.

    Expects distinct rows of ``member`` and ``item``. To avoid generating every pair for a very
    frequent member, each item may defer its ``min_shared - 1`` most frequent members: a qualifying
    pair still co-occurs in one of the others (prefix filtering; Chaudhuri et al., "A Primitive
    Operator for Similarity Joins", 2006). Deferred members are then verified only for candidate
    pairs. Members of ``block_size`` items or fewer are cheap, and never deferred.
    """
    scratch = Scratch(memberships.sparkSession)
    rare, frequent = _split_by_item_count(
        memberships.filter("member IS NOT NULL"), block_size, scratch
    )

    rank_window = Window.partitionBy("item").orderBy(F.desc("width"), "member")
    top_members = frequent.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") < min_shared
    )
    deferred = scratch.materialize(
        _select_deferred_members(top_members, rare, frequent)
    )
    pair_counts = _count_cooccurrences(
        rare, frequent.join(deferred, ["member", "item"], "left_anti"), block_size
    )

    candidates = _with_deferred_checks(pair_counts, deferred).filter(
        F.col("shared") + F.size("checks") >= min_shared
    )
    candidates = scratch.materialize(candidates)
    verified = lookup(
        candidates.select("a", "b", F.inline("checks")),
        frequent,
        ["member", "item"],
        "left_semi",
    )
    return (
        candidates.drop("checks")
        .unionByName(verified.select("a", "b", F.lit(1).alias("shared")))
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )


def _split_by_item_count(
    memberships: DataFrame, block_size: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split members into rare (at most ``block_size`` items) and frequent.

    Returns each rare member's ``items``, and the frequent members' rows with their item count as ``width``.
    """
    item_counts = memberships.groupBy("member").agg(F.count("*").alias("width"))
    item_counts = scratch.materialize(item_counts.filter(F.col("width") > block_size))
    with_counts = scratch.materialize(lookup(memberships, item_counts, "member"))
    rare = (
        with_counts.filter("width IS NULL")
        .groupBy("member")
        .agg(F.collect_list("item").alias("items"))
    )
    return scratch.materialize(rare), scratch.materialize(
        with_counts.filter("width IS NOT NULL")
    )


def _select_deferred_members(
    top_members: DataFrame, rare: DataFrame, frequent: DataFrame
) -> DataFrame:
    """Select each item's top members that are more frequent than all its remaining members combined.

    Deferring a member saves the item up to one pair for each of that member's items, but costs up to
    one check for each item of the remaining members. The choice does not affect the final counts.
    """
    counts = rare.selectExpr("explode(items) AS item", "size(items) AS width").union(
        frequent.select("item", "width")
    )
    totals = counts.groupBy("item").agg(F.sum("width").alias("total_width"))
    remaining_count = F.col("total_width") - F.sum("width").over(
        Window.partitionBy("item")
    )
    with_costs = top_members.join(totals, "item").withColumn(
        "remaining_width", remaining_count
    )
    return with_costs.filter("width > remaining_width").select("member", "item")


def _with_deferred_checks(pair_counts: DataFrame, deferred: DataFrame) -> DataFrame:
    """Count members deferred by both items as ``shared``, and add ``checks`` for those deferred by only one."""
    deferred_by_item = deferred.groupBy("item").agg(F.collect_list("member"))
    for side in "ab":
        pair_counts = lookup(
            pair_counts, deferred_by_item.toDF(side, f"held_{side}"), side
        )
    deferred_a = F.coalesce("held_a", F.array())
    deferred_b = F.coalesce("held_b", F.array())

    def build_checks(members: Column, item_col: str) -> Column:
        return F.transform(
            members,
            lambda member: F.struct(
                member.alias("member"), F.col(item_col).alias("item")
            ),
        )

    only_a = F.array_except(deferred_a, deferred_b)
    only_b = F.array_except(deferred_b, deferred_a)
    return pair_counts.select(
        "a",
        "b",
        (F.col("shared") + F.size(F.array_intersect(deferred_a, deferred_b))).alias(
            "shared"
        ),
        F.concat(build_checks(only_a, "b"), build_checks(only_b, "a")).alias("checks"),
    )


def _count_cooccurrences(
    rare: DataFrame, frequent: DataFrame, block_size: int
) -> DataFrame:
    """Count the shared members of each item pair, partitioning the work by small blocks of items."""
    blocks = (
        frequent.withColumn("blocks", F.ceil(F.col("width") / block_size))
        .groupBy(
            "member", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("block")
        )
        .agg(F.collect_list("item").alias("items"))
    )
    partner_blocks = blocks.selectExpr(
        "member", "block AS partner", "items AS partner_items"
    )
    block_pairs = blocks.withColumn(
        "partner", F.explode(F.sequence("block", F.col("blocks") - 1))
    )
    # A rare member's items fit in one block that pairs only with itself, so it skips the join.
    return (
        block_pairs.join(partner_blocks, ["member", "partner"])
        .unionByName(
            rare.withColumns({"block": F.lit(0), "partner": F.lit(0)}),
            allowMissingColumns=True,
        )
        .repartition(
            shuffle_partitions(blocks.sparkSession), "member", "block", "partner"
        )
        .withColumn("x", F.explode("items"))
        .withColumn("y", F.explode(F.coalesce("partner_items", "items")))
        .filter("block < partner OR x < y")
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .agg(F.count("*").alias("shared"))
    )
