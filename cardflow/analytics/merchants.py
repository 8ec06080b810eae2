"""Merchant reports. Names are normalized for case and padding, but not for spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.functions.money import ratio, total
from cardflow.functions.times import month_start
from cardflow.operators.joins import lookup
from cardflow.operators.overlap import overlapping_pairs
from cardflow.operators.selection import (
    filter_charges,
    filter_postings,
    with_merchant,
    with_owner,
    with_region,
)
from cardflow.sources.scratch import materialize


def compute_decline_rates(log: DataFrame) -> DataFrame:
    """Compute decision counts, decline rate, distinct declined cards and lost sales per merchant."""
    is_declined = rules.is_declined()
    return (
        with_merchant(log.filter(rules.is_decided()))
        .groupBy("merchant")
        .agg(
            F.count("*").alias("decisions"),
            F.count_if(is_declined).alias("declined"),
            ratio(F.count_if(is_declined), F.count("*")).alias("decline_rate"),
            F.count_distinct(F.when(is_declined, F.col("card_id"))).alias(
                "declined_cards"
            ),
            total(F.when(is_declined & (F.col("amount") > 0), F.col("amount"))).alias(
                "lost_amount"
            ),
        )
    )


def rank_merchants_by_region(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants by settled charges per region and month, with their share of spend."""
    market_keys = ["region", "month_start"]
    sales = (
        with_region(with_merchant(filter_charges(filter_postings(log))))
        .groupBy("region", month_start("timestamp").alias("month_start"), "merchant")
        .agg(total("amount").alias("charges"))
    )
    market_totals = sales.groupBy(market_keys).agg(
        F.sum("charges").alias("market_charges")
    )
    # Spark applies the top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy(market_keys).orderBy(F.desc("charges"), "merchant")
    return (
        sales.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .join(market_totals, market_keys)
        .select(
            *market_keys,
            "rank_no",
            "merchant",
            "charges",
            ratio("charges", "market_charges").alias("spend_share"),
        )
    )


def compute_merchant_affinity(
    transactions: DataFrame, cards: DataFrame, min_shared: int = 10
) -> DataFrame:
    """Compute the lift of merchant pairs that share at least ``min_shared`` customers."""
    interactions = with_owner(
        with_merchant(filter_charges(transactions)), cards
    ).select("customer_id", "merchant")
    interactions = materialize(interactions.distinct())
    # Counting pairs by numeric id is much cheaper than by name. Materializing keeps the generated ids stable.
    frequent_merchants = materialize(
        interactions.groupBy("merchant")
        .count()
        .filter(F.col("count") >= min_shared)
        .withColumn("item", F.monotonically_increasing_id())
    )
    memberships = lookup(
        interactions, frequent_merchants, "merchant", "inner"
    ).selectExpr("customer_id AS member", "item")
    pairs = overlapping_pairs(memberships, min_shared)
    for side in "ab":
        pairs = lookup(
            pairs,
            frequent_merchants.toDF(f"name_{side}", f"customers_{side}", side),
            side,
            "inner",
        )

    customer_count = interactions.agg(F.count_distinct("customer_id")).scalar()
    lift_numerator = F.col("shared").cast("double") * customer_count
    lift_denominator = F.col("customers_a").cast("double") * F.col("customers_b")
    return pairs.select(
        F.least("name_a", "name_b").alias("merchant_a"),
        F.greatest("name_a", "name_b").alias("merchant_b"),
        F.col("shared").alias("shared_customers"),
        (lift_numerator / lift_denominator).alias("lift"),
    )


def match_name_variants(transactions: DataFrame) -> DataFrame:
    """Map each merchant name to its most frequent variant at edit distance 1, if that variant is more frequent.

    Each name is expanded into patterns with one wildcard, either replacing a character or inserted
    at a position. Two distinct names are one edit apart if and only if they share a pattern, so
    finding the most frequent name per pattern avoids pairwise comparisons.
    """
    name_counts = (
        with_merchant(transactions)
        .groupBy("merchant")
        .agg(F.count("*").alias("row_count"))
    )
    deletion_variant = F.expr(
        "concat(left(merchant, gap), substring(merchant, gap + 2))"
    )
    # Partitions stay small: a pattern matches at most one name per possible wildcard character.
    pattern_window = Window.partitionBy("rest", "gap")
    return (
        name_counts.withColumn(
            "gap", F.explode(F.sequence(F.lit(0), F.length("merchant")))
        )
        .withColumn("rest", F.explode(F.array("merchant", deletion_variant)))
        .withColumn(
            "leader",
            F.min(F.struct((-F.col("row_count")).alias("rarity"), "merchant")).over(
                pattern_window
            ),
        )
        .filter("-leader.rarity > row_count")
        .groupBy("merchant", "row_count")
        .agg(F.min("leader").alias("usual"))
        .selectExpr(
            "merchant",
            "row_count",
            "usual.merchant AS usual_name",
            "-usual.rarity AS usual_count",
        )
    )
