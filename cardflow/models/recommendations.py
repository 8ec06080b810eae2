"""Merchant recommendations based on popularity among similar cardholders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.times import day_of
from cardflow.models.tastes import assign_peer_groups
from cardflow.operators.joins import lookup
from cardflow.operators.segments import Segments
from cardflow.operators.selection import filter_charges, with_merchant, with_owner
from cardflow.sources.scratch import materialize

_GLOBAL_PEER_GROUP = -1


def recommend_merchants(
    transactions: DataFrame, cards: DataFrame, cutoff: date, top_k: int = 5
) -> DataFrame:
    """Return ranked recommendations of merchants that each customer has not used before ``cutoff``.

    Customers are grouped by merchant preferences, and unused merchants are ranked by customer count
    within the peer group. Falls back to the global ranking if the group has too few candidates.
    """
    charges = with_owner(with_merchant(filter_charges(transactions)), cards).filter(
        day_of("timestamp") < cutoff
    )
    interactions = materialize(charges.select("customer_id", "merchant").distinct())
    peer_groups = assign_peer_groups(interactions)

    rankings = _rank_merchants(
        lookup(interactions, peer_groups, "customer_id", "inner")
    )
    merchant_counts = rankings.groupBy("peers").agg(F.count("*").alias("length"))
    has_enough_candidates = F.col("length") - F.col("count") >= top_k
    effective_groups = lookup(
        interactions.groupBy("customer_id").count().join(peer_groups, "customer_id"),
        merchant_counts,
        "peers",
    ).select(
        "customer_id",
        F.when(has_enough_candidates, F.col("peers"))
        .otherwise(_GLOBAL_PEER_GROUP)
        .alias("peers"),
    )
    used_ranks = lookup(
        lookup(interactions, effective_groups, "customer_id", "inner"),
        rankings,
        ["merchant", "peers"],
        "inner",
    )
    recommended_ranks = _top_unused_ranks(
        materialize(used_ranks.select("customer_id", "peers", "place")), top_k
    )
    return lookup(recommended_ranks, rankings, ["place", "peers"], "inner").select(
        "customer_id", "rank_no", "merchant"
    )


def _rank_merchants(interactions: DataFrame) -> DataFrame:
    """Rank merchants by customer count, within each peer group and globally. ``place`` holds the rank."""
    popularity = materialize(
        interactions.withColumn(
            "peers", F.explode(F.array("peers", F.lit(_GLOBAL_PEER_GROUP)))
        )
        .groupBy("peers", "merchant")
        .agg((-F.count("*")).alias("most_used_first"))
    )
    segments = Segments.sample(popularity, ["peers"], ["most_used_first", "merchant"])
    return materialize(
        segments.with_row_number(popularity, "place").drop("most_used_first")
    )


def _top_unused_ranks(used_ranks: DataFrame, top_k: int) -> DataFrame:
    """Return the ranks of each customer's ``top_k`` unused merchants without enumerating candidates.

    The n-th unused rank is n plus the number of used ranks preceded by fewer than n unused ranks.
    """
    numbered = Segments.sample(used_ranks, ["customer_id"], ["place"]).with_row_number(
        used_ranks, "number"
    )
    num_unused_before = F.col("place") - F.col("number")
    unused_ranks = F.array(
        *(F.count_if(num_unused_before < n) + n for n in range(1, top_k + 1))
    )
    return (
        numbered.groupBy("customer_id", "peers")
        .agg(unused_ranks.alias("places"))
        .select("customer_id", "peers", F.posexplode("places").alias("index", "place"))
        .withColumn("rank_no", F.col("index") + 1)
    )
