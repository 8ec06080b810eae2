"""Unsupervised anomaly detection that ranks transactions by deviation from their card's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.text import normalize_text, region
from cardflow.operators.joins import lookup
from cardflow.operators.segments import Segments
from cardflow.sources.scratch import Scratch, materialize

_AMOUNT_FILTERS = {"charge": "amount >= 0", "credit": "amount < 0"}
_SURPRISE_COLUMNS = {
    feature: f"{feature}_surprise"
    for feature in ("amount", "time", "place", "merchant")
}
_HOURS_PER_DAYPART = 4
_DAYPARTS = range(24 // _HOURS_PER_DAYPART)
# Prior strength: a card's history and its peer group have equal weight at this many other transactions.
_PRIOR_ROWS = 10
# Variance floor, so that a card with a constant charge amount is not flagged for a one-cent difference.
_MIN_LOG_VARIANCE = 0.01
# Degrees of freedom of the heavy-tailed Student's t-distribution used to score amounts.
_TAIL_DEGREES = 8


def score_anomalies(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score transactions with a non-null ``card_id`` and rank them in ``rank_no``, most anomalous first.

    Amount, daypart, region and merchant each get a surprisal: the negative log-likelihood of the
    value given the card's other transactions, or 0 for a null. Charges and credits are modeled
    separately, and both very large and very small amounts score high. Estimates for cards with few
    rows are smoothed toward their peer group, the cards with the same home region. ``score`` is the
    sum of the four surprisals, and ``main_reason`` is the feature whose surprisal most exceeds its
    global mean.
    """
    features = transactions.filter("card_id IS NOT NULL").select(
        "transaction_id",
        "card_id",
        "amount",
        F.floor(F.hour("timestamp") / _HOURS_PER_DAYPART).cast("int").alias("time"),
        region("location").alias("place"),
        normalize_text("merchant_name").alias("merchant"),
    )
    with Scratch(features.sparkSession) as scratch:
        card_stats = scratch.materialize(_aggregate_card_stats(features, accounts))
        scored = materialize(_with_surprisal_scores(features, card_stats))

    averages = scored.agg(*map(F.avg, _SURPRISE_COLUMNS.values())).first()
    deviations = (
        F.struct(
            (F.col(column) - (average or 0.0)).alias("excess"),
            F.lit(feature).alias("aspect"),
        )
        for (feature, column), average in zip(_SURPRISE_COLUMNS.items(), averages)
    )
    scored = scored.withColumn("_order", -sum(map(F.col, _SURPRISE_COLUMNS.values())))
    ranked = Segments.sample(scored, [], ["_order", "transaction_id"]).with_row_number(
        scored, "rank_no"
    )
    return ranked.select(
        *scored.drop("_order").columns,
        (-F.col("_order")).alias("score"),
        F.greatest(*deviations)["aspect"].alias("main_reason"),
        "rank_no",
    )


def _aggregate_card_stats(features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute per-card row counts (total, by daypart, by region) and log-amount moments of charges and credits."""
    aggregations = {
        "rows": F.count("*"),
        "times": F.array(
            *(F.count_if(F.col("time") == daypart) for daypart in _DAYPARTS)
        ),
    }
    for side, predicate in _AMOUNT_FILTERS.items():
        log_amount = F.when(F.expr(predicate), F.col("size"))
        moments = {
            "rows": F.count(log_amount),
            "sizes": F.sum(log_amount),
            "squares": F.sum(log_amount * log_amount),
        }
        aggregations |= {
            f"{side}_{name}": F.zeroifnull(value) for name, value in moments.items()
        }
    return (
        features.withColumn("size", _log_amount())
        .groupBy("card_id", "place")
        .agg(*(value.alias(name) for name, value in aggregations.items()))
        .groupBy("card_id")
        .agg(
            _region_count_map().alias("places"),
            *(_sum_totals(name).alias(name) for name in aggregations),
        )
        .join(accounts, "card_id", "left")
        .select(
            "card_id",
            "customer_id",
            F.coalesce(region("home_zip"), F.lit("")).alias("peers"),
            "places",
            *aggregations,
        )
    )


def _aggregate_peer_stats(card_stats: DataFrame) -> DataFrame:
    """Roll up card statistics to one row per home region."""
    sum_columns = card_stats.drop("card_id", "customer_id", "peers", "places").columns
    region_counts = (
        card_stats.select("peers", F.explode("places").alias("place", "rows"))
        .groupBy("peers", "place")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("peers")
        .agg(_region_count_map().alias("peer_places"))
    )
    totals = card_stats.groupBy("peers").agg(
        *(_sum_totals(name).alias(f"peer_{name}") for name in sum_columns)
    )
    return totals.join(region_counts, "peers", "left")


def _sum_totals(name: str) -> Column:
    """Sum a column of partial aggregates. The ``times`` array is summed element-wise, by daypart."""
    return (
        F.array(*(F.sum(F.col(name)[daypart]) for daypart in _DAYPARTS))
        if name == "times"
        else F.sum(name)
    )


def _region_count_map() -> Column:
    """Aggregate into a map from ``place`` to ``rows``. Region codes are one character, so the map stays small."""
    return F.map_from_entries(
        F.collect_list(F.when(F.isnotnull("place"), F.struct("place", "rows")))
    )


def _merchant_counts(
    features: DataFrame, card_stats: DataFrame, segments: Segments
) -> DataFrame:
    """Return the card-level transaction ``count`` and the ``peer_count`` for each card segment and merchant."""
    peer_groups = card_stats.select("card_id", "peers").hint("shuffle_hash")
    merchant_transactions = segments.attach(
        features.filter("merchant IS NOT NULL"), peer_groups, "inner"
    )
    # Each hot card gets its own subtotal across its segments. All other cards share a single subtotal.
    segment_counts = (
        merchant_transactions.groupBy(*segments.partition_columns, "peers", "merchant")
        .count()
        .withColumn(
            "cut_card",
            F.when(segments.is_hot(), F.col("card_id").cast("string")).otherwise(""),
        )
    )
    peer_counts = (
        segment_counts.groupBy("peers", "merchant", "cut_card")
        .agg(F.sum("count").alias("subtotal"))
        .withColumn(
            "peer_count",
            F.sum("subtotal").over(Window.partitionBy("peers", "merchant")),
        )
    )
    count = F.when(segments.is_hot(), F.col("subtotal")).otherwise(F.col("count"))
    return lookup(
        segment_counts, peer_counts, ["peers", "merchant", "cut_card"]
    ).select(
        *segments.partition_columns, "merchant", count.alias("count"), "peer_count"
    )


def _with_merchant_counts(
    features: DataFrame, card_stats: DataFrame, segments: Segments
) -> DataFrame:
    """Add ``count`` and ``peer_count``, keeping the rows partitioned by segment.

    A join would also partition by merchant, forcing another shuffle to attach the card statistics. Instead,
    the counts are unioned in as extra rows and a window function propagates them to the transactions.
    """
    merchant_window = Window.partitionBy(*segments.partition_columns, "merchant")
    return (
        segments.assign(features)
        .unionByName(
            _merchant_counts(features, card_stats, segments), allowMissingColumns=True
        )
        .repartition(*segments.partition_columns)
        .withColumn("is_transaction", F.isnull("count"))
        .withColumns(
            {
                name: F.max(name).over(merchant_window)
                for name in ("count", "peer_count")
            }
        )
        .filter("is_transaction")
    )


def _with_surprisal_scores(features: DataFrame, card_stats: DataFrame) -> DataFrame:
    segments = Segments.sample(features, ["card_id"], ["transaction_id"])
    with_card_stats = segments.attach(
        _with_merchant_counts(features, card_stats, segments), card_stats
    )
    enriched = with_card_stats.join(
        F.broadcast(_aggregate_peer_stats(card_stats)), "peers", "left"
    )
    daypart = F.col("time")
    region_code = F.col("place")
    surprisals = {
        "amount": F.coalesce(*map(_amount_surprisal, _AMOUNT_FILTERS)),
        "time": _surprise(F.col("times")[daypart], F.col("peer_times")[daypart]),
        "place": _surprise(
            F.col("places")[region_code], F.col("peer_places")[region_code]
        ),
        "merchant": _surprise(F.col("count"), F.col("peer_count")),
    }
    return enriched.withColumn("size", _log_amount()).select(
        "transaction_id",
        "card_id",
        "customer_id",
        "amount",
        *(
            F.zeroifnull(surprisals[feature]).alias(column)
            for feature, column in _SURPRISE_COLUMNS.items()
        ),
    )


def _surprise(count: Column, peer_count: Column) -> Column:
    """Return the surprisal of a value seen ``count`` times on a card, including the current row."""
    return -F.log(_smoothed_mean(count - 1, peer_count, "rows"))


def _smoothed_mean(
    card_sum: Column, peer_sum: Column | str, count_column: str
) -> Column:
    """Return the card's leave-one-out mean, smoothed toward the peer group mean."""
    peer_mean = F.try_divide(peer_sum, f"peer_{count_column}")
    return (card_sum + _PRIOR_ROWS * peer_mean) / (
        F.col(count_column) - 1 + _PRIOR_ROWS
    )


def _log_amount() -> Column:
    return F.log1p(F.abs("amount"))


def _amount_surprisal(side: str) -> Column:
    """Return the log amount's Student's t surprisal, or null if the amount does not match ``side``."""
    log_amount = F.col("size")
    mean = _smoothed_mean(
        F.col(f"{side}_sizes") - log_amount, f"peer_{side}_sizes", f"{side}_rows"
    )
    mean_square = _smoothed_mean(
        F.col(f"{side}_squares") - log_amount * log_amount,
        f"peer_{side}_squares",
        f"{side}_rows",
    )
    variance = F.greatest(mean_square - mean * mean, F.lit(_MIN_LOG_VARIANCE))
    surprisal = (
        (_TAIL_DEGREES + 1)
        / 2
        * F.log1p((log_amount - mean) ** 2 / variance / _TAIL_DEGREES)
    )
    return F.when(F.expr(_AMOUNT_FILTERS[side]), surprisal)
