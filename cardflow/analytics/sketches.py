"""Approximate aggregations using bounded-size, mergeable sketches that avoid shuffling raw rows."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.money import ratio
from cardflow.functions.text import normalize_text
from cardflow.functions.times import day_of, month_start
from cardflow.operators.joins import lookup
from cardflow.operators.selection import (
    filter_charges,
    filter_with_card_and_timestamp,
    with_merchant,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 2^14 HyperLogLog registers give a 0.8% standard error and use at most 16 KB.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def estimate_merchant_reach(transactions: DataFrame) -> DataFrame:
    """Estimate distinct cards per merchant and month. Rows with a null month hold the all-time totals."""
    monthly_sketches = _build_card_sketches(
        with_merchant(filter_with_card_and_timestamp(transactions)).withColumn(
            "month", month_start("timestamp")
        ),
        "merchant",
        "month",
    )
    return (
        monthly_sketches.withColumn(
            "month_start", F.explode(F.array("month", F.lit(None)))
        )
        .groupBy("merchant", "month_start")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards"),
        )
    )


def build_daily_summaries(transactions: DataFrame) -> DataFrame:
    """Build one row per day for storage, with the transaction count and an HLL sketch of card IDs."""
    return _build_card_sketches(
        filter_with_card_and_timestamp(transactions).withColumn(
            "event_day", day_of("timestamp")
        ),
        "event_day",
    )


def estimate_active_cards(summaries: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day active cards from the output of ``build_daily_summaries``."""
    is_same_day = F.col("days_later") == 0
    return (
        summaries.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("event_day", "days_later").alias("event_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("transaction_count"))).alias(
                "transaction_count"
            ),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("cards"))).alias(
                "cards_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("cards_30d"),
        )
        .filter("transaction_count IS NOT NULL")
    )


def estimate_limit_share_quantiles(
    transactions: DataFrame,
    cards: DataFrame,
    percentiles: Sequence[int] = (25, 50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the ratio of charge amount to credit limit for each card type."""
    share_quantiles = F.percentile_approx(
        ratio("amount", "credit_limit"),
        [percent / 100 for percent in percentiles],
        _QUANTILE_ACCURACY,
    )
    share_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "shares")
    return (
        lookup(
            filter_charges(transactions),
            cards.filter("credit_limit > 0"),
            "card_id",
            "inner",
        )
        .groupBy("card_type_id")
        .agg(F.count("*").alias("charge_count"), share_quantiles.alias("shares"))
        .select(
            "*", F.explode(share_by_percentile).alias("percentile_no", "limit_share")
        )
        .select("card_type_id", "percentile_no", "charge_count", "limit_share")
    )


def find_heavy_hitters(
    transactions: DataFrame, min_share: float = 0.004, max_error: float = 0.0005
) -> DataFrame:
    """Find the cards and merchants that account for at least ``min_share`` of all rows, in a single pass.

    Counts are never overestimated, and are underestimated by at most ``max_error`` times the row count,
    regardless of row order. Items within that margin of the threshold may be returned as false positives.
    """
    items = transactions.select(
        F.col("card_id").alias("card"),
        normalize_text("merchant_name").alias("merchant"),
    )
    summarize_partition = partial(
        _summarize_frequent_items, counters=math.ceil(1 / max_error)
    )
    row_count = transactions.agg(F.count("*")).scalar()
    return (
        items.mapInArrow(summarize_partition, "kind string, item string, rows bigint")
        .groupBy("kind", "item")
        .agg(F.sum("rows").alias("approx_count"))
        .filter(F.col("approx_count") >= (min_share - max_error) * row_count)
    )


def _build_card_sketches(df: DataFrame, *group_keys: str) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        F.count("*").alias("transaction_count"),
        F.hll_sketch_agg("card_id", _HLL_LG_CONFIG_K).alias("cards"),
    )


def _summarize_frequent_items(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary per column, merging batches as in Agarwal et al., "Mergeable Summaries"."""
    summaries: dict[str, pa.Table] = {}
    for batch in batches:
        for kind, items in zip(batch.column_names, batch.columns):
            counts = pa.table(
                pc.value_counts(items.drop_null()).flatten(), names=["item", "rows"]
            )
            if kind in summaries:
                combined = pa.concat_tables([summaries[kind], counts])
                counts = combined.group_by("item", use_threads=False).aggregate(
                    [("rows", "sum")]
                )
                counts = counts.rename_columns({"rows_sum": "rows"})
            if len(counts) > counters:
                decrement = counts["rows"].sort("descending")[counters]
                counts = counts.set_column(
                    1, "rows", pc.subtract(counts["rows"], decrement)
                )
            summaries[kind] = counts.filter(pc.greater(counts["rows"], 0))
    for kind, counts in summaries.items():
        columns = [
            pa.repeat(kind, len(counts)),
            counts["item"].cast(pa.string()),
            counts["rows"],
        ]
        yield from pa.table(columns, names=["kind", "item", "rows"]).to_batches()
