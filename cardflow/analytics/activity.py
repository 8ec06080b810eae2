"""Card activity metrics: transaction velocity and recurring monthly charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.money import from_cents, to_cents
from cardflow.functions.times import DAY, HOUR, epoch_seconds, month_start
from cardflow.operators.joins import lookup
from cardflow.operators.segments import Segments
from cardflow.operators.selection import (
    filter_charges,
    filter_with_card_and_timestamp,
    with_merchant,
)


def compute_card_velocity(transactions: DataFrame) -> DataFrame:
    """Compute the card's rolling 1-hour and 24-hour counts and 24-hour charges at each transaction.

    Each window includes all rows in the transaction's own second and excludes its lower bound.
    """
    events = filter_with_card_and_timestamp(transactions).select(
        "transaction_id",
        "card_id",
        epoch_seconds("timestamp").alias("second"),
        F.lit(1).alias("rows"),
        F.greatest(to_cents("amount"), F.lit(0)).alias("cents"),
    )
    segments = Segments.sample(events, ["card_id"], ["second", "transaction_id"])
    unsplit = Segments(segments.keys, segments.order)
    result = _with_rolling_totals(
        unsplit.with_previous(events.filter(~segments.is_hot()), "previous"), "card_id"
    )
    if segments.cuts:
        hot_df = events.filter(segments.is_hot())
        hot_metrics = lookup(
            segments.with_previous(hot_df, "previous"),
            _rolling_totals_by_second(hot_df),
            ["card_id", "second"],
        )
        result = result.unionByName(hot_metrics)
    return result.selectExpr(
        "transaction_id",
        "card_id",
        "count_1h",
        "count_24h",
        "charges_24h",
        "second - previous.second AS seconds_since_previous",
    )


def find_recurring_charges(transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months with exactly one charge for the same card, merchant and amount."""
    subscription_keys = ["card_id", "merchant", "amount"]
    row_number = F.row_number().over(
        Window.partitionBy(subscription_keys).orderBy("month")
    )
    return (
        with_merchant(filter_charges(filter_with_card_and_timestamp(transactions)))
        .groupBy(*subscription_keys, month_start("timestamp").alias("month"))
        .count()
        .filter("count = 1")
        .withColumn("run", F.add_months("month", -row_number))
        .groupBy(*subscription_keys, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
        )
        .filter(F.col("month_count") >= min_months)
        .drop("run")
    )


def _with_rolling_totals(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add rolling totals as differences of running sums, avoiding a sliding frame's quadratic cost."""
    time_window = Window.partitionBy(*partition_cols).orderBy("second")

    def rolling_sum(column: str, window_seconds: int) -> Column:
        current_sum, earlier_sum = (
            F.sum(column).over(time_window.rangeBetween(Window.unboundedPreceding, end))
            for end in (0, -window_seconds)
        )
        return current_sum - F.coalesce(earlier_sum, F.lit(0))

    return df.withColumns(
        {
            "count_1h": rolling_sum("rows", HOUR),
            "count_24h": rolling_sum("rows", DAY),
            "charges_24h": from_cents(rolling_sum("cents", DAY)),
        }
    )


def _rolling_totals_by_second(df: DataFrame) -> DataFrame:
    """Compute rolling totals for hot keys. A window partition holds two days, at most one row per second."""
    event_day = F.floor(F.col("second") / DAY)
    per_second = (
        df.groupBy("card_id", "second")
        .agg(F.sum("rows").alias("rows"), F.sum("cents").alias("cents"))
        .withColumn("day", F.explode(F.array(event_day, event_day + 1)))
    )
    rolling_totals = _with_rolling_totals(per_second, "card_id", "day")
    return rolling_totals.filter(F.col("day") == event_day).drop("day", "rows", "cents")
