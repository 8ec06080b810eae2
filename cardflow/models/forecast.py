"""Daily transaction volume forecasts by region, for capacity planning."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.times import Period, day_of
from cardflow.operators.selection import with_region
from cardflow.sources.scratch import materialize

_WEEKDAYS = range(7)
# Prior strength: regional and global weekly seasonality have equal weight at this many rows per weekday.
_PRIOR_ROWS = 2_000


def forecast_daily_volume(
    transactions: DataFrame, history: Period, horizon: Period
) -> DataFrame:
    """Return forecast and actual counts for each day of ``horizon``, fitting on ``history`` only.

    The linear trend and weekly seasonality are pooled, since individual regions are too noisy. Each
    region has its own level and a seasonal adjustment that shrinks when it has few rows.
    """
    day = F.col("event_day")
    daily_counts = materialize(
        with_region(transactions)
        .withColumn("event_day", day_of("timestamp"))
        .filter(history.contains(day) | horizon.contains(day))
        .groupBy("region", "event_day")
        .agg(F.count("*").alias("actual_count"))
    )
    history_counts = daily_counts.filter(history.contains(day))
    # Collects only one row per day of history.
    daily_totals = dict(
        history_counts.groupBy("event_day").sum("actual_count").collect()
    )
    weekday_shares, day_shares = _fit_trend_and_seasonality(
        daily_totals, history, horizon
    )

    weekday_counts = (
        F.sum(F.when(F.weekday(day) == n, F.col("actual_count")).otherwise(0))
        for n in _WEEKDAYS
    )
    region_stats = history_counts.groupBy("region").agg(
        F.sum("actual_count").alias("rows"),
        F.array(*weekday_counts).alias("rows_by_weekday"),
    )
    observed = F.get("rows_by_weekday", F.weekday(day))
    expected = F.get(F.lit(weekday_shares), F.weekday(day)) * F.col("rows")
    forecast = (
        F.col("rows")
        * F.col("share")
        * (observed + _PRIOR_ROWS)
        / (expected + _PRIOR_ROWS)
    )
    return (
        region_stats.select(
            "*", F.posexplode(F.lit(day_shares)).alias("day_no", "share")
        )
        .withColumn("event_day", F.date_add(F.lit(horizon.first_day), "day_no"))
        .join(daily_counts, ["region", "event_day"], "left")
        .select(
            "region",
            day,
            F.zeroifnull("actual_count").alias("actual_count"),
            forecast.alias("forecast_count"),
        )
    )


def _fit_trend_and_seasonality(
    daily_totals: Mapping[date, int], history: Period, horizon: Period
) -> tuple[list[float], list[float]]:
    """Return historical volume per weekday and forecast volume per day, as fractions of total historical volume."""
    shares = np.array([daily_totals.get(day, 0) for day in history.days]) / max(
        sum(daily_totals.values()), 1
    )
    day_offsets = np.arange(len(shares))
    weekdays = np.array([day.weekday() for day in history.days])

    def average_by_weekday(values: np.ndarray) -> np.ndarray:
        return np.array(
            [values[weekdays == n].mean() if n in weekdays else 0.0 for n in _WEEKDAYS]
        )

    # Model: daily share = weekday mean * (1 + growth * days since that weekday's midpoint).
    levels = average_by_weekday(shares)
    midpoints = average_by_weekday(day_offsets)
    trend_regressor = levels[weekdays] * (day_offsets - midpoints[weekdays])
    (growth,), *_ = np.linalg.lstsq(
        trend_regressor[:, None], shares - levels[weekdays], rcond=None
    )

    horizon_weekdays = np.array([day.weekday() for day in horizon.days])
    elapsed_days = (
        np.array([(day - history.first_day).days for day in horizon.days])
        - midpoints[horizon_weekdays]
    )
    forecast_shares = np.maximum(
        levels[horizon_weekdays] * (1 + growth * elapsed_days), 0.0
    )
    return [
        float(shares[weekdays == n].sum()) for n in _WEEKDAYS
    ], forecast_shares.tolist()
