"""Approximate counts and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.analytics import sketches
from cardflow.sources.dataset import Dataset
from cardflow.sources.scratch import materialize


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards per merchant, by month and overall."""
    return sketches.estimate_merchant_reach(Dataset(spark, data_dir).transactions)


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day active cards from materialized daily summaries."""
    summaries_df = materialize(
        sketches.build_daily_summaries(Dataset(spark, data_dir).transactions)
    )
    return sketches.estimate_active_cards(summaries_df)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of charge amount as a fraction of the credit limit, per card type."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_limit_share_quantiles(dataset.transactions, dataset.cards)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and merchants with a disproportionate share of transactions, with estimated counts."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).transactions)
