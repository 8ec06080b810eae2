"""Model training and inference jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.models import (
    anomalies,
    clustering,
    declines,
    forecast,
    limits,
    recommendations,
)
from cardflow.operators.authorization import card_accounts
from cardflow.plans.common import HOLDOUT_PERIOD, TRAINING_PERIOD
from cardflow.sources.dataset import Dataset


def predict_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the decline probability of each transaction after the training period."""
    dataset = Dataset(spark, data_dir)
    accounts_df = card_accounts(dataset.cards, dataset.customers)
    return declines.predict_declines(
        dataset.decision_log, accounts_df, HOLDOUT_PERIOD.first_day
    )


def fit_credit_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each card's credit limit using only the cardholder's credit score and income."""
    dataset = Dataset(spark, data_dir)
    return limits.fit_credit_limits(dataset.cards, dataset.customers)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase frequency, spend and credit score."""
    dataset = Dataset(spark, data_dir)
    return clustering.segment_customers(
        dataset.transactions, dataset.cards, dataset.customers
    )


def recommend_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five merchants per cardholder, excluding those they used in the training period."""
    dataset = Dataset(spark, data_dir)
    return recommendations.recommend_merchants(
        dataset.transactions, dataset.cards, HOLDOUT_PERIOD.first_day
    )


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily transaction counts per region for the holdout month."""
    return forecast.forecast_daily_volume(
        Dataset(spark, data_dir).transactions, TRAINING_PERIOD, HOLDOUT_PERIOD
    )


def score_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transactions that have a card by anomaly score, using amount, time, location and merchant."""
    dataset = Dataset(spark, data_dir)
    return anomalies.score_anomalies(
        dataset.transactions, card_accounts(dataset.cards, dataset.customers)
    )
