"""Fraud signals and link analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.analytics import activity, fraud, networks
from cardflow.sources.dataset import Dataset


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original charge, flagging invalid references and early or excess refunds."""
    return fraud.match_refunds(Dataset(spark, data_dir).transactions)


def out_of_validity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used before they were issued or after they expired."""
    dataset = Dataset(spark, data_dir)
    return fraud.find_out_of_validity_usage(dataset.transactions, dataset.cards)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges with the same card, merchant and amount within two minutes."""
    return fraud.find_duplicate_charges(Dataset(spark, data_dir).transactions)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's rolling 1-hour and 24-hour counts and 24-hour charge total."""
    return activity.compute_card_velocity(Dataset(spark, data_dir).transactions)


def region_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel: a customer's consecutive charges in different regions within an hour."""
    dataset = Dataset(spark, data_dir)
    return fraud.find_rapid_region_changes(dataset.transactions, dataset.cards)


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive declines on a card."""
    return fraud.find_decline_streaks(Dataset(spark, data_dir).decision_log)


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions: the same card, merchant and amount once a month for at least three consecutive months."""
    return activity.find_recurring_charges(Dataset(spark, data_dir).transactions)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges far above their card's median, measured in median absolute deviations."""
    return fraud.find_amount_outliers(Dataset(spark, data_dir).transactions)


def transaction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve refunds, cancellations and adjustments to their root transaction."""
    return networks.resolve_transaction_chains(Dataset(spark, data_dir).transactions)


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by phone, email or address, and sum each group's credit limits."""
    dataset = Dataset(spark, data_dir)
    return networks.group_linked_customers(dataset.customers, dataset.cards)


def decline_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by propagating decline risk through the card-merchant graph."""
    return networks.propagate_decline_risk(Dataset(spark, data_dir).decision_log)
