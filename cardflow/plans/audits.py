"""Audits of the decision log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.analytics import audits
from cardflow.operators.authorization import card_accounts
from cardflow.sources.dataset import Dataset


def audit_decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged decisions that have an unknown status or were accepted despite violating a rule."""
    dataset = Dataset(spark, data_dir)
    return audits.find_invalid_decisions(
        dataset.decision_log, card_accounts(dataset.cards, dataset.customers)
    )


def reconcile_pending_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards whose last logged pending balance differs from their settled balance."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_balances(dataset.decision_log, dataset.cards)


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's correction for transactions that would be posted more than once."""
    return audits.find_duplicate_postings(Dataset(spark, data_dir).decision_log)


def settlement_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and total amounts by settlement outcome, accounting for every logged row."""
    dataset = Dataset(spark, data_dir)
    return audits.compute_control_totals(
        dataset.decision_log, dataset.cards, dataset.customers
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of 200 decisions per month and status for manual review."""
    return audits.stratified_sample(Dataset(spark, data_dir).decision_log)
