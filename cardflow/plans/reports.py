"""Reports on cards, merchants and the portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.analytics import merchants, portfolio, statements
from cardflow.plans.common import REPORTING_PERIOD
from cardflow.sources.dataset import Dataset


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each card's monthly statements for the reporting period."""
    dataset = Dataset(spark, data_dir)
    return statements.build_monthly_statements(
        dataset.decision_log, dataset.cards, REPORTING_PERIOD
    )


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's average and peak end-of-day balance and number of days over the limit."""
    dataset = Dataset(spark, data_dir)
    return statements.compute_average_daily_balance(
        dataset.decision_log, dataset.cards, REPORTING_PERIOD
    )


def balance_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's outstanding balance by aging bucket at the end of the reporting period."""
    dataset = Dataset(spark, data_dir)
    return statements.compute_balance_aging(
        dataset.decision_log, dataset.cards, REPORTING_PERIOD.last_day
    )


def utilization_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month customer transitions between the utilization tiers used for rescoring."""
    dataset = Dataset(spark, data_dir)
    return statements.compute_utilization_migration(
        dataset.decision_log, dataset.cards, dataset.customers, REPORTING_PERIOD
    )


def merchant_decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's decision count, decline rate and lost sales."""
    return merchants.compute_decline_rates(Dataset(spark, data_dir).decision_log)


def top_merchants_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by settled charges for each region and month."""
    return merchants.rank_merchants_by_region(Dataset(spark, data_dir).decision_log)


def merchant_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for merchant pairs that share at least ten customers."""
    dataset = Dataset(spark, data_dir)
    return merchants.compute_merchant_affinity(dataset.transactions, dataset.cards)


def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelled merchant names to their more common spelling."""
    return merchants.match_name_variants(Dataset(spark, data_dir).transactions)


def region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempted spend by home region and merchant region."""
    dataset = Dataset(spark, data_dir)
    return portfolio.compute_region_flows(
        dataset.transactions, dataset.cards, dataset.customers
    )


def portfolio_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate limits, balances and utilization by card type and home region, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return portfolio.compute_exposure(
        dataset.decision_log, dataset.cards, dataset.customers
    )


def card_type_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cards by the cardholder's credit score eligibility for the card type, before and after rescoring."""
    dataset = Dataset(spark, data_dir)
    return portfolio.summarize_card_type_eligibility(
        dataset.decision_log, dataset.cards, dataset.customers, dataset.card_types
    )


def rewards_and_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rewards liability with annual fee revenue for each card type."""
    dataset = Dataset(spark, data_dir)
    return portfolio.compute_rewards_and_fees(
        dataset.decision_log, dataset.cards, dataset.card_types
    )


def issue_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active cards and attempted spend for each issue-quarter cohort."""
    dataset = Dataset(spark, data_dir)
    return portfolio.compute_cohort_activity(dataset.transactions, dataset.cards)
