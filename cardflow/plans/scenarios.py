"""What-if analyses of the authorization and settlement rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.analytics import projection, scenarios
from cardflow.operators.authorization import card_accounts
from cardflow.plans.common import REPORTING_PERIOD
from cardflow.policy import AuthorizationPolicy
from cardflow.sources.dataset import Dataset

BACKTEST_POLICIES = tuple(
    AuthorizationPolicy(amount_pct, zip_prefix)
    for amount_pct in (25, 50, 75)
    for zip_prefix in (0, 1, 2)
)


def policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest stricter and looser amount and location rules, counting the decisions that change."""
    dataset = Dataset(spark, data_dir)
    return scenarios.backtest_policies(
        dataset.transactions,
        card_accounts(dataset.cards, dataset.customers),
        BACKTEST_POLICIES,
    )


def arrival_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose decision differs between arrival order and event-time order."""
    dataset = Dataset(spark, data_dir)
    return scenarios.find_order_dependent_decisions(
        dataset.transactions, card_accounts(dataset.cards, dataset.customers)
    )


def limit_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards with over-limit declines and the credit limit needed to avoid them."""
    dataset = Dataset(spark, data_dir)
    return scenarios.find_limit_shortfalls(
        dataset.transactions, card_accounts(dataset.cards, dataset.customers)
    )


def monthly_settlement_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a full cycle per month and return each card's final limit, balance and cardholder score."""
    dataset = Dataset(spark, data_dir)
    return scenarios.simulate_monthly_cycles(
        dataset.transactions, dataset.cards, dataset.customers, REPORTING_PERIOD
    )


def limit_cut_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer's final credit limit after repeated settlements with constant balances."""
    return projection.project_limit_cuts(Dataset(spark, data_dir).cards)
