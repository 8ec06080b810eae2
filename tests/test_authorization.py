"""Boundary tests for the authorization rules."""

from decimal import Decimal

import pytest

from cardflow.operators.authorization import (
    authorize,
    card_accounts,
    write_authorization_result,
)
from cardflow.policy import AuthorizationPolicy
from cardflow.schemas import CARDS, CUSTOMERS, TRANSACTIONS
from cardflow.sources.dataset import Dataset
from tests.support import at, get_final_plan, make_df, collect_sorted_rows

# (amount, merchant ZIP, expected status, expected balance), applied in order to a card with limit 1000 and home ZIP 11513.
EDGE_CASES = [
    ("500.00", "11513", "declined", "0.00"),
    ("499.99", "19999", "pending", "499.99"),
    ("10.00", "21513", "declined", "499.99"),
    ("10.00", "1151", "declined", "499.99"),
    ("400.00", "11513  ", "pending", "899.99"),
    ("100.02", "11513", "declined", "899.99"),
    ("100.01", "11513", "pending", "1000.00"),
    ("-500.00", "11513", "declined", "1000.00"),
    ("-100.00", "11513-0001", "pending", "900.00"),
    ("0.00", "11513", "pending", "900.00"),
    ("1.00", "1ABCD", "pending", "901.00"),
]
EXPECTED = [
    (n, status, Decimal(balance))
    for n, (_, _, status, balance) in enumerate(EDGE_CASES)
]
DECISION_COLUMNS = ("transaction_id", "status", "pending_balance")


@pytest.fixture
def accounts(spark):
    cards = [
        {"card_id": 1, "customer_id": 1, "credit_limit": 1000, "current_balance": 0},
        {"card_id": 2, "customer_id": 1, "credit_limit": 1000, "current_balance": 1100},
        {"card_id": 3, "customer_id": 1, "credit_limit": 1000},
        {"card_id": 4, "customer_id": 9, "credit_limit": 1000, "current_balance": 0},
    ]
    customers = [{"customer_id": 1, "address": "1 Elm Row, XB 11513"}]
    return card_accounts(
        make_df(spark, CARDS, cards), make_df(spark, CUSTOMERS, customers)
    )


def transactions(spark, overrides):
    defaults = {"card_id": 1, "amount": 1, "location": "XB 11513"}
    rows = [
        defaults | {"transaction_id": n, "timestamp": at(n)} | override
        for n, override in enumerate(overrides)
    ]
    return make_df(spark, TRANSACTIONS, reversed(rows))


@pytest.fixture
def edges(spark):
    return transactions(
        spark,
        [
            {"amount": amount, "location": f"XB {zip_}"}
            for amount, zip_, _, _ in EDGE_CASES
        ],
    )


def test_decisions_at_rule_boundaries(edges, accounts):
    assert (
        collect_sorted_rows(authorize(edges, accounts), *DECISION_COLUMNS) == EXPECTED
    )


@pytest.mark.usefixtures("as_if_large")
def test_segmenting_card_transactions_preserves_decisions(edges, accounts):
    assert (
        collect_sorted_rows(authorize(edges, accounts), *DECISION_COLUMNS) == EXPECTED
    )


def test_filtering_result_keeps_earlier_transactions_in_balance(edges, accounts):
    decisions_df = authorize(edges, accounts)
    later_df = edges.filter("transaction_id >= 5")
    for filtered_df in (
        decisions_df.filter("transaction_id >= 5"),
        decisions_df.join(later_df, "transaction_id", "left_semi"),
    ):
        assert collect_sorted_rows(filtered_df, *DECISION_COLUMNS) == EXPECTED[5:]


def test_null_timestamps_sort_first_and_ids_break_ties(spark, accounts):
    df = transactions(
        spark,
        [{"timestamp": timestamp, "amount": 400} for timestamp in (at(5), at(5), None)],
    )
    expected = [(0, "pending", 800), (1, "declined", 800), (2, "pending", 400)]
    assert collect_sorted_rows(authorize(df, accounts), *DECISION_COLUMNS) == expected


def test_over_limit_card_accepts_only_credit_that_brings_it_within_limit(
    spark, accounts
):
    df = transactions(
        spark, [{"card_id": 2, "amount": amount} for amount in (0, "-99.99", -100)]
    )
    expected = [(0, "declined", 1100), (1, "declined", 1100), (2, "pending", 1000)]
    assert collect_sorted_rows(authorize(df, accounts), *DECISION_COLUMNS) == expected


def test_custom_policy_changes_thresholds(spark, accounts):
    df = transactions(
        spark, [{"amount": 250}, {"amount": "249.99"}, {"location": "XB 12513"}]
    )
    decisions_df = authorize(
        df, accounts, policy=AuthorizationPolicy(amount_pct=25, zip_prefix=2)
    )
    assert collect_sorted_rows(decisions_df, "transaction_id", "status") == [
        (0, "declined"),
        (1, "pending"),
        (2, "declined"),
    ]


def test_every_row_is_written_as_decision_or_quarantined(spark, accounts, tmp_path):
    overrides_by_reason = {
        "bad_card_id": {"card_id": None, "amount": None},
        "bad_amount": {"amount": None},
        "unknown_card": {"card_id": 99},
        "incomplete_card": {"card_id": 3},
        "no_home_zip": {"card_id": 4},
        "no_location": {"location": "\u00a0"},
    }
    decisions_df = authorize(
        transactions(spark, [*overrides_by_reason.values(), {}]), accounts
    )
    result = write_authorization_result(decisions_df, str(tmp_path / "outcome"))
    assert collect_sorted_rows(result.set_aside, "transaction_id", "reason") == list(
        enumerate(overrides_by_reason)
    )
    assert collect_sorted_rows(result.decisions, *DECISION_COLUMNS) == [
        (6, "pending", 1)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_transactions_are_shuffled_once_for_both_lookup_and_replay(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    plan = get_final_plan(
        authorize(dataset.transactions, card_accounts(dataset.cards, dataset.customers))
    )
    assert (
        plan.count("Exchange hashpartitioning(card_id") == 2
    ), "once for transactions, once for accounts"
