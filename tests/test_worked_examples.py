"""Test each report, audit, fraud and scenario job on small edge-case inputs against hand-computed results.

All customers, cards and merchants are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from cardflow.operators.authorization import authorize, card_accounts
from cardflow.plans import audits, fraud, reports, scenarios
from cardflow.schemas import CARD_TYPES, CARDS, CUSTOMERS, DECISION_LOG, TRANSACTIONS
from cardflow.sources.dataset import Dataset
from tests.support import at, collect_sorted_rows, write_tables

JAN, FEB, MAR, APR, MAY, JUN = (date(2025, month, 1) for month in range(1, 7))
DISTANT_LOCATION = "XJ 95907"


def make_timestamp(month, day=1, year=2025, last_second=False):
    return datetime(year, month, day, *((23, 59, 59) if last_second else ()))


def make_customer(key, **overrides):
    return {
        "customer_id": key,
        "address": f"{key} Elm Row, XB 11513",
        "credit_score": 700,
    } | overrides


def make_card(key, owner=1, limit=1000, balance=0, **overrides):
    return {
        "card_id": key,
        "customer_id": owner,
        "credit_limit": limit,
        "current_balance": balance,
    } | overrides


def row(
    key,
    amount=10,
    when=0,
    card=1,
    shop="Shop",
    where="XB 12000",
    status="pending",
    **overrides,
):
    timestamp = at(when) if isinstance(when, int) else when
    fields = {
        "transaction_id": key,
        "amount": amount,
        "timestamp": timestamp,
        "card_id": card,
        "status": status,
    }
    return fields | {"merchant_name": shop, "location": where} | overrides


def declined(key, *args, **overrides):
    return row(key, *args, status="declined", **overrides)


def make_reversal(key, original_id, *args, **overrides):
    return row(key, *args, related_transaction_id=original_id, **overrides)


def make_case(
    rows, expected, cards=(make_card(1),), customers=(make_customer(1),), types=()
):
    """Return (input tables, expected rows), using `rows` for both the transactions and the decision log."""
    return {
        TRANSACTIONS: rows,
        DECISION_LOG: rows,
        CARDS: cards,
        CUSTOMERS: customers,
        CARD_TYPES: types,
    }, expected


CASES = {
    reports.monthly_statements: make_case(
        [
            row(1, 7, make_timestamp(12, 31, 2024)),
            row(2, 20, make_timestamp(1, 31, last_second=True)),
            row(3, -5, make_timestamp(2)),
            row(4, 0, make_timestamp(2)),
        ]
        + [
            declined(5, 9, make_timestamp(2)),
            row(6, 9, None),
            row(7, None, make_timestamp(2)),
        ],
        [(1, JAN, 7, 20, 0, 1, 27), (1, FEB, 27, 0, 5, 2, 22)]
        + [(1, m, 22, 0, 0, 0, 22) for m in (MAR, APR, MAY, JUN)],
    ),
    reports.average_daily_balance: make_case(
        [
            row(1, 1000, make_timestamp(6, 28)),
            row(2, 1, make_timestamp(6, 29)),
            row(3, 5000, make_timestamp(2)),
            row(4, -5000, make_timestamp(2, last_second=True)),
        ],
        [(1, 3002 / 181, 1001, date(2025, 6, 29), 2), (2, 4.0, 4, JAN, None)],
        cards=[
            make_card(1),
            make_card(2, limit=None, balance=4),
            make_card(3, balance=None),
        ],
    ),
    reports.balance_aging: make_case(
        # Charges are 91, 90, 61, 60, 31, 30 and 0 days old. The credit pays off the opening balance of 5, then 3 of the oldest charge.
        [
            row(1, 10, make_timestamp(*day))
            for day in [
                (3, 31),
                (4, 1),
                (4, 30),
                (5, 1),
                (5, 30),
                (5, 31),
                (6, 30),
                (7, 1),
            ]
        ]
        + [row(2, -8, make_timestamp(1)), row(3, 1, make_timestamp(6), card=2)],
        [(1, 20, 20, 20, 7, 0, 0, 67), (2, 0, 0, 0, 0, 0, 3, -3)],
        cards=[
            make_card(1, balance=5),
            make_card(2, balance=-4),
            make_card(3, balance=None),
        ],
    ),
    reports.utilization_migration: make_case(
        [
            row(1, 100, make_timestamp(12, 31, 2024)),
            row(2, "0.01", make_timestamp(6)),
            row(3, 900, make_timestamp(7)),
        ],
        [(month, 1, 1, 2, 1.0) for month in (JAN, FEB, MAR, APR, MAY)]
        + [(JUN, 1, 1, 1, 0.5), (JUN, 1, 2, 1, 0.5)],
        cards=[
            make_card(1),
            make_card(2, owner=2),
            make_card(3, owner=3, limit=0),
            make_card(4, owner=9),
        ],
        customers=[make_customer(1), make_customer(2), make_customer(3)],
    ),
    reports.merchant_decline_rates: make_case(
        [
            row(1),
            declined(2, 5, shop=" SHOP "),
            declined(3, -9),
            declined(4, 1, card=None),
            row(5, status="DECLINED"),
        ]
        + [declined(6, shop=" ")],
        [("shop", 4, 3, 0.75, 1, 6)],
    ),
    reports.top_merchants_by_region: make_case(
        [row(n, shop=merchant) for n, merchant in enumerate("kjihgfedcbakk")]
        + [row(20, where="XB 1200"), row(21, -5)],
        [("1", MAR, 1, "k", 30, 3 / 13)]
        + [
            ("1", MAR, n, merchant, 10, 1 / 13)
            for n, merchant in enumerate("abcdefghi", 2)
        ],
    ),
    reports.merchant_affinity: make_case(
        [
            row(ord(merchant) * 99 + n, card=n, shop=merchant)
            for merchant, customer_count in zip("abcd", (12, 10, 9, 1))
            for n in range(customer_count)
        ]
        + [
            row(1, card=12, shop="d"),
            row(2, 0, card=9, shop="c"),
            row(3, card=0, shop="c"),
        ],
        [("a", "b", 10, 13 / 12)],
        cards=[make_card(n, owner=n) for n in range(13)],
    ),
    reports.merchant_name_variants: make_case(
        [
            row(n, shop=merchant)
            for n, merchant in enumerate(
                ["shop", "SHOP", "ship", "ship", "shp", "shöp", "shops", "sohp"]
            )
        ],
        [("shops", 1, "shop", 2), ("shp", 1, "ship", 2), ("shöp", 1, "ship", 2)],
    ),
    reports.region_flows: make_case(
        [
            row(1, 30),
            row(2, 5, where="XJ\xa095907 "),
            row(3, 5, where="9590"),
            row(4, 0),
            row(5, card=None),
        ],
        [(None, "1", 1, 0, 10, 1.0), ("1", None, 1, 1, 5, 0.125)]
        + [("1", "1", 1, 1, 30, 0.75), ("1", "9", 1, 1, 5, 0.125)],
    ),
    reports.portfolio_exposure: make_case(
        [row(1, 1000), row(2, 1, card=2)],
        [
            ("all", None, None, 2, 1000, 1001, 1, 100.1),
            ("region", None, None, 1, 0, 1, 1, None),
        ]
        + [
            ("region", None, "1", 1, 1000, 1000, 0, 100.0),
            ("type", None, None, 2, 1000, 1001, 1, 100.1),
        ]
        + [
            ("type_region", None, None, 1, 0, 1, 1, None),
            ("type_region", None, "1", 1, 1000, 1000, 0, 100.0),
        ],
        cards=[make_card(1), make_card(2, owner=None, limit=0)],
    ),
    reports.card_type_eligibility: make_case(
        [row(1, 300)],
        [(1, "within", "above", 1), (2, "below", "within", 1)],
        cards=[make_card(n, card_type_id=n) for n in (1, 2, 3)],
        types=[
            {"card_type_id": 1, "credit_score_max": 700},
            {"card_type_id": 2, "credit_score_min": 715},
        ],
    ),
    reports.rewards_and_fees: make_case(
        [
            row(1, "0.50"),
            row(1, "0.50"),
            row(2, -1),
            row(3, "0.99", card=2),
            declined(4, 500),
        ],
        [(1, "Plain", 3, Decimal("1.99"), Decimal("0.01"), 75), (2, None, 0, 0, 0, 0)],
        cards=[make_card(n, card_type_id=1) for n in (1, 2, 3)],
        types=[
            {
                "card_type_id": 1,
                "name": "Plain",
                "annual_fee": 25,
                "rewards_rate": "0.005",
            },
            {"card_type_id": 2},
        ],
    ),
    reports.issue_cohort_activity: make_case(
        [row(1), row(2), row(3, 0, card=2), row(4, card=3), row(5, card=4)],
        [(JAN, MAR, 2, 1, 0.5, 20), (APR, MAR, 1, 1, 1.0, 10)],
        cards=[
            make_card(n, issue_date=f"2025-{day}")
            for n, day in enumerate(["03-31", "01-01", "04-01", "02-30"], 1)
        ],
    ),
    audits.audit_decision_log: make_case(
        [
            row(1, "499.99", pending_balance=1000),
            row(2, -500, where=DISTANT_LOCATION),
            row(3, where=None),
            row(4, card=None),
        ]
        + [
            row(5, status=None, card=9),
            row(6, None, pending_balance="1000.01"),
            declined(7, 900),
        ],
        [
            (2, 1, -500, "large_amount"),
            (3, 1, 10, "far_away"),
            (4, None, 10, "unknown_card"),
        ]
        + [(5, 9, 10, "unknown_status"), (6, 1, None, "over_limit")],
    ),
    audits.reconcile_pending_balances: make_case(
        [
            row(1, pending_balance=99),
            row(2, pending_balance=5),
            declined(2, pending_balance="29.99"),
            row(None),
        ]
        + [row(3, card=2, pending_balance=10), row(4, card=3, pending_balance=10)],
        [(1, 2, Decimal("29.99"), 30, Decimal("0.01")), (3, 4, 10, None, None)],
        cards=[make_card(1), make_card(2), make_card(3, balance=None)],
    ),
    audits.double_postings: make_case(
        [
            row(1),
            row(1),
            row(1, status="approved"),
            row(1, 11),
            row(2, -3),
            row(2, -3),
            row(3),
            declined(3),
        ]
        + [row(None), row(None)],
        [(1, 2, 3, -17)],
    ),
    audits.settlement_control_totals: make_case(
        [row(1), row(2, None), declined(3, 1, card=9), row(4, 2, status=None)]
        + [row(5, n, card=n) for n in (2, 3, 4)],
        [
            ("declined", 1, 1),
            ("no_balance", 1, 3),
            ("no_owner", 1, 2),
            ("posted", 2, 10),
            ("unknown_card", 1, 4),
        ]
        + [("unknown_status", 1, 2)],
        cards=[make_card(1), make_card(2, owner=9), make_card(3, balance=None)],
    ),
    audits.audit_sample: make_case(
        [
            row(1),
            row(1),
            row(2),
            declined(1),
            row(3, when=None),
            row(None),
            row(4, status="held"),
        ],
        [
            (MAR, "declined", 1, 1, 1.0),
            (MAR, "pending", 1, 2, 1.0),
            (MAR, "pending", 2, 2, 1.0),
        ],
    ),
    fraud.match_refunds: make_case(
        [
            row(1),
            make_reversal(2, " 01 ", -10),
            make_reversal(3, "1", "-0.01", None),
            make_reversal(4, "1", -1, -1),
        ]
        + [
            make_reversal(5, "1", -1, card=None),
            make_reversal(6, "2", -1),
            make_reversal(7, "99", -1),
            make_reversal(8, "1.0", -1),
        ]
        + [make_reversal(9, " ", -1)],
        [
            (2, 1, "matched", 10),
            (3, 1, "excess", Decimal("10.01")),
            (4, 1, "before_charge", None),
        ]
        + [
            (5, 1, "other_card", None),
            (6, 2, "not_a_charge", None),
            (7, 99, "not_found", None),
        ]
        + [(8, None, "bad_reference", None)],
    ),
    fraud.out_of_validity_use: make_case(
        [
            row(1, None, make_timestamp(1, 9, last_second=True)),
            row(2, 1, make_timestamp(1, 10)),
            row(3, 1, make_timestamp(2, 28, last_second=True)),
        ]
        + [row(4, 5, make_timestamp(3)), row(5, -2, make_timestamp(4)), row(6, card=2)],
        [
            (1, "before_issue", 1, 0, *[make_timestamp(1, 9, last_second=True)] * 2),
            (1, "expired", 2, 3, make_timestamp(3), make_timestamp(4)),
        ],
        cards=[
            make_card(1, issue_date="2025-01-10", expiration_date="02/25"),
            make_card(2, expiration_date="13/24"),
        ],
    ),
    fraud.double_charges: make_case(
        [
            row(2),
            row(1, shop="SHOP "),
            row(3, when=120),
            row(4, when=241),
            row(5, 11, 241),
            row(6, when=None),
        ],
        [(2, 1, 1, 10, 0), (3, 2, 1, 10, 120)],
    ),
    fraud.card_velocity: make_case(
        [
            row(1, 1),
            row(2, -2),
            row(3, 4, 3599),
            row(4, None, 3600),
            row(5, 8, 86_400),
            row(6, when=None),
        ],
        [(1, 1, 2, 2, 1, None), (2, 1, 2, 2, 1, 0), (3, 1, 3, 3, 5, 3599)]
        + [(4, 1, 2, 4, 5, 1), (5, 1, 1, 3, 12, 82_800)],
    ),
    fraud.region_hops: make_case(
        [
            row(1),
            row(2, card=2, where=DISTANT_LOCATION),
            row(3, when=9, where="9"),
            row(4, when=3600),
            row(5, when=7201, where=DISTANT_LOCATION),
        ],
        [(2, 1, 1, "1", "9", 0), (4, 1, 2, "9", "1", 3600)],
        cards=[make_card(1), make_card(2)],
    ),
    fraud.decline_streaks: make_case(
        [declined(key) for key in (1, 2, 2, 5, 6, 7, 8, 10, 11, 12, None)]
        + [row(6, status=None), row(9)],
        [(1, 1, 5, 3, False), (1, 10, 12, 3, True)],
    ),
    fraud.recurring_charges: make_case(
        [row(0, when=make_timestamp(12, 31, 2024))]
        + [
            row(n, when=make_timestamp(month))
            for n, month in enumerate([1, 2, 3, 3, 4, 5], 1)
        ],
        [(1, "shop", 10, date(2024, 12, 1), FEB, 3)],
    ),
    fraud.amount_outliers: make_case(
        [
            row(n, amount)
            for n, amount in enumerate([9, 9, 10, 10, 10, 11, 12, 12, 40, "40.01"])
        ]
        + [row(20 + n, amount, card=2) for n, amount in enumerate([1] * 8 + [999, 0])],
        [(9, 1, Decimal("40.01"), 10, 1)],
    ),
    fraud.transaction_chains: make_case(
        [
            make_reversal(1, "99"),
            make_reversal(2, " 1", -3),
            make_reversal(3, "2", None),
            make_reversal(4, "4"),
            make_reversal(5, "4"),
        ],
        [(2, 1, 1, 7), (3, 1, 2, 7), (4, None, None, None), (5, None, None, None)],
    ),
    fraud.linked_customers: make_case(
        [],
        [(1, 1, 3, 1000), (2, 1, 3, 1000), (3, 1, 3, 1000), (4, 4, 1, 0), (5, 5, 1, 0)],
        customers=[
            make_customer(1, phone_number="555-0100"),
            make_customer(2, phone_number="5550100", email="A@mail.example"),
        ]
        + [
            make_customer(3, email=" a@mail.example"),
            make_customer(4, phone_number="-", email="5550100"),
        ]
        + [make_customer(5, phone_number="-")],
    ),
    fraud.decline_risk_spread: make_case(
        [
            declined(1),
            row(2),
            row(2),
            row(3),
            declined(4, card=2),
            row(5, card=3, shop="Alone"),
            declined(6, shop=""),
        ],
        [("alone", 1, 0.0), ("shop", 2, 0.625)],
    ),
    scenarios.policy_backtest: make_case(
        [
            row(1, 250),
            row(2, 500, where="XB 11999"),
            row(3, 251, where=DISTANT_LOCATION),
            row(4, None),
        ],
        [(25, prefix, 0, 3, 0, 1) for prefix in range(3)]
        + [(50, 0, 2, 1, 501, 1), (50, 1, 1, 2, 250, 0), (50, 2, 0, 3, 0, 1)]
        + [(75, 0, 2, 1, 750, 1), (75, 1, 2, 1, 750, 1), (75, 2, 1, 2, 500, 2)],
    ),
    scenarios.arrival_order_effects: make_case(
        [row(1, 400, 5), row(2, 400, 5), row(3, 300, None), row(4, 200, 9)],
        [(2, 1, 400, "pending", "declined"), (3, 1, 300, "declined", "pending")],
    ),
    scenarios.limit_shortfalls: make_case(
        # The 550 charge passes the amount check at a limit of 1,200, and the 800 at 1,750. The 1,275 still fails, at exactly half of 2,550.
        [
            row(n, amount)
            for n, amount in enumerate([1275, 800, 550, 400, 400, 400, -100])
        ]
        + [row(10 + n, amount, card=2) for n, amount in enumerate([400, 400, 200])],
        [(1, 1000, 2550, 5)],
        cards=[make_card(1), make_card(2)],
    ),
    scenarios.monthly_settlement_cycles: make_case(
        # Four inactive months add 60 to the credit score. The limit drops to 900 in May, making the 450 charge too large, then to 800 in June.
        [
            row(1, 300, make_timestamp(5)),
            row(2, 300, make_timestamp(5, 31, last_second=True)),
            row(3, 450, make_timestamp(6)),
            row(4, 9, make_timestamp(7)),
        ],
        [(1, 800, 600, 730)],
    ),
    scenarios.limit_cut_projection: make_case(
        [],
        # The first cut gives 850, rounded to 800. The limit then drops to 700, 600, 500, 400 and converges at 300, as 255 rounds back up.
        [(1, 6, 1000, 300), (2, 0, 2000, 2000), (3, 0, None, None)],
        cards=[
            make_card(1, balance=701),
            make_card(2, owner=2, limit=2000, balance=600),
            make_card(3, owner=3, limit=None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Submit the selected jobs to a thread pool and yield their futures, keyed by job."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_jobs = [
        item.callspec.params["job"]
        for item in module_items
        if "results" in item.fixturenames
    ]
    data_dirs = {
        job: write_tables(tmp_path_factory.mktemp("case"), CASES[job][0])
        for job in selected_jobs
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            job: pool.submit(
                lambda job: collect_sorted_rows(job(spark, data_dirs[job])), job
            )
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_output_matches_expected_rows(results, job):
    expected = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in values)
        for values in CASES[job][1]
    ]
    assert results[job].result() == expected


def test_needed_limit_eliminates_over_limit_declines(spark, data_root):
    data = Dataset(spark, str(data_root / "sf0.01"))
    needed_limits = scenarios.limit_shortfalls(spark, data.folder).selectExpr(
        "card_id", "needed_limit AS credit_limit"
    )
    updated_accounts = (
        card_accounts(data.cards, data.customers)
        .drop("credit_limit")
        .join(needed_limits, "card_id")
    )
    eligible_df = authorize(data.transactions, updated_accounts).filter(
        "reason IS NULL AND NOT large_amount AND NOT far_away"
    )
    assert collect_sorted_rows(eligible_df.select("over_limit").distinct()) == [
        (False,)
    ]
