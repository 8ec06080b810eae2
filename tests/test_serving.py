"""Test serving tables: stores, validated loads, merges and postings. Invalid rows are synthetic."""

from datetime import date
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from cardflow.operators.archive import DailyArchive, flag_late
from cardflow.schemas import (
    CARD_TYPES,
    CARDS,
    CARDS_UPDATED,
    CUSTOMERS,
    DECISION_LOG,
    DELIVERY_TABLES,
    TRANSACTIONS,
)
from cardflow.sources.jdbc import JdbcStore
from tests.support import (
    at,
    get_final_plan,
    make_df,
    collect_sorted_rows,
    make_string_df,
)


@pytest.fixture
def database(spark):
    """Return an in-memory Derby store. Predicate pushdown is off because Derby cannot filter on Spark's text type."""
    return JdbcStore(
        spark,
        f"jdbc:derby:memory:{uuid4().hex};create=true",
        {"pushDownPredicate": "false"},
        3,
    )


@pytest.fixture(params=["store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


def delivery(spark, **extra_rows):
    """Build a delivery with one valid row per table, plus any extra rows keyed by table name."""
    valid_rows = {
        CUSTOMERS: {"customer_id": "1", "name": ' A, "B"\n'},
        CARD_TYPES: {"card_type_id": "1"},
        CARDS: {
            "card_id": "01",
            "customer_id": " 1",
            "card_type_id": "",
            "credit_limit": "10.005",
        },
        TRANSACTIONS: {
            "transaction_id": "1",
            "card_id": "1",
            "timestamp": "2025-03-09 02:30:00",
        },
    }
    return {
        t: make_string_df(spark, t, [valid_rows[t], *extra_rows.get(t.name, [])])
        for t in DELIVERY_TABLES
    }


def test_jdbc_read_is_partitioned_and_prunes_columns(spark, database):
    database.replace(
        {
            CARDS: make_df(
                spark, CARDS, [{"card_id": n, "credit_limit": n} for n in range(30)]
            )
        }
    )
    limits = database.read(CARDS).select(
        "credit_limit", F.spark_partition_id().alias("task")
    )
    assert len({partition_id for _, partition_id in collect_sorted_rows(limits)}) == 3
    assert "ReadSchema: struct<credit_limit:decimal(12,2)>" in get_final_plan(limits)


def test_jdbc_error_in_last_table_rolls_back_first_table(spark, database):
    database.reset()
    database.replace({CUSTOMERS: make_df(spark, CUSTOMERS, [{"customer_id": 1}])})
    overflow_df = make_df(
        spark, CARDS_UPDATED, [{"card_id": 1, "current_balance": 10**12}]
    )
    with pytest.raises(Py4JJavaError, match="outside the range"):
        database.replace(
            {CUSTOMERS: make_df(spark, CUSTOMERS, []), CARDS_UPDATED: overflow_df}
        )
    assert database.read(CUSTOMERS).count() == 1


def test_late_row_is_archived_once_without_rewriting_other_partitions(spark, tmp_path):
    rows = [
        {"transaction_id": n, "timestamp": time}
        for n, time in enumerate([at(0), None, at(86_400), at(60)])
    ]
    flagged = flag_late(make_df(spark, TRANSACTIONS, rows))
    archive = DailyArchive(spark, str(tmp_path))
    archive.merge(flagged.filter("NOT is_late"))
    files_before = set(tmp_path.rglob("*.parquet"))
    archive.merge(flagged.filter("is_late"))
    archive.merge(flagged)
    assert [
        path.parent.name for path in set(tmp_path.rglob("*.parquet")) ^ files_before
    ] == ["event_day=2025-03-09"]
    totals = collect_sorted_rows(
        archive.daily_totals(), "event_day", "row_count", "late_rows"
    )
    assert totals == [(None, 1, 0), (date(2025, 3, 9), 2, 1), (date(2025, 3, 10), 1, 0)]
