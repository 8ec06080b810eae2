"""Test that streaming results are independent of batch boundaries, restarts and replays."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cardflow.plans import monitoring_sql
from cardflow.schemas import DECISION_LOG, TRANSACTIONS
from cardflow.sources.dataset import Dataset
from cardflow.sources.sinks import AppendSink, UpsertSink
from cardflow.streaming.balances import LiveBalances
from cardflow.streaming.decline_rates import DeclineRates
from cardflow.streaming.monitors import LateMessageMonitor, VelocityMonitor
from cardflow.streaming.replay import replay, replay_with_restarts
from cardflow.streaming.retries import DeclineRetries
from cardflow.streaming.sessions import CardSessions
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    make_bigint_df,
    collect_sorted_rows,
)

DECISION_COLUMNS = (
    "message_offset",
    "transaction_id",
    "card_id",
    "amount",
    "status",
    "pending_balance",
)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def run_roughly(spark, tmp_path):
    """Run a job over three input chunks, deleting the last checkpoint commit before each restart to force a replay."""

    def run(job_class, df, *args):
        def restart():
            for commit in sorted(Path(tmp_path, "checkpoint/commits").glob("[0-9]"))[
                -1:
            ]:
                for file in commit.parent.glob(f"*{commit.name}*"):
                    file.unlink()
            return job_class(spark, str(tmp_path), *args)

        has_offset = "message_offset" in df.columns
        arrival_order = (
            F.col("message_offset")
            if has_offset
            else F.hash(F.monotonically_increasing_id())
        )
        return replay_with_restarts(
            df.withColumn("arrival", arrival_order), "arrival", restart, waves=3
        )

    return run


def test_late_messages_are_counted(data, run_roughly):
    metrics = run_roughly(LateMessageMonitor, data.messages).figures()
    assert_matches_sql(metrics, data.folder, monitoring_sql.DAILY_MESSAGE_LAG)


def test_velocity_alerts_are_independent_of_arrival_order(data, run_roughly):
    alerts = run_roughly(VelocityMonitor, data.transactions).figures()
    assert_matches_sql(alerts, data.folder, monitoring_sql.VELOCITY_ALERTS)


def test_velocity_alerts_include_arbitrarily_late_rows(spark, tmp_path):
    event_seconds = [0, 7200, 7200, 7200, 7200, 0]
    rows = [
        {"transaction_id": n, "card_id": 1, "timestamp": at(second)}
        for n, second in enumerate(event_seconds)
    ]
    monitor = VelocityMonitor(spark, str(tmp_path), threshold=2)
    replay(make_df(spark, TRANSACTIONS, rows), "transaction_id", monitor, waves=3)
    alerts = collect_sorted_rows(monitor.figures(), "window_start", "transaction_count")
    assert alerts == [(at(-300), 2), (at(0), 2), (at(6900), 4), (at(7200), 4)]


def test_decline_rates_are_independent_of_arrival_order(data, run_roughly):
    rates = run_roughly(DeclineRates, data.decision_log, data.cards).rates()
    assert_matches_sql(rates, data.folder, monitoring_sql.HOURLY_DECLINE_RATES)


def test_sessions_are_independent_of_arrival_order(data, run_roughly):
    sessions = run_roughly(CardSessions, data.transactions).sessions()
    assert_matches_sql(sessions, data.folder, monitoring_sql.CARD_SESSIONS)


def test_retries_are_independent_of_arrival_order(data, run_roughly):
    pairs = run_roughly(DeclineRetries, data.decision_log).pairs()
    assert_matches_sql(pairs, data.folder, monitoring_sql.DECLINE_RETRIES)


def test_live_balances_are_independent_of_arrival_order(data, run_roughly):
    balances = run_roughly(LiveBalances, data.decision_log, data.cards).balances()
    assert_matches_sql(balances, data.folder, monitoring_sql.LIVE_BALANCES)


def test_late_row_merges_two_sessions(spark, tmp_path):
    rows = [
        {"transaction_id": n, "card_id": 1, "timestamp": at(s)}
        for n, s in enumerate([0, 3600, 5401, 1800])
    ]
    job = replay(
        make_df(spark, TRANSACTIONS, rows),
        "transaction_id",
        CardSessions(spark, str(tmp_path)),
    )
    assert collect_sorted_rows(job.sessions()) == [
        (1, at(0), at(3600), 3, 0),
        (1, at(5401), at(5401), 1, 0),
    ]


def test_retry_match_updates_to_earliest_subsequent_attempt_with_different_id(
    spark, tmp_path
):
    attempts = [
        (1, 0, "declined"),
        (2, 0, "pending"),
        (1, 5, "pending"),
        (9, 900, "pending"),
    ]
    attempts += [
        (1, 6, "approved"),
        (8, 7, "pending"),
        (7, 7, "pending"),
        (3, 901, "declined"),
    ]
    rows = [
        {
            "transaction_id": key,
            "timestamp": at(second),
            "status": status,
            "pending_balance": arrival_order,
        }
        | {"card_id": 1, "merchant_name": "Shop", "amount": 1}
        for arrival_order, (key, second, status) in enumerate(attempts)
    ]
    job = replay(
        make_df(spark, DECISION_LOG, rows),
        "pending_balance",
        DeclineRetries(spark, str(tmp_path)),
    )
    assert collect_sorted_rows(job.pairs()) == [(1, 7, 7)]


def test_append_sink_ignores_uncommitted_and_duplicate_writes(spark, tmp_path):
    sink = AppendSink(spark, str(tmp_path), "id bigint")
    sink.append(0, spark.range(100))
    next(tmp_path.rglob("_SUCCESS")).unlink()
    assert collect_sorted_rows(sink.read()) == []
    sink.append(0, spark.range(1))
    assert (
        collect_sorted_rows(sink.append(0, spark.range(100)))
        == collect_sorted_rows(sink.read())
        == [(0,)]
    )


def test_upsert_sink_preserves_history_across_snapshots(spark, tmp_path):
    sink = UpsertSink(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], snapshot_every=2
    )
    expected = {1: 10, 2: 20, None: 30}
    sink.seed(make_bigint_df(spark, "key value", expected.items()))
    changes = [
        ({1: None, 3: 5}, []),
        ({None: 31}, [2]),
        ({3: 6}, [3, 1]),
        ({2: 7}, [None]),
        ({}, []),
    ]
    for batch_id, (upserts, deleted_keys) in enumerate(changes):
        deleted_keys_df = make_bigint_df(spark, "key", [(key,) for key in deleted_keys])
        sink.upsert(
            batch_id,
            make_bigint_df(spark, "key value", upserts.items()),
            deleted_keys_df,
        )
        assert dict(collect_sorted_rows(sink.read(before=batch_id))) == expected
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
    assert dict(collect_sorted_rows(sink.read())) == expected
    assert len({Path(file).parent for file in sink.read().inputFiles()}) <= 2


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    sink = UpsertSink(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], snapshot_every=3
    )
    sink.seed(spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    for batch_id in range(6):
        sink.upsert(
            batch_id,
            make_bigint_df(spark, "key value", [(0, batch_id)]),
            make_bigint_df(spark, "key", [(batch_id + 1,)]),
        )
    assert collect_sorted_rows(sink.read().filter("key < 7")) == [(0, 5)]
    assert sink.read().count() == 20_000 - 6
    assert len(list(tmp_path.glob("*/snapshot-*"))) == 1
    assert len({Path(file).parent for file in sink.read().inputFiles()}) <= 3
