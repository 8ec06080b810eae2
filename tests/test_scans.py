"""Test how many times each pipeline stage scans its input. All tables and invalid messages are synthetic."""

import pytest
from pyspark.sql import functions as F
from cardflow.schemas import CARDS, CUSTOMERS, TRANSACTIONS
from cardflow.sources.scratch import Scratch
from cardflow.sources.sinks import AppendSink, SplitSink
from tests.support import (
    at,
    make_bigint_df,
    collect_sorted_rows,
    collect_stage_metrics,
    write_tables,
)

ROW_COUNT = 2000


@pytest.fixture
def many_transactions(tmp_path):
    """Write enough transactions on one card to dominate the scan metrics. Every 100th has a null amount."""
    charge = {"card_id": 1, "timestamp": at(0), "location": "XB 11513"}
    tables = {
        CUSTOMERS: [{"customer_id": 1, "address": "XB 11513", "credit_score": 700}],
        CARDS: [
            {"card_id": 1, "customer_id": 1, "credit_limit": 1000, "current_balance": 0}
        ],
        TRANSACTIONS: [
            {**charge, "transaction_id": n, "amount": 1 if n % 100 else None}
            for n in range(ROW_COUNT)
        ],
    }
    return write_tables(tmp_path, tables)


def run_and_count_scans(spark, job, data_dir):
    result = []
    stages = collect_stage_metrics(
        spark, lambda: result.extend(collect_sorted_rows(job(spark, data_dir)))
    )
    return result, round(sum(stage.inputRecords() for stage in stages) / ROW_COUNT)


def test_split_sink_writes_without_sorting_and_scans_only_requested_side(
    spark, tmp_path
):
    sink = SplitSink(spark, str(tmp_path), "id bigint", F.col("id") % 100 == 0)
    write_stages = collect_stage_metrics(
        spark, lambda: sink.append(0, spark.range(ROW_COUNT))
    )
    assert [stage.peakExecutionMemory() for stage in write_stages] == [0]
    assert (
        sum(
            stage.inputRecords()
            for stage in collect_stage_metrics(spark, sink.side(met=True).collect)
        )
        == ROW_COUNT // 100
    )


def test_split_sink_reads_unsplit_one_sided_and_empty_batches(spark, tmp_path):
    AppendSink(spark, str(tmp_path), "id bigint").append(
        0, make_bigint_df(spark, "id", [(1,), (None,)])
    )
    sink = SplitSink(spark, str(tmp_path), "id bigint", F.isnull("id"))
    for batch_id, ids in enumerate([[2, 2, None], [3], []], 1):
        sink.append(batch_id, make_bigint_df(spark, "id", zip(ids)))
    assert collect_sorted_rows(sink.side(met=True)) == [(None,), (None,)]
    assert collect_sorted_rows(sink.side(met=False)) == [(1,), (2,), (2,), (3,)]
    assert (
        sink.side(met=True, batch_id=2).count(),
        sink.read().count(),
        sink.end(),
    ) == (0, 6, 4)
