"""Test approximate aggregations and sampling against exact results."""

import math

import pytest

from cardflow.analytics import audits, sketches
from cardflow.plans import estimates
from cardflow.plans.common_sql import DECIDED, MERCHANT, MONTH
from cardflow.sources.dataset import Dataset
from tests.support import collect_sorted_rows, run_sql

TIMELINE_SQL = f"""(
    SELECT card_id, {MERCHANT} AS merchant, {MONTH} AS month_start, timestamp::DATE AS event_day
    FROM card_transactions WHERE card_id IS NOT NULL AND timestamp IS NOT NULL
)"""


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def index_by_key(rows, key_length):
    return {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_merchant_reach(spark, data_dir):
    exact_sql = f"""
        SELECT merchant, month_start, count(*), count(DISTINCT card_id) FROM {TIMELINE_SQL}
        WHERE merchant IS NOT NULL GROUP BY merchant, ROLLUP (month_start)"""
    expected = {
        row[:2]: (row[2], approx_count(row[3]))
        for row in run_sql(data_dir, exact_sql).fetchall()
    }
    assert (
        index_by_key(estimates.approx_merchant_reach(spark, data_dir).collect(), 2)
        == expected
    )


def test_active_cards(spark, data_dir):
    exact_sql = f"""
        SELECT today, count(*) FILTER (event_day = today), count(DISTINCT card_id) FILTER (event_day = today),
               count(DISTINCT card_id)
        FROM (SELECT DISTINCT event_day AS today FROM {TIMELINE_SQL})
        JOIN {TIMELINE_SQL} ON event_day BETWEEN today - 29 AND today GROUP BY today"""
    expected = {
        row[:1]: (row[1], approx_count(row[2]), approx_count(row[3]))
        for row in run_sql(data_dir, exact_sql).fetchall()
    }
    assert (
        index_by_key(estimates.approx_active_cards(spark, data_dir).collect(), 1)
        == expected
    )


def test_amount_quantiles(spark, data_dir):
    exact_sql = """
        SELECT card_type_id, list_sort(list(amount::DOUBLE / credit_limit::DOUBLE))
        FROM card_transactions JOIN cards USING (card_id) WHERE amount > 0 AND credit_limit > 0 GROUP BY ALL"""
    ratios_by_type = dict(run_sql(data_dir, exact_sql).fetchall())
    result = index_by_key(
        estimates.approx_amount_quantiles(spark, data_dir).collect(), 2
    )
    assert set(result) == {
        (card_type, percentile)
        for card_type in ratios_by_type
        for percentile in (25, 50, 90, 99)
    }
    for (card_type, percentile), (count, estimate) in result.items():
        min_rank = max(math.floor((percentile / 100 - 0.002) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.002) * count) + 1, count)
        assert count == len(ratios_by_type[card_type])
        assert (
            ratios_by_type[card_type][min_rank - 1]
            <= estimate
            <= ratios_by_type[card_type][max_rank - 1]
        )


def test_heavy_hitters(spark, data_dir):
    exact_sql = f"""
        SELECT 'card', card_id::VARCHAR, count(*) FROM card_transactions GROUP BY ALL
        UNION ALL SELECT 'merchant', {MERCHANT}, count(*) FROM card_transactions GROUP BY ALL"""
    counts = {row[:2]: row[2] for row in run_sql(data_dir, exact_sql).fetchall()}
    row_count = sum(counts.values()) / 2
    heavy_hitters = index_by_key(
        estimates.approx_heavy_hitters(spark, data_dir).collect(), 2
    )
    assert {
        key for key, count in counts.items() if key[1] and count >= 0.004 * row_count
    } <= set(heavy_hitters)
    for key, (estimate,) in heavy_hitters.items():
        assert key[1] and counts[key] >= 0.003 * row_count
        assert 0 <= counts[key] - estimate <= 0.001 * row_count


def test_heavy_hitter_is_not_evicted_by_many_unique_keys(spark):
    df = spark.range(250_000, numPartitions=1).selectExpr(
        "if(id < 1000, -1, id) AS card_id", "'' AS merchant_name"
    )
    ((kind, item, estimate),) = sketches.find_heavy_hitters(df).collect()
    assert (kind, item) == ("card", "-1")
    assert 875 <= estimate <= 1000


def test_stratified_sample_is_full_size_uniform_and_deterministic(spark, data_dir):
    exact_sql = f"""
        SELECT {MONTH}, status, list_sort(list(DISTINCT transaction_id)) FROM stream_transactions
        WHERE {DECIDED} AND timestamp IS NOT NULL AND transaction_id IS NOT NULL GROUP BY ALL"""
    decision_log = Dataset(spark, data_dir).decision_log
    sample = collect_sorted_rows(audits.stratified_sample(decision_log))
    assert sample == collect_sorted_rows(
        audits.stratified_sample(decision_log.union(decision_log).repartition(5))
    )

    strata = run_sql(data_dir, exact_sql).fetchall()
    assert len(sample) == sum(
        min(len(stratum_ids), 200) for _, _, stratum_ids in strata
    )
    for month, status, stratum_ids in strata:
        sampled = {row[2]: row[3:] for row in sample if row[:2] == (month, status)}
        assert set(sampled) <= set(stratum_ids) and len(sampled) == min(
            len(stratum_ids), 200
        )
        assert set(sampled.values()) == {
            (len(stratum_ids), len(stratum_ids) / len(sampled))
        }
        if len(stratum_ids) > 200:
            assert (
                70
                <= len(set(sampled) & set(stratum_ids[: len(stratum_ids) // 2]))
                <= 130
            )
