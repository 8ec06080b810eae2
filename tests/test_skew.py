"""Test that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardflow.operators.authorization import screen, rejection_reason
from cardflow.operators.joins import lookup, salted_lookup
from cardflow.operators.segments import SEGMENT, Segments
from tests.support import (
    get_final_plan,
    make_bigint_df,
    collect_sorted_rows,
    collect_stage_metrics,
)

ORDER_COLUMNS = ["time", "id"]


@pytest.fixture
def rows(spark):
    """Return a DataFrame with two hot keys (one null) and many duplicate and null time values."""
    choice = random.Random(5).choice
    keys = [1] * 20 + [None] * 20 + list(range(20))
    values = [
        (choice(keys), choice([None, 3, 3, 3, 5, 8]), n, choice([None, -4, n]))
        for n in range(600)
    ]
    return make_bigint_df(spark, "key time id value", values)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
@pytest.mark.parametrize(
    "subset", ["true", "id % 37 = 0"], ids=["all rows", "many empty segments"]
)
def test_segmented_windows_match_native_windows(rows, keys, subset):
    segments = Segments.sample(rows, keys, ORDER_COLUMNS)
    assert len(segments.cuts) > 10
    rows, value = rows.filter(subset), F.col("value")
    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    for actual_df, expected_col in [
        (segments.with_row_number(rows, "x"), F.row_number().over(window)),
        (
            segments.with_running_sum(rows, "x", F.zeroifnull(value)),
            F.sum(F.zeroifnull(value)).over(window),
        ),
        (
            segments.with_earlier_max(rows, "x", value),
            F.max(value).over(preceding_window),
        ),
        (
            segments.with_previous(rows, "x", "value"),
            F.lag(F.struct(*ORDER_COLUMNS, value)).over(window),
        ),
    ]:
        assert collect_sorted_rows(actual_df, "id", "x") == collect_sorted_rows(
            rows.select("id", expected_col)
        )


@pytest.mark.usefixtures("as_if_large")
def test_attach_matches_left_join(spark, rows):
    lookup_df = make_bigint_df(
        spark, "key label", [(key, -key) for key in range(0, 12)]
    )
    attached = Segments.sample(rows, ["key"], ORDER_COLUMNS).attach(rows, lookup_df)
    assert collect_sorted_rows(attached, "id", "label") == collect_sorted_rows(
        rows.join(lookup_df, "key", "left"), "id", "label"
    )


def test_splits_only_hot_key_even_with_identical_times(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "7 AS time", "id"
    )
    segments = Segments.sample(df, ["key"], ORDER_COLUMNS)
    segment_sizes = segments.assign(df).groupBy("key", SEGMENT).count()
    assert len(segments.hot_keys) == 1
    assert segment_sizes.filter("key >= 0").count() == 5000
    assert segment_sizes.agg(F.max("count")).first()[0] < 40_000


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(200_000).selectExpr("id % 100 AS key", "id AS time", "id")
    assert not Segments.sample(df, ["key"], ORDER_COLUMNS).cuts


@pytest.mark.parametrize("key", ["id", "nullif(id, 1)"], ids=["never null", "nullable"])
def test_lookup_between_aggregations_uses_skew_join(spark, configure, key):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = spark.range(90_000, numPartitions=6).selectExpr(
        f"if(id % 3 = 0, 0, {key}) AS key", "xxhash64(id) AS noise"
    )
    joined = lookup(df, df.groupBy("key").count(), "key", "inner")
    result = (
        joined.groupBy("key")
        .agg(F.max(F.col("noise") % F.col("count")).alias("x"))
        .agg(F.sum("x"))
    )
    assert "skew=true" in get_final_plan(result)


def test_salted_lookup_distributes_duplicate_rows_and_preserves_matches(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    joined = salted_lookup(
        df, spark.range(60_000).selectExpr("id AS key", "id + 1 AS label"), "key"
    )
    by_key = joined.withColumn("task", F.spark_partition_id()).groupBy(F.sign("key"))
    null_stats, duplicate_stats, unique_stats = collect_sorted_rows(
        by_key.agg(F.count("*"), F.count("label"), F.count_distinct("task") > 2)
    )
    assert (null_stats[1:], duplicate_stats[1:], unique_stats[1:]) == (
        (30_000, 0, True),
        (30_000, 30_000, True),
        (30_000, 20_000, True),
    )


@pytest.mark.parametrize(
    ("card", "reason"), [("0", None), ("-1", "unknown_card"), ("NULL", "bad_card_id")]
)
def test_screening_distributes_hot_card_across_partitions(
    spark, configure, card, reason
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    transactions = spark.range(90_000, numPartitions=8).selectExpr(
        "id",
        f"if(id % 3 = 0, {card}, id % 500) AS card_id",
        "5 AS amount",
        "'XB 11513' AS location",
    )
    accounts = spark.range(500).selectExpr(
        "id AS card_id",
        "100 AS credit_limit",
        "0 AS current_balance",
        "'11513' AS home_zip",
    )
    screened = screen(transactions, accounts).withColumns(
        {"reason": rejection_reason(), "task": F.spark_partition_id()}
    )
    reasons, _, row_counts = zip(
        *collect_sorted_rows(
            screened.filter("id % 3 = 0").groupBy("reason", "task").count()
        )
    )
    assert (set(reasons), sum(row_counts)) == ({reason}, 30_000)
    assert max(row_counts) <= 15_000


def test_screening_peak_memory_does_not_grow_with_row_count(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    accounts = spark.range(500).selectExpr(
        "id AS card_id", "100 AS credit_limit", "'11513' AS home_zip"
    )

    def measure_peak_memory(row_count):
        transactions = spark.range(row_count, numPartitions=8).selectExpr(
            "id % 500 AS card_id",
            "id AS amount",
            "id || ' Mill Row, XB 11513' AS location",
        )
        stages = collect_stage_metrics(
            spark,
            screen(transactions, accounts).write.format("noop").mode("append").save,
        )
        return max(stage.peakExecutionMemory() for stage in stages)

    assert 0 < measure_peak_memory(400_000) <= 1.1 * measure_peak_memory(40_000)
