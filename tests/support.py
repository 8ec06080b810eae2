"""Helpers for building small test tables and comparing results."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardflow.schemas import DECISION_LOG, DELIVERY_TABLES

# Force small tables through the large-data code paths: segmented groups, shuffle joins and multiple Arrow batches.
LARGE_DATA_CONF = {
    "spark.cardflow.minSegmentRows": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(6,4)": pa.decimal128(6, 4),
}


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts. Missing columns are null, and decimal columns accept numbers or strings."""

    def build_column(field):
        values = [row.get(field.name) for row in rows]
        if field.type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[field.type])

    return pa.table({field.name: build_column(field) for field in table.fields})


def write_tables(data_dir, rows_by_table):
    """Write each table's dict rows as the Parquet file the jobs expect. Omitted tables are written empty."""
    for table in (*DELIVERY_TABLES, DECISION_LOG):
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, list(rows)), table.ddl)


def make_string_df(spark, table, rows):
    return make_df(spark, table.as_text(table.name), rows)


def make_bigint_df(spark, columns, rows):
    """Build a DataFrame of bigint columns, given their names as a space-separated string."""
    rows = list(rows)
    arrays = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(columns.split())
    }
    return spark.createDataFrame(pa.table(arrays))


def at(seconds):
    """Return a timestamp offset by ``seconds`` from a base time inside New York's daylight saving gap."""
    return datetime(2025, 3, 9, 2, 30) + timedelta(seconds=seconds)


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def get_final_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stage_metrics(spark, action):
    """Run the action, and return Spark's metrics for each stage that it ran."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.execute(query)


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` has the query's columns and rows, ignoring row order. Only floats get a tolerance."""
    cursor = run_sql(data_dir, query)
    assert df.columns == [column[0] for column in cursor.description]
    expected = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(cursor.fetchall(), key=_sort_key)
    ]
    assert collect_sorted_rows(df) == expected
