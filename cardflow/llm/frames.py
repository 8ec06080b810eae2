"""Helpers for adding computed columns to document DataFrames with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.llm.arrays import BLOCK_BYTES, TextArray
from cardflow.sources.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class Workspace(Scratch):
    """Scratch space that cleans up a DataFrame's shuffle files as soon as it is materialized.

    Spark otherwise keeps them until a later garbage collection, so shuffle files from several
    full-corpus steps would accumulate and fill the executors' disks.

    Args:
        batch_bytes: overrides the session's Arrow batch size with a smaller one during materialization.
    """

    def __init__(self, spark: SparkSession, batch_bytes: int | None = None):
        super().__init__(spark)
        self._settings = {_SHUFFLE_CLEANUP_CONF: "true"} | (
            {_ARROW_BATCH_BYTES_CONF: str(batch_bytes)} if batch_bytes else {}
        )

    def materialize(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        with ExitStack() as stack:
            for name, value in self._settings.items():
                stack.callback(self.spark.conf.set, name, self.spark.conf.get(name))
                self.spark.conf.set(name, value)
            return super().materialize(df, partition_by)

    def ranked(self, df: DataFrame, sort_key: Column) -> DataFrame:
        """Add a zero-based ``rank`` using a distributed sort. Only per-partition counts go to a single task."""
        sorted_df = self.materialize(
            df.orderBy(sort_key).withColumn("rank", F.monotonically_increasing_id())
        )
        sorted_df = sorted_df.withColumns(
            {"task": F.shiftright("rank", 33), "rank": F.col("rank") % (1 << 33)}
        )
        partition_offset = F.sum("count").over(Window.orderBy("task")) - F.col("count")
        offsets_df = (
            sorted_df.groupBy("task")
            .count()
            .select("task", partition_offset.alias("earlier"))
        )
        return (
            sorted_df.join(offsets_df, "task")
            .withColumn("rank", F.expr("rank + earlier"))
            .drop("task", "earlier")
        )


def stream_udf(
    transform: Callable[[Iterator], Iterator[pa.Array]], data_type: str
) -> Callable[..., Column]:
    """Create a single-column iterator Arrow UDF that calls ``transform`` once per task on its batches, in order."""

    def stream(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(arrays)
        # Python workers are reused, so release unused memory to make it available to later tasks.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(stream, data_type)


def map_texts(
    transform: Callable[[TextArray], pa.Array],
    data_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``transform`` to the ``text`` column one block at a time, treating nulls as empty strings."""

    def transform_blocks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield from map(transform, TextArray.of(array).blocks(block_bytes))

    return stream_udf(transform_blocks, data_type)("text")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, however often its fields are referenced."""
    temp_col = unique_column_name(df)
    df = df.withColumn(temp_col, struct)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", F.inline(F.array(temp_col)))
        .drop(temp_col)
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last."""
    # Match the exact type read back from Parquet, so joins avoid a cast and the extra shuffle it would cause.
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    return key.cast("struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>")


def attach(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    how: str = "left",
    distinct: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` onto ``df``. ``lookup_df`` must have one row per ``key``.

    Args:
        distinct: deduplicate ``df`` on the join key first.
    """
    join_key = unique_column_name(df, lookup_df)
    keyed_df = df.withColumn(join_key, key).drop(*lookup_df.drop("key").columns)
    if distinct:
        keyed_df = keyed_df.dropDuplicates([join_key])
    return keyed_df.join(
        lookup_df.withColumnRenamed("key", join_key), join_key, how
    ).drop(join_key)


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Return a hash-based sample of at most ``limit`` rows. Rows are prefiltered to keep the sort small."""
    sample_key = F.pmod(F.xxhash64(*quoted_columns(df), F.lit(seed)), 1 << 53) / float(
        1 << 53
    )
    return (
        df.filter(sample_key * df.count() < 2 * limit).orderBy(sample_key).limit(limit)
    )


def unique_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    name = "_key"
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
