"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. This truncates their lineage, protects them
from executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardflow.sources.filesystem import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardflow-"))
    return sc.getCheckpointDir()


class Scratch:
    """A unique temporary directory for intermediate results.

    When used as a context manager, it is deleted on exit. Otherwise it remains until the
    application ends, so lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = ManagedFolder(spark, shared_folder(spark), "cardflow")
        self._folder.remove_on_exit()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def new_path(self, prefix: str) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder.path}/{prefix}-{uuid4().hex[:12]}"

    def materialize(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write the DataFrame to the scratch directory as Parquet and read it back."""
        path = self.new_path("rows")
        df.write.parquet(path, partitionBy=partition_by)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is deleted when the application ends."""
    return Scratch(spark).new_path(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in scratch space for the lifetime of the application."""
    return Scratch(df.sparkSession).materialize(df)
