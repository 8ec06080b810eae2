"""Idempotent Parquet sinks for micro-batches.

Each write attempt uses its own directory and is committed only once Spark writes the ``_SUCCESS``
marker. Stateful jobs read their state as it was ``before`` the current batch, so a retried batch
always produces the same result.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardflow.session import setting
from cardflow.sources.filesystem import FileSystem, ManagedFolder

# Batch ID reserved for a table's seed data. Spark's batch IDs start at 0.
_INITIAL_BATCH_ID = -1

# Prefix for compacted parts: kind "since_<batch ID>" holds all changes since that batch's snapshot.
_SINCE = "since_"

# Partition column for batches that are split by a boolean condition.
_SIDE = "side"


class _Part(NamedTuple):
    path: str
    batch_id: int
    kind: str


class _BatchFolders:
    """Manages a sink's directory layout: ``<batch ID>/<kind>-<attempt>``."""

    def __init__(self, spark: SparkSession, base_dir: str, schema: str):
        self.schema = StructType.fromDDL(schema)
        self._spark = spark
        self._folder = base_dir
        self._files = FileSystem(spark, base_dir)

    def find(self, batch_id: int) -> list[_Part]:
        """Return a list containing the batch's committed part, or an empty list if there is none."""
        success_markers = self._files.glob(f"{self._folder}/{batch_id}/*/_SUCCESS")
        paths = [posixpath.dirname(marker) for marker in success_markers[:1]]
        return [
            _Part(path, batch_id, posixpath.basename(path).rpartition("-")[0])
            for path in paths
        ]

    def end(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        started_ids = sorted(
            int(posixpath.basename(path))
            for path in self._files.glob(f"{self._folder}/[0-9]*")
        )
        return next(filter(self.find, reversed(started_ids)), _INITIAL_BATCH_ID) + 1

    def newest_first(self, before: int | None) -> Iterator[_Part]:
        """Yield committed parts, newest first. Lookups are lazy so that callers can stop early."""
        for batch_id in reversed(
            range(_INITIAL_BATCH_ID, self.end() if before is None else before)
        ):
            yield from self.find(batch_id)

    def read(self, parts: Iterable[_Part]) -> DataFrame:
        paths = [part.path for part in parts]
        if not paths:
            return self._spark.createDataFrame([], self.schema).limit(0)
        return self._spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def side_of(self, part: _Part, partition_value: bool) -> _Part:
        """Return the requested partition of a part, or the whole part if that partition does not exist."""
        path = f"{part.path}/{_SIDE}={str(partition_value).lower()}"
        return part._replace(path=path) if self._files.exists(path) else part

    def size(self, parts: Iterable[_Part]) -> int:
        return sum(self._files.size(part.path) for part in parts)

    def write_once(
        self,
        batch_id: int,
        df: DataFrame,
        kind: str = "changes",
        split: Column | None = None,
    ) -> None:
        if not self.find(batch_id):
            attempt_dir = ManagedFolder(self._spark, f"{self._folder}/{batch_id}", kind)
            df = df.to(self.schema)
            writer = (
                df.write
                if split is None
                else df.withColumn(_SIDE, split).write.partitionBy(_SIDE)
            )
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(attempt_dir.path)


class AppendSink:
    """An append-only table written in micro-batches."""

    def __init__(self, spark: SparkSession, base_dir: str, schema: str):
        self._folders = _BatchFolders(spark, base_dir, schema)
        self.schema = self._folders.schema

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append the rows unless the batch is already committed, and return the stored batch."""
        self._folders.write_once(batch_id, df)
        return self.batches([batch_id])

    def batches(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._folders.read(
            part for batch_id in batch_ids for part in self._folders.find(batch_id)
        )

    def end(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return self._folders.end()

    def read(self, before: int | None = None) -> DataFrame:
        return self._folders.read(self._folders.newest_first(before))


class SplitSink(AppendSink):
    """Partitions rows by ``condition`` so each partition can be read separately. The condition must never be null."""

    def __init__(
        self, spark: SparkSession, base_dir: str, schema: str, condition: Column
    ):
        super().__init__(spark, base_dir, schema)
        self._condition = condition

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        # Spark sorts a task's rows by partition column unless the task stays below this open-file limit.
        with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", 3):
            self._folders.write_once(batch_id, df, split=self._condition)
        return self.batches([batch_id])

    def side(self, met: bool, batch_id: int | None = None) -> DataFrame:
        """Return rows where the condition equals ``met``, from one batch or, by default, all batches."""
        parts = (
            self._folders.newest_first(None)
            if batch_id is None
            else self._folders.find(batch_id)
        )
        df = self._folders.read(self._folders.side_of(part, met) for part in parts)
        return df.filter(self._condition if met else ~self._condition)


class UpsertSink:
    """A keyed merge-on-read table that supports inserts, updates and deletes.

    Each batch writes only its changes, and reads resolve the latest row per key. Changes are
    compacted periodically so that reads merge at most ``snapshot_every`` parts. Compaction rewrites
    the full snapshot only once the changes reach a quarter of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        # _version is 2 * batch_id for tombstones and 2 * batch_id + 1 for upserts.
        self._folders = _BatchFolders(spark, base_dir, f"{schema}, _version bigint")
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def has(self, batch_id: int) -> bool:
        return bool(self._folders.find(batch_id))

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot unless a previous run already committed it."""
        self._folders.write_once(
            _INITIAL_BATCH_ID,
            df.withColumn("_version", F.lit(2 * _INITIAL_BATCH_ID + 1)),
            "snapshot",
        )

    def upsert(
        self, batch_id: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``replacing``, then upsert ``df``, unless the batch is already committed."""
        changes_df = df.withColumn("_version", F.lit(2 * batch_id + 1))
        if replacing is not None:
            tombstones_df = replacing.select(
                *self._keys, F.lit(2 * batch_id).alias("_version")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        prior_parts = self._current_parts(batch_id)
        snapshot_parts = [part for part in prior_parts if part.kind == "snapshot"]
        if len(prior_parts) < self._snapshot_every:
            self._folders.write_once(batch_id, changes_df)
        elif 4 * self._folders.size(prior_parts[:-1]) < self._folders.size(
            snapshot_parts
        ):
            compacted_df = self._latest(
                self._folders.read(prior_parts[:-1]).unionByName(changes_df)
            )
            self._folders.write_once(
                batch_id, compacted_df, f"{_SINCE}{snapshot_parts[0].batch_id}"
            )
        else:
            merged_df = self._latest(
                self._folders.read(prior_parts).unionByName(changes_df)
            )
            self._folders.write_once(batch_id, self._present(merged_df), "snapshot")

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to the distinct full or partial keys in ``only``."""
        parts = self._current_parts(before)
        versions_df = self._folders.read(parts)
        if only is not None:
            versions_df = versions_df.join(only, only.columns, "left_semi")
        latest_df = self._latest(versions_df) if len(parts) > 1 else versions_df
        return self._present(latest_df).select(self._folders.schema.names[:-1])

    def stored_rows(self, before: int | None = None) -> int:
        """Count the rows ``read`` must scan, including superseded versions. Reads only Parquet footers."""
        return self._folders.read(self._current_parts(before)).count()

    def _current_parts(self, before: int | None) -> list[_Part]:
        """Return the parts holding the latest snapshot and subsequent changes, newest first."""
        parts = []
        for part in self._folders.newest_first(before):
            parts.append(part)
            if part.kind.startswith(_SINCE):
                return parts + self._folders.find(int(part.kind.removeprefix(_SINCE)))
            if part.kind == "snapshot":
                break
        return parts

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        value_columns = [
            column for column in versions_df.columns if column not in self._keys
        ]
        return versions_df.groupBy(self._keys).agg(
            *(F.max_by(c, "_version").alias(c) for c in value_columns)
        )

    @staticmethod
    def _present(versions_df: DataFrame) -> DataFrame:
        return versions_df.filter("_version % 2 <> 0")
