"""Window operations for skewed data, where one group may be far too large for a task.

A window processes each group in a single task. ``Segments`` first splits large groups into
contiguous segments of similar size, so that each segment gets its own task. State from earlier
segments is carried forward through a summary with one row per segment.

The boundaries (``cuts``) are sampled, as in Spark's own range partitioning. They affect only load
balancing: any boundaries, or none, give the same result. Once chosen they are constants, so a task
retried after an executor is lost assigns every row to the same segment.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cardflow.session import shuffle_partitions

SEGMENT = "_segment"

# Groups with fewer than twice this many rows are never split.
MIN_ROWS_SETTING = "spark.cardflow.minSegmentRows"
DEFAULT_MIN_ROWS = 20_000

# Maximum number of boundaries. This limits the size of every per-segment table that is broadcast.
MAX_CUTS = 65_535

_SEGMENTS_PER_PARTITION = 4
_SAMPLES_PER_SEGMENT = 64
_START = Window.unboundedPreceding


@dataclass(frozen=True)
class Segments:
    """A range partitioning into segments of the groups of ``keys``, each ascending by ``order``.

    Rows equal in keys and order always share a segment, so ``order`` should end in a unique column.

    Attributes:
        cuts: segment boundaries (the first key and order values of a segment), ascending, as JSON objects.
        hot_keys: key hashes of the groups that are split.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...] = ()
    hot_keys: frozenset[int] = frozenset()

    @classmethod
    def sample(
        cls,
        source: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        *,
        row_count: int | None = None,
    ) -> Segments:
        """Choose segment boundaries for ``prepare(source)``. Without keys, all rows form one group.

        Only the sample goes through ``prepare``, so put expensive filters and lookups there. Pass the
        source's ``row_count``, if known, to skip a count. An inaccurate value only affects load balancing.
        """
        spark = source.sparkSession
        unsplit = cls(tuple(keys), tuple(order))
        min_rows = (
            int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS))) if keys else 1
        )
        max_segments = min(
            _SEGMENTS_PER_PARTITION * shuffle_partitions(spark), MAX_CUTS
        )
        if row_count is None:
            row_count = source.count()
        rows_per_segment = max(min_rows, row_count // max_segments)
        if row_count < 2 * rows_per_segment:
            return unsplit

        # Every stride-th sampled row of a large group starts a segment. Ties count once.
        stride = min(_SAMPLES_PER_SEGMENT, rows_per_segment)
        group_window = Window.partitionBy("key").orderBy("cut")
        unbounded_window = group_window.rowsBetween(_START, Window.unboundedFollowing)
        bounds = (
            prepare(source.sample(stride / rows_per_segment, seed=0))
            .groupBy(F.struct(*keys, *order).alias("cut"))
            .agg(F.max(unsplit._key_hash()).alias("key"))
            .withColumn("earlier", F.row_number().over(group_window) - 1)
            .withColumn("size", F.count("*").over(unbounded_window))
            .filter(f"size >= {2 * stride} AND earlier > 0 AND earlier % {stride} = 0")
            .orderBy("cut")
            .limit(MAX_CUTS)
            .select(F.to_json("cut").alias("cut"), "key")
            .collect()
        )
        return replace(
            unsplit,
            cuts=tuple(row.cut for row in bounds),
            hot_keys=frozenset(row.key for row in bounds),
        )

    @property
    def partition_columns(self) -> list[str]:
        """The columns that identify a segment in the output of ``assign``."""
        return [*self.keys, SEGMENT] if self.cuts else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by segment and sorted by ``order``."""
        return Window.partitionBy(*self.partition_columns).orderBy(*self.order)

    def is_hot(self) -> Column:
        """Return whether a row belongs to a group that is split."""
        return self._key_hash().isin(sorted(self.hot_keys))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SEGMENT`` column if there are boundaries. It is non-decreasing in each group's order."""
        if not self.cuts or SEGMENT in df.columns:
            return df
        return self._count_cuts(df, SEGMENT, (*self.keys, *self.order), inclusive=True)

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a lookup table with one row per key, reusing the shuffle that ``window`` needs.

        The lookup row for a hot key is replicated to each of that key's segments.
        """
        if self.cuts:
            lookup_df = self._count_cuts(
                lookup_df, "_first", self.keys, inclusive=False
            )
            lookup_df = self._count_cuts(lookup_df, "_last", self.keys, inclusive=True)
            lookup_df = lookup_df.withColumn(
                SEGMENT, F.explode(F.sequence("_first", "_last"))
            )
        return self.assign(df).join(
            lookup_df.drop("_first", "_last"), self.partition_columns, how
        )

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of ``value`` within each group. ``value`` must not be null."""
        segment_sum = F.sum(value).over(self.window.rowsBetween(_START, 0))
        return self._scan(
            df, output_col, segment_sum, F.sum, value, lambda a, b: a + F.zeroifnull(b)
        )

    def with_earlier_max(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the maximum non-null ``value`` over the group's preceding rows."""
        segment_max = F.max(value).over(self.window.rowsBetween(_START, -1))
        return self._scan(df, output_col, segment_max, F.max, value, F.greatest)

    def with_previous(self, df: DataFrame, output_col: str, *columns: str) -> DataFrame:
        """Add a struct of the previous row's order columns and ``columns``; null for a group's first row."""
        row_struct = F.struct(*self.order, *columns)
        return self._scan(
            df,
            output_col,
            F.lag(row_struct).over(self.window),
            F.max,
            row_struct,
            F.coalesce,
        )

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Number each group's rows from 1, without gaps."""
        return self.with_running_sum(df, output_col, F.lit(1))

    def _key_hash(self) -> Column:
        return F.xxhash64(F.lit(0), *self.keys)

    def _count_cuts(
        self, df: DataFrame, output_col: str, columns: Sequence[str], *, inclusive: bool
    ) -> DataFrame:
        """Add the number of boundaries that sort before each row by ``columns``, counting ties if ``inclusive``.

        This is a binary search written as one projection per level, so that Spark compiles it.
        Each level adds one bit, since overflow-checked arithmetic would cost more than the comparisons.
        Rows of unsplit groups skip the search and get 0.
        """
        sort_key = F.struct(*columns)
        pivots_schema = ArrayType(df.select(*columns).schema)
        df = df.withColumn(output_col, F.when(self.is_hot(), 0))
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = ",".join(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = F.get(F.from_json(F.lit(f"[{pivots}]"), pivots_schema), output_col)
            is_past_pivot = pivot <= sort_key if inclusive else pivot < sort_key
            df = df.withColumn(
                output_col,
                F.shiftleft(output_col, 1).bitwiseOR(
                    F.when(is_past_pivot, 1).otherwise(0)
                ),
            )
        return df.fillna(0, output_col)

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        window_expr: Column,
        aggregate: Callable[[Column | str], Column],
        value: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Combine a window result with the aggregate of ``value`` over all preceding segments."""
        if not self.cuts:
            return df.withColumn(output_col, window_expr)
        df = self.assign(df)
        segment_key = F.struct(*self.partition_columns)
        preceding_window = (
            Window.partitionBy("_key", *self.keys)
            .orderBy(SEGMENT)
            .rowsBetween(_START, -1)
        )
        # One row per segment of a hot group, so at most twice MAX_CUTS rows.
        prefix_aggregates = (
            df.filter(self.is_hot())
            .groupBy(*self.partition_columns)
            .agg(aggregate(value).alias("_own"), F.max(self._key_hash()).alias("_key"))
            .select(
                segment_key.alias("_for"),
                aggregate("_own").over(preceding_window).alias("_carried"),
            )
        )
        return (
            df.withColumn(output_col, window_expr)
            .join(F.broadcast(prefix_aggregates), segment_key == F.col("_for"), "left")
            .withColumn(output_col, combine(F.col(output_col), F.col("_carried")))
            .drop("_for", "_carried", SEGMENT)
        )
