"""Joins and unions used throughout the library."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.session import shuffle_partitions

_TAG = "_join_tag"
_SALT = "_join_salt"

# Less frequent keys are still joined, but without salting.
_MAX_SALTED_KEYS = 100
_MIN_SALTED_ROWS = 100


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, whose join keys may be skewed, to ``lookup_df``.

    Spark broadcasts ``lookup_df`` if its measured size is small. Otherwise adaptive query execution
    (AQE) splits skewed partitions, but only if the join shares its shuffle with no upstream or
    downstream aggregation or window. Adding the key's hash to the join keys ensures that.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(
        F.col(join_keys[0]).try_cast(df.schema[join_keys[0]].dataType.simpleString())
    )
    joined = df.withColumn(_TAG, key_hash).join(
        lookup_df.withColumn(_TAG, key_hash), [*join_keys, _TAG], how
    )
    return joined.drop(_TAG)


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, key_counts: DataFrame | None = None
) -> DataFrame:
    """Run a salted left ``lookup`` for input that may contain many duplicate rows.

    Duplicates compress so well that AQE, which detects skew by size in bytes, can miss them. The
    most frequent keys and the null key are therefore salted explicitly.

    Args:
        key_counts: optional precomputed ``row_count`` per key, covering at least the duplicate keys.
    """
    if key_counts is None:
        key_counts = df.groupBy(on).agg(F.count("*").alias("row_count"))
    hot_keys = key_counts.filter(F.col("row_count") >= _MIN_SALTED_ROWS).orderBy(
        F.desc("row_count"), on
    )
    salted_keys = hot_keys.limit(_MAX_SALTED_KEYS).agg(F.collect_list(on)).scalar()
    is_salted = F.isnull(on) | F.array_contains(salted_keys, F.col(on))
    num_salts = F.when(is_salted, shuffle_partitions(df.sparkSession)).otherwise(1)

    # Unlike a random salt, the partition ID is stable across task retries.
    salted = df.withColumn(_SALT, F.spark_partition_id() % num_salts)
    replicated = lookup_df.withColumn(_SALT, num_salts - 1).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), _SALT))
    )
    return lookup(salted, replicated, [on, _SALT]).drop(_SALT)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
