"""Relational constraint checks (type, length, primary key, foreign key) over whole tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.parsing import (
    is_invalid,
    is_missing,
    is_overlong,
    parse,
    parse_id,
)
from cardflow.operators.joins import lookup
from cardflow.schemas import TEXT, Field, Table
from cardflow.sources.csv_files import RAGGED


def typed_columns(df: DataFrame, table: Table) -> list[Column]:
    """Return the table's typed columns. String columns are parsed, and empty strings become null."""
    text_fields = _text_fields(df, table)
    return [
        parse(f).alias(f.name) if f in text_fields else F.col(f.name)
        for f in table.fields
    ]


def has_bad_value(df: DataFrame, table: Table, *, check_lengths: bool = True) -> Column:
    """Return a non-null flag for rows with an invalid or overlong value, or the wrong CSV field count."""
    checks = [
        _is_bad(f) for f in _text_fields(df, table) if check_lengths or f.type != TEXT
    ]
    return reduce(or_, checks, F.col(RAGGED) if RAGGED in df.columns else F.lit(False))


def id_column(df: DataFrame, column: str) -> Column:
    """Return a key column as a number, parsing it if it is stored as a string."""
    return parse_id(column) if dict(df.dtypes)[column] == TEXT else F.col(column)


def conform(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast strings to the table's schema. Bad values become null, and ``bad_columns`` lists their columns."""
    values = (F.when(~is_overlong(f), parse(f)).alias(f.name) for f in table.fields)
    bad_columns = (F.when(_is_bad(f), f.name) for f in table.fields)
    return raw_df.select(*values, F.concat_ws(",", *bad_columns).alias("bad_columns"))


def profile(raw_df: DataFrame, table: Table) -> DataFrame:
    """Count the missing, invalid and overlong values of every column, in one pass."""
    column_stats = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_missing(field)).alias("missing"),
            F.count_if(is_invalid(field)).alias("invalid"),
            F.count_if(is_overlong(field)).alias("overlong"),
        )
        for field in table.fields
    )
    return raw_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate or null key with its row count."""
    counts = _count_by_id(df, key, "key_value").filter(
        "row_count > 1 OR key_value IS NULL"
    )
    violation_type = F.when(F.isnull("key_value"), "missing").otherwise("duplicate")
    return counts.select("key_value", violation_type.alias("problem"), "row_count")


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the typed rows whose key is non-null and occurs exactly once."""
    values = (
        F.any_value(column).alias(column) for column in df.columns if column != key
    )
    by_key = (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("_copies"), *values)
    )
    return by_key.filter("_copies = 1").select(df.columns)


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each foreign key value missing from the parent table, with its child row count."""
    child_keys = _count_by_id(child_df, key, "missing_key").filter(
        "missing_key IS NOT NULL"
    )
    parent_keys = parent_df.select(
        id_column(parent_df, key).alias("missing_key")
    ).distinct()
    return child_keys.join(parent_keys, "missing_key", "left_anti")


def with_orphan_flag(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``is_orphan``: whether a non-null foreign key matches no row of ``parents[name]``."""
    df = df.withColumn("is_orphan", F.lit(False))
    is_unmatched = F.isnotnull("_parent") & F.isnull("_found")
    for parent in table.parents:
        parent_df = parents[parent.name]
        parent_keys = parent_df.select(
            id_column(parent_df, parent.key).alias("_parent")
        ).distinct()
        df = df.withColumn("_parent", id_column(df, parent.key))
        df = lookup(df, parent_keys.withColumn("_found", F.lit(True)), "_parent")
        df = df.withColumn("is_orphan", F.col("is_orphan") | is_unmatched).drop(
            "_parent", "_found"
        )
    return df


def count_violations(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row of violation counts for a typed ``df`` that has a ``bad_value`` flag.

    A row counts once in ``bad_rows``. Foreign keys are checked only for rows with a valid primary key.
    """
    foreign_keys = [parent.key for parent in table.parents]
    has_valid_key = F.isnotnull(table.key) & (F.count("*") == 1)
    counts = {
        "rows": F.count("*"),
        "bad_values": F.count_if("bad_value"),
        "bad_keys": F.when(has_valid_key, 0).otherwise(F.count("*")),
        "bad_rows": F.when(has_valid_key, F.count_if("bad_value")).otherwise(
            F.count("*")
        ),
    }
    by_key = df.groupBy(table.key).agg(
        *(count.alias(name) for name, count in counts.items()),
        *(F.when(has_valid_key, F.max(key)).alias(key) for key in foreign_keys),
    )
    by_foreign_keys = by_key.groupBy(foreign_keys).agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    return (
        with_orphan_flag(by_foreign_keys, table, parents)
        .withColumn("orphans", F.when(F.col("is_orphan"), F.col("rows")))
        .withColumn("bad_rows", F.coalesce("orphans", "bad_rows"))
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in (*counts, "orphans")))
    )


def _text_fields(df: DataFrame, table: Table) -> list[Field]:
    types = dict(df.dtypes)
    return [field for field in table.fields if types[field.name] == TEXT]


def _is_bad(field: Field) -> Column:
    return is_overlong(field) if field.type == TEXT else is_invalid(field)


def _count_by_id(df: DataFrame, key: str, key_alias: str) -> DataFrame:
    return df.groupBy(id_column(df, key).alias(key_alias)).agg(
        F.count("*").alias("row_count")
    )
