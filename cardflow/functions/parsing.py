"""Strict parsing of string columns into numbers, timestamps and dates.

Spark's casts accept many values that are invalid in input files, such as ``1e3``, ``+7`` or a date
without a time, so each value is validated against its type's pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.schemas import ID, TEXT, Field

# Accepted format for each type. \d matches ASCII digits only.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "bigint": r"-?\d+",
    "int": r"-?\d+",
    "decimal": r"-?\d+(\.\d+)?",
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d",
}


def _build_parse_expr(field: Field) -> str:
    if field.type == TEXT:
        return f"nullif(`{field.name}`, '')"
    pattern = _TYPE_PATTERNS[field.type.partition("(")[0]]
    return (
        rf"CASE WHEN `{field.name}` RLIKE r'\A *{pattern} *\z' "
        f"THEN try_cast(trim(`{field.name}`) AS {field.type}) END"
    )


def parse(field: Field) -> Column:
    """Parse the string column ``field.name`` as ``field.type``, returning null if it is empty or invalid.

    Numbers and timestamps may have surrounding spaces. Extra decimal places are rounded half away from zero.
    """
    return F.expr(_build_parse_expr(field))


def parse_id(column: str) -> Column:
    """Parse a string column as a numeric ID (``007`` becomes 7), returning null if it is invalid."""
    return parse(Field(column, ID))


def is_missing(field: Field) -> Column:
    """Check whether the value is null or empty."""
    return F.expr(f"coalesce(`{field.name}` = '', true)")


def is_invalid(field: Field) -> Column:
    """Check whether a non-empty value fails to parse as the field's type. Never returns null."""
    if field.type == TEXT:
        return F.lit(False)
    return F.expr(
        f"coalesce(`{field.name}` <> '', false) AND ({_build_parse_expr(field)}) IS NULL"
    )


def is_overlong(field: Field) -> Column:
    """Check whether the value exceeds the field's maximum length in code points. Never returns null."""
    if field.max_length is None:
        return F.lit(False)
    return F.expr(f"coalesce(length(`{field.name}`) > {field.max_length}, false)")


def parse_date(column: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return F.when(
        F.col(column).rlike(rf"\A{_DATE_PATTERN}\z"), F.col(column).try_cast("date")
    )


def parse_expiry(column: str) -> Column:
    """Parse an ``MM/yy`` card expiry as the last day of that month in 20yy, returning null if it is invalid."""
    month = F.substring(column, 1, 2).cast("int")
    year = F.substring(column, 4, 2).cast("int") + 2000
    return F.when(
        F.col(column).rlike(r"\A(0[1-9]|1[0-2])/\d\d\z"),
        F.last_day(F.make_date(year, month, F.lit(1))),
    )
