"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.schemas import TOTAL


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Aggregate function: sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def or_zero(amount: Column | str) -> Column:
    """Replace a null amount, such as one from an outer join, with 0 and cast to ``TOTAL``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return (_to_column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to a decimal amount."""
    return (_to_column(cents) * F.lit(Decimal("0.01"))).cast(TOTAL)
