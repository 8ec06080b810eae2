"""Row-level business rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.policy import MIN_ZIP_LENGTH, AuthorizationPolicy, SettlementPolicy
from cardflow.schemas import TOTAL

PENDING = "pending"
APPROVED = "approved"
DECLINED = "declined"


def is_accepted() -> Column:
    """Check whether ``status`` is pending or approved, meaning the amount affects the balance."""
    return F.col("status").isin(PENDING, APPROVED)


def is_declined() -> Column:
    """Check whether ``status`` is declined."""
    return F.col("status") == DECLINED


def is_decided() -> Column:
    """Check whether ``status`` exactly matches one of the three known statuses."""
    return F.col("status").isin(PENDING, APPROVED, DECLINED)


def is_large_amount(policy: AuthorizationPolicy) -> Column:
    """Check whether the absolute ``amount`` reaches the policy's percentage of ``credit_limit``; null if either is null."""
    return F.abs("amount") * 100 >= F.col("credit_limit") * policy.amount_pct


def is_near_home(policy: AuthorizationPolicy) -> Column:
    """Check whether ``home_zip`` and ``merchant_zip`` meet the minimum length and share a prefix. Never returns null."""
    has_min_length = (
        F.least(F.length("home_zip"), F.length("merchant_zip")) >= MIN_ZIP_LENGTH
    )
    has_same_prefix = F.startswith(
        "merchant_zip", F.substring("home_zip", 1, policy.zip_prefix)
    )
    return F.coalesce(has_min_length & has_same_prefix, F.lit(False))


def score_change(balance: Column, limit: Column, policy: SettlementPolicy) -> Column:
    """Compute the credit score change from a customer's total balance and limit; 0 if utilization is undefined.

    Thresholds are compared by cross-multiplication to avoid rounding errors at tier boundaries.
    """
    change = F.when(balance.isNull() | limit.isNull() | (limit <= 0), 0)
    scaled_balance = balance * 100
    for percent, points in policy.score_tiers:
        change = change.when(scaled_balance <= limit * percent, points)
    return change.otherwise(policy.top_tier_change)


def reduce_limit(limit: Column, change: Column, policy: SettlementPolicy) -> Column:
    """Return the credit limit after a score change. Reduced limits are rounded half-even to the nearest hundred."""
    factor = F.coalesce(
        *(
            F.when(change <= points, multiplier)
            for points, multiplier in policy.limit_cuts
        )
    )
    return F.coalesce(F.bround(limit * factor, -2), limit).cast(TOTAL)
