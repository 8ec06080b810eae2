"""Business rule thresholds for authorization and settlement."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Shorter ZIP codes have no region and always fail the location rule.
MIN_ZIP_LENGTH = 5


@dataclass(frozen=True)
class AuthorizationPolicy:
    """Thresholds for declining a transaction regardless of the card's balance.

    Attributes:
        amount_pct: absolute amounts at or above this percentage of the credit limit are declined.
        zip_prefix: number of leading characters that must match in the merchant and cardholder ZIP codes.
    """

    amount_pct: int = 50
    zip_prefix: int = 1


@dataclass(frozen=True)
class SettlementPolicy:
    """Rules mapping utilization to credit score changes, and score drops to limit reductions.

    Attributes:
        score_tiers: (inclusive maximum utilization percentage, score change); first match wins.
        top_tier_change: the score change for utilization above every tier.
        limit_cuts: (inclusive maximum score change, limit multiplier); first match wins.
    """

    score_tiers: tuple[tuple[int, int], ...] = (
        (10, 15),
        (20, 10),
        (30, 5),
        (50, -5),
        (70, -15),
    )
    top_tier_change: int = -25
    limit_cuts: tuple[tuple[int, Decimal], ...] = (
        (-20, Decimal("0.85")),
        (-10, Decimal("0.90")),
        (-1, Decimal("0.95")),
    )


STANDARD_AUTHORIZATION = AuthorizationPolicy()
STANDARD_SETTLEMENT = SettlementPolicy()
