"""Transaction authorization.

A transaction is declined if its amount is large relative to the credit limit, if the merchant is far
from the cardholder's home, or if it would push the card's running balance over the limit. Otherwise
it is marked pending and its amount is added to the balance. Transactions missing data required by
these rules are quarantined with a rejection reason.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.functions.money import from_cents, to_cents
from cardflow.functions.text import extract_zip_code
from cardflow.operators.headroom import with_headroom
from cardflow.operators.joins import lookup, salted_lookup
from cardflow.operators.segments import Segments
from cardflow.policy import STANDARD_AUTHORIZATION, AuthorizationPolicy
from cardflow.schemas import DECISIONS, TOTAL, TRANSACTIONS

EVENT_ORDER = ("timestamp", "transaction_id")
ARRIVAL_ORDER = ("transaction_id",)


@dataclass(frozen=True)
class AuthorizationResult:
    """Authorization decisions, including declines, and quarantined transactions with their ``reason``."""

    decisions: DataFrame
    set_aside: DataFrame


def card_accounts(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the card attributes required by the rules: customer, credit limit, balance and home ZIP."""
    home_zips = customers.select(
        "customer_id", extract_zip_code("address").alias("home_zip")
    )
    cards = cards.select("card_id", "customer_id", "credit_limit", "current_balance")
    return lookup(cards, home_zips, "customer_id")


def _lookup_by_card(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    return salted_lookup(transactions, accounts.hint("shuffle_hash"), "card_id")


def screen(
    transactions: DataFrame,
    accounts: DataFrame,
    policy: AuthorizationPolicy = STANDARD_AUTHORIZATION,
    join: Callable[[DataFrame, DataFrame], DataFrame] = _lookup_by_card,
) -> DataFrame:
    """Add the account columns and ``merchant_zip``, and evaluate the balance-independent rules.

    Rule results are stored in ``large_amount`` and ``location_ok``. All rows are preserved. ``join``
    must be a left join on ``card_id``. The default salts hot cards across tasks; each task holds only
    its partition of the accounts and streams the transactions without sorting. Pass ``Segments.attach``
    to avoid another shuffle before a balance replay.
    """
    with_merchant_zip = transactions.withColumn(
        "merchant_zip", extract_zip_code("location")
    )
    return join(
        with_merchant_zip, accounts.withColumn("card_known", F.lit(True))
    ).withColumns(
        {
            "large_amount": rules.is_large_amount(policy),
            "location_ok": rules.is_near_home(policy),
        }
    )


def rejection_reason() -> Column:
    """Return the reason a screened transaction must be quarantined, or null if it is valid."""
    return (
        F.when(F.isnull("card_id"), "bad_card_id")
        .when(F.isnull("amount"), "bad_amount")
        .when(F.isnull("card_known"), "unknown_card")
        .when(F.isnull("credit_limit") | F.isnull("current_balance"), "incomplete_card")
        .when(F.isnull("home_zip"), "no_home_zip")
        .when(F.isnull("merchant_zip"), "no_location")
    )


def opening_available_credit() -> Column:
    """Return the credit limit minus the current balance in cents, or 0 if either is null."""
    return F.zeroifnull(to_cents(F.col("credit_limit") - F.col("current_balance")))


def authorize(
    transactions: DataFrame,
    accounts: DataFrame,
    order_by: Sequence[str] = EVENT_ORDER,
    policy: AuthorizationPolicy = STANDARD_AUTHORIZATION,
    row_count: int | None = None,
) -> DataFrame:
    """Authorize each card's transactions, sorted by ``order_by``, starting from the account's balance.

    Transactions require ``card_id``, ``amount``, ``location`` and the ``order_by`` columns, which must
    form a unique key within each card. Every row is returned with these columns added:

    * ``reason``: the quarantine reason, or null for valid rows. The other columns apply only to valid rows.
    * ``large_amount``, ``far_away``, ``over_limit``: the result of each rule, evaluated independently.
    * ``available``: the credit limit minus the balance before the transaction.
    * ``status`` and ``pending_balance``: the decision and the balance after the transaction.

    Pass ``row_count``, if known, to avoid counting the transactions.
    """
    segments = Segments.sample(transactions, ["card_id"], order_by, row_count=row_count)
    screened = screen(transactions, accounts, policy, segments.attach)
    screened = screened.withColumns(
        {"reason": rejection_reason(), "_opening": opening_available_credit()}
    )
    is_eligible = F.isnull("reason") & ~F.col("large_amount") & F.col("location_ok")
    charge_cents = F.when(is_eligible, to_cents("amount")).otherwise(0)
    replayed = with_headroom(
        screened, segments, F.col("_opening"), {"_headroom": charge_cents}
    )

    is_over_limit = F.col("amount") > F.col("available")
    is_accepted = is_eligible & ~is_over_limit
    balance = F.col("credit_limit") - F.col("available")
    accepted_amount = F.when(is_accepted, F.col("amount")).otherwise(0)
    return replayed.withColumn("available", from_cents("_headroom")).select(
        *transactions.columns,
        "reason",
        "large_amount",
        (~F.col("location_ok")).alias("far_away"),
        is_over_limit.alias("over_limit"),
        "available",
        F.when(is_accepted, rules.PENDING)
        .when(F.isnull("reason"), rules.DECLINED)
        .alias("status"),
        F.when(F.isnull("reason"), balance + accepted_amount)
        .cast(TOTAL)
        .alias("pending_balance"),
    )


def write_authorization_result(evaluated: DataFrame, path: str) -> AuthorizationResult:
    """Write the output of ``authorize`` to a new directory in a single pass and read it back.

    Decisions go to the ``outcome=decided`` partition and quarantined rows to ``outcome=set_aside``.
    """
    outcome = F.when(F.isnull("reason"), "decided").otherwise("set_aside")
    output = evaluated.select(*DECISIONS.columns, "reason", outcome.alias("outcome"))
    output.write.partitionBy("outcome").parquet(path)
    stored = evaluated.sparkSession.read.schema(output.schema).parquet(path)
    return AuthorizationResult(
        decisions=stored.filter("outcome = 'decided'").select(DECISIONS.columns),
        set_aside=stored.filter("outcome = 'set_aside'").select(
            *TRANSACTIONS.columns, "reason"
        ),
    )


def explain_declines(
    transactions: DataFrame,
    accounts: DataFrame,
    policy: AuthorizationPolicy = STANDARD_AUTHORIZATION,
) -> DataFrame:
    """Return declined transactions with a flag for each rule; ``reason`` is the first rule violated."""
    evaluated = authorize(transactions, accounts, policy=policy)
    first_violation = (
        F.when(F.col("large_amount"), "amount")
        .when(F.col("far_away"), "location")
        .otherwise("limit")
    )
    return evaluated.filter(rules.is_declined()).select(
        "transaction_id",
        "card_id",
        first_violation.alias("reason"),
        "large_amount",
        "far_away",
        "over_limit",
        "available",
    )
