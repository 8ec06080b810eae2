"""What-if analysis for alternative policies, processing orders and multiple settlement cycles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.functions.money import from_cents, to_cents
from cardflow.functions.times import Period, day_of, month_start
from cardflow.operators import settlement
from cardflow.operators.authorization import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    card_accounts,
    opening_available_credit,
    screen,
    rejection_reason,
)
from cardflow.operators.headroom import with_headroom
from cardflow.operators.joins import lookup, union_all
from cardflow.operators.segments import Segments
from cardflow.policy import (
    STANDARD_AUTHORIZATION,
    STANDARD_SETTLEMENT,
    AuthorizationPolicy,
    SettlementPolicy,
)
from cardflow.schemas import TOTAL
from cardflow.session import map_concurrently
from cardflow.sources.scratch import Scratch, materialize


def backtest_policies(
    transactions: DataFrame,
    accounts: DataFrame,
    policies: Sequence[AuthorizationPolicy],
    baseline: AuthorizationPolicy = STANDARD_AUTHORIZATION,
) -> DataFrame:
    """Replay all transactions under each policy and count the decisions that differ from ``baseline``.

    Each policy is a separate column in one replay, so the transactions are shuffled and sorted only once.
    """
    policy_cols = {
        policy: f"lane_{n}"
        for n, policy in enumerate(dict.fromkeys([baseline, *policies]))
    }
    segments = Segments.sample(transactions, ["card_id"], EVENT_ORDER)
    screened = screen(transactions, accounts, join=segments.attach).select(
        *segments.partition_columns,
        *EVENT_ORDER,
        F.when(rejection_reason().isNull(), to_cents("amount")).alias("cents"),
        opening_available_credit().alias("opening"),
        *(
            _passes_screening(policy).alias(f"{column}_ok")
            for policy, column in policy_cols.items()
        ),
    )
    cents = F.col("cents")
    charges = {
        column: F.zeroifnull(F.when(F.col(f"{column}_ok"), cents))
        for column in policy_cols.values()
    }
    decisions = (
        with_headroom(screened, segments, F.col("opening"), charges)
        .filter(cents.isNotNull())
        .selectExpr(
            "cents",
            *(
                f"{column}_ok AND cents <= {column} AS {column}"
                for column in policy_cols.values()
            ),
        )
    )

    def summarize_policy(policy: AuthorizationPolicy) -> Column:
        is_accepted = F.col(policy_cols[policy])
        return F.struct(
            F.lit(policy.amount_pct).alias("amount_pct"),
            F.lit(policy.zip_prefix).alias("zip_prefix"),
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(~is_accepted).alias("declined"),
            from_cents(F.zeroifnull(F.sum(F.when(is_accepted, cents)))).alias(
                "accepted_amount"
            ),
            F.count_if(is_accepted != F.col(policy_cols[baseline])).alias("changed"),
        )

    return decisions.agg(
        F.array(*map(summarize_policy, policies)).alias("policies")
    ).select(F.inline("policies"))


def find_order_dependent_decisions(
    transactions: DataFrame,
    accounts: DataFrame,
    policy: AuthorizationPolicy = STANDARD_AUTHORIZATION,
) -> DataFrame:
    """Find transactions whose decision differs between arrival order and event-time order."""
    # Only the limit check depends on order, so rows that fail another rule need no replay.
    required_cols = (
        "card_id",
        *EVENT_ORDER,
        "amount",
        opening_available_credit().alias("opening"),
    )
    candidates = materialize(
        _filter_limit_check_candidates(screen(transactions, accounts), policy).select(
            *required_cols
        )
    )
    join_keys = ["transaction_id", "card_id", "amount"]

    def find_declines(named_order: tuple[str, Sequence[str]]) -> DataFrame:
        status_col, order_cols = named_order
        replayed = _with_limit_check(
            candidates, Segments.sample(candidates, ["card_id"], order_cols)
        )
        return replayed.filter("NOT fits").select(
            *join_keys, F.lit(rules.DECLINED).alias(status_col)
        )

    sort_orders = {"arrival_status": ARRIVAL_ORDER, "event_status": EVENT_ORDER}
    arrival_declines, event_time_declines = map_concurrently(
        find_declines, sort_orders.items()
    )
    comparison = arrival_declines.join(event_time_declines, join_keys, "full").fillna(
        rules.PENDING
    )
    return comparison.filter("arrival_status <> event_status")


def find_limit_shortfalls(
    transactions: DataFrame,
    accounts: DataFrame,
    policy: AuthorizationPolicy = STANDARD_AUTHORIZATION,
) -> DataFrame:
    """Find cards with over-limit declines, with the first such decline and the limit needed to avoid them.

    ``needed_limit`` is the smallest increased limit that causes no over-limit declines. A higher limit
    also admits amounts that previously failed the large-amount rule, so the limit is iteratively
    raised to the peak balance until the peak no longer exceeds it.
    """
    segments = Segments.sample(transactions, ["card_id"], EVENT_ORDER)
    scratch = Scratch(transactions.sparkSession)

    def find_limit_breaches(df: DataFrame, account_terms: DataFrame) -> DataFrame:
        join = partial(segments.attach, how="inner")
        candidates = _filter_limit_check_candidates(
            screen(df, account_terms, join=join), policy
        )
        return (
            segments.with_running_sum(candidates, "spent", F.col("amount"))
            .withColumn("balance", F.col("current_balance") + F.col("spent"))
            .filter("balance > credit_limit")
            .groupBy("card_id", "credit_limit", "current_balance", "home_zip")
            .agg(
                F.max("balance").cast(TOTAL).alias("needed_limit"),
                F.min_by("transaction_id", F.struct(*EVENT_ORDER)).alias(
                    "first_declined_id"
                ),
            )
        )

    iteration_results = [
        scratch.materialize(find_limit_breaches(transactions, accounts))
    ]
    affected_txns = lookup(transactions, iteration_results[0], "card_id", "left_semi")
    affected_txns = scratch.materialize(
        affected_txns.select("card_id", *EVENT_ORDER, "amount", "location")
    )
    while not iteration_results[-1].isEmpty():
        updated_accounts = iteration_results[-1].selectExpr(
            "card_id", "needed_limit AS credit_limit", "current_balance", "home_zip"
        )
        iteration_results.append(
            scratch.materialize(find_limit_breaches(affected_txns, updated_accounts))
        )
    needed_limits = (
        union_all(iteration_results)
        .groupBy("card_id")
        .agg(F.max("needed_limit").alias("needed_limit"))
    )
    shortfalls = (
        iteration_results[0].drop("needed_limit").join(needed_limits, "card_id")
    )
    return shortfalls.select(
        "card_id", "credit_limit", "needed_limit", "first_declined_id"
    )


def simulate_monthly_cycles(
    transactions: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    period: Period,
    authorization_policy: AuthorizationPolicy = STANDARD_AUTHORIZATION,
    settlement_policy: SettlementPolicy = STANDARD_SETTLEMENT,
) -> DataFrame:
    """Simulate monthly authorization and settlement, returning the final state of each card with a known owner.

    Every cardholder is rescored every month, and limit cuts take effect the following month.
    """
    state = lookup(cards, customers, "customer_id", "inner").select(
        "card_id", "customer_id", "credit_limit", "current_balance", "credit_score"
    )
    # Settlement does not affect rejection reasons or the location check, so both are evaluated once.
    in_period = transactions.filter(period.contains(day_of("timestamp")))
    eligible_txns = (
        screen(in_period, card_accounts(cards, customers), authorization_policy)
        .filter(rejection_reason().isNull() & F.col("location_ok"))
        .select(
            "card_id", *EVENT_ORDER, "amount", month_start("timestamp").alias("month")
        )
    )
    with Scratch(cards.sparkSession) as scratch:
        eligible_txns = scratch.materialize(eligible_txns, partition_by="month")
        monthly_dfs = [
            eligible_txns.filter(F.col("month") == month)
            for month in period.month_starts
        ]
        monthly_segments = map_concurrently(
            lambda df: Segments.sample(df, ["card_id"], EVENT_ORDER), monthly_dfs
        )
        for month_df, segments in zip(monthly_dfs, monthly_segments):
            accounts = state.select(
                "card_id", "credit_limit", opening_available_credit().alias("opening")
            )
            candidates = segments.attach(month_df, accounts, "inner")
            candidates = candidates.filter(
                ~rules.is_large_amount(authorization_policy)
            ).drop("month", "credit_limit")
            log = _with_limit_check(candidates, segments).withColumn(
                "status", F.when(F.col("fits"), rules.PENDING)
            )
            posted = materialize(settlement.post_balances(state, log))
            usage = settlement.credit_usage(posted, settlement_policy)
            state = settlement.cut_limits(posted, usage, settlement_policy).selectExpr(
                "card_id",
                "customer_id",
                "new_limit AS credit_limit",
                "new_balance AS current_balance",
                "credit_score + score_change AS credit_score",
            )
    return state.drop("customer_id")


def _passes_screening(policy: AuthorizationPolicy) -> Column:
    return ~rules.is_large_amount(policy) & rules.is_near_home(policy)


def _filter_limit_check_candidates(
    screened: DataFrame, policy: AuthorizationPolicy
) -> DataFrame:
    """Keep valid transactions that pass screening and can only be declined by the credit limit check."""
    return screened.filter(rejection_reason().isNull() & _passes_screening(policy))


def _with_limit_check(df: DataFrame, segments: Segments) -> DataFrame:
    """Add a ``fits`` flag for amounts within the available credit, which starts at ``opening``."""
    replayed = with_headroom(
        df, segments, F.col("opening"), {"headroom": to_cents("amount")}
    )
    return replayed.withColumn("fits", to_cents("amount") <= F.col("headroom"))
