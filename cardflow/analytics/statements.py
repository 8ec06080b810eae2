"""Card balances over time. Postings are attributed by event time, no matter how late they arrive."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.money import or_zero, ratio, total
from cardflow.functions.times import Period, day_of, month_start
from cardflow.operators.selection import filter_postings
from cardflow.policy import STANDARD_SETTLEMENT, SettlementPolicy
from cardflow.schemas import TOTAL

# Minimum age in days for each aging bucket, oldest first.
_AGING_BUCKETS = {
    "days_over_90": 91,
    "days_61_90": 61,
    "days_31_60": 31,
    "days_0_30": 0,
}


def build_monthly_statements(
    decision_log: DataFrame, cards: DataFrame, period: Period
) -> DataFrame:
    """Build one statement per card and month in the period, including months with no activity."""
    months = period.month_starts
    month = month_start("timestamp")
    amount = F.col("amount")
    in_period = month >= months[0]
    monthly_activity = (
        filter_postings(decision_log)
        .filter(month <= months[-1])
        .groupBy("card_id", F.greatest(month, F.lit(months[0])).alias("month_start"))
        .agg(
            F.sum(amount).alias("movement"),
            F.sum(F.when(in_period & (amount > 0), amount)).alias("charges"),
            F.sum(F.when(in_period & (amount < 0), -amount)).alias("credits"),
            F.count_if(in_period).alias("posting_count"),
        )
    )
    running_total = F.sum("movement").over(
        Window.partitionBy("card_id").orderBy("month_start")
    )
    charges = or_zero("charges")
    credits = or_zero("credits")
    return (
        cards.select(
            "card_id", "current_balance", F.explode(F.lit(months)).alias("month_start")
        )
        .join(monthly_activity, ["card_id", "month_start"], "left")
        .withColumn(
            "closing_balance",
            (F.col("current_balance") + or_zero(running_total)).cast(TOTAL),
        )
        .select(
            "card_id",
            "month_start",
            (F.col("closing_balance") - charges + credits)
            .cast(TOTAL)
            .alias("opening_balance"),
            charges.alias("charges"),
            credits.alias("credits"),
            F.zeroifnull("posting_count").alias("posting_count"),
            "closing_balance",
        )
    )


def compute_average_daily_balance(
    decision_log: DataFrame, cards: DataFrame, period: Period
) -> DataFrame:
    """Compute each card's average and peak end-of-day balance and its days over limit in the period.

    Each balance is weighted by its duration in days, so days with no activity need no rows.
    """
    first_day = F.lit(period.first_day)
    day_count = len(period.days)
    day_offset = F.greatest(F.datediff(day_of("timestamp"), first_day), F.lit(0))
    postings = filter_postings(decision_log).select(
        "card_id", day_offset.alias("day_no"), "amount"
    )
    opening_balances = cards.selectExpr(
        "card_id", "0 AS day_no", "current_balance", "credit_limit"
    )
    card_window = Window.partitionBy("card_id").orderBy("day_no")
    balance_intervals = (
        postings.filter(F.col("day_no") < day_count)
        .unionByName(opening_balances, allowMissingColumns=True)
        .groupBy("card_id", "day_no")
        .agg(
            F.sum("amount").alias("movement"),
            F.max("current_balance").alias("opening"),
            F.max("credit_limit").alias("limit"),
        )
        .select(
            "card_id",
            "day_no",
            (
                F.max("opening").over(card_window)
                + or_zero(F.sum("movement").over(card_window))
            ).alias("balance"),
            F.max("limit").over(card_window).alias("limit"),
            (F.lead("day_no", 1, day_count).over(card_window) - F.col("day_no")).alias(
                "days"
            ),
        )
        .filter("balance IS NOT NULL")
    )
    balance, days = F.col("balance"), F.col("days")
    peak_day_offset = F.max_by("day_no", F.struct(balance, -F.col("day_no")))
    return balance_intervals.groupBy("card_id").agg(
        ratio(F.sum(balance * days), F.lit(day_count)).alias("average_balance"),
        F.max(balance).cast(TOTAL).alias("peak_balance"),
        F.date_add(first_day, peak_day_offset).alias("peak_day"),
        F.sum((balance > F.col("limit")).cast("int") * days)
        .cast("int")
        .alias("days_over_limit"),
    )


def compute_balance_aging(
    decision_log: DataFrame, cards: DataFrame, as_of: date
) -> DataFrame:
    """Split each card's unpaid balance at the end of ``as_of`` into aging buckets, applying credits FIFO.

    The unpaid amount at or above a given age is the sum of those debits minus all credits. This needs
    only a few aggregates per card and avoids sorting the postings.
    """
    amount = F.col("amount")
    opening_balance = F.col("current_balance")
    age = F.datediff(F.lit(as_of), day_of("timestamp"))
    debit_aggs = (
        total(F.when((amount > 0) & (age >= min_age), amount)).alias(bucket)
        for bucket, min_age in _AGING_BUCKETS.items()
    )
    card_totals = (
        filter_postings(decision_log)
        .filter(age >= 0)
        .groupBy("card_id")
        .agg(*debit_aggs, total(F.when(amount < 0, amount)).alias("paid"))
    )

    net_balances = [
        opening_balance + or_zero("paid") + debit
        for debit in (0, *map(or_zero, _AGING_BUCKETS))
    ]
    unpaid = [F.greatest(value, F.lit(0)) for value in net_balances]
    buckets = [
        (bucket, newer - older)
        for bucket, (older, newer) in zip(_AGING_BUCKETS, pairwise(unpaid))
    ]
    summary_columns = {
        "opening_unpaid": unpaid[0],
        "unused_credit": unpaid[-1] - net_balances[-1],
        "balance": net_balances[-1],
    }
    columns = (
        value.cast(TOTAL).alias(name)
        for name, value in (*reversed(buckets), *summary_columns.items())
    )
    return (
        cards.filter(opening_balance.isNotNull())
        .join(card_totals, "card_id", "left")
        .select("card_id", *columns)
    )


def compute_utilization_migration(
    decision_log: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    period: Period,
    policy: SettlementPolicy = STANDARD_SETTLEMENT,
) -> DataFrame:
    """Compute the monthly transition matrix of customers between utilization tiers, numbered from 1."""
    months = period.month_starts
    cutoffs = {
        f"at_{offset}": F.add_months(F.lit(months[0]), offset)
        for offset in range(len(months) + 1)
    }
    posting_aggs = (
        total(F.when(day_of("timestamp") < cutoff, F.col("amount"))).alias(name)
        for name, cutoff in cutoffs.items()
    )
    balance_aggs = (
        F.sum(F.col("current_balance") + or_zero(name)).alias(name) for name in cutoffs
    )
    customer_balances = (
        cards.join(
            filter_postings(decision_log).groupBy("card_id").agg(*posting_aggs),
            "card_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(F.sum("credit_limit").alias("total_limit"), *balance_aggs)
        .filter("total_limit > 0 AND at_0 IS NOT NULL")
        .join(customers, "customer_id", "left_semi")
    )

    def assign_tier(balance_col: str) -> Column:
        return sum(
            (
                (100 * F.col(balance_col) > pct * F.col("total_limit")).cast("int")
                for pct, _ in policy.score_tiers
            ),
            1,
        )

    transitions = (
        F.struct(
            F.lit(month).alias("month_start"),
            assign_tier(start).alias("from_tier"),
            assign_tier(end).alias("to_tier"),
        )
        for month, (start, end) in zip(months, pairwise(cutoffs))
    )
    group_keys = ("month_start", "from_tier", "to_tier")
    counts = (
        customer_balances.select(F.inline(F.array(*transitions)))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("customer_count"))
    )
    from_tier_total = F.sum("customer_count").over(Window.partitionBy(*group_keys[:2]))
    return counts.withColumn("share", ratio("customer_count", from_tier_total))
