"""Audits that validate the decision log before settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.functions.money import or_zero, ratio, total
from cardflow.functions.times import month_start
from cardflow.operators.authorization import screen
from cardflow.operators.joins import lookup
from cardflow.policy import STANDARD_AUTHORIZATION, AuthorizationPolicy
from cardflow.schemas import TOTAL


def find_invalid_decisions(
    log: DataFrame,
    accounts: DataFrame,
    policy: AuthorizationPolicy = STANDARD_AUTHORIZATION,
) -> DataFrame:
    """Find rows with an unknown status and accepted rows that violate a rule, checking each independently."""
    finding = (
        F.when(F.isnull("status") | ~rules.is_accepted(), "unknown_status")
        .when(F.isnull("card_known"), "unknown_card")
        .when(F.col("large_amount"), "large_amount")
        .when(~F.col("location_ok"), "far_away")
        .when(F.col("pending_balance") > F.col("credit_limit"), "over_limit")
    )
    not_declined = log.filter(F.isnull("status") | ~rules.is_declined())
    return (
        screen(not_declined, accounts, policy)
        .select("transaction_id", "card_id", "amount", finding.alias("finding"))
        .filter("finding IS NOT NULL")
    )


def reconcile_balances(log: DataFrame, cards: DataFrame) -> DataFrame:
    """Return cards whose last logged pending balance differs from their settled balance."""
    has_balance = F.isnotnull("transaction_id") & F.isnotnull("pending_balance")
    by_card = log.groupBy("card_id").agg(
        F.max(F.when(has_balance, F.struct("transaction_id", "pending_balance"))).alias(
            "last"
        ),
        F.sum(F.when(rules.is_accepted(), F.col("amount"))).alias("posted"),
    )
    settled_balance = F.col("current_balance") + or_zero("posted")
    logged_balance = F.col("last.pending_balance")
    return (
        cards.join(by_card.filter("last IS NOT NULL"), "card_id")
        .filter(~settled_balance.eqNullSafe(logged_balance))
        .select(
            "card_id",
            F.col("last.transaction_id").alias("last_transaction_id"),
            logged_balance.alias("logged_balance"),
            settled_balance.cast(TOTAL).alias("settled_balance"),
            (settled_balance - logged_balance).cast(TOTAL).alias("difference"),
        )
    )


def find_duplicate_postings(log: DataFrame) -> DataFrame:
    """Count duplicate postings per card and compute the correction needed to reverse them."""
    posting_keys = ["card_id", "transaction_id", "amount"]
    return (
        log.filter(rules.is_accepted())
        .dropna(subset=posting_keys)
        .groupBy(posting_keys)
        .agg((F.count("*") - 1).alias("extra"))
        .filter("extra > 0")
        .groupBy("card_id")
        .agg(
            F.count("*").alias("repeated_postings"),
            F.sum("extra").alias("extra_copies"),
            total(-F.col("amount") * F.col("extra")).alias("correction"),
        )
    )


def compute_control_totals(
    log: DataFrame, cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Total all log rows and amounts by settlement outcome: ``posted``, or the reason for exclusion."""
    exclusion_reason = (
        F.when(rules.is_declined(), "declined")
        .when(rules.is_accepted(), None)
        .otherwise("unknown_status")
    )
    by_card = log.groupBy("card_id", exclusion_reason.alias("unaccepted")).agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    ownership = lookup(
        cards, customers.selectExpr("customer_id", "true AS owned"), "customer_id"
    )
    card_outcome = (
        F.when(F.isnull("owned"), "no_owner")
        .when(F.isnull("current_balance"), "no_balance")
        .otherwise("posted")
    )
    return (
        by_card.join(
            ownership.select("card_id", card_outcome.alias("card_fate")),
            "card_id",
            "left",
        )
        .groupBy(
            F.coalesce("unaccepted", "card_fate", F.lit("unknown_card")).alias("fate")
        )
        .agg(F.sum("rows").alias("row_count"), total("amount").alias("total_amount"))
    )


def stratified_sample(
    log: DataFrame, per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Return a random sample of transaction ids from each month and status, with sampling weights.

    Sampling uses a hash of the id, so it is deterministic and is not biased by duplicate rows.
    """
    stratum_keys = ["month_start", "status"]
    population = (
        log.filter(rules.is_decided())
        .select(
            month_start("timestamp").alias("month_start"), "status", "transaction_id"
        )
        .dropna()
        .distinct()
    )
    stratum_sizes = population.groupBy(stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    # Spark applies the top-N limit within each task before shuffling for this window.
    sample_window = Window.partitionBy(stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), *population.columns), "transaction_id"
    )
    sample_size = F.least("stratum_size", F.lit(per_stratum))
    return (
        population.withColumn("lot", F.row_number().over(sample_window))
        .filter(F.col("lot") <= per_stratum)
        .join(stratum_sizes, stratum_keys)
        .select(
            *population.columns,
            "stratum_size",
            ratio("stratum_size", sample_size).alias("weight"),
        )
    )
