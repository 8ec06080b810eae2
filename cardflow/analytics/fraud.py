"""Detection of fraud signals and processing errors that authorization does not check for."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.functions.money import total
from cardflow.functions.parsing import parse_date, parse_expiry, parse_id
from cardflow.functions.times import HOUR, MINUTE, day_of, epoch_seconds
from cardflow.operators.joins import lookup
from cardflow.operators.segments import Segments
from cardflow.operators.selection import (
    filter_charges,
    filter_with_card_and_timestamp,
    with_merchant,
    with_owner,
    with_region,
)
from cardflow.schemas import MONEY, TOTAL
from cardflow.sources.scratch import materialize


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Validate each credit that references another transaction against the original charge.

    ``refunded_so_far`` is the running total of a charge's valid refunds in arrival order. A refund
    is marked ``excess`` if that total exceeds the charge amount.
    """

    def select_refunds(df: DataFrame) -> DataFrame:
        refunds = df.filter("amount < 0 AND trim(related_transaction_id) <> ''")
        return refunds.withColumn("original_id", parse_id("related_transaction_id"))

    originals = transactions.selectExpr(
        "transaction_id AS original_id",
        "struct(card_id, timestamp, amount) AS original",
    )
    validation_error = (
        F.when(F.isnull("original_id"), "bad_reference")
        .when(F.isnull("original"), "not_found")
        .when(F.expr("(original.amount > 0) IS NOT TRUE"), "not_a_charge")
        .when(F.expr("(original.card_id = card_id) IS NOT TRUE"), "other_card")
        .when(F.col("timestamp") < F.col("original.timestamp"), "before_charge")
    )
    validated = lookup(
        select_refunds(transactions), originals, "original_id"
    ).withColumn("flaw", validation_error)

    segments = Segments.sample(
        transactions, ["original_id"], ["transaction_id"], select_refunds
    )
    is_valid = F.isnull("flaw")
    running_totals = segments.with_running_sum(
        validated, "refunded", F.when(is_valid, -F.col("amount")).otherwise(0)
    )
    match_status = F.when(
        F.col("refunded") > F.col("original.amount"), "excess"
    ).otherwise("matched")
    return running_totals.select(
        "transaction_id",
        "original_id",
        F.coalesce("flaw", match_status).alias("outcome"),
        F.when(is_valid, F.col("refunded")).cast(TOTAL).alias("refunded_so_far"),
    )


def find_out_of_validity_usage(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Summarize each card's usage before issue and after expiry. An unparseable date skips that check."""
    validity = cards.select(
        "card_id",
        parse_date("issue_date").alias("issued"),
        parse_expiry("expiration_date").alias("expires"),
    )
    day = F.col("day")
    violation = F.when(day < F.col("issued"), "before_issue").when(
        day > F.col("expires"), "expired"
    )
    return (
        lookup(
            transactions.withColumn("day", day_of("timestamp")),
            validity,
            "card_id",
            "inner",
        )
        .withColumn("problem", violation)
        .filter("problem IS NOT NULL")
        .groupBy("card_id", "problem")
        .agg(
            F.count("*").alias("transaction_count"),
            total("amount").alias("total_amount"),
            F.min("timestamp").alias("first_used"),
            F.max("timestamp").alias("last_used"),
        )
    )


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 2 * MINUTE
) -> DataFrame:
    """Find charges at most ``within_seconds`` after another with the same card, merchant and amount."""
    duplicates = _find_rapid_successive_rows(
        transactions,
        lambda df: with_merchant(filter_charges(df)),
        keys=["card_id", "merchant", "amount"],
        within_seconds=within_seconds,
    )
    return duplicates.select(
        "transaction_id", "previous_id", "card_id", "amount", "gap_seconds"
    )


def find_rapid_region_changes(
    transactions: DataFrame, cards: DataFrame, within_seconds: int = HOUR
) -> DataFrame:
    """Find region changes between a customer's consecutive charges, on any card, up to ``within_seconds`` apart."""
    successive_charges = _find_rapid_successive_rows(
        transactions,
        lambda df: with_owner(with_region(filter_charges(df)), cards),
        keys=["customer_id"],
        within_seconds=within_seconds,
        carried=["region"],
    )
    return successive_charges.filter("previous.region <> region").selectExpr(
        "transaction_id",
        "customer_id",
        "previous_id",
        "previous.region AS from_region",
        "region AS to_region",
        "gap_seconds",
    )


def find_decline_streaks(log: DataFrame, min_length: int = 3) -> DataFrame:
    """Find runs of consecutive declines per card. A transaction is declined only if all its log rows are."""
    log_entries = log.dropna(subset=["card_id", "transaction_id"]).select(
        "card_id",
        "transaction_id",
        "status",
        F.bitwise_not("transaction_id").alias("newest_first"),
    )
    not_declined = F.bool_or(~F.col("status").eqNullSafe(rules.DECLINED)).alias(
        "passed"
    )
    decisions = log_entries.groupBy("card_id", "transaction_id", "newest_first").agg(
        not_declined
    )

    # Gaps and islands: declines in the same streak have the same number of later non-declined transactions.
    descending_segments = Segments.sample(log_entries, ["card_id"], ["newest_first"])
    return (
        descending_segments.with_running_sum(
            decisions, "passed_since", F.col("passed").cast("int")
        )
        .filter("NOT passed")
        .groupBy("card_id", "passed_since")
        .agg(
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
            F.count("*").alias("streak_length"),
            (F.col("passed_since") == 0).alias("still_open"),
        )
        .filter(F.col("streak_length") >= min_length)
        .drop("passed_since")
    )


def find_amount_outliers(
    transactions: DataFrame, mad_threshold: int = 30, min_charges: int = 10
) -> DataFrame:
    """Find charges more than ``mad_threshold`` median absolute deviations above their card's median."""
    charges = filter_charges(transactions).select("transaction_id", "card_id", "amount")
    histogram = materialize(
        charges.groupBy("card_id", "amount").agg(F.count("*").alias("copies"))
    )
    counts = (
        histogram.groupBy("card_id")
        .agg(F.sum("copies").alias("count"))
        .filter(F.col("count") >= min_charges)
    )
    medians = materialize(
        _with_median(materialize(counts), "median_amount", histogram, F.col("amount"))
    )
    deviation = F.abs(F.col("amount") - F.col("median_amount"))
    medians = _with_median(medians, "median_deviation", histogram, deviation)
    return (
        lookup(charges, medians, "card_id", "inner")
        .filter(
            F.col("amount")
            > F.col("median_amount") + mad_threshold * F.col("median_deviation")
        )
        .select(*charges.columns, "median_amount", "median_deviation")
    )


def _with_median(
    cards: DataFrame, output_col: str, histogram: DataFrame, value: Column
) -> DataFrame:
    """Add the exact lower median of ``value`` to ``cards``, which must include each card's row ``count``."""

    def with_value(df: DataFrame) -> DataFrame:
        return lookup(df, cards, "card_id", "inner").withColumn(
            output_col, value.cast(MONEY)
        )

    segments = Segments.sample(
        histogram, ["card_id"], [output_col, "amount"], with_value
    )
    ranked = segments.with_running_sum(
        with_value(histogram), "position", F.col("copies")
    )
    return ranked.filter(
        "(count + 1) DIV 2 BETWEEN position - copies + 1 AND position"
    ).select(*cards.columns, output_col)


def _find_rapid_successive_rows(
    transactions: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    within_seconds: int,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` and return rows at most ``within_seconds`` after the ``previous`` row with the same keys."""

    def prepare_events(df: DataFrame) -> DataFrame:
        return transform(filter_with_card_and_timestamp(df)).withColumn(
            "second", epoch_seconds("timestamp")
        )

    segments = Segments.sample(
        transactions, keys, ["second", "transaction_id"], prepare_events
    )
    return (
        segments.with_previous(prepare_events(transactions), "previous", *carried)
        .selectExpr(
            "*",
            "previous.transaction_id AS previous_id",
            "second - previous.second AS gap_seconds",
        )
        .filter(F.col("gap_seconds") <= within_seconds)
    )
