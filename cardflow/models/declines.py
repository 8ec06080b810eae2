"""Decline probability model trained on historical authorization decisions."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.functions.money import ratio
from cardflow.functions.times import day_of, month_start
from cardflow.operators.authorization import screen
from cardflow.operators.constraints import filter_unique_keys
from cardflow.operators.joins import lookup
from cardflow.sources.scratch import Scratch, materialize


def predict_declines(
    decision_log: DataFrame, accounts: DataFrame, cutoff: date
) -> DataFrame:
    """Fit a logistic regression on decisions before ``cutoff`` and score the rest.

    Statuses and balances from ``cutoff`` onward are masked before feature computation to prevent leakage.
    ``declined`` is returned for evaluation only. Transactions logged more than once are excluded.
    """
    decisions = filter_unique_keys(decision_log, "transaction_id").filter(
        rules.is_decided() & F.isnotnull("timestamp")
    )
    is_before_cutoff = day_of("timestamp") < cutoff
    examples = screen(decisions, accounts).select(
        "transaction_id",
        "card_id",
        "timestamp",
        "amount",
        "credit_limit",
        "current_balance",
        "large_amount",
        "location_ok",
        month_start("timestamp").alias("month"),
        rules.is_declined().alias("declined"),
        F.when(is_before_cutoff, rules.is_declined().cast("double")).alias("label"),
        F.when(is_before_cutoff, F.col("pending_balance")).alias("known_balance"),
    )
    with Scratch(decision_log.sparkSession) as scratch:
        examples = scratch.materialize(examples)
        examples = lookup(examples, _card_history(examples), ["card_id", "month"])
        examples = materialize(
            examples.select(
                "transaction_id", "declined", "label", _features().alias("values")
            )
        )

    examples = examples.withColumn("features", array_to_vector(F.col("values")))
    training = examples.filter("label IS NOT NULL")
    holdout = examples.filter("label IS NULL")
    decline_rate = training.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    if decline_rate in (0, 1):
        return holdout.select(
            "transaction_id", "declined", F.lit(decline_rate).alias("probability")
        )
    model = LogisticRegression(regParam=1e-4, maxIter=40, tol=1e-4).fit(training)
    # Send only the coefficients to the executors. The model's training summary references the session, which
    # cannot be serialized once any of its jobs has observed metrics.
    terms = (
        F.col("values")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    probability = 1 / (1 + F.exp(-(sum(terms) + model.intercept)))
    return holdout.select(
        "transaction_id", "declined", probability.alias("probability")
    )


def _card_history(examples: DataFrame) -> DataFrame:
    """Return each card's last known balance and over-limit decline rate as of the start of each month."""
    reached_limit_check = (
        ~F.col("large_amount") & F.col("location_ok") & (F.col("amount") > 0)
    )
    balance_order = F.when(F.isnotnull("known_balance"), F.col("transaction_id"))
    monthly_stats = examples.groupBy("card_id", "month").agg(
        F.avg(F.when(reached_limit_check, F.col("label"))).alias("limit_decline_rate"),
        F.max_by("known_balance", balance_order).alias("last_balance"),
    )
    prior_months = (
        Window.partitionBy("card_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_columns = ("limit_decline_rate", "last_balance")
    return monthly_stats.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(prior_months)
            for name in history_columns
        }
    )


def _features() -> Column:
    def scale_by_limit(amount: Column) -> Column:
        return F.tanh(ratio(amount, "credit_limit"))

    amount = F.col("amount")
    balance = F.coalesce("last_balance", "current_balance")
    features = (
        F.col("large_amount"),
        ~F.col("location_ok"),
        F.isnull("large_amount"),
        amount < 0,
        scale_by_limit(F.abs(amount)),
        F.when(amount > 0, scale_by_limit(balance + amount)),
        balance + amount > F.col("credit_limit"),
        F.when(amount > 0, F.col("limit_decline_rate")),
    )
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )
