"""Portfolio-level card reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.functions.money import or_zero, ratio, total
from cardflow.functions.parsing import parse_date
from cardflow.functions.text import region
from cardflow.functions.times import month_start
from cardflow.operators import settlement
from cardflow.operators.joins import lookup
from cardflow.operators.selection import filter_charges
from cardflow.policy import STANDARD_SETTLEMENT, SettlementPolicy


def compute_exposure(
    log: DataFrame, cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute limits, posted balances and utilization by card type and home region, with all subtotals."""
    base_totals = (
        _with_home_region(settlement.post_balances(cards, log), customers)
        .groupBy("card_type_id", "home_region")
        .agg(
            F.count("*").alias("cards"),
            F.sum("credit_limit").alias("limits"),
            F.sum("new_balance").alias("balances"),
            F.count_if(F.col("new_balance") > F.col("credit_limit")).alias(
                "over_limit"
            ),
        )
    )
    return (
        base_totals.cube("card_type_id", "home_region")
        .agg(
            F.get(
                F.lit(["type_region", "type", "region", "all"]),
                F.grouping_id().cast("int"),
            ).alias("grouped_by"),
            F.sum("cards").alias("card_count"),
            total("limits").alias("total_limit"),
            total("balances").alias("total_balance"),
            F.sum("over_limit").alias("over_limit_cards"),
        )
        .select(
            "grouped_by",
            "card_type_id",
            "home_region",
            "card_count",
            "total_limit",
            "total_balance",
            "over_limit_cards",
            settlement.utilization("total_balance", "total_limit").alias("utilization"),
        )
    )


def summarize_card_type_eligibility(
    log: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    card_types: DataFrame,
    policy: SettlementPolicy = STANDARD_SETTLEMENT,
) -> DataFrame:
    """Count cards whose owner's score is below, within or above the type's range, before and after rescoring."""

    def classify_score(score_col: str) -> Column:
        return (
            F.when(F.col(score_col) < F.col("credit_score_min"), "below")
            .when(F.col(score_col) > F.col("credit_score_max"), "above")
            .otherwise("within")
        )

    rescored = settlement.rescore(
        settlement.post_balances(cards, log), customers, policy
    )
    scores = rescored.filter("credit_score IS NOT NULL").select(
        "customer_id", "credit_score", "new_score"
    )
    scored_cards = lookup(cards, scores, "customer_id", "inner")
    return (
        lookup(scored_cards, card_types, "card_type_id", "inner")
        .groupBy(
            "card_type_id",
            classify_score("credit_score").alias("fit_before"),
            classify_score("new_score").alias("fit_after"),
        )
        .agg(F.count("*").alias("card_count"))
    )


def compute_rewards_and_fees(
    log: DataFrame, cards: DataFrame, card_types: DataFrame
) -> DataFrame:
    """Compute annual fees and rewards owed on settled charges by card type. Rewards are rounded once per card."""
    card_spend = (
        filter_charges(log.filter(rules.is_accepted()))
        .groupBy("card_id")
        .agg(total("amount").alias("spent"))
    )
    by_type = (
        lookup(
            cards.join(card_spend, "card_id", "left"),
            card_types,
            "card_type_id",
            "inner",
        )
        .groupBy("card_type_id")
        .agg(
            F.count("*").alias("card_count"),
            F.sum("spent").alias("charges"),
            F.sum(F.round(F.col("spent") * F.col("rewards_rate"), 2)).alias("rewards"),
            F.sum("annual_fee").alias("fees"),
        )
    )
    return card_types.join(by_type, "card_type_id", "left").select(
        "card_type_id",
        "name",
        F.zeroifnull("card_count").alias("card_count"),
        *(or_zero(column).alias(column) for column in ("charges", "rewards", "fees")),
    )


def compute_cohort_activity(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute monthly active cards and total charges for each issue-quarter cohort."""
    cohort_start = F.trunc(parse_date("issue_date"), "quarter").alias("cohort_start")
    cohorts = cards.select("card_id", cohort_start).filter("cohort_start IS NOT NULL")
    cohort_sizes = cohorts.groupBy("cohort_start").agg(
        F.count("*").alias("cohort_cards")
    )
    return (
        filter_charges(transactions)
        .filter("timestamp IS NOT NULL")
        .groupBy("card_id", month_start("timestamp").alias("month_start"))
        .agg(F.sum("amount").alias("amount"))
        .join(cohorts, "card_id")
        .groupBy("cohort_start", "month_start")
        .agg(F.count("*").alias("active_cards"), total("amount").alias("total_amount"))
        .join(cohort_sizes, "cohort_start")
        .select(
            "cohort_start",
            "month_start",
            "cohort_cards",
            "active_cards",
            ratio("active_cards", "cohort_cards").alias("active_share"),
            "total_amount",
        )
    )


def compute_region_flows(
    transactions: DataFrame, cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate attempted charges by home region and merchant region. Unknown regions are null."""
    by_card = (
        filter_charges(transactions)
        .groupBy("card_id", region("location").alias("merchant_region"))
        .agg(F.count("*").alias("charges"), F.sum("amount").alias("amount"))
    )
    home_regions = _with_home_region(cards, customers).select("card_id", "home_region")
    home_region_total = F.sum("total_amount").over(Window.partitionBy("home_region"))
    return (
        by_card.join(home_regions, "card_id", "left")
        .groupBy("home_region", "merchant_region")
        .agg(
            F.sum("charges").alias("charge_count"),
            F.count("card_id").alias("card_count"),
            total("amount").alias("total_amount"),
        )
        .withColumn("home_share", ratio("total_amount", home_region_total))
    )


def _with_home_region(cards: DataFrame, customers: DataFrame) -> DataFrame:
    home_regions = customers.select(
        "customer_id", region("address").alias("home_region")
    )
    return lookup(cards, home_regions, "customer_id")
