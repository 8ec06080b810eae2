"""Projection of credit limits under repeated settlement, assuming constant balances."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.operators.joins import lookup, union_all
from cardflow.policy import STANDARD_SETTLEMENT, SettlementPolicy
from cardflow.schemas import TOTAL
from cardflow.sources.scratch import materialize

_RESULT_COLUMNS = ("customer_id", "rounds", "opening_limit", "final_limit")


def project_limit_cuts(
    cards: DataFrame,
    policy: SettlementPolicy = STANDARD_SETTLEMENT,
    max_limits_per_row: int = 4_096,
) -> DataFrame:
    """Settle each customer until their limits converge. ``rounds`` counts the iterations that changed a limit.

    Cards with equal limits are processed as a group. A customer's distinct limits are collected into
    one array and iterated to convergence. Customers with more than ``max_limits_per_row`` are first
    processed with one DataFrame pass per iteration, until rounding has merged enough of their limits.
    """
    limit_groups = _merge_equal_limits(
        cards.filter("customer_id IS NOT NULL").selectExpr(
            "customer_id",
            f"CAST(credit_limit AS {TOTAL}) AS limit",
            "1 AS cards",
            "current_balance AS balance",
            "credit_limit AS opening_limit",
            "0 AS rounds",
        )
    )
    results = []
    while True:
        totals = _aggregate_by_customer(limit_groups, F.count("*").alias("limits"))
        oversized = totals.filter(F.col("limits") > max_limits_per_row)
        if oversized.isEmpty():
            return union_all([*results, _project_cuts_in_arrays(limit_groups, policy)])

        score_change = rules.score_change(
            F.col("balance"), F.col("final_limit"), policy
        )
        oversized = materialize(oversized.withColumn("change", score_change))
        reduced = lookup(
            limit_groups,
            oversized.select("customer_id", "change"),
            "customer_id",
            "inner",
        )
        reduced = reduced.withColumn(
            "cut", rules.reduce_limit(F.col("limit"), F.col("change"), policy)
        )
        changed_customers = (
            reduced.filter("cut <> limit").select("customer_id").distinct()
        )
        results += [
            _project_cuts_in_arrays(
                lookup(limit_groups, oversized, "customer_id", "left_anti"), policy
            ),
            oversized.join(changed_customers, "customer_id", "left_anti").select(
                *_RESULT_COLUMNS
            ),
        ]
        reduced = lookup(reduced, changed_customers, "customer_id", "left_semi")
        reduced = reduced.withColumns(
            {"limit": F.col("cut"), "rounds": F.col("rounds") + 1}
        )
        limit_groups = materialize(_merge_equal_limits(reduced))


def _common_aggregations() -> list[Column]:
    sums = [
        F.sum(column).cast(TOTAL).alias(column)
        for column in ("balance", "opening_limit")
    ]
    return [*sums, F.max("rounds").alias("rounds")]


def _merge_equal_limits(limit_groups: DataFrame) -> DataFrame:
    return limit_groups.groupBy("customer_id", "limit").agg(
        F.sum("cards").alias("cards"), *_common_aggregations()
    )


def _aggregate_by_customer(limit_groups: DataFrame, extra_agg: Column) -> DataFrame:
    final_limit = (
        F.sum(F.col("limit") * F.col("cards")).cast(TOTAL).alias("final_limit")
    )
    return limit_groups.groupBy("customer_id").agg(
        *_common_aggregations(), final_limit, extra_agg
    )


def _project_cuts_in_arrays(
    limit_groups: DataFrame, policy: SettlementPolicy
) -> DataFrame:
    def build_state(
        limits: Column, total: Column, count: Column, changed: Column
    ) -> Column:
        return F.struct(
            limits.alias("limits"),
            total.alias("total"),
            count.alias("count"),
            changed.alias("moving"),
        )

    def reduce_limits(limits: Column, score_change: Column) -> Column:
        return F.transform(
            limits,
            lambda x: x.withField(
                "limit", rules.reduce_limit(x["limit"], score_change, policy)
            ),
        )

    def sum_limits(limits: Column) -> Column:
        zero = F.lit(0).cast(TOTAL)
        return F.aggregate(
            limits, zero, lambda acc, x: (acc + x["limit"] * x["cards"]).cast(TOTAL)
        )

    def settle_once(state: Column, _: Column) -> Column:
        score_change = rules.score_change(F.col("balance"), state["total"], policy)
        next_state = _let(
            _let(score_change, lambda points: reduce_limits(state["limits"], points)),
            lambda new_limits: F.when(
                new_limits == state["limits"], state.withField("moving", F.lit(False))
            ).otherwise(
                build_state(
                    new_limits, sum_limits(new_limits), state["count"] + 1, F.lit(True)
                )
            ),
        )
        return F.when(state["moving"], next_state).otherwise(state)

    # Until convergence, the largest limit shrinks by at least two thirds of the smallest cut rate, even
    # after rounding. This bounds the number of iterations. Convergence is still verified below.
    min_cut_rate = float(1 - max(factor for _, factor in policy.limit_cuts))
    max_limit = F.array_max(F.transform("limits", lambda x: F.abs(x["limit"])))
    max_iterations = (
        F.ceil(F.log1p(F.zeroifnull(max_limit) / 50) * 1.5 / min_cut_rate) + 2
    )

    initial_state = build_state(
        F.col("limits"), F.col("final_limit"), F.col("rounds"), F.lit(True)
    )
    non_null_limits = F.collect_list(
        F.when(F.isnotnull("limit"), F.struct("limit", "cards"))
    )
    rounds = F.when(
        F.col("end.moving"), F.raise_error("A limit is still being cut")
    ).otherwise(F.col("end.count"))
    return (
        _aggregate_by_customer(limit_groups, non_null_limits.alias("limits"))
        .withColumn(
            "end",
            F.aggregate(
                F.sequence(F.lit(1), max_iterations), initial_state, settle_once
            ),
        )
        .withColumns({"rounds": rounds, "final_limit": F.col("end.total")})
        .select(*_RESULT_COLUMNS)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark skips subexpression elimination in lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]
