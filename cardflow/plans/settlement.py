"""Settle the decision log and preview the effects of settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.cycle import Cycle
from cardflow.operators import loading, settlement
from cardflow.plans.common import export_csv, result_folder
from cardflow.schemas import (
    BATCH_TRANSACTIONS,
    CARDS,
    CARDS_UPDATED,
    CUSTOMERS,
    CUSTOMERS_UPDATED,
    DECISION_LOG,
    DECISIONS,
)
from cardflow.sources.dataset import Dataset
from cardflow.sources.scratch import Scratch
from cardflow.sources.store import scratch_store


def approve_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve pending decisions, write the settled transaction file and return its contents."""
    results = result_folder(spark)
    results.write(
        BATCH_TRANSACTIONS,
        settlement.approve(Dataset(spark, data_dir).decision_log),
        ordered=True,
    )
    return results.read(DECISION_LOG.renamed(BATCH_TRANSACTIONS.name))


def settle_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run settlement on CSV inputs, write the three result files and read back the updated cards."""
    dataset = Dataset(spark, data_dir)
    results = result_folder(spark)
    inputs = {
        DECISIONS: dataset.decision_log,
        CARDS: dataset.cards,
        CUSTOMERS: dataset.customers,
    }
    with Scratch(spark) as scratch:
        files = export_csv(inputs, scratch)
        settlement.settle_files(files, files, results)
    return results.read(CARDS_UPDATED)


def settle_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the keyed decision table, write the three result files and read back the updated customers."""
    dataset = Dataset(spark, data_dir)
    results = result_folder(spark)
    with scratch_store(spark) as store:
        store.serve({table: dataset.path(table) for table in (CUSTOMERS, CARDS)})
        loading.load_decisions(store, dataset.decision_log)
        Cycle(store, results).settle_tables()
    return results.read(CUSTOMERS_UPDATED)


def customer_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cardholder's credit utilization after posting and the resulting score change."""
    dataset = Dataset(spark, data_dir)
    posted_cards = settlement.post_balances(dataset.cards, dataset.decision_log)
    return settlement.rescore(
        posted_cards, dataset.customers.select("customer_id", "credit_score")
    ).drop("credit_score")


def limit_cut_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new credit limits for customers whose score drops, flagging over-limit cards."""
    dataset = Dataset(spark, data_dir)
    return settlement.limit_cut_report(
        dataset.decision_log, dataset.cards, dataset.customers
    )


def preview_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows, ordered by ID, of each of the three settlement results."""
    dataset = Dataset(spark, data_dir)
    return settlement.preview(
        settlement.settle(dataset.decision_log, dataset.cards, dataset.customers)
    )
