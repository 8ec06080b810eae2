"""Create, load and maintain the serving tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.cycle import Cycle
from cardflow.functions import rules
from cardflow.functions.money import total
from cardflow.functions.times import day_of
from cardflow.operators import constraints, loading, merging, posting, settlement
from cardflow.operators.archive import DailyArchive, flag_late
from cardflow.operators.joins import lookup, union_all
from cardflow.operators.loading import LoadReport
from cardflow.plans.common import export_csv
from cardflow.schemas import (
    BATCH_TRANSACTIONS,
    CARD_TYPES,
    CARDS,
    CARDS_UPDATED,
    CUSTOMERS,
    CUSTOMERS_UPDATED,
    DECISION_LOG,
    DECISIONS,
    DELIVERY_TABLES,
    MONEY,
    RESULT_TABLES,
    SERVING_TABLES,
    Table,
)
from cardflow.session import map_concurrently
from cardflow.sources.dataset import Dataset
from cardflow.sources.scratch import Scratch, scratch_path
from cardflow.sources.store import ServingStore, scratch_store

# Exclusive end dates of the first two posting batches. All remaining rows go in the third.
POSTING_CUTOFFS = (date(2025, 3, 1), date(2025, 5, 1))


def reset_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a store populated with the input tables and return the resulting schemas and row counts."""
    dataset = Dataset(spark, data_dir)
    with scratch_store(spark) as store:
        store.replace(
            {table: dataset.read(table) for table in (*DELIVERY_TABLES, DECISION_LOG)}
        )
        store.reset()
        return union_all(
            _describe_table(store.read(table), table.name) for table in SERVING_TABLES
        )


def load_initial_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports of the stored tables, then of the raw delivery. Each load is atomic."""
    dataset = Dataset(spark, data_dir)
    with scratch_store(spark) as store, Scratch(spark) as scratch:
        store.reset(DELIVERY_TABLES)
        sources = [
            {table: read(table) for table in DELIVERY_TABLES}
            for read in (dataset.read, dataset.raw)
        ]
        attempts = []
        for attempt_no, delivery in enumerate(
            map_concurrently(lambda s: export_csv(s, scratch), sources), 1
        ):
            report = loading.load_group(store, delivery.read_texts(DELIVERY_TABLES))
            attempts += [
                _summarize_load_attempt(attempt_no, report, store, table, "rows_read")
                for table in DELIVERY_TABLES
            ]
        return union_all(attempts)


def load_stream_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the decision file into its keyed table, quarantining invalid rows, and return the table."""
    with scratch_store(spark) as store, Scratch(spark) as scratch:
        files = export_csv({DECISIONS: Dataset(spark, data_dir).decision_log}, scratch)
        Cycle(store, files).load_decisions()
        return store.read(DECISIONS).withColumn(
            "pending_balance", F.col("pending_balance").cast(MONEY)
        )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery, quarantining invalid rows, and return row counts by table and outcome."""
    dataset = Dataset(spark, data_dir)
    with scratch_store(spark) as store, Scratch(spark) as scratch:
        delivery = export_csv(
            {table: dataset.raw(table) for table in DELIVERY_TABLES}, scratch
        )
        loading.load_with_quarantine(store, delivery.read_texts(DELIVERY_TABLES))
        outcomes = union_all(
            store.read(target).select(
                F.lit(table.name).alias("table_name"), outcome.alias("outcome")
            )
            for table in DELIVERY_TABLES
            for target, outcome in (
                (table, F.lit(loading.LOADED)),
                (loading.quarantine_of(table), F.col("outcome")),
            )
        )
        return outcomes.groupBy("table_name", "outcome").agg(
            F.count("*").alias("row_count")
        )


def publish_settlement_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish settlement results for the valid decisions, then attempt the same for the full log.

    The second attempt is rejected if the log has duplicate IDs or unknown cards, leaving the first
    attempt's tables in place. Returns the validation results and stored totals after each attempt.
    """
    dataset = Dataset(spark, data_dir)
    decision_log = dataset.decision_log
    cards = dataset.cards
    customers = dataset.customers
    matched_cards = lookup(cards, customers, "customer_id", "left_semi")
    valid_log = lookup(
        constraints.filter_unique_keys(decision_log, "transaction_id"),
        matched_cards,
        "card_id",
        "left_semi",
    )
    amount_columns: Mapping[Table, Column] = {
        CUSTOMERS_UPDATED: F.col("annual_income"),
        CARDS_UPDATED: F.col("current_balance"),
        BATCH_TRANSACTIONS: F.when(rules.is_accepted(), F.col("amount")),
    }
    with scratch_store(spark) as store, Scratch(spark) as scratch:
        store.reset(RESULT_TABLES)
        store.replace({CARD_TYPES: dataset.card_types})
        results = [
            settlement.settle(df, cards, customers) for df in (valid_log, decision_log)
        ]
        attempts = []
        for attempt_no, files in enumerate(
            map_concurrently(lambda r: export_csv(r, scratch), results), 1
        ):
            report = Cycle(store, files).publish_results()
            attempts += [
                _summarize_load_attempt(
                    attempt_no,
                    report,
                    store,
                    table,
                    "rows_offered",
                    total(amount).alias("money_stored"),
                )
                for table, amount in amount_columns.items()
            ]
        return union_all(attempts)


def upsert_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw card delivery into the stored cards and return each card with its merge action."""
    dataset = Dataset(spark, data_dir)
    with scratch_store(spark) as store:
        store.replace({CARDS: dataset.cards})
        return merging.merge_cards(store, dataset.raw(CARDS))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of customer addresses and scores after merging the raw delivery."""
    dataset = Dataset(spark, data_dir)
    with scratch_store(spark) as store:
        merging.start_customer_history(store, dataset.customers)
        merging.merge_customer_history(store, dataset.raw(CUSTOMERS))
        return store.read(merging.CUSTOMER_HISTORY)


def incremental_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the decision log in three batches, replaying the second to simulate a resumed run."""
    dataset = Dataset(spark, data_dir)
    day, (first_cutoff, second_cutoff) = day_of("timestamp"), POSTING_CUTOFFS
    batch_no_col = (
        F.when(day < first_cutoff, 1).when(day < second_cutoff, 2).otherwise(3)
    )
    with scratch_store(spark) as store:
        posting.initialize_balances(store, dataset.cards)
        for batch_no in (1, 2, 2, 3):
            posting.post_batch(
                store, batch_no, dataset.decision_log.filter(batch_no_col == batch_no)
            )
        return store.read(posting.CARD_BALANCES)


def archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive on-time rows, merge late-arriving rows twice to simulate a retry, and return daily totals."""
    archive = DailyArchive(spark, scratch_path(spark, "archive"))
    with Scratch(spark) as scratch:
        flagged_df = scratch.materialize(
            flag_late(Dataset(spark, data_dir).transactions)
        )
        late_df = scratch.materialize(flagged_df.filter("is_late"))
        for df in (flagged_df.filter("NOT is_late"), late_df, late_df):
            archive.merge(df)
    return archive.daily_totals()


def _describe_table(rows: DataFrame, name: str) -> DataFrame:
    columns = F.posexplode(F.lit([list(column) for column in rows.dtypes])).alias(
        "index", "column"
    )
    return (
        rows.agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), columns, "row_count")
        .selectExpr(
            "table_name",
            "index + 1 AS column_no",
            "column[0] AS column_name",
            "column[1] AS data_type",
            "row_count",
        )
    )


def _summarize_load_attempt(
    attempt_no: int,
    report: LoadReport,
    store: ServingStore,
    table: Table,
    input_count_alias: str,
    *metrics: Column,
) -> DataFrame:
    """Return one row with a table's load statistics and metrics over its currently stored rows."""
    table_stats = report.tables[table.name]
    return store.read(table).agg(
        F.lit(attempt_no).alias("attempt"),
        F.lit(table.name).alias("table_name"),
        F.lit(table_stats.rows).cast("bigint").alias(input_count_alias),
        F.lit(table_stats.bad_rows).cast("bigint").alias("bad_rows"),
        F.lit(report.committed).alias("committed"),
        F.count("*").alias("rows_stored"),
        *metrics,
    )
