"""Idempotent merges of incremental updates into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators import constraints, loading
from cardflow.schemas import CARDS, CUSTOMERS, Field, Table
from cardflow.sources.scratch import Scratch
from cardflow.sources.store import ServingStore

# Decisions depend on these two customer fields, so their history is kept.
_TRACKED_COLUMNS = ("address", "credit_score")
_TRACKED_FIELDS = tuple(
    field for field in CUSTOMERS.fields if field.name in _TRACKED_COLUMNS
)
_TRACKED = Table(CUSTOMERS.name, (CUSTOMERS.fields[0], *_TRACKED_FIELDS))

CUSTOMER_HISTORY = Table(
    "customer_history",
    (
        CUSTOMERS.fields[0],
        Field("version", "int"),
        *_TRACKED_FIELDS,
        Field("is_current", "boolean"),
    ),
)


def merge_cards(store: ServingStore, updates: DataFrame) -> DataFrame:
    """Upsert raw, string-typed card updates into the store. No cards are deleted.

    Rows with a bad value, a null id, or conflicting values for one card are quarantined. Returns the
    stored cards, each with its ``action``: ``inserted``, ``updated`` or ``kept``.
    """
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("new") != F.col("old"), "updated")
        .otherwise("kept")
    )
    card_struct = F.struct(*CARDS.columns)
    with Scratch(store.spark) as scratch:
        key_violations = constraints.find_key_violations(
            _distinct_valid_rows(updates, CARDS), CARDS.key
        )
        classified = loading.triage(updates, CARDS, key_problems=key_violations)
        classified = scratch.materialize(classified)
        accepted = loading.loaded_rows(classified, CARDS).distinct()
        merged = (
            store.read(CARDS)
            .select("card_id", card_struct.alias("old"))
            .join(
                accepted.select("card_id", card_struct.alias("new")), "card_id", "full"
            )
            .select(F.coalesce("new", "old").alias("card"), action.alias("action"))
            .select("card.*", "action")
        )
        staged = store.stage(
            {
                CARDS: merged,
                loading.quarantine_of(CARDS): loading.refused_rows(classified),
            }
        )
    store.publish(staged)
    return staged[0].rows


def start_customer_history(store: ServingStore, customers: DataFrame) -> None:
    """Store each customer's address and credit score as version 1."""
    history = customers.select(constraints.typed_columns(customers, _TRACKED))
    history = history.withColumns({"version": F.lit(1), "is_current": F.lit(True)})
    store.replace({CUSTOMER_HISTORY: history})


def merge_customer_history(store: ServingStore, updates: DataFrame) -> None:
    """Add an SCD Type 2 version for each customer who is new or whose address or credit score changed.

    Rows with a bad id, address or score are ignored, as are conflicting rows for the same id.
    """
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    valid_updates = (
        _distinct_valid_rows(updates, _TRACKED)
        .groupBy("customer_id")
        .agg(F.count("*").alias("variants"), F.max(tracked_values).alias("new"))
        .filter("variants = 1 AND customer_id IS NOT NULL")
    )
    history = store.read(CUSTOMER_HISTORY)
    current = history.filter("is_current").select(
        "customer_id", "version", tracked_values.alias("old")
    )

    has_changed = F.isnotnull("new") & ~F.col("new").eqNullSafe(F.col("old"))
    old_version = F.struct(
        "version", F.col("old").alias("values"), (~has_changed).alias("is_current")
    )
    new_version = F.struct(
        (F.zeroifnull("version") + 1).alias("version"),
        F.when(has_changed, F.col("new")).alias("values"),
        F.lit(True).alias("is_current"),
    )
    merged = (
        current.join(valid_updates, "customer_id", "full")
        .select("customer_id", F.inline(F.array(old_version, new_version)))
        .filter(F.isnotnull("values"))
        .select("customer_id", "version", "values.*", "is_current")
    )
    store.replace(
        {CUSTOMER_HISTORY: history.filter("NOT is_current").unionByName(merged)}
    )


def _distinct_valid_rows(raw_df: DataFrame, table: Table) -> DataFrame:
    """Parse and deduplicate the valid rows. Rows that differ only in formatting are duplicates."""
    valid_df = raw_df.filter(~constraints.has_bad_value(raw_df, table))
    return valid_df.select(constraints.typed_columns(raw_df, table)).distinct()
