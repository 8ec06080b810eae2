"""Exactly-once posting of decision batches to stored balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.functions.money import or_zero
from cardflow.schemas import ID, TOTAL, Field, Table
from cardflow.sources.store import ServingStore

CARD_BALANCES = Table(
    "card_balances",
    (
        Field("card_id", ID),
        Field("current_balance", TOTAL),
        Field("posted_rows", "bigint"),
        Field("last_batch", "int"),
    ),
)
POSTED_BATCHES = Table("posted_batches", (Field("batch_no", "int"),))


def initialize_balances(store: ServingStore, cards: DataFrame) -> None:
    """Store the cards' opening balances and an empty table of posted batches."""
    defaults = {"posted_rows": F.lit(0), "last_batch": F.lit(None)}
    balances = cards.select("card_id", "current_balance").withColumns(defaults)
    empty_batches = store.spark.range(0).toDF("batch_no")
    store.replace({CARD_BALANCES: balances, POSTED_BATCHES: empty_batches})


def post_batch(store: ServingStore, batch_no: int, decisions: DataFrame) -> bool:
    """Add a batch's accepted amounts to the balances. Returns False if it was already posted.

    The balances and the batch record are published together, so after a failure at any point it is
    safe to replay every batch, in any order.
    """
    posted_batches = store.read(POSTED_BATCHES)
    if not posted_batches.filter(F.col("batch_no") == batch_no).isEmpty():
        return False

    totals = (
        decisions.filter(rules.is_accepted() & F.isnotnull("amount"))
        .groupBy("card_id")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("rows"))
    )
    current_batch = F.when(F.isnotnull("rows"), batch_no)
    balances = (
        store.read(CARD_BALANCES)
        .join(totals, "card_id", "left")
        .select(
            "card_id",
            (F.col("current_balance") + or_zero("amount")).alias("current_balance"),
            (F.col("posted_rows") + F.zeroifnull("rows")).alias("posted_rows"),
            F.greatest("last_batch", current_batch).alias("last_batch"),
        )
    )
    batch_record = store.spark.range(batch_no, batch_no + 1, numPartitions=1).toDF(
        "batch_no"
    )
    store.replace(
        {
            CARD_BALANCES: balances,
            POSTED_BATCHES: posted_batches.unionByName(batch_record),
        }
    )
    return True
