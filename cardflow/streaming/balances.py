"""Serving table of available credit per card, updated from the decision stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.schemas import MONEY, TOTAL
from cardflow.sources.history import History
from cardflow.sources.sinks import AppendSink, UpsertSink
from cardflow.streaming.job import StreamJob

_HOLD_COLUMNS = ("transaction_id", "card_id", "amount")
_HOLDS_SCHEMA = f"transaction_id bigint, card_id bigint, amount {MONEY}"
_BALANCES_SCHEMA = (
    f"card_id bigint, hold_count bigint, live_balance {TOTAL}, available {TOTAL}"
)


class LiveBalances(StreamJob):
    """Applies each accepted transaction to its card's balance exactly once, however late duplicates arrive."""

    def __init__(self, spark: SparkSession, base_dir: str, cards: DataFrame):
        super().__init__(spark, base_dir)
        self._holds = AppendSink(spark, f"{base_dir}/holds", _HOLDS_SCHEMA)
        self._history = History(
            spark, f"{base_dir}/history", self._holds, _HOLD_COLUMNS
        )
        self._balances = UpsertSink(
            spark, f"{base_dir}/balances", _BALANCES_SCHEMA, ["card_id"]
        )
        self._balances.seed(
            cards.select(
                "card_id",
                F.lit(0).alias("hold_count"),
                F.col("current_balance").alias("live_balance"),
                (F.col("credit_limit") - F.col("current_balance")).alias("available"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = (
            batch_df.filter(rules.is_accepted())
            .select(*_HOLD_COLUMNS)
            .dropna()
            .distinct()
        )
        deltas_df = (
            self._holds.append(
                batch_id, self._history.unseen(accepted_df, before=batch_id)
            )
            .groupBy("card_id")
            .agg(F.count("*").alias("holds"), F.sum("amount").alias("amount"))
        )
        updated_balances_df = (
            self._balances.read(before=batch_id, only=deltas_df.select("card_id"))
            .join(deltas_df, "card_id")
            .select(
                "card_id",
                (F.col("hold_count") + F.col("holds")).alias("hold_count"),
                (F.col("live_balance") + F.col("amount")).alias("live_balance"),
                (F.col("available") - F.col("amount")).alias("available"),
            )
        )
        self._balances.upsert(batch_id, updated_balances_df)

    def balances(self) -> DataFrame:
        return self._balances.read()
