"""Hourly decline rates per card type, computed from the decision stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.functions.money import ratio, total
from cardflow.operators.joins import lookup
from cardflow.schemas import TOTAL
from cardflow.sources.sinks import UpsertSink
from cardflow.streaming.job import StreamJob, kept

_KEYS = ("hour_start", "card_type_id")
_SUMS = ("decisions", "declined", "accepted_amount")
_SCHEMA = (
    "hour_start timestamp_ntz, card_type_id bigint, decisions bigint, declined bigint,"
    f" decline_rate double, accepted_amount {TOTAL}"
)


class DeclineRates(StreamJob):
    """Merges each batch into the affected hourly aggregates, with no cutoff for late data.

    A stateful query would run the card join without adaptive query execution, so a hot card would
    cause skew. Each batch is therefore pre-aggregated by card and hour before the join.
    """

    def __init__(self, spark: SparkSession, base_dir: str, cards: DataFrame):
        super().__init__(spark, base_dir)
        self._card_types = cards.select("card_id", "card_type_id")
        self._rates = UpsertSink(spark, f"{base_dir}/rates", _SCHEMA, _KEYS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        hour_start = F.window("timestamp", "1 hour")["start"]
        totals_df = (
            batch_df.filter(rules.is_decided())
            .groupBy("card_id", hour_start.alias("hour_start"))
            .agg(
                F.count("*").alias("decisions"),
                F.count_if(rules.is_declined()).alias("declined"),
                total(F.when(rules.is_accepted(), F.col("amount"))).alias(
                    "accepted_amount"
                ),
            )
        )
        with kept(totals_df) as card_totals_df:
            card_types_df = self._card_types.join(
                card_totals_df.select("card_id").distinct(), "card_id"
            )
            existing_df = self._rates.read(
                before=batch_id, only=card_totals_df.select("hour_start").distinct()
            )
            rates_df = (
                lookup(card_totals_df, card_types_df, "card_id")
                .select(*_KEYS, *_SUMS)
                .unionByName(existing_df.select(*_KEYS, *_SUMS))
                .groupBy(*_KEYS)
                .agg(*(F.sum(column).alias(column) for column in _SUMS))
                .withColumn("decline_rate", ratio("declined", "decisions"))
            )
            self._rates.upsert(batch_id, rates_df)

    def rates(self) -> DataFrame:
        return self._rates.read()
