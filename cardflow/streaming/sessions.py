"""Sessionize each card's transactions by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.money import total
from cardflow.functions.times import MINUTE, epoch_seconds
from cardflow.schemas import TOTAL
from cardflow.sources.sinks import UpsertSink
from cardflow.streaming.job import StreamJob, kept

_SCHEMA = (
    "card_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,"
    f" transaction_count bigint, total_amount {TOTAL}"
)


class CardSessions(StreamJob):
    """Maintains open and closed sessions per card. Late data may extend or merge existing sessions.

    Spark's ``session_window`` requires a watermark to emit results, so it would drop late data.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, max_gap_seconds: int = 30 * MINUTE
    ):
        super().__init__(spark, base_dir)
        self._max_pause = max_gap_seconds
        self._sessions = UpsertSink(
            spark, f"{base_dir}/sessions", _SCHEMA, ["card_id", "session_start"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        event_sessions_df = batch_df.dropna(subset=["card_id", "timestamp"]).select(
            "card_id",
            F.col("timestamp").alias("session_start"),
            F.col("timestamp").alias("session_end"),
            F.lit(1).alias("transaction_count"),
            F.col("amount").alias("total_amount"),
        )
        start = epoch_seconds("session_start")
        end = epoch_seconds("session_end")
        # Rows in the same gap-sized time bucket always share a session. Pre-aggregating them reduces
        # even a hot card to a few dozen rows per day.
        with kept(
            _merge(
                event_sessions_df.withColumn("group", F.floor(start / self._max_pause))
            )
        ) as buckets_df:
            bounds_df = buckets_df.groupBy("card_id").agg(
                (F.min(start) - self._max_pause).alias("earliest"),
                (F.max(end) + self._max_pause).alias("latest"),
            )
            existing_df = (
                self._sessions.read(before=batch_id, only=bounds_df.select("card_id"))
                .join(bounds_df, "card_id")
                .filter((end >= F.col("earliest")) & (start <= F.col("latest")))
                .select(buckets_df.columns)
            )
            card_window = Window.partitionBy("card_id").orderBy("session_start")
            max_prior_end = F.max(end).over(
                card_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            sessionized_df = (
                buckets_df.unionByName(existing_df)
                .withColumn("opens", start - max_prior_end > self._max_pause)
                .withColumn("group", F.count_if("opens").over(card_window))
            )
            self._sessions.upsert(
                batch_id, _merge(sessionized_df), replacing=existing_df
            )

    def sessions(self) -> DataFrame:
        return self._sessions.read()


def _merge(sessions_df: DataFrame) -> DataFrame:
    """Merge sessions with the same ``card_id`` and ``group``."""
    return (
        sessions_df.groupBy("card_id", "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("transaction_count").alias("transaction_count"),
            total("total_amount").alias("total_amount"),
        )
        .drop("group")
    )
