"""Streaming aggregations that upsert their results into a sink.

They use Spark's state store without a watermark, so late data is never dropped.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions.money import total
from cardflow.functions.times import DAY, HOUR, MINUTE, day_of, epoch_seconds
from cardflow.operators.messages import decode
from cardflow.operators.selection import filter_with_card_and_timestamp
from cardflow.schemas import TOTAL
from cardflow.sources.sinks import UpsertSink
from cardflow.streaming.job import StreamJob

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Monitor(StreamJob):
    """Upserts the changed rows of a streaming aggregation after each batch."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._figures = UpsertSink(spark, f"{base_dir}/figures", self.schema, self.keys)

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Compute metrics from a streaming or static DataFrame."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        return super().start(self.aggregate(stream_df), **trigger)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._figures.has(batch_id):
            # Force evaluation: Spark updates the state store only when the batch is computed.
            batch_df.write.save(format="noop", mode="append")
        else:
            self._figures.upsert(batch_id, batch_df)

    def figures(self) -> DataFrame:
        return self._figures.read()


class LateMessageMonitor(Monitor):
    """Counts late messages and messages with no event time, by date received."""

    keys = ("received_day",)
    schema = (
        "received_day date, messages bigint, untimed bigint, over_minute bigint, over_hour bigint,"
        " over_day bigint, max_lag_seconds bigint"
    )

    def aggregate(self, df: DataFrame) -> DataFrame:
        lag = F.col("lag")
        return (
            decode(df)
            .withColumn(
                "lag", epoch_seconds("received_at") - epoch_seconds("timestamp")
            )
            .groupBy(day_of("received_at").alias("received_day"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(lag.isNull()).alias("untimed"),
                F.count_if(lag > MINUTE).alias("over_minute"),
                F.count_if(lag > HOUR).alias("over_hour"),
                F.count_if(lag > DAY).alias("over_day"),
                F.max(lag).alias("max_lag_seconds"),
            )
        )


class VelocityMonitor(Monitor):
    """Emits an alert for each sliding window in which a card has at least ``threshold`` transactions."""

    keys = ("card_id", "window_start")
    schema = f"card_id bigint, window_start timestamp_ntz, transaction_count bigint, total_amount {TOTAL}"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        threshold: int = 5,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, base_dir)
        self._threshold = threshold
        self._window = F.window("timestamp", length, slide)

    def aggregate(self, df: DataFrame) -> DataFrame:
        return (
            filter_with_card_and_timestamp(df)
            .groupBy("card_id", self._window)
            .agg(
                F.count("*").alias("transaction_count"),
                total("amount").alias("total_amount"),
            )
            .filter(F.col("transaction_count") >= self._threshold)
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, defaulting to the RocksDB state store because state grows with input volume."""
        if self.spark.conf.get(_STATE_STORE, None):
            return super().start(stream_df, **trigger)
        self.spark.conf.set(_STATE_STORE, _ROCKSDB)
        try:
            return super().start(stream_df, **trigger)
        finally:
            self.spark.conf.unset(_STATE_STORE)
