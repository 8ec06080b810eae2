"""Match declined transactions to subsequent accepted retries at the same merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.functions.text import normalize_text
from cardflow.functions.times import MINUTE, epoch_seconds
from cardflow.operators.joins import lookup
from cardflow.operators.segments import Segments
from cardflow.sources.history import History
from cardflow.sources.sinks import AppendSink
from cardflow.streaming.job import StreamJob, kept

_JOIN_KEYS = ("card_id", "merchant")
_ATTEMPTS_SCHEMA = "card_id bigint, merchant string, second bigint, accepted boolean, transaction_id bigint"
_PAIRS_SCHEMA = "declined_id bigint, retry_id bigint, gap_seconds bigint"


class DeclineRetries(StreamJob):
    """Matches each decline to the next accepted charge by event time, regardless of arrival order.

    A stream-stream join would match each decline to every retry in the time range. Instead, each batch
    is sorted together with stored attempts in that range, and a decline matches only the next retry.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, max_gap_seconds: int = 15 * MINUTE
    ):
        super().__init__(spark, base_dir)
        self._max_gap = max_gap_seconds
        self._attempts = AppendSink(spark, f"{base_dir}/attempts", _ATTEMPTS_SCHEMA)
        sort_columns = ("second", *_JOIN_KEYS, "accepted", "transaction_id")
        self._history = History(
            spark, f"{base_dir}/history", self._attempts, sort_columns
        )
        self._pairs = AppendSink(spark, f"{base_dir}/pairs", _PAIRS_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        attempts_df = batch_df.filter(
            rules.is_decided() & (F.col("amount") > 0)
        ).select(
            "card_id",
            normalize_text("merchant_name").alias("merchant"),
            epoch_seconds("timestamp").alias("second"),
            rules.is_accepted().alias("accepted"),
            "transaction_id",
        )
        new_df = self._attempts.append(batch_id, attempts_df.dropna().distinct())

        bucket = F.floor(F.col("second") / self._max_gap)
        buckets_df = new_df.select(
            *_JOIN_KEYS, F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
        )
        history_df = self._history.near(new_df, batch_id, margin=self._max_gap)
        candidates_df = lookup(
            history_df.withColumn("slot", bucket),
            buckets_df.distinct(),
            [*_JOIN_KEYS, "slot"],
            "left_semi",
        )
        with kept(candidates_df.drop("slot")) as existing_df:
            pairs_df = match_retries(new_df.unionByName(existing_df))
            self._pairs.append(
                batch_id, pairs_df.filter(F.col("gap_seconds") <= self._max_gap)
            )

    def pairs(self) -> DataFrame:
        """Return the earliest retry for each decline. Late data can supersede a previous match."""
        earliest_retry = F.min(F.struct("gap_seconds", "retry_id")).alias("best")
        earliest_retries_df = (
            self._pairs.read().groupBy("declined_id").agg(earliest_retry)
        )
        return earliest_retries_df.select(
            "declined_id", "best.retry_id", "best.gap_seconds"
        )


def match_retries(attempts_df: DataFrame) -> DataFrame:
    """Match each decline to the first accepted attempt in a later second with a different transaction ID."""
    # Inverting times and IDs reverses the sort order, so with_earlier_max scans later attempts.
    reversed_df = attempts_df.withColumns(
        {"time": -F.col("second"), "id": F.bitwise_not("transaction_id")}
    )
    segments = Segments.sample(reversed_df, _JOIN_KEYS, ["time", "accepted", "id"])
    is_accepted = F.col("accepted")
    has_different_id = F.col("next.id") != F.col("id")
    scanned_df = segments.with_earlier_max(
        reversed_df, "next", F.when(is_accepted, F.struct("time", "id"))
    )
    # A declined transaction may be logged again as accepted. If so, use the next accepted one with a different ID.
    scanned_df = segments.with_earlier_max(
        scanned_df, "other", F.when(is_accepted & has_different_id, F.col("next"))
    )
    retry = F.when(has_different_id, F.col("next")).otherwise(F.col("other"))
    return scanned_df.filter(~is_accepted).select(
        F.col("transaction_id").alias("declined_id"),
        F.bitwise_not(retry["id"]).alias("retry_id"),
        (F.col("time") - retry["time"]).alias("gap_seconds"),
    )
