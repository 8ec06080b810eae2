"""Base class and helpers for streaming jobs."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardflow.sources.scratch import Scratch


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output under a shared ``base_dir``.

    A new instance using the same directory resumes from the last checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark replays the same batch after a failure."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            stream_df.writeStream.foreachBatch(self.process)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def follow(
        self,
        stream_df: DataFrame,
        interval_seconds: float,
        idle_timeout_seconds: float = float("inf"),
    ) -> None:
        """Run with a processing-time trigger until the stream has been idle for ``idle_timeout_seconds``."""
        query = self.start(
            stream_df, processingTime=f"{round(interval_seconds * 1000)} milliseconds"
        )
        last_offsets = None
        last_active_at = time.monotonic()
        try:
            while not query.awaitTermination(1):
                offsets = query.lastProgress and [
                    source.endOffset for source in query.lastProgress.sources
                ]
                if (
                    not offsets
                    or offsets != last_offsets
                    or query.status["isDataAvailable"]
                ):
                    last_offsets, last_active_at = offsets, time.monotonic()
                elif (
                    time.monotonic() - last_active_at
                    > idle_timeout_seconds + interval_seconds
                ):
                    break
        finally:
            query.stop()


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in scratch space for reuse within a batch, and clean up on exit."""
    with Scratch(rows.sparkSession) as scratch:
        yield scratch.materialize(rows)
