"""Replay a stored table as a stream to backfill a streaming job or test restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.sources.dataset import split_single_file
from cardflow.sources.filesystem import FileSystem
from cardflow.sources.scratch import Scratch
from cardflow.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def replay(df: DataFrame, arrival_column: str, job: Job, waves: int = 2) -> Job:
    """Stream ``df`` through the job in up to ``waves`` chunks of ascending ``arrival_column``, then stop it."""
    with Scratch(df.sparkSession) as scratch:
        stream_df, replay_steps = _create_replay_stream(
            df, arrival_column, waves, scratch
        )
        query = job.start(stream_df)
        try:
            for _ in replay_steps:
                query.processAllAvailable()
        finally:
            query.stop()
    return job


def replay_with_restarts(
    df: DataFrame, arrival_column: str, job_factory: Callable[[], Job], waves: int = 2
) -> Job:
    """Like ``replay``, but process each chunk with a new job instance restored from persisted state."""
    with Scratch(df.sparkSession) as scratch:
        stream_df, replay_steps = _create_replay_stream(
            df, arrival_column, waves, scratch
        )
        for _ in replay_steps:
            job_factory().drain(stream_df)
    return job_factory()


def _create_replay_stream(
    df: DataFrame, arrival_column: str, waves: int, scratch: Scratch
) -> tuple[DataFrame, Iterator[None]]:
    """Return an initially empty file stream and an iterator that publishes one chunk to it per step."""
    spark = df.sparkSession
    staging_dir = scratch.new_path("waiting")
    source_dir = scratch.new_path("arrived")
    fs = FileSystem(spark, source_dir)
    fs.make_folder(source_dir)

    quantiles = [(index + 1) / waves for index in range(waves)]
    upper_bounds = (
        df.agg(F.percentile_approx(arrival_column, quantiles, 100 * waves)).first()[0]
        or []
    )
    chunk_id = sum(
        (
            F.when(F.col(arrival_column) > bound, 1).otherwise(0)
            for bound in upper_bounds[:-1]
        ),
        F.lit(0),
    )
    split_single_file(df).withColumn("wave", chunk_id).write.partitionBy(
        "wave"
    ).parquet(staging_dir)

    def publish_chunks() -> Iterator[None]:
        for index in range(waves):
            if fs.exists(f"{staging_dir}/wave={index}"):
                fs.rename(f"{staging_dir}/wave={index}", f"{source_dir}/{index}")
                yield

    return (
        spark.readStream.schema(df.schema).parquet(f"{source_dir}/*"),
        publish_chunks(),
    )
