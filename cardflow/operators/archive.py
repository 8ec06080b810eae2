"""Transaction archive partitioned by event day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import total
from cardflow.functions.times import day_of
from cardflow.operators.segments import Segments
from cardflow.schemas import TRANSACTIONS
from cardflow.sources.filesystem import FileSystem

_ROWS_PER_WRITER = 5_000_000


def flag_late(transactions: DataFrame) -> DataFrame:
    """Add ``is_late``, which is true if a transaction with a lower ID has a later event day."""
    segments = Segments.sample(transactions, [], ["transaction_id"])
    with_latest_day = segments.with_earlier_max(
        transactions, "_latest_day", day_of("timestamp")
    )
    is_late = F.coalesce(F.col("_latest_day") > day_of("timestamp"), F.lit(False))
    return with_latest_day.withColumn("is_late", is_late).drop("_latest_day")


class DailyArchive:
    """Deduplicated transactions and their ``is_late`` flag, stored under ``path/event_day=<day>``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path
        FileSystem(spark, path).make_folder(path)

    def read(self) -> DataFrame:
        schema = f"{TRANSACTIONS.ddl}, is_late boolean, event_day date"
        return self._spark.read.schema(schema).parquet(self._folder)

    def merge(self, flagged_transactions: DataFrame) -> None:
        """Append transactions not already in their day's partition. Input transaction IDs must be unique.

        Reads only the affected partitions and never rewrites files. An interrupted merge is safe to retry.
        """
        incoming = flagged_transactions.select(
            *TRANSACTIONS.columns, "is_late", day_of("timestamp").alias("event_day")
        )
        counts_by_day = dict(incoming.groupBy("event_day").count().collect())
        day = F.col("event_day")
        partition_filter = day.isin([d for d in counts_by_day if d]) | (
            day.isNull() & F.lit(None in counts_by_day)
        )
        archived = (
            self.read()
            .filter(partition_filter)
            .join(incoming, "transaction_id", "left_semi")
        )

        # Range partitioning by day and ID gives a small day one file and splits a large day across writers.
        num_partitions = max(
            sum(counts_by_day.values()) // _ROWS_PER_WRITER + 1,
            min(len(counts_by_day), self._spark.sparkContext.defaultParallelism),
        )
        new_rows = incoming.join(archived, "transaction_id", "left_anti")
        new_rows = new_rows.repartitionByRange(
            num_partitions, "event_day", "transaction_id"
        )
        new_rows.write.partitionBy("event_day").parquet(self._folder, mode="append")

    def daily_totals(self) -> DataFrame:
        """Return the row count, late-arriving row count and total amount for each event day."""
        return (
            self.read()
            .groupBy("event_day")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("is_late").alias("late_rows"),
                total("amount").alias("total_amount"),
            )
        )
