"""Reader for a corpus and its auxiliary tables, stored as Parquet in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Reads ``<folder>/<table>.parquet``: ``documents``, ``labels``, ``conversations`` or ``embeddings``."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    @property
    def texts(self) -> DataFrame:
        return self.read("documents").select("doc_id", "text")
