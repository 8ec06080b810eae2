"""Read a card issuer's Parquet tables from a single directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardflow import schemas
from cardflow.schemas import Table


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<table>.parquet`` (a file or directory) with the table's declared schema."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def raw(self, table: Table) -> DataFrame:
        """Read the table's latest raw delivery as unvalidated string columns."""
        return self.read(table.as_text(raw_name(table)))

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a stream. Existing data forms one micro-batch to minimize backfill cost."""
        # The braces make the path a glob, which lets the streaming source accept a single file too.
        return self.spark.readStream.schema(table.ddl).parquet(
            f"{self.folder}/{{{table.name}.parquet}}"
        )

    @property
    def customers(self) -> DataFrame:
        return self.read(schemas.CUSTOMERS)

    @property
    def card_types(self) -> DataFrame:
        return self.read(schemas.CARD_TYPES)

    @property
    def cards(self) -> DataFrame:
        return self.read(schemas.CARDS)

    @property
    def transactions(self) -> DataFrame:
        return self.read(schemas.TRANSACTIONS)

    @property
    def decision_log(self) -> DataFrame:
        return self.read(schemas.DECISION_LOG)

    @property
    def messages(self) -> DataFrame:
        return self.read(schemas.MESSAGES)


def split_single_file(df: DataFrame) -> DataFrame:
    """Rebalance a single-file input so it is written as multiple files that can be read in parallel."""
    return df.hint("rebalance") if len(df.inputFiles()) == 1 else df


def raw_name(table: Table) -> str:
    """Return the storage name of the table's raw, unvalidated delivery."""
    return f"raw_{table.name}"
