"""Document label resolution and deterministic train/holdout splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring other values and dropping ids with conflicting labels."""
    valid_labels = labels.select(
        "doc_id", F.col(label_column).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest AND doc_id IS NOT NULL").drop("highest")


def held_out(num_folds: int) -> Column:
    """Flag rows where the CRC-32 of ``doc_id`` as a string is 1 modulo ``num_folds``. Null ids are not held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(1)
