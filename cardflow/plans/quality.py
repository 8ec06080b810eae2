"""Data quality checks that run before a delivery is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import constraints
from cardflow.operators.joins import union_all
from cardflow.schemas import CARDS, DECISION_LOG, DELIVERY_TABLES, TRANSACTIONS
from cardflow.sources.dataset import Dataset, raw_name


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw transactions to their schema and list each row's invalid columns."""
    return constraints.conform(Dataset(spark, data_dir).raw(TRANSACTIONS), TRANSACTIONS)


def conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid values and length violations for every column in the delivery."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        _with_labels(
            constraints.profile(dataset.raw(table), table), table_name=raw_name(table)
        )
        for table in DELIVERY_TABLES
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and missing primary keys in the delivery and the decision log."""
    dataset = Dataset(spark, data_dir)
    checks = [
        (raw_name(table), dataset.raw(table), table.key) for table in DELIVERY_TABLES
    ]
    checks.append((DECISION_LOG.name, dataset.decision_log, DECISION_LOG.key))
    return union_all(
        _with_labels(constraints.find_key_violations(df, key), table_name=name)
        for name, df, key in checks
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys in the stored tables, the delivery and the decision log."""
    dataset = Dataset(spark, data_dir)
    checks = [(DECISION_LOG.name, dataset.decision_log, dataset.cards, CARDS.key)]
    for child in DELIVERY_TABLES:
        for parent in child.parents:
            checks.append(
                (child.name, dataset.read(child), dataset.read(parent), parent.key)
            )
            checks.append(
                (raw_name(child), dataset.raw(child), dataset.raw(parent), parent.key)
            )
    return union_all(
        _with_labels(
            constraints.find_orphan_keys(child_df, parent_df, key),
            child_table=name,
            column_name=key,
        )
        for name, child_df, parent_df, key in checks
    )


def _with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )
