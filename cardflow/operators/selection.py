"""Transaction filters and enrichments shared by reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.functions.text import extract_region_array
from cardflow.operators.joins import lookup


def filter_charges(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a positive amount."""
    return transactions.filter("amount > 0")


def filter_with_card_and_timestamp(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a non-null card id and timestamp."""
    return transactions.filter("card_id IS NOT NULL AND timestamp IS NOT NULL")


def filter_postings(decisions: DataFrame) -> DataFrame:
    """Keep accepted decisions with a non-null amount and timestamp, including duplicates."""
    return decisions.filter(rules.is_accepted()).filter(
        "amount IS NOT NULL AND timestamp IS NOT NULL"
    )


def with_merchant(transactions: DataFrame) -> DataFrame:
    """Add ``merchant``, the trimmed, lowercase merchant name, dropping rows where it is null or blank."""
    trimmed_name = F.trim("merchant_name")
    return transactions.filter(trimmed_name != "").withColumn(
        "merchant", F.lower(trimmed_name)
    )


def with_region(transactions: DataFrame) -> DataFrame:
    """Add the location's ZIP ``region``, dropping rows without one."""
    return transactions.withColumn(
        "region", F.explode(extract_region_array("location"))
    )


def with_owner(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Add the card owner's ``customer_id``, dropping rows whose card is unknown or has no owner."""
    owners = cards.filter("customer_id IS NOT NULL").select("card_id", "customer_id")
    return lookup(transactions, owners, "card_id", "inner")
