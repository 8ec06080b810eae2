"""String helpers for extracting ZIP codes and regions and normalizing names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.policy import MIN_ZIP_LENGTH

# With the U flag, \s matches Unicode whitespace, including non-breaking spaces.
_LAST_TOKEN_PREFIX = r"(?sU)^(?:.*\s)?"
_ZIP_PATTERN = _LAST_TOKEN_PREFIX + r"(\S+)"
_REGION_PATTERN = _LAST_TOKEN_PREFIX + rf"(\S)\S{{{MIN_ZIP_LENGTH - 1},}}+\s*+\z"


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def extract_zip_code(address: Column | str) -> Column:
    """Return the last token of an address as its ZIP code, or null if the address is null or blank."""
    return null_if_empty(F.regexp_extract(address, _ZIP_PATTERN, 1))


def region(address: Column | str) -> Column:
    """Return the first character of an address's ZIP code, or null if the ZIP code is missing or too short."""
    return null_if_empty(F.regexp_extract(address, _REGION_PATTERN, 1))


def extract_region_array(address: Column | str) -> Column:
    """Return ``region`` as a zero- or one-element array. Exploding it extracts and filters with one regex match."""
    return F.regexp_extract_all(address, F.lit(_REGION_PATTERN), 1)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return null_if_empty(F.lower(F.trim(text)))
