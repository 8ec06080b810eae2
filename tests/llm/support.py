"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "row",
    "node",
    "variant",
    "found",
    "unit",
    "weight",
    "label",
    "rare",
    "a.b",
)


def random_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"x{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def edge_case_texts():
    """Return rows covering nulls, blanks, duplicate rows and ids, extreme ids, multibyte characters and long text."""
    shared_text = random_text("shared", 80)
    return [
        (5, None),
        (6, ""),
        (7, " \t\r\n\v\f"),
        (8, shared_text),
        (8, shared_text),
        (8, random_text("same id", 70)),
        (9, shared_text.upper()),
        (9, random_text("same id", 70)),
        (9, random_text("third", 30) + " " + shared_text),
        (None, shared_text),
        (None, random_text("no id", 60)),
        (None, None),
        (-(2**63), "one"),
        (2**63 - 1, "ONE\n"),
        (10, "É é \x00 \U0001f6d2 日本語 é " * 20),
        (11, random_text("long", 60_000) + " " + shared_text),
        (12, "a" * 20_000),
    ]


def make_documents(spark, rows, extra_columns=()):
    """Build a DataFrame from (id, text[, source]) rows. Each extra column is filled with its own name."""
    rows = [(*row, "web")[:3] for row in rows]
    schema = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    df = spark.createDataFrame(pa.table(columns)).coalesce(3)
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in extra_columns))


def sample_texts(data_dir):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def sample_labels(data_dir, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


def collect_and_assert_preserved(result_df, input_rows):
    """Collect the result, asserting that column names are unique and input rows and extra columns are preserved."""
    result_rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(
        row[:2] for row in input_rows
    )
    assert all(row[name] == name for row in result_rows for name in CONFLICTING_COLUMNS)
    return result_rows
