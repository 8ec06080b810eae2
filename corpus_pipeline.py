"""Corpus pipeline: quality filtering, document and passage deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import bpe, mixing, near_duplicates, quality, suffix_dedup
from cardflow.llm.corpus import Corpus
from cardflow.llm.frames import Workspace
from cardflow.llm.jobs import SOURCE_WEIGHTS, TRAINING_TOKENIZER


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop anomalous documents and those that fail a fixed quality rule, including null or empty ones."""
    model = quality.QualityModel.fit(
        quality.materialize_rule_statistics(docs), Corpus(spark, sf_dir).read("labels")
    )
    return model.keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans found in earlier documents, respecting character boundaries. Drop documents left empty."""
    deduped_df = suffix_dedup.remove_duplicate_spans(
        docs.select(F.struct("*").alias("row"), "doc_id", "text"), whole_characters=True
    )
    text = F.col("kept_bytes").cast("string")
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("row"))
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_bytes")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ID."""
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token IDs, with digests of the IDs and the decoded text."""
    vocabulary = bpe.Vocabulary.load(TRAINING_TOKENIZER)
    return bpe.audit_round_trip(
        docs.select("doc_id", "text"), vocabulary, keep_ids=True
    ).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet for the next stage."""
    workspace = Workspace(spark)
    docs = Corpus(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, sf_dir))
    return docs
