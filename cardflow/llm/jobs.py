"""Predefined corpus jobs over a directory of Parquet tables. Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import (
    bpe,
    mixing,
    near_duplicates,
    quality,
    suffix_dedup,
    token_counts,
)
from cardflow.llm.corpus import Corpus
from cardflow.llm.labels import held_out
from cardflow.llm.language_model import LanguageModel
from cardflow.llm.neighbors import NeighborGraph
from cardflow.llm.toxicity import ToxicityModel

SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
LANGUAGE_MODEL_FOLDS = 5
QUERY_ID_MODULUS = 20
NUM_NEIGHBORS = 20
TOXICITY_FOLDS = 3
TOXICITY_THRESHOLD = 0.7


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document when duplicate 50-byte spans are kept only in their first document."""
    deduplicated = suffix_dedup.remove_duplicate_spans(Corpus(spark, data_dir).texts)
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document for a corpus-sized mix with cyclic source weights 5, 2, 1."""
    docs = Corpus(spark, data_dir).read("documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = token_counts.count_tokens(
        Corpus(spark, data_dir).texts, COUNTING_TOKENIZER
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    corpus = Corpus(spark, data_dir)
    statistics = quality.materialize_rule_statistics(corpus.texts)
    classified = quality.QualityModel.fit(statistics, corpus.read("labels")).judge(
        statistics
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under GRU and unigram models trained on 80% of the corpus."""
    docs = Corpus(spark, data_dir).texts.withColumn(
        "held_out", held_out(LANGUAGE_MODEL_FOLDS)
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    scored = model.score(docs).withColumn(
        "train_tokens", F.lit(model.tokens).cast("bigint")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of each embedding whose id is divisible by 20, excluding self-matches."""
    embeddings = Corpus(spark, data_dir).read("embeddings")
    return NeighborGraph.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), NUM_NEIGHBORS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one retained from each group."""
    return near_duplicates.find_near_duplicates(Corpus(spark, data_dir).texts).drop(
        "text"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return bpe.audit_round_trip(
        Corpus(spark, data_dir).texts, bpe.Vocabulary.load(TRAINING_TOKENIZER)
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    corpus = Corpus(spark, data_dir)
    is_held_out = held_out(TOXICITY_FOLDS)
    scored = ToxicityModel.fit(
        corpus.texts, corpus.read("labels").filter(~is_held_out)
    ).score(corpus.texts)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
