"""Document quality filtering: two fixed base rules, then an isolation forest on the rule statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.arrays import (
    Spans,
    TextArray,
    offsets_to_run_ids,
    run_sums,
    is_utf8_start,
    struct_array,
)
from cardflow.llm.frames import (
    Workspace,
    bounded_sample,
    map_texts,
    stream_udf,
    with_struct_fields,
)
from cardflow.llm.isolation_forest import IsolationForest
from cardflow.llm.labels import resolve_labels
from cardflow.operators.joins import lookup

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Anomaly score above which a document is rejected when the labels are insufficient for calibration.
DEFAULT_THRESHOLD = 0.8

_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)
_MIN_SPREAD = 0.02
_SCORE_BINS = 1000
_STATISTICS_BLOCK_BYTES = 1 << 18


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add text statistics to each row. All are 0 if the text is null or has no words.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with
    a word), ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words`` (words in repeated
    trigrams). Lines and trigrams are compared by 64-bit hashes.
    """
    return with_struct_fields(
        docs,
        map_texts(_compute_statistics, _STATISTICS_SCHEMA, _STATISTICS_BLOCK_BYTES),
    )


def materialize_rule_statistics(docs: DataFrame) -> DataFrame:
    """Materialize only ``doc_id`` and the statistics, so that fitting and scoring share one scan of the texts."""
    return Workspace(docs.sparkSession).materialize(
        with_rule_statistics(docs.select("doc_id", "text")).drop("text")
    )


@dataclass(frozen=True)
class QualityModel:
    """Rejects documents that fail a base rule or whose anomaly score exceeds the threshold."""

    forest: IsolationForest | None
    threshold: float = DEFAULT_THRESHOLD

    @staticmethod
    def fit(
        statistics: DataFrame,
        labels: DataFrame,
        sample_rows: int = 25_600,
        seed: int = 0,
    ) -> QualityModel:
        """Fit on the documents that pass the base rules, using ``labels`` of ``doc_id`` and ``quality``.

        The forest is trained on at most ``sample_rows`` documents labeled 1, or on any passing documents if
        fewer than two have that label. If fewer than two pass, every score is 0. The threshold minimizes
        misclassifications over all labeled passing documents, or is the default if either class is missing.
        """
        passing = statistics.where(~_fails_base_rules()).select("doc_id", *STATISTICS)
        labeled = lookup(passing, resolve_labels(labels, "quality"), "doc_id", "inner")
        for training_data in (labeled.where("label = 1"), passing):
            sample = bounded_sample(training_data, sample_rows, seed).toArrow()
            if len(sample) > 1:
                forest = IsolationForest.fit(
                    _extract_features(sample.to_struct_array().combine_chunks()),
                    seed=seed,
                )
                scored = labeled.select("label", _anomaly_column(forest).alias("score"))
                return QualityModel(forest, _calibrate_threshold(scored))
        return QualityModel(None)

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly`` and ``kept`` to the statistics. Identical texts get identical results."""
        return self._decide(
            statistics.withColumn("anomaly", _anomaly_column(self.forest))
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, unchanged. Scans the texts once and requires no shuffle."""
        statistics_and_score = map_texts(
            partial(_compute_statistics_and_score, self.forest),
            f"{_STATISTICS_SCHEMA}, anomaly double",
            _STATISTICS_BLOCK_BYTES,
        )
        scored = with_struct_fields(
            docs.select(F.struct("*").alias("row"), "text"), statistics_and_score
        )
        return self._decide(scored).where("kept").select("row.*")

    def _decide(self, scored: DataFrame) -> DataFrame:
        passes_filter = ~_fails_base_rules() & (F.col("anomaly") <= self.threshold)
        return with_struct_fields(
            scored,
            F.struct(
                _fails_base_rules().alias("base_failed"), passes_filter.alias("kept")
            ),
        )


def _fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _extract_features(statistics: pa.StructArray) -> np.ndarray:
    """Return the mean word length and the symbol, duplicate-line and repeated-word ratios."""
    words, characters, symbols, lines, dup_lines, repeats = (
        statistics.field(name).to_numpy() for name in STATISTICS
    )
    ratios = (
        (characters, words),
        (symbols, characters),
        (dup_lines, lines),
        (repeats, words),
    )
    return np.column_stack(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in ratios]
    )


def _score_anomalies(
    forest: IsolationForest | None, statistics: pa.StructArray
) -> pa.Array:
    return pa.array(
        forest.score(_extract_features(statistics), _MIN_SPREAD)
        if forest
        else np.zeros(len(statistics))
    )


def _anomaly_column(forest: IsolationForest | None) -> Column:
    return stream_udf(partial(map, partial(_score_anomalies, forest)), "double")(
        F.struct(*STATISTICS)
    )


def _calibrate_threshold(scored: DataFrame) -> float:
    """Return the median of the thresholds that maximize accuracy on a histogram of all labeled scores."""
    histogram = np.zeros((2, _SCORE_BINS + 1), np.int64)
    for label, bin_idx, count in (
        scored.groupBy("label", F.ceil(F.col("score") * _SCORE_BINS)).count().collect()
    ):
        histogram[label, bin_idx] = count
    if not histogram.any(axis=1).all():
        return DEFAULT_THRESHOLD
    false_positives, true_positives = histogram.cumsum(axis=1)
    best_bins = np.flatnonzero(
        true_positives - false_positives == (true_positives - false_positives).max()
    )
    return int(best_bins[len(best_bins) // 2]) / _SCORE_BINS


def _compute_statistics_and_score(
    forest: IsolationForest | None, texts: TextArray
) -> pa.StructArray:
    statistics = _compute_statistics(texts)
    return struct_array(
        **dict(zip(STATISTICS, statistics.flatten())),
        anomaly=_score_anomalies(forest, statistics),
    )


def _compute_statistics(texts: TextArray) -> pa.StructArray:
    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, texts.offsets))

    words = texts.words()
    lines = texts.spans(texts.data != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate_line = (
        has_word & pd.Index(_salt_hashes_by_text(lines.hashes(), lines)).duplicated()
    )
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    n_continuation_bytes = count_per_text(np.flatnonzero(~is_utf8_start(texts.data)))
    return struct_array(
        n_words=words.counts,
        word_chars=np.maximum(
            run_sums(words.ends - words.starts, words.offsets) - n_continuation_bytes,
            words.counts,
        ),
        n_symbols=count_per_text(np.flatnonzero(is_symbol)),
        n_lines=count_per_text(lines.starts[has_word]),
        n_dup_lines=count_per_text(lines.starts[is_duplicate_line]),
        n_repeat_words=count_per_text(words.starts[_repeated_run_mask(words)]),
    )


def _repeated_run_mask(words: Spans) -> np.ndarray:
    hashes = _salt_hashes_by_text(words.hashes(), words)
    text_ids = offsets_to_run_ids(words.offsets)
    trigram_hashes = (
        hashes[:-2] * 0x9E3779B97F4A7C15 + hashes[1:-1]
    ) * 0x9E3779B97F4A7C15 + hashes[2:]
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    repeated_starts = starts[pd.Index(trigram_hashes[starts]).duplicated(keep=False)]
    mask = np.zeros(len(hashes), bool)
    mask[repeated_starts] = mask[repeated_starts + 1] = mask[repeated_starts + 2] = True
    return mask


def _salt_hashes_by_text(hashes: np.ndarray, spans: Spans) -> np.ndarray:
    """Salt hashes with the text index so that identical spans match only within the same text."""
    return hashes + offsets_to_run_ids(spans.offsets).view(np.uint64)
