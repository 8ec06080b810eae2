"""Document-level toxicity scoring with a factorization machine over hashed terms.

Terms are alphanumeric tokens with ASCII letters lowercased, plus their 4- and 6-byte prefixes, which
approximate stems. A term's value is the square root of its relative frequency, scaled by its association
with the label. The model also captures pairwise interactions, such as an insult with a group's name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.arrays import (
    TextArray,
    list_array,
    list_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
    mix64,
    struct_array,
)
from cardflow.llm.factorization_machine import FactorizationMachine, SparseRows
from cardflow.llm.frames import Workspace, bounded_sample, map_texts, with_struct_fields
from cardflow.llm.labels import resolve_labels

_STEM_BYTES = (4, 6)
_HASH_BITS = 31
_TEXT_BYTES = 1 << 18

# Smoothing added to a term's sum of squared values, so that rare terms count as weak evidence.
_PRIOR_SQUARE = 0.002
# Lower bound on the scale: a term that is uninformative alone may still matter in a pairwise interaction.
_MIN_SCALE = 0.6


@dataclass(frozen=True)
class TrainingLimits:
    """Caps on the training data and vocabulary that keep training cost independent of corpus size.

    Attributes:
        labeled_ids: maximum number of labeled documents, sampled by hash, used to compute term statistics.
        telling_terms, frequent_terms: number of terms selected by label association and by document frequency.
        entries: approximate number of document-term entries used to fit the model, sampled as whole documents.
    """

    labeled_ids: int = 30_000
    telling_terms: int = 16_384
    frequent_terms: int = 2_048
    entries: int = 3_000_000


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray
    scales: np.ndarray
    machine: FactorizationMachine

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        limits: TrainingLimits = TrainingLimits(),
        factors: int = 4,
    ) -> ToxicityModel:
        """Train on documents with a ``toxic`` label of 0 or 1 in ``labels``. If there are none, all scores are 0.5."""
        matched_labels = resolve_labels(labels, "toxic").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        with Workspace(docs.sparkSession) as workspace:
            sample = workspace.materialize(
                bounded_sample(matched_labels, limits.labeled_ids)
            )
            texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            term_vectors = map_texts(
                _build_term_vectors,
                "terms array<int>, values array<float>",
                _TEXT_BYTES,
            )
            examples = workspace.materialize(
                with_struct_fields(texts, term_vectors).drop("text")
            )

            positive_rate = examples.agg(
                (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
            ).first()[0]
            statistics = _select_terms(examples, positive_rate, limits, workspace)
            sample_fraction = limits.entries / max(
                int(statistics["documents"].sum()), 1
            )
            train_examples = examples.where(
                F.pmod(F.xxhash64("doc_id", F.lit(1)), 1 << 30)
                < sample_fraction * (1 << 30)
            )
            scaled = train_examples.mapInArrow(
                partial(_scale_examples, statistics, positive_rate), examples.schema
            )
            table = scaled.toArrow().sort_by("doc_id")

        rows = _to_sparse_rows(
            table["terms"].combine_chunks(), table["values"].combine_chunks()
        )
        machine = FactorizationMachine.fit(
            rows, table["label"].to_numpy(), len(statistics), factors
        )
        scales = _compute_term_scale(
            statistics["lift"].to_numpy(),
            statistics["square"].to_numpy(),
            positive_rate,
        )
        return ToxicityModel(statistics.index.to_numpy(), scales, machine)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] based only on each row's text. Null or empty text gets the model's base rate."""
        predict = partial(_predict, pd.Index(self.terms), self.scales, self.machine)
        return docs.withColumn("score", map_texts(predict, "double", _TEXT_BYTES))


def hash_terms(texts: TextArray) -> SparseRows:
    """Return each text's distinct hashed terms, weighted by the square root of their relative frequency."""
    lower = texts.lower()
    words = lower.spans(
        (lower.data > 127) | (lower.data - ord("a") < 26) | (lower.data - ord("0") < 10)
    )
    text_ids = [offsets_to_run_ids(words.offsets)]
    hashes = [words.hashes()]
    for length in _STEM_BYTES:
        has_prefix = words.ends - words.starts >= length
        text_ids.append(text_ids[0][has_prefix])
        hashes.append(
            mix64(
                replace(
                    words,
                    starts=words.starts[has_prefix],
                    ends=words.starts[has_prefix] + length,
                ).hashes()
            )
        )
    terms = (np.concatenate(hashes) >> 64 - _HASH_BITS).view(np.int64)
    keys, counts = np.unique(
        np.concatenate(text_ids) << _HASH_BITS | terms, return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _HASH_BITS)
    values = np.sqrt(counts / run_sums(counts, offsets)[keys >> _HASH_BITS])
    return SparseRows(
        (keys & (1 << _HASH_BITS) - 1).astype(np.int32),
        values.astype(np.float32),
        offsets,
    )


def _predict(
    index: pd.Index, scales: np.ndarray, machine: FactorizationMachine, texts: TextArray
) -> pa.Array:
    rows = _index_known_terms(hash_terms(texts), index)
    return pa.array(
        machine.predict(replace(rows, values=rows.values * scales[rows.features]))
    )


def _build_term_vectors(texts: TextArray) -> pa.StructArray:
    rows = hash_terms(texts)
    return struct_array(
        terms=list_array(rows.offsets, rows.features),
        values=list_array(rows.offsets, rows.values),
    )


def _to_sparse_rows(terms: pa.ListArray, values: pa.ListArray) -> SparseRows:
    return SparseRows(
        terms.flatten().to_numpy(), values.flatten().to_numpy(), list_offsets(terms)
    )


def _index_known_terms(rows: SparseRows, index: pd.Index) -> SparseRows:
    """Map terms to their positions in ``index``, dropping out-of-vocabulary terms."""
    positions = index.get_indexer(rows.features)
    in_vocab = positions >= 0
    return SparseRows(
        positions[in_vocab].astype(np.int32),
        rows.values[in_vocab],
        lengths_to_offsets(run_sums(in_vocab, rows.offsets)),
    )


def _select_terms(
    examples: DataFrame, share: float, limits: TrainingLimits, workspace: Workspace
) -> pd.DataFrame:
    """Select terms with their ``documents`` count and sums of value * centered label (``lift``) and value^2 (``square``)."""
    entries = examples.select(
        "label", F.inline(F.arrays_zip("terms", "values")).alias("term", "value")
    )
    term_stats = entries.groupBy("term").agg(
        F.count("*").alias("documents"),
        F.round(F.sum(F.col("value") * (F.col("label") - share)), 9).alias("lift"),
        F.round(F.sum(F.col("value") * F.col("value")), 9).alias("square"),
    )
    term_stats = workspace.materialize(term_stats.where("documents > 1"))
    association = F.abs("lift") / F.sqrt(F.col("square") + _PRIOR_SQUARE)
    predictive_terms = term_stats.orderBy(association.desc(), "term").limit(
        limits.telling_terms
    )
    frequent_terms = term_stats.orderBy(F.desc("documents"), "term").limit(
        limits.frequent_terms
    )
    return (
        predictive_terms.union(frequent_terms)
        .toArrow()
        .to_pandas()
        .drop_duplicates("term")
        .set_index("term")
        .sort_index()
    )


def _compute_term_scale(
    lift: np.ndarray, sum_squares: np.ndarray, share: float
) -> np.ndarray:
    """Return a scale that grows with the absolute z-score of each term's association with the label."""
    z_scores = np.abs(lift) / np.sqrt(
        (sum_squares + _PRIOR_SQUARE) * share * (1 - share)
    )
    return np.maximum(2 * (z_scores - 1), _MIN_SCALE)


def _scale_examples(
    statistics: pd.DataFrame, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scale each example with leave-one-out statistics to avoid target leakage."""
    lift = statistics["lift"].to_numpy()
    sum_squares = statistics["square"].to_numpy()
    for batch in batches:
        for start in range(0, len(batch), 256):
            doc_ids, labels, *term_vectors = batch.slice(start, 256).columns
            rows = _index_known_terms(_to_sparse_rows(*term_vectors), statistics.index)
            example_lift = (
                rows.values
                * (labels.to_numpy() - share)[offsets_to_run_ids(rows.offsets)]
            )
            scales = _compute_term_scale(
                lift[rows.features] - example_lift,
                sum_squares[rows.features] - rows.values**2,
                share,
            )
            columns = (rows.features, (rows.values * scales).astype(np.float32))
            yield pa.record_batch(
                [doc_ids, labels, *(list_array(rows.offsets, c) for c in columns)],
                batch.schema,
            )
