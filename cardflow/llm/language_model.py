"""Score documents with a GRU language model and a unigram baseline.

Each text is tokenized into ASCII-lowercased words followed by an end token. Tokens are identified by hash.

The network predicts a shortlist of frequent tokens individually and all other tokens by word shape. Within
a shape, probability is proportional to smoothed counts, with one extra entry for unseen tokens. The
vocabulary therefore covers the whole corpus and stays distributed: only the most frequent entries are sent
to tasks, and the rest are looked up with a join. This also keeps hot keys from skewing the join.
"""

from __future__ import annotations

import math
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
    lengths_to_offsets,
    run_sums,
    struct_array,
)
from cardflow.llm.frames import (
    Workspace,
    attach,
    document_key,
    stream_udf,
    with_struct_fields,
)
from cardflow.llm.gru import Network, Trainer
from cardflow.operators.joins import lookup

SMOOTHING = 0.5

# A token's lowest three bits encode its shape: twice the class of its last byte, plus one if it is non-ASCII.
_NUM_SHAPES = 8
_LAST_BYTE_CLASSES = (b".!?", b",;:", b"0123456789\"#$%&'()*+-/<=>@[\\]^_`{|}~")
_END_TOKEN = 0

# Bounds the number of candidate tokens in the single task that selects the most frequent ones.
_MIN_LEXICON_FREQUENCY = 1e-7

_TOKENIZE_BYTES = 1 << 18
_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        hidden: Dimension of the hidden state and embeddings.
        shortlist: Number of tokens that the network predicts individually.
        classes: Number of frequency classes that shortlist tokens are binned into.
        shipped_counts: Number of most frequent tokens whose counts are sent to tasks. Does not affect scores.
        averagings: Number of parameter averaging rounds, one per corpus shard. Each task trains a replica on its
            partition of the shard, and replicas are averaged before the next round. Every document is used once.
        rate: Initial learning rate, decayed linearly across rounds.
    """

    hidden: int = 16
    shortlist: int = 256
    classes: int = 8
    shipped_counts: int = 1 << 18
    averagings: int = 4
    rate: float = 0.02


@dataclass(frozen=True)
class Lexicon:
    """The subset of the vocabulary that is sent to tasks.

    Attributes:
        tokens, counts: The end token, then the most frequent tokens. The first ``shortlist`` are network symbols.
        shape_totals: Smoothed count totals per shape for tokens outside the shortlist, including unseen tokens.
    """

    tokens: np.ndarray
    counts: np.ndarray
    shortlist: int
    shape_totals: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. ``counts`` holds the training ``count`` per ``token`` (``tokens`` total, ``types`` distinct)."""

    counts: DataFrame
    tokens: int
    types: int
    lexicon: Lexicon
    network: Network

    @staticmethod
    def fit(
        docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> LanguageModel:
        """Count tokens and train on all rows, including duplicates. Empty input produces a uniform model."""
        texts = docs.select("text")
        partial_counts = texts.mapInArrow(_count_tokens, "token bigint, count bigint")
        counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        counts = Workspace(docs.sparkSession).materialize(counts)

        shape_counts = np.zeros((_NUM_SHAPES, 2), np.int64)
        for shape, *totals in (
            counts.groupBy(F.pmod("token", _NUM_SHAPES))
            .agg(F.sum("count"), F.count("*"))
            .collect()
        ):
            shape_counts[shape] = totals
        lexicon = _build_lexicon(counts, shape_counts, config)

        network = _init_network(lexicon, config)
        shard = F.pmod(F.xxhash64("text"), config.averagings)
        for shard_id in range(config.averagings):
            rate = config.rate * (1 - shard_id / config.averagings)
            network = _train(
                texts.where(shard == shard_id),
                network,
                lexicon.tokens[: lexicon.shortlist],
                rate,
            )
        return LanguageModel(
            counts, *shape_counts.sum(axis=0).tolist(), lexicon, network
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, and the log10 probabilities ``base_score`` and ``score``.

        ``n_known`` counts tokens seen in training. ``base_score`` uses only smoothed unigram counts. Null or
        empty text is treated as a single end token. Each row is scored on its own text, regardless of its id.
        """
        schema = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"
        scores = stream_udf(
            partial(_score_batches, self.network, self.lexicon), schema
        )("text")
        scored = with_struct_fields(
            docs.select(document_key().alias("key"), "text"), scores
        ).drop("text")
        scored = Workspace(docs.sparkSession).materialize(
            scored.withColumn("row", F.monotonically_increasing_id())
        )

        # Tokens missing from the lexicon were scored as unseen. Correct them using the full counts table.
        rare_counts = lookup(
            scored.select("row", F.explode("rare").alias("token")),
            self.counts,
            "token",
            "inner",
        )
        adjustment = F.sum(F.log10(F.col("count") / SMOOTHING + 1))
        corrections = rare_counts.groupBy("row").agg(
            F.count("*").alias("seen"), adjustment.alias("gain")
        )
        corrected = scored.join(corrections, "row", "left").fillna(0, ["seen", "gain"])
        log_normalizer = math.log10(self.tokens + SMOOTHING * (self.types + 1))
        doc_scores = corrected.select(
            "key",
            "n_tokens",
            F.expr("n_known + seen AS n_known"),
            (F.expr("base_score + gain") - F.col("n_tokens") * log_normalizer).alias(
                "base_score"
            ),
            F.expr("score + gain AS score"),
        )
        return attach(docs, document_key(), doc_scores.dropDuplicates(["key"]))


def tokenize(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the offsets that delimit each text."""
    words = texts.lower().words()
    shape_by_byte = np.zeros(256, np.int64)
    for byte_class, last_bytes in enumerate(_LAST_BYTE_CLASSES, 1):
        shape_by_byte[list(last_bytes)] = 2 * byte_class
    tokens = (
        words.hashes().view(np.int64) & -_NUM_SHAPES
        | shape_by_byte[texts.data[words.ends - 1]]
    )
    tokens[
        np.searchsorted(words.ends, np.flatnonzero(texts.data >= 0xC0), "right")
    ] |= 1
    return np.insert(tokens, words.offsets[1:], _END_TOKEN), lengths_to_offsets(
        words.counts + 1
    )


def _build_lexicon(
    counts: DataFrame, shape_counts: np.ndarray, config: TrainingConfig
) -> Lexicon:
    sort_keys = (F.col("token") != _END_TOKEN, F.desc("count"), "token")
    frequent = counts.where(
        (F.col("count") >= _MIN_LEXICON_FREQUENCY * shape_counts[:, 0].sum())
        | ~sort_keys[0]
    )
    top_tokens = (
        frequent.orderBy(*sort_keys)
        .limit(max(config.shipped_counts, config.shortlist))
        .toArrow()
    )
    tokens = top_tokens["token"].to_numpy()
    frequencies = top_tokens["count"].to_numpy()
    totals = shape_counts[:, 0] + SMOOTHING * (shape_counts[:, 1] + 1)
    np.subtract.at(
        totals,
        tokens[: config.shortlist] % _NUM_SHAPES,
        frequencies[: config.shortlist] + SMOOTHING,
    )
    if not len(tokens):
        tokens = np.array([_END_TOKEN])
        frequencies = np.array([0])
    return Lexicon(tokens, frequencies, min(config.shortlist, len(tokens)), totals)


def _init_network(lexicon: Lexicon, config: TrainingConfig) -> Network:
    """Initialize a network with shortlist classes balanced by square-root counts, plus one class per shape."""
    counts = lexicon.counts[: lexicon.shortlist] + SMOOTHING
    sqrt_cumsum = np.cumsum(np.sqrt(counts))
    boundaries = np.searchsorted(
        sqrt_cumsum, sqrt_cumsum[-1] * np.arange(config.classes) / config.classes
    )
    class_offsets = np.union1d(
        boundaries, lexicon.shortlist + np.arange(_NUM_SHAPES + 1)
    )
    return Network.untrained(
        class_offsets, np.concatenate([counts, lexicon.shape_totals]), config.hidden
    )


def _train(
    texts: DataFrame, network: Network, shortlist: np.ndarray, rate: float
) -> Network:
    """Train one replica per partition and average their parameters, weighted by token count."""
    replicas = texts.mapInArrow(
        partial(_train_replica, network, shortlist, rate),
        "tokens double, weights array<float>",
    )
    weights = replicas.select(
        "tokens", F.posexplode("weights").alias("position", "weight")
    )
    means = (
        weights.groupBy("position")
        .agg(F.expr("float(sum(tokens * weight) / sum(tokens)) AS mean"))
        .toArrow()
    )
    return (
        replace(network, weights=means.sort_by("position")["mean"].to_numpy())
        if len(means)
        else network
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in TextArray.of(batch["text"]).blocks(2 * _GROUP_BYTES):
            tokens = np.concatenate(
                [tokenize(block)[0] for block in group.blocks(_TOKENIZE_BYTES)]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )


def _symbols(tokens: np.ndarray, ranks: np.ndarray, shortlist: int) -> np.ndarray:
    return np.where(
        (ranks >= 0) & (ranks < shortlist),
        ranks,
        shortlist + (tokens & _NUM_SHAPES - 1),
    ).astype(np.int32)


def _train_replica(
    network: Network,
    shortlist: np.ndarray,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trainer = Trainer(network, rate)
    index = pd.Index(shortlist)
    n_tokens = 0.0
    for batch in batches:
        for group in TextArray.of(batch["text"]).blocks(_GROUP_BYTES):
            blocks = (tokenize(block)[0] for block in group.blocks(_TOKENIZE_BYTES))
            symbols = np.concatenate(
                [
                    _symbols(tokens, index.get_indexer(tokens), len(index))
                    for tokens in blocks
                ]
            )
            trainer.learn(symbols)
            n_tokens += len(symbols)
    if n_tokens:
        yield pa.record_batch(
            {"tokens": [n_tokens], "weights": [trainer.network.weights]}
        )


def _score_batches(
    network: Network, lexicon: Lexicon, batches: Iterator[pa.Array]
) -> Iterator[pa.StructArray]:
    index = pd.Index(lexicon.tokens)
    log_counts = np.log10(np.append(lexicon.counts, 0) + SMOOTHING)
    log_totals = np.concatenate(
        [np.zeros(lexicon.shortlist), np.log10(lexicon.shape_totals)]
    )

    def encode_block(block: TextArray) -> tuple[np.ndarray, ...]:
        tokens, offsets = tokenize(block)
        ranks = index.get_indexer(tokens)
        symbols = _symbols(tokens, ranks, lexicon.shortlist)
        token_log_counts = log_counts[ranks]
        rare_indices = np.flatnonzero(token_log_counts == log_counts[-1])
        in_shape_scores = run_sums(
            (token_log_counts - log_totals[symbols]) * (symbols >= lexicon.shortlist),
            offsets,
        )
        n_rare = np.diff(np.searchsorted(rare_indices, offsets))
        return (
            symbols,
            np.diff(offsets),
            run_sums(token_log_counts, offsets),
            in_shape_scores,
            tokens[rare_indices],
            n_rare,
        )

    for batch in batches:
        for group in TextArray.of(batch).blocks(_GROUP_BYTES):
            blocks = map(encode_block, group.blocks(_TOKENIZE_BYTES))
            symbols, n_tokens, base_scores, in_shape_scores, rare_tokens, n_rare = map(
                np.concatenate, zip(*blocks)
            )
            offsets = lengths_to_offsets(n_tokens)
            log_probs = run_sums(
                network.log_probabilities(symbols, offsets).astype(np.float64), offsets
            )
            yield struct_array(
                n_tokens=n_tokens,
                n_known=n_tokens - n_rare,
                base_score=base_scores,
                score=log_probs / math.log(10) + in_shape_scores,
                rare=list_array(lengths_to_offsets(n_rare), rare_tokens),
            )
