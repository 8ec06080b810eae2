"""Executor-side shingling, MinHash sketching, and pair comparison for ``near_duplicates``.

Comparisons follow BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search", 2012). Shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from cardflow.llm.arrays import (
    TextArray,
    list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    mix64,
    slice_by_size,
    struct_array,
)

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, signature binary, buckets array<bigint>"
)

_PAIRS_PER_BATCH = 1 << 16
_TILE_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH accuracy settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity, as a percentage, for two shingle sets to match.
        miss_probability: Probability that a pair exactly at the threshold shares no band. Also bounds
            the posterior probability that a pruned pair meets the threshold.
        band_size: Number of hashes per band.
        batch_size: Number of hashes compared between pruning checks.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_probability: float = 1e-6
    band_size: int = 5
    batch_size: int = 32

    def __post_init__(self):
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The similarity and the miss probability must lie strictly between none and all"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-((self.percent / 100) ** self.band_size))
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    def checkpoints(self) -> list[tuple[slice, int]]:
        """Return each batch of hashes with the minimum cumulative matches a pair needs to avoid pruning.

        Under a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above the threshold t equals P(Binomial(n + 1, t) <= m).
        """
        boundaries = [*range(0, self.hashes, self.batch_size), self.hashes]
        threshold = self.percent / 100
        error_budget = self.miss_probability / (len(boundaries) - 1)
        checkpoints = []
        for start, stop in pairwise(boundaries):
            posterior = accumulate(
                _binomial_pmf(stop + 1, matches, threshold) for matches in range(stop)
            )
            checkpoints.append(
                (slice(start, stop), sum(mass < error_budget for mass in posterior))
            )
        return checkpoints

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted sets meet the Jaccard similarity threshold."""
        intersection_size = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def build_shingle_sets(texts: TextArray, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. Texts under ``width`` words yield one, or none if no words."""
    words = texts.lower().words()
    offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingles *= 0x9E3779B97F4A7C15
        shingles += padded[shift : shift + len(shingles)]
    shingles = mix64(shingles)

    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(offsets.tolist(), counts.tolist())
    )
    return [values[run_offsets(values)[:-1]] for values in sorted_shingles]


def shingle_lists(width: int, texts: TextArray) -> pa.ListArray:
    """Return the shingle sets as Arrow lists of signed integers."""
    sets = build_shingle_sets(texts, width)
    return list_array(
        lengths_to_offsets([len(values) for values in sets]),
        np.concatenate(sets).view(np.int64),
    )


def sketch(similarity: SimilarityConfig, texts: TextArray) -> pa.StructArray:
    """Compute each shingle set's 128-bit fingerprint, signature (one byte per MinHash), and LSH band buckets."""
    sets = build_shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(values) for values in sets], np.int64)
    values = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]

    multipliers = (
        mix64(np.arange(1, similarity.hashes + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    permuted = np.empty_like(values)
    minhashes = np.zeros((similarity.hashes, len(texts)), np.uint64)
    minhashes[:, sizes > 0] = [
        np.minimum.reduceat(np.multiply(values, m, out=permuted), starts)
        for m in multipliers
    ]

    buckets = mix64(np.arange(1, similarity.bands + 1, dtype=np.uint64))[:, None]
    for band_row in range(similarity.band_size):
        buckets = mix64(buckets + minhashes[band_row :: similarity.band_size])
    row_offsets = np.arange(len(texts) + 1)
    return struct_array(
        n_shingles=sizes,
        fingerprint=pa.array(
            [xxhash.xxh3_128_digest(values) for values in sets], pa.binary()
        ),
        signature=TextArray(
            mix64(minhashes).T.astype(np.uint8).ravel(), row_offsets * similarity.hashes
        ).to_arrow(),
        buckets=list_array(
            row_offsets * similarity.bands, buckets.T.ravel().view(np.int64)
        ),
    )


def screen_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep rows that belong to at least one candidate pair in their tile after signature pruning."""
    checkpoints = similarity.checkpoints()
    for batch in _rebatch_by_tile(batches):
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _filter_candidate_pairs(batch, checkpoints):
            is_candidate[left] = is_candidate[right] = True
        yield batch.select(["tile", "side", "band", "node", "component"]).filter(
            is_candidate
        )


def confirm_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs on their full shingle sets and yield only the edges needed to merge their components."""
    checkpoints = similarity.checkpoints()
    for batch in _rebatch_by_tile(batches):
        blocks = TextArray.of(batch["text"]).blocks()
        sets = [
            values
            for block in blocks
            for values in build_shingle_sets(block, similarity.shingle_words)
        ]
        component_ids = batch["component"].to_numpy().copy()
        edges = []
        for left, right in _filter_candidate_pairs(batch, checkpoints):
            for i, j in zip(left.tolist(), right.tolist()):
                if component_ids[i] != component_ids[j] and similarity.links(
                    sets[i], sets[j]
                ):
                    low, high = sorted((component_ids[i], component_ids[j]))
                    component_ids[component_ids == high] = low
                    edges.append((high, low))
        high_ids, low_ids = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"high": high_ids, "low": low_ids})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into small batches without splitting a tile. The input must be sorted by tile."""
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), _TILE_ROWS_PER_BATCH):
            rows = pa.concat_batches(
                [*buffered, batch.slice(start, _TILE_ROWS_PER_BATCH)]
            )
            last_tile_start = run_offsets(rows["tile"].to_numpy())[-2]
            if last_tile_start:
                yield rows.slice(0, last_tile_start)
            buffered = [rows.slice(last_tile_start)]
    yield from buffered


def _filter_candidate_pairs(
    batch: pa.RecordBatch, checkpoints: list[tuple[slice, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's pairs that are in different components, share no earlier band, and pass every checkpoint.

    Rows on side -1 are paired with rows on side 1. Rows on side 0 are paired with each other.
    """
    tile_ids = offsets_to_run_ids(run_offsets(batch["tile"].to_numpy()))
    row_indices = np.arange(len(batch))
    sort_keys = 4 * tile_ids + batch["side"].to_numpy()
    right_starts = np.maximum(row_indices + 1, np.searchsorted(sort_keys, 4 * tile_ids))
    n_pairs = np.searchsorted(sort_keys, 4 * tile_ids + 2) - right_starts

    component_ids = batch["component"].to_numpy()
    bands = batch["band"].to_numpy()
    signatures = TextArray.of(batch["signature"]).data.reshape(len(batch), -1)
    buckets = batch["buckets"].flatten().to_numpy().reshape(len(batch), -1)
    for chunk in slice_by_size(lengths_to_offsets(n_pairs), _PAIRS_PER_BATCH):
        left = np.repeat(row_indices[chunk], n_pairs[chunk])
        right = concat_ranges(right_starts[chunk], n_pairs[chunk])
        matches = np.zeros(len(left), np.int64)
        is_candidate = component_ids[left] != component_ids[right]
        for hashes, min_matches in checkpoints:
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate] + np.count_nonzero(
                signatures[left, hashes] == signatures[right, hashes], axis=1
            )
            is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        is_first_shared_band = (buckets[left] == buckets[right]).argmax(
            axis=1
        ) >= bands[left]
        yield left[is_first_shared_band], right[is_first_shared_band]


def _binomial_pmf(n: int, k: int, p: float) -> float:
    return math.exp(
        math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
