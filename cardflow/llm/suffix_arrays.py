"""Sparse suffix arrays and the per-shard tiered index used by ``suffix_dedup`` tasks.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer: the position with
the lowest hash among those that leave room for a *seed* within the window. Equal windows have equal
anchors and seeds, so only suffixes starting at anchors need sorting (Grabowski and Raniszewski, "Sampling
the Suffix Array with Minimizers", 2015). Each suffix stores the bytes of all windows anchored at it, so
matches are verified byte for byte without rereading the source texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from cardflow.llm.arrays import (
    TextArray,
    sliding_uint64,
    offsets_to_run_ids,
    run_offsets,
    mix64,
)

# Column indices of location and span arrays. VARIANT distinguishes different texts that share an id.
DOC_ID, VARIANT, START, LENGTH = range(4)

_STRIDE = 1 << 17


@dataclass(frozen=True)
class MatchConfig:
    """Minimum match length in bytes and derived sizes. The seed length trades index size for selectivity."""

    match: int

    def __post_init__(self):
        if not 9 <= self.match <= 255:
            raise ValueError("The shortest match must have 9 to 255 bytes")

    @property
    def seed(self) -> int:
        return max(8, self.match * 2 // 5)

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.match - self.seed

    @property
    def width(self) -> int:
        return self.match + self.reach + 2


@dataclass(frozen=True)
class Anchors:
    """Anchor positions ``at`` in ``data``, each covering the windows that start from ``first`` to ``last``.

    ``row`` is the index of the containing text and ``origin`` is that text's start offset, which is
    negative if the text begins before ``data``.
    """

    data: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    origin: np.ndarray

    def take(self, selection: np.ndarray) -> Anchors:
        columns = (self.at, self.first, self.last, self.row, self.origin)
        return Anchors(self.data, *(column[selection] for column in columns))

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the substrings of ``data`` at ``starts``. ``length`` must be at least 8."""
        words = sliding_uint64(self.data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, length, 8):
            hashes = mix64(hashes + words[starts + min(offset, length - 8)])
        return hashes.view(np.int64)


def find_anchors(texts: TextArray, geometry: MatchConfig) -> Iterator[Anchors]:
    """Yield the anchors of all windows contained in a single text, scanning in bounded-size blocks."""
    for block_start in range(0, len(texts.data) - geometry.match + 1, _STRIDE):
        data = texts.data[block_start : block_start + _STRIDE + geometry.match - 1]
        minimizers = (
            sliding_uint64(data)[: len(data) - geometry.seed + 1] * 0x9E3779B97F4A7C15
        )
        minimizers &= 0xFFFFFFFF00000000
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        covered = 1
        while covered <= geometry.reach:
            step = min(covered, geometry.reach + 1 - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step

        runs = run_offsets(minimizers)
        bounds = texts.offsets - block_start
        positions = (minimizers[runs[:-1]] & 0xFFFFFFFF).view(np.int64)
        row = np.searchsorted(bounds, positions, "right") - 1
        first = np.maximum(runs[:-1], bounds[row])
        last = np.minimum(runs[1:] - 1, bounds[row + 1] - geometry.match)
        yield Anchors(data, positions, first, last, row, bounds[row]).take(
            first <= last
        )


def merge_intervals(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals per group. Returns sorted group ids, starts and ends."""
    starts = np.sort(group_ids << 32 | starts)
    ends = np.sort(group_ids << 32 | ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_first] >> 32,
        starts[is_first] & 0xFFFFFFFF,
        ends[np.roll(is_first, -1)] & 0xFFFFFFFF,
    )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document variant."""
    first_rows, group_ids = _factorize_pairs(
        np.unique(spans[:, DOC_ID], return_inverse=True)[1], spans[:, VARIANT]
    )
    group_ids, starts, ends = merge_intervals(
        group_ids, spans[:, START], spans[:, START] + spans[:, LENGTH]
    )
    return np.column_stack(
        [spans[first_rows[group_ids], :START], starts, ends - starts]
    )


@dataclass(frozen=True)
class Suffixes:
    """Anchored suffixes, which form a suffix array once sorted by ``merge``.

    Each row of ``records`` holds the bytes from the anchor onward, the preceding bytes reversed (both
    zero-padded), and the two lengths. The matching row of ``places`` holds the anchor's location. A location
    with a nonzero length represents a chain of overlapping occurrences, so periodic text needs few rows.
    """

    geometry: MatchConfig
    records: np.ndarray
    places: np.ndarray

    @staticmethod
    def at(anchors: Anchors, doc_keys: np.ndarray, geometry: MatchConfig) -> Suffixes:
        """Build the suffixes at the given anchors. ``doc_keys`` holds the id and variant of each text."""
        match, reach = geometry.match, geometry.reach
        n_after = anchors.last + match - anchors.at
        n_before = anchors.at - anchors.first
        records = np.empty((len(n_after), geometry.width), np.uint8)
        records[:, :match] = _extract_padded_rows(
            anchors.data, anchors.at, n_after, match
        )
        records[:, match:-2] = _extract_padded_rows(
            anchors.data[::-1], len(anchors.data) - anchors.at, n_before, reach
        )
        records[:, -2], records[:, -1] = n_after, n_before
        locations = np.column_stack(
            [doc_keys[anchors.row], anchors.at - anchors.origin, np.zeros_like(n_after)]
        )
        return Suffixes(geometry, records, locations)

    @staticmethod
    def concatenate(parts: Sequence[Suffixes]) -> Suffixes:
        records = [part.records for part in parts]
        locations = [part.places for part in parts]
        return Suffixes(
            parts[0].geometry, np.concatenate(records), np.concatenate(locations)
        )

    @staticmethod
    def merge(parts: Sequence[Suffixes]) -> Suffixes:
        combined = Suffixes.concatenate(parts)
        return combined.take(combined.order())

    @staticmethod
    def unpack(records: bytes, locations: bytes, geometry: MatchConfig) -> Suffixes:
        rows = np.frombuffer(zstandard.decompress(records), np.uint8).reshape(
            -1, geometry.width
        )
        return Suffixes(geometry, rows, unpack_locations(locations))

    @staticmethod
    def from_arrow(
        records: pa.BinaryArray, locations: pa.BinaryArray, geometry: MatchConfig
    ) -> Suffixes:
        """Deserialize and concatenate the parts produced by ``to_arrow``."""
        rows = TextArray.of(records).data.reshape(-1, geometry.width)
        return Suffixes(
            geometry,
            rows,
            TextArray.of(locations).data.view(np.int64).reshape(len(rows), -1),
        )

    def to_arrow(self, offsets: np.ndarray) -> list[pa.BinaryArray]:
        """Serialize records and locations without compression, split at the given row offsets."""
        tables = (self.records, self.places.view(np.uint8))
        return [
            TextArray(table.ravel(), offsets * table.shape[1]).to_arrow()
            for table in tables
        ]

    def pack(self) -> tuple[bytes, bytes]:
        return zstandard.compress(self.records.tobytes(), 1), pack_locations(
            self.places
        )

    def __len__(self) -> int:
        return len(self.records)

    def take(self, rows: np.ndarray) -> Suffixes:
        return Suffixes(
            self.geometry,
            self.records.take(rows, axis=0),
            self.places.take(rows, axis=0),
        )

    def order(self) -> np.ndarray:
        """Return the lexicographic sort indices. NumPy's stable sort merges presorted runs without re-sorting."""
        return np.argsort(_as_sort_keys(self.records), kind="stable")

    def drop_copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows with no exact duplicate in an earlier document, and the spans of the rest."""
        runs = run_offsets(_as_equality_keys(self.records))
        doc_ids = self.places[:, DOC_ID]
        is_duplicate = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs)
        )
        n_after, n_before = self.records[is_duplicate, -2:].astype(np.int64).T
        return np.flatnonzero(~is_duplicate), _expand_spans(
            self.places[is_duplicate], n_before, n_after
        )

    def chain(self) -> tuple[np.ndarray, Suffixes]:
        """Collapse a text's equal suffixes whose windows overlap. Returns retained row indices and the result."""
        match = self.geometry.match
        starts = self.places[:, START]
        first_rows, group_ids = _factorize_pairs(
            offsets_to_run_ids(run_offsets(_as_equality_keys(self.records))),
            self.places[:, VARIANT],
        )
        group_ids, starts, ends = merge_intervals(
            group_ids, starts, starts + self.places[:, LENGTH] + match
        )
        chained = self.take(first_rows[group_ids])
        chained.places[:, START], chained.places[:, LENGTH] = (
            starts,
            ends - match - starts,
        )
        return first_rows[group_ids], chained

    def merge_scan(self, other: Suffixes) -> Suffixes:
        """Return the rows whose seed also occurs in the suffix array ``other`` (a semi join on seed)."""
        seed_len = self.geometry.seed
        keys = _as_sort_keys(self.records)
        seeds = _as_equality_keys(other.records[:, :seed_len])
        first_rows = run_offsets(seeds)[:-1]
        bounds = other.records.take(first_rows, axis=0)
        bounds[:, seed_len:] = 0
        low = np.minimum(np.searchsorted(keys, _as_sort_keys(bounds)), len(keys) - 1)
        matched = np.flatnonzero(
            _as_equality_keys(self.records.take(low, axis=0)[:, :seed_len])
            == seeds[first_rows]
        )
        bounds = bounds.take(matched, axis=0)
        bounds[:, seed_len:] = 255
        deltas = np.zeros(len(keys) + 1, np.int8)
        deltas[low[matched]] += 1
        deltas[np.searchsorted(keys, _as_sort_keys(bounds), "right")] -= 1
        return self.take(np.flatnonzero(np.cumsum(deltas, dtype=np.int8)))

    def repeats(self) -> np.ndarray:
        """Return the spans of all windows that also occur in a document with a smaller id."""
        group_sizes = np.diff(
            run_offsets(_as_equality_keys(self.records[:, : self.geometry.seed]))
        )
        candidates = self.take(np.flatnonzero(np.repeat(group_sizes > 1, group_sizes)))
        rows, duplicate_spans = candidates.drop_copies()
        distinct = candidates.take(rows)

        # Prefilter by LCP: few suffixes match others far enough in both directions to share a window.
        lcp_after, lcp_before, rank = distinct._agreements()
        max_match = (
            np.maximum(lcp_after[:-1], lcp_after[1:])
            + np.maximum(lcp_before[:-1], lcp_before[1:])[rank]
        )
        partial_spans = distinct.take(
            np.flatnonzero(max_match >= self.geometry.match)
        )._repeated_windows()
        return merge_spans(np.concatenate([duplicate_spans, *partial_spans]))

    def _agreements(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the LCP arrays of the suffixes and their sorted left contexts, and each row's left-context rank."""
        left_contexts = self.records[:, self.geometry.match : -2]
        order = np.argsort(_as_sort_keys(left_contexts), kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return (
            _compute_lcp_array(self.records[:, : self.geometry.match]),
            _compute_lcp_array(left_contexts[order]),
            rank,
        )

    def _repeated_windows(self) -> Iterator[np.ndarray]:
        """Yield duplicate window spans. Windows are equal if they share an LCP interval on both sides of the anchor."""
        lcp_after, lcp_before, rank = self._agreements()
        for n_before in range(self.geometry.reach + 1):
            n_after = self.geometry.match - n_before
            rows = np.flatnonzero(
                (self.records[:, -2] >= n_after) & (self.records[:, -1] >= n_before)
            )
            first_rows, window_ids = _factorize_pairs(
                np.cumsum(lcp_after < n_after)[rows],
                np.cumsum(lcp_before < n_before)[rank[rows]],
            )
            doc_ids = self.places[rows, DOC_ID]
            min_doc_ids = doc_ids[first_rows]
            np.minimum.at(min_doc_ids, window_ids, doc_ids)
            yield _expand_spans(
                self.places[rows[doc_ids > min_doc_ids[window_ids]]], n_before, n_after
            )


@dataclass
class TieredSuffixIndex:
    """Suffix arrays of geometrically decreasing size, so each suffix is merged only log(n) times."""

    levels: list[Suffixes] = field(default_factory=list)

    def add(self, batch: Suffixes) -> np.ndarray:
        """Insert a suffix array and return the duplicate spans found, in both new and indexed documents."""
        spans = Suffixes.merge(
            [*(level.merge_scan(batch) for level in self.levels), batch]
        ).repeats()
        while self.levels and size_tier(self.levels[-1]) <= size_tier(batch):
            batch = Suffixes.merge([self.levels.pop(), batch])
            batch = batch.take(batch.drop_copies()[0])
        self.levels.append(batch)
        return spans


def size_tier(level: Suffixes) -> int:
    """Return a level's size tier, defined as the bit length of its row count."""
    return len(level).bit_length()


def pack_locations(locations: np.ndarray) -> bytes:
    """Compress each byte plane separately, since most planes are all zeros."""
    compressor = zstandard.ZstdCompressor(1).compressobj(locations.nbytes)
    planes = np.ascontiguousarray(np.ascontiguousarray(locations).view(np.uint8).T)
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + compressor.flush()


def unpack_locations(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(32, -1)
    return np.ascontiguousarray(planes.T).view(np.int64)


def _extract_padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8).take(lengths, axis=0)
    return rows


def _as_sort_keys(rows: np.ndarray) -> np.ndarray:
    """View each row of bytes as a single value for sorting and searching."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _as_equality_keys(rows: np.ndarray) -> np.ndarray:
    """View each row of bytes as a single value for equality comparison."""
    return rows.view(f"V{rows.shape[1]}")[:, 0]


def _compute_lcp_array(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent rows, padded with a 0 at each end."""
    differs = np.ones((len(rows) + 1, rows.shape[1] + 1), bool)
    differs[1:-1, :-1] = rows[1:] != rows[:-1]
    return differs.argmax(axis=1)


def _factorize_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign ids to distinct pairs of small integers. Returns each pair's first row index and each row's id."""
    return np.unique(major << 32 | minor, return_index=True, return_inverse=True)[1:]


def _expand_spans(
    locations: np.ndarray, n_before: np.ndarray | int, n_after: np.ndarray | int
) -> np.ndarray:
    return np.column_stack(
        [
            locations[:, :START],
            locations[:, START] - n_before,
            locations[:, LENGTH] + n_before + n_after,
        ]
    )
