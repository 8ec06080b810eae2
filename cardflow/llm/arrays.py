"""Flat NumPy views of Arrow columns for vectorized text processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [len(values) > 0]])
    )


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each run. Empty runs sum to 0."""
    nonempty_runs = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_runs])
    sums = np.zeros(len(offsets) - 1, nonempty_sums.dtype)
    sums[nonempty_runs] = nonempty_sums
    return sums


def slice_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Group consecutive runs into slices of at most ``max_size`` elements. An oversized run gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def is_utf8_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class TextArray:
    """Byte strings stored in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(values: pa.Array | list[bytes]) -> TextArray:
        """Create a view of string or binary values, treating nulls as empty."""
        array = pa.array(values, pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return TextArray(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> TextArray:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextArray(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def blocks(self, max_bytes: int = BLOCK_BYTES) -> Iterator[TextArray]:
        """Yield the texts in consecutive blocks to keep intermediate arrays small."""
        return (self[rows] for rows in slice_by_size(self.offsets, max_bytes))

    def lower(self) -> TextArray:
        """Return the texts with ASCII letters lowercased."""
        return TextArray(
            self.data | (self.data - 65 < 26).view(np.uint8) * 32, self.offsets
        )

    def spans(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        padded_mask = np.concatenate([[False], mask, [False]])
        is_boundary = padded_mask[1:] != padded_mask[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & padded_mask[1:])
        ends = np.flatnonzero(is_boundary & padded_mask[:-1])
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        return self.spans((self.data != 32) & (self.data - 9 > 4))


@dataclass(frozen=True)
class Spans:
    """Ordered, non-overlapping byte ranges of ``data``. The spans of text ``i`` start at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return (
            TextArray(self.data, boundaries)
            .to_arrow()
            .take(np.arange(1, len(boundaries) - 1, 2))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_span_ids = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_span_ids] - 1) >> 3
        span_ids = np.repeat(long_span_ids, tail_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_chunks = (
            chunks[self.starts[span_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        hashes[long_span_ids] += run_sums(
            mix64(tail_chunks + mix64(byte_offsets.view(np.uint64))),
            lengths_to_offsets(tail_chunk_counts),
        )
        return mix64(hashes + lengths.view(np.uint64))


class DictionaryEncoder:
    """Assigns integer IDs to distinct byte strings in order of first appearance."""

    def __init__(self):
        self.entries = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self.entries)

    def number(self, strings: pa.BinaryArray) -> np.ndarray:
        existing_count = len(self.entries)
        encoded = pa.concat_arrays([self.entries, strings]).dictionary_encode()
        self.entries = encoded.dictionary
        return encoded.indices.to_numpy()[existing_count:].copy()
