"""Exact token counts for documents of any length, using overlap resynchronization.

A tokenizer needs about 100 bytes of memory per input byte, so each text is encoded in overlapping chunks
with offsets. Tokens near a chunk's edges may be wrong. However, a tokenizer splits text into pre-tokens
from left to right and encodes each independently, so once two chunks share a pre-token boundary far
enough from their edges, their encodings match from there on. Counts are spliced at that boundary. If an
overlap contains no such boundary, it is doubled until it does.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardflow.llm.arrays import (
    DictionaryEncoder,
    Spans,
    TextArray,
    lengths_to_offsets,
    slice_by_size,
    is_utf8_start,
)
from cardflow.llm.frames import stream_udf, with_struct_fields
from cardflow.llm.tokenizer_files import read_tokenizer, resolve_tokenizer_path

_BLOCK_BYTES = 4 << 20
_LONG_RUN_BYTES = 128
_RUN_BYTES_PER_BATCH = 1 << 14
_MAX_CACHE_BYTES = 16 << 20

# Number of pre-tokens a chunk edge can affect, beyond the bytes of a truncated special token.
_UNSTABLE_BOUNDARY_PIECES = 3

# SentencePiece's replacement symbol for a space.
_SPACE_MARK = "\u2581"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = 1 << 15,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, matching the tokenizer library's count for the whole text.

    A ``.model`` file uses ``sentencepiece``, which treats special token strings as plain text. Other files
    use ``tokenizers``, which counts them as special tokens. No special tokens are added and nothing is
    truncated or padded. Null text is treated as empty, and invalid UTF-8 counts as replacement characters.
    Rows are processed independently, with no shuffle.
    """
    if chunk_bytes < 4 or overlap_bytes < 1:
        raise ValueError("A chunk needs at least 4 bytes, and an overlap 1")
    if resolve_tokenizer_path(tokenizer_file).suffix == ".model":
        new_encoder = partial(
            SentencePieceEncoder, resolve_tokenizer_path(tokenizer_file).read_bytes()
        )
    else:
        new_encoder = partial(OffsetEncoder, read_tokenizer(tokenizer_file))
    count_udf = stream_udf(
        partial(_count_batches, new_encoder, chunk_bytes, overlap_bytes), "bigint"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return with_struct_fields(
        docs,
        F.struct(
            n_bytes.alias("n_bytes"),
            count_udf(F.make_valid_utf8("text")).alias("n_tokens"),
        ),
    )


@dataclass(frozen=True)
class Chunk:
    """A byte range of a text, aligned to character boundaries."""

    text: np.ndarray
    start: int
    stop: int

    @staticmethod
    def cut(text: np.ndarray, start: int, stop: int) -> Chunk:
        return Chunk(
            text, _next_char_boundary(text, start), _next_char_boundary(text, stop)
        )


@dataclass(frozen=True)
class EncodedChunk:
    """Chunk-relative pre-token offsets, with cumulative token counts before each and after the last."""

    chunk: Chunk
    starts: np.ndarray
    tokens: np.ndarray

    def stable_boundaries(self, guard_bytes: int) -> np.ndarray:
        """Return the text offsets where a pre-token starts regardless of the content outside this chunk."""
        chunk = self.chunk
        starts = self.starts + self.chunk.start
        if chunk.start > 0:
            starts = starts[starts >= chunk.start + guard_bytes][
                _UNSTABLE_BOUNDARY_PIECES:
            ]
        if chunk.stop < len(chunk.text):
            starts = starts[starts <= chunk.stop - guard_bytes][
                :-_UNSTABLE_BOUNDARY_PIECES
            ]
        return starts

    def tokens_before(self, boundary: int) -> int:
        return int(
            self.tokens[self.starts.searchsorted(boundary - self.chunk.start)]
            - self.tokens[0]
        )


class OffsetEncoder:
    """Encodes chunks with the ``tokenizers`` library.

    If the tokenizer splits on whitespace and discards it, non-whitespace runs are independent, so the
    token count of each distinct short run is cached. This makes encoding several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.guard = max((len(content.encode()) for content in added_tokens), default=0)
        self._has_runs = self._drops_white_space() and all(
            content.split() == [content] for content in added_tokens
        )
        self._runs = DictionaryEncoder()
        self._run_tokens = np.zeros(0, np.int64)

    def encode(self, chunks: list[Chunk]) -> Iterator[EncodedChunk]:
        offsets = lengths_to_offsets([chunk.stop - chunk.start for chunk in chunks])
        for rows in slice_by_size(offsets, _BLOCK_BYTES):
            data = np.concatenate(
                [chunk.text[chunk.start : chunk.stop] for chunk in chunks[rows]]
            )
            texts = TextArray(
                data, offsets[rows.start : rows.stop + 1] - offsets[rows.start]
            )
            starts, counts = self._pieces(texts)
            cumulative_counts = lengths_to_offsets(counts)
            bounds = np.searchsorted(starts, texts.offsets).tolist()
            for chunk, chunk_offset, first, last in zip(
                chunks[rows], texts.offsets, bounds, bounds[1:]
            ):
                yield EncodedChunk(
                    chunk,
                    starts[first:last] - chunk_offset,
                    cumulative_counts[first : last + 1],
                )

    def _drops_white_space(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        probe = "a b\tc\nd\ve\ff\rg  h"
        pre_tokens = (
            pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(probe) if normalizer else probe
            )
            if pre_tokenizer
            else []
        )
        return [pre_token for pre_token, _ in pre_tokens] == probe.split()

    def _pieces(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's start offset and token count. A short run is treated as one pre-token."""
        runs = (
            texts.words()
            if self._has_runs
            else texts.spans(np.ones(len(texts.data), bool))
        )
        is_short = runs.ends - runs.starts < _LONG_RUN_BYTES
        short_runs = Spans(
            runs.data,
            runs.starts[is_short],
            runs.ends[is_short],
            lengths_to_offsets([is_short.sum()]),
        )
        results = [(short_runs.starts, self._count_runs(short_runs.to_arrow()))]
        for start, end in zip(runs.starts[~is_short], runs.ends[~is_short]):
            starts, counts = self._split_run(texts.data[start:end])
            results.append((start + starts, counts))
        starts, counts = map(np.concatenate, zip(*results))
        order = np.argsort(starts, kind="stable")
        return starts[order], counts[order]

    def _count_runs(self, runs: pa.BinaryArray) -> np.ndarray:
        if self._runs.entries.nbytes > _MAX_CACHE_BYTES:
            self._runs, self._run_tokens = DictionaryEncoder(), np.zeros(0, np.int64)
        run_ids = self._runs.number(runs)
        uncached_runs = self._runs.entries[len(self._run_tokens) :].cast(pa.string())
        counts = [self._run_tokens]
        for rows in slice_by_size(
            TextArray.of(uncached_runs).offsets, _RUN_BYTES_PER_BATCH
        ):
            encoding = self._tokenizer.encode(
                uncached_runs[rows].to_pylist(),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            counts.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64),
                    minlength=rows.stop - rows.start,
                )
            )
        self._run_tokens = np.concatenate(counts)
        return self._run_tokens[run_ids]

    def _split_run(self, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a long run into pre-tokens using its token offsets.

        Unicode normalization makes offsets imprecise and lets combining marks modify non-adjacent characters.
        A run not in NFC form is therefore treated as one pre-token, and no split is made at a combining mark.
        """
        text = run.tobytes().decode()
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        split_indices = []
        offsets = encoding.offsets
        word_ids = encoding.word_ids
        if unicodedata.is_normalized("NFC", text):
            for i in range(1, len(word_ids)):
                start = offsets[i][0]
                can_split = 0 < offsets[i - 1][1] <= start < len(
                    text
                ) and not unicodedata.combining(text[start])
                if can_split and word_ids[i] != word_ids[i - 1]:
                    split_indices.append(i)
        starts = np.flatnonzero(is_utf8_start(run))[
            [0, *(offsets[i][0] for i in split_indices)]
        ]
        return starts, np.diff([0, *split_indices, len(word_ids)])


class SentencePieceEncoder:
    """Encodes chunks with the ``sentencepiece`` library, which has no pre-tokenization step.

    Pre-tokens are inferred from *split points*: positions between two characters that are not adjacent in
    any vocabulary token. No token can span a split point, so each side is encoded independently. A chunk
    changed by the model's normalization is treated as one pre-token, since the encoded characters differ.
    """

    guard = 0

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        vocabulary = map(self._processor.id_to_piece, range(len(self._processor)))
        self._joined = {
            token[i : i + 2] for token in vocabulary for i in range(len(token) - 1)
        }

    def encode(self, chunks: list[Chunk]) -> Iterator[EncodedChunk]:
        for chunk in chunks:
            data = chunk.text[chunk.start : chunk.stop]
            text = data.tobytes().decode()
            offsets = self._processor.encode(text, out_type="offset_mapping")["offsets"]
            token_starts = [start for start, _ in offsets]
            split_points = self._seams(text, token_starts)
            starts = np.append(0, np.flatnonzero(is_utf8_start(data))[split_points])
            yield EncodedChunk(
                chunk,
                starts,
                np.concatenate(
                    [[0], np.searchsorted(token_starts, split_points), [len(offsets)]]
                ),
            )

    def _seams(self, text: str, token_starts: list[int]) -> list[int]:
        escaped = text.replace(" ", _SPACE_MARK)
        if self._processor.normalize(text) not in (escaped, _SPACE_MARK + escaped):
            return []
        candidates = (pos for pos in dict.fromkeys(token_starts) if 0 < pos < len(text))
        return [
            pos for pos in candidates if escaped[pos - 1 : pos + 1] not in self._joined
        ]


Encoder = OffsetEncoder | SentencePieceEncoder


def count_tokens_per_text(
    encoder: Encoder, texts: TextArray, chunk_bytes: int, overlap_bytes: int
) -> list[int]:
    """Return the number of tokens in each text."""
    chunks, chunk_counts = [], []
    for start, stop in zip(texts.offsets.tolist(), texts.offsets[1:].tolist()):
        text, chunk_starts = texts.data[start:stop], range(
            0, max(stop - start - overlap_bytes, 1), chunk_bytes
        )
        chunks += [
            Chunk.cut(text, pos, pos + chunk_bytes + overlap_bytes)
            for pos in chunk_starts
        ]
        chunk_counts.append(len(chunk_starts))
    encoded = encoder.encode(chunks)
    return [
        _count_across_chunks(encoder, islice(encoded, count), overlap_bytes)
        for count in chunk_counts
    ]


def _count_across_chunks(
    encoder: Encoder, chunks: Iterator[EncodedChunk], overlap_bytes: int
) -> int:
    """Count one text's tokens. Invariant: ``left`` matches the full text's encoding from ``position`` on."""
    left = next(chunks)
    position = 0
    total = 0
    overlap = overlap_bytes
    for right in chunks:
        right_bounds = right.stable_boundaries(encoder.guard)
        while left.chunk.stop < right.chunk.stop:
            left_bounds = left.stable_boundaries(encoder.guard)
            common = np.intersect1d(
                left_bounds[left_bounds >= max(position, right.chunk.start)],
                right_bounds,
                assume_unique=True,
            )
            if len(common):
                total += left.tokens_before(common[0]) - right.tokens_before(common[0])
                left = right
                position = common[0]
                overlap = overlap_bytes
            else:
                [left] = encoder.encode(
                    [
                        Chunk.cut(
                            left.chunk.text, left.chunk.start, left.chunk.stop + overlap
                        )
                    ]
                )
                overlap *= 2
    return total + left.tokens_before(left.chunk.stop)


def _next_char_boundary(text: np.ndarray, position: int) -> int:
    while 0 < position < len(text) and not is_utf8_start(text[position]):
        position += 1
    return min(position, len(text))


def _count_batches(
    new_encoder: Callable[[], Encoder],
    chunk_bytes: int,
    overlap_bytes: int,
    batches: Iterator[pa.Array],
) -> Iterator[pa.Array]:
    encoder = None
    for batch in batches:
        encoder = encoder or new_encoder()
        yield pa.array(
            count_tokens_per_text(
                encoder, TextArray.of(batch), chunk_bytes, overlap_bytes
            ),
            pa.int64(),
        )
