"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each task stores the distinct pre-tokenized pieces of its texts as one linked list of symbols and indexes
adjacent pairs by merge rank. Merges are applied in ascending rank order, vectorized over all matching
positions, and newly formed pairs are added to the index. No shuffle is required.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.arrays import (
    DictionaryEncoder,
    TextArray,
    list_array,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_sums,
    slice_by_size,
    struct_array,
)
from cardflow.llm.frames import stream_udf, with_struct_fields
from cardflow.llm.pretokenizer import Pretokenizer
from cardflow.llm.tokenizer_files import read_tokenizer

_BLOCK_BYTES = 3 << 20
_TOKENS_PER_BLOCK = 1 << 19
_MAX_CACHE_BYTES = 16 << 20
_NONE = -1

# Byte-level vocabularies map these bytes to themselves, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model.

    Attributes:
        tokens: token bytes, indexed by token id.
        byte_ids: the token id of each byte value.
        merges: rows of (left id, right id, merged id), ordered by rank.
        specials: mapping from special token to token id.
    """

    tokens: TextArray
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[bytes, int]

    @staticmethod
    def load(tokenizer_file: str) -> Vocabulary:
        """Load a ``tokenizers`` file. Raises ``ValueError`` for anything other than plain byte-level BPE."""
        config = json.loads(read_tokenizer(tokenizer_file))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(non_printable, 256)
        )
        specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        tokens |= {token_id: content for content, token_id in specials.items()}

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        ).reshape(-1, 3)
        token_ranks = np.full(max(tokens) + 1, -1)
        np.maximum.at(token_ranks, merges[:, 2], np.arange(len(merges)))
        if (token_ranks[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
            raise ValueError("A merge uses a token that a later merge makes")
        byte_ids = np.array(
            [
                vocab[chr(code_point)]
                for code_point in sorted(byte_decoder, key=byte_decoder.get)
            ]
        )
        token_bytes = TextArray.of(
            [tokens.get(token_id, b"") for token_id in range(len(token_ranks))]
        )
        return Vocabulary(token_bytes, byte_ids, merges, specials)

    def encode(self, text: Column | str) -> Column:
        """Encode text, including special tokens, to ids. Null is treated as empty and invalid UTF-8 is replaced."""
        return stream_udf(self.encode_batches, "array<int>")(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text, skipping unknown ids. Null is treated as empty and invalid UTF-8 is replaced."""
        return stream_udf(self.decode_batches, "string")(ids)

    def round_trip(self, text: Column | str, keep_ids: bool = False) -> Column:
        """Encode and then decode text in a single Python worker.

        Returns a struct of ``n_tokens``, ``ids_sha256`` (over the ids as little-endian 32-bit integers),
        ``decoded_sha256`` and, if ``keep_ids`` is set, ``token_ids``.
        """
        schema = (
            "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
            + ", token_ids array<int>" * keep_ids
        )
        return stream_udf(partial(self._digest_batches, keep_ids), schema)(
            self.encode(text)
        )

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        encoder = _Encoder(self)
        for batch in batches:
            if encoder.pieces.entries.nbytes > _MAX_CACHE_BYTES:
                encoder = _Encoder(self)
            yield from encoder.encode(TextArray.of(batch))

    def decode_batches(
        self, batches: Iterator[pa.ListArray]
    ) -> Iterator[pa.StringArray]:
        for block in _iter_blocks(batches):
            yield pa.array(self._decode(block), pa.string())

    def _decode(self, block: pa.ListArray) -> list[str]:
        ids = block.flatten().fill_null(_NONE).to_numpy()
        tokens = TextArray.of(
            self.tokens.to_arrow().take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
            )
        )
        offsets = tokens.offsets[list_offsets(block)]
        return [
            str(tokens.data[start:stop], "utf-8", "replace")
            for start, stop in pairwise(offsets)
        ]

    def _digest_batches(
        self, keep_ids: bool, batches: Iterator[pa.ListArray]
    ) -> Iterator[pa.StructArray]:
        for block in _iter_blocks(batches):
            ids, offsets = block.flatten().to_numpy().astype("<u4"), list_offsets(block)
            yield struct_array(
                n_tokens=np.diff(offsets),
                ids_sha256=pa.array(
                    [
                        hashlib.sha256(ids[start:stop]).hexdigest()
                        for start, stop in pairwise(offsets)
                    ]
                ),
                decoded_sha256=pa.array(
                    [
                        hashlib.sha256(text.encode()).hexdigest()
                        for text in self._decode(block)
                    ]
                ),
                **({"token_ids": block} if keep_ids else {}),
            )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column by encoding ``text`` with ``Vocabulary.encode``."""
    return docs.withColumn("token_ids", vocabulary.encode("text"))


def audit_round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep_ids: bool = False
) -> DataFrame:
    """Encode and decode each row's text, and add the ``Vocabulary.round_trip`` fields as columns."""
    return with_struct_fields(docs, vocabulary.round_trip("text", keep_ids))


class PairIndex:
    """Linked lists of symbols, one per piece, with an index from merge rank to pair positions.

    Uses lazy deletion: an entry stays indexed when a neighbor changes, and is dropped when its rank is processed.
    """

    def __init__(self, pieces: TextArray, vocabulary: Vocabulary, ranks: pd.Index):
        self._merges = vocabulary.merges
        self._ranks = ranks
        self._offsets = pieces.offsets
        # The last slot is a sentinel that both ends of every piece link to.
        self._symbols = np.append(vocabulary.byte_ids[pieces.data], _NONE)
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[pieces.offsets - 1] = self._previous[pieces.offsets] = _NONE
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(pieces.data), _TOKENS_PER_BLOCK):
            self._file(positions[start : start + _TOKENS_PER_BLOCK])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the flattened token ids and the token count per piece."""
        while self._active:
            self._merge(heapq.heappop(self._active))
        is_token = self._symbols != _NONE
        return self._symbols[is_token].astype(np.int32), run_sums(
            is_token, self._offsets
        )

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by merge rank."""
        ranks = self._ranks.get_indexer(
            _pair_keys(self._symbols[positions], self._symbols[self._next[positions]])
        )
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        offsets = run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank != _NONE:
                if rank not in self._positions:
                    heapq.heappush(self._active, rank)
                self._positions.setdefault(rank, []).append(positions[start:stop])

    def _merge(self, rank: int) -> None:
        left_id, right_id, merged_id = self._merges[rank].tolist()
        left_pos = np.concatenate(self._positions.pop(rank))
        left_pos = left_pos[
            (self._symbols[left_pos] == left_id)
            & (self._symbols[self._next[left_pos]] == right_id)
        ]
        if not len(left_pos):
            return
        if left_id == right_id:
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            left_pos = np.sort(left_pos)
            run_bounds = np.flatnonzero(
                np.concatenate(
                    [[True], self._next[left_pos[:-1]] != left_pos[1:], [True]]
                )
            )
            left_pos = left_pos[concat_ranges(0, np.diff(run_bounds)) % 2 == 0]

        right_pos = self._next[left_pos]
        self._symbols[left_pos], self._symbols[right_pos] = merged_id, _NONE
        self._next[left_pos] = self._next[right_pos]
        self._previous[self._next[left_pos]] = left_pos
        prev_pos = self._previous[left_pos]
        self._file(pd.unique(np.concatenate([left_pos, prev_pos])))


class _Encoder:
    """Per-task encoder that caches the token ids of each distinct piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks = pd.Index(
            _pair_keys(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        )
        self._pretokenizer = Pretokenizer(vocabulary.specials)
        self.pieces = DictionaryEncoder()
        self.pieces.number(pa.array(list(vocabulary.specials), pa.binary()))
        self._ids = pa.array(
            [[token_id] for token_id in vocabulary.specials.values()],
            pa.list_(pa.int32()),
        )

    def encode(self, texts: TextArray) -> Iterator[pa.ListArray]:
        pretokenized = map(self._pretokenizer.split, texts.blocks(_BLOCK_BYTES))
        blocks = [
            (self.pieces.number(spans.to_arrow()), spans.offsets)
            for spans in pretokenized
        ]
        for new_pieces in TextArray.of(self.pieces.entries[len(self._ids) :]).blocks(
            _BLOCK_BYTES
        ):
            ids, counts = PairIndex(
                new_pieces, self._vocabulary, self._ranks
            ).merge_all()
            self._ids = pa.concat_arrays(
                [self._ids, list_array(lengths_to_offsets(counts), ids)]
            )
        for piece_indices, offsets in blocks:
            id_lists = self._ids.take(piece_indices)
            yield list_array(id_lists.offsets.to_numpy()[offsets], id_lists.values)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << 32 | right


def _iter_blocks(batches: Iterator[pa.ListArray]) -> Iterator[pa.ListArray]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(list_offsets(batch), _TOKENS_PER_BLOCK)
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
        "ignore_merges",
    )
    flags = [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    is_byte_level = pretokenizer.get("type") == "ByteLevel" and pretokenizer.get(
        "use_regex", True
    )
    unsupported = [
        config["normalizer"],
        pretokenizer.get("add_prefix_space"),
        *map(model.get, options),
        *flags,
    ]
    if model["type"] != "BPE" or not is_byte_level or any(unsupported):
        raise ValueError(
            "Only byte-level BPE without normalization, prefixes or suffixes is supported"
        )
