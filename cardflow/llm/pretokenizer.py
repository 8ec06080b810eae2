r"""Vectorized pre-tokenization for byte-level BPE.

Texts are split on special tokens, and the text between them is split into the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each match boundary depends on only a few adjacent characters, so all can be found with array operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from cardflow.llm.arrays import Spans, TextArray, concat_ranges, is_utf8_start

_LETTER, _NUMBER, _OTHER, _SPACE, _UNKNOWN = range(5)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class Pretokenizer:
    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._classify(np.arange(256))

    def split(self, texts: TextArray) -> Spans:
        """Split texts into pre-token spans. The texts must be valid UTF-8."""
        data = texts.data
        char_classes = self._kind_of_bytes(texts.data)
        special_starts, special_ends = self._find_specials(texts)
        # Matches never cross a hard boundary: the start or end of a text or special token.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = is_boundary[special_starts] = is_boundary[
            special_ends
        ] = True
        is_split = is_boundary.copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

        # The last whitespace before other characters is its own pre-token, or their prefix if it is a plain space.
        follows_space = (
            np.flatnonzero(
                (char_classes[:-1] == _SPACE)
                & (char_classes[1:] != _SPACE)
                & ~is_boundary[1:-1]
            )
            + 1
        )
        last_space = follows_space - 1
        is_split[follows_space] = data[last_space] != ord(" ")
        multibyte_idx = np.flatnonzero(data[last_space] > 127)
        for _ in range(2):
            last_space[multibyte_idx] -= ~is_utf8_start(data[last_space[multibyte_idx]])
        is_split[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        for contraction in _CONTRACTIONS:
            starts = apostrophes
            for offset in range(1, len(contraction)):
                starts = starts[~is_boundary[starts + offset]]
                starts = starts[data[starts + offset] == contraction[offset]]
            is_split[starts + 1], is_split[starts + len(contraction)] = False, True

        is_split[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        split_offsets = np.flatnonzero(is_split)
        return Spans(
            data,
            split_offsets[:-1],
            split_offsets[1:],
            np.searchsorted(split_offsets, texts.offsets),
        )

    def _find_specials(self, texts: TextArray) -> np.ndarray:
        content = texts.data.tobytes()
        text_bounds = pairwise(texts.offsets.tolist())
        spans = [
            match.span()
            for start, stop in text_bounds
            for match in self._special.finditer(content, start, stop)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _kind_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the character class of the code point that each byte belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256]), np.uint8
        )
        multibyte_idx = np.flatnonzero(data > 127)
        code_points = np.frombuffer(
            data[multibyte_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[multibyte_idx] = self._classify(code_points)[
            np.cumsum(is_utf8_start(data[multibyte_idx])) - 1
        ]
        return char_classes

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify and cache code points using ``tokenizers``, since letters vary between Unicode versions."""
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            class_matches = [
                len(self._splitter.pre_tokenize_str(prefix + chr(code_point))) == 1
                for prefix in "a0!"
            ]
            self._kinds[code_point] = [*class_matches, True].index(True)
        return self._kinds[code_points]
