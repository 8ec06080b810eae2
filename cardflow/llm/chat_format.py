"""Vectorized formatting of conversations as training text with a loss mask.

To avoid building a string per turn, each task computes every segment's length and output offset in NumPy,
then scatters markers, roles and texts into one preallocated Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, permutations, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.arrays import (
    TextArray,
    list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    run_sums,
    slice_by_size,
    is_utf8_start,
    struct_array,
)

_ESCAPE = ord("\\")
_PARTS_SCHEMA = (
    "conv_id bigint, whole boolean, n_turns bigint, formatted string, "
    "loss_spans array<struct<start: bigint, length: bigint>>"
)
_DIGEST_SCHEMA = "struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, formatted_chars: bigint>"
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
    each control string. This prevents content from injecting a turn, and ``unescape`` reverses it.

    Attributes:
        reserved: additional control strings to escape, such as those of other templates the model recognizes.
        loss_role: the role whose text contributes to the training loss.
    """

    turn_start: str = "<s>"
    text_start: str = "[TEXT]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    loss_role: str = "assistant"

    def __post_init__(self):
        controls = self.controls
        if any(
            len(control) < 2 or not control.isascii() or "\\" in control
            for control in controls
        ):
            raise ValueError(
                "Control strings must be two or more ASCII characters, and no backslash"
            )
        has_overlap = any(
            b.startswith(a[i:])
            for a, b in product(controls, repeat=2)
            for i in range(1, len(a))
        )
        if has_overlap or any(a in b for a, b in permutations(controls, 2)):
            raise ValueError("Control strings must not overlap or contain each other")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into unescaped (role, text) pairs."""
        pattern = "(.*?)".join(map(re.escape, self.controls[:3]))
        return [
            (unescape(role), unescape(text))
            for role, text in re.findall(pattern, formatted, re.DOTALL)
        ]


def unescape(content: str) -> str:
    return re.sub(r"\\(.)", r"\1", content, flags=re.DOTALL)


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_bytes: int = 1 << 20
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``whole``, ``n_turns``, the ``formatted`` text, and its ``loss_spans`` in
    zero-based code points. Nearly all rows hold a ``whole`` conversation. A conversation that reaches a
    partition boundary or the end of a ``part_bytes`` buffer may span several rows, to be concatenated in
    ``part`` order. This allows very large conversations to be distributed across the cluster.

    Null roles and texts are treated as empty, and null ids form one conversation. Null turns sort last. Rows
    with duplicate turn numbers are all kept, ordered by role and text.
    """
    role, text = (F.make_valid_utf8(name).alias(name) for name in ("role", "text"))
    df = turns.select(F.col("conv_id").cast("bigint"), "turn", role, text)
    sort_keys = [F.asc_nulls_last(name) for name in df.columns]
    sorted_df = df.repartitionByRange(*sort_keys[:2]).sortWithinPartitions(*sort_keys)
    parts = sorted_df.mapInArrow(
        partial(_format_batches, template, part_bytes), _PARTS_SCHEMA
    )
    return parts.select(
        "conv_id", F.monotonically_increasing_id().alias("part"), *parts.columns[1:]
    )


def digest_chats(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums of formatted conversations to audit the training input.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256`` over each newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``.
    Whole conversations are hashed map-side. The remaining parts are shuffled and streamed in order,
    because the digest is order-dependent.
    """
    df = parts.select("conv_id", "part", "whole", "formatted", "loss_spans")
    df = df.withColumn("digest", F.lit(None).cast(_DIGEST_SCHEMA))
    partial_df = df.mapInArrow(partial(_digest_batches, template, False), df.schema)
    shuffled_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return shuffled_df.mapInArrow(
        partial(_digest_batches, template, True), df.schema
    ).select("conv_id", "digest.*")


def _format_batches(
    template: ChatTemplate, part_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(TextArray.of(batch["text"]).offsets, part_bytes):
            yield _assemble_parts(batch[rows], template)


def _assemble_parts(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    markers = [
        np.frombuffer(marker.encode(), np.uint8) for marker in template.controls[:3]
    ]
    contents = [TextArray.of(turns[name]) for name in ("role", "text")]
    escape_positions = [
        _find_escape_positions(content, template) for content in contents
    ]

    # Each turn has five segments, alternating between marker and content.
    lengths = np.empty((len(turns), 5), np.int64)
    lengths[:, ::2] = [len(marker) for marker in markers]
    for column, content, positions in zip((1, 3), contents, escape_positions):
        lengths[:, column] = content.lengths + np.diff(
            np.searchsorted(positions, content.offsets)
        )
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(-1, 5)

    # Prefill with backslashes so that any byte not overwritten below becomes an escape character.
    buffer = pa.allocate_buffer(offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    output[:] = _ESCAPE
    for start, marker in zip(starts[:, ::2].T, markers):
        output[start[:, None] + np.arange(len(marker))] = marker
    for start, content, positions in zip(starts[:, 1::2].T, contents, escape_positions):
        shifts = offsets_to_run_ids(
            np.concatenate([[0], positions, [len(content.data)]])
        )
        output[
            concat_ranges(
                start - np.searchsorted(positions, content.offsets[:-1]),
                content.lengths,
            )
            + shifts
        ] = content.data

    conv_offsets = run_offsets(
        turns["conv_id"].dictionary_encode("encode").indices.to_numpy()
    )
    char_offsets = lengths_to_offsets(run_sums(is_utf8_start(output), offsets))
    loss_turns = np.flatnonzero(
        turns["role"].to_numpy(zero_copy_only=False) == template.loss_role
    )
    begin = char_offsets[5 * loss_turns + 3]
    end = char_offsets[5 * loss_turns + 4]
    spans = struct_array(
        start=begin
        - char_offsets[5 * conv_offsets[offsets_to_run_ids(conv_offsets)[loss_turns]]],
        length=end - begin,
    )
    offsets_buffer = pa.array(offsets[5 * conv_offsets], pa.int32()).buffers()[1]
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(conv_offsets[:-1]),
            "whole": (conv_offsets[:-1] > 0) & (conv_offsets[1:] < len(turns)),
            "n_turns": np.diff(conv_offsets),
            "formatted": pa.StringArray.from_buffers(
                len(conv_offsets) - 1, offsets_buffer, buffer
            ),
            "loss_spans": list_array(np.searchsorted(loss_turns, conv_offsets), spans),
        }
    )


def _find_escape_positions(content: TextArray, template: ChatTemplate) -> np.ndarray:
    """Return the sorted byte positions before which a backslash must be inserted."""
    positions = [np.flatnonzero(content.data == _ESCAPE)]
    for control in map(str.encode, template.controls):
        matches = np.flatnonzero(content.data == control[0])
        matches = matches[
            matches + len(control)
            <= content.offsets[np.searchsorted(content.offsets, matches, "right")]
        ]
        for i in range(1, len(control)):
            matches = matches[content.data[matches + i] == control[i]]
        positions.append(matches + 1)
    return np.sort(np.concatenate(positions))


def _digest_batches(
    template: ChatTemplate, gathered: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the parts of each complete conversation with its digest, and pass other rows through."""
    if (first_batch := next(batches, None)) is None:
        return
    chunks = (
        batch.slice(start, 16)
        for batch in chain([first_batch], batches)
        for start in range(0, len(batch), 16)
    )
    schema, output_rows = first_batch.schema, []
    for _, parts in groupby(
        (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("conv_id")
    ):
        for part in parts:
            if not part["digest"] and (gathered or part["whole"]):
                part |= {
                    "digest": _compute_digest(chain([part], parts), template),
                    "formatted": None,
                    "loss_spans": None,
                }
            output_rows.append(part)
            if len(output_rows) == _ROWS_PER_BATCH or not part["digest"]:
                yield pa.RecordBatch.from_pylist(output_rows, schema)
                output_rows = []
    yield pa.RecordBatch.from_pylist(output_rows, schema)


def _compute_digest(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(
                part["formatted"][span["start"] : span["start"] + span["length"]]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
