"""Exact substring deduplication across documents, using a tiered index of suffix arrays.

Each scan task builds suffix arrays from its documents in batches, and Spark partitions their rows into
shards by seed. Each shard merge-scans a new batch against its index levels for long matches, then merges
levels in the same size tier. Only the duplicate spans are joined back to the texts.

A passage may occur in most documents. To limit skew, duplicates are dropped within each batch before the
shuffle. Seeds that remain hot because their context varies are partitioned by the whole window instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.arrays import (
    BLOCK_BYTES,
    TextArray,
    list_array,
    list_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    run_sums,
    slice_by_size,
    is_utf8_start,
    struct_array,
)
from cardflow.llm.frames import (
    Workspace,
    attach,
    document_key,
    stream_udf,
    unique_column_name,
    with_struct_fields,
)
from cardflow.llm.suffix_arrays import (
    DOC_ID,
    Anchors,
    TieredSuffixIndex,
    MatchConfig,
    Suffixes,
    find_anchors,
    pack_locations,
    size_tier,
    merge_intervals,
    merge_spans,
    unpack_locations,
)
from cardflow.operators.joins import lookup, union_all
from cardflow.session import shuffle_partitions

# A shard block is one shuffled row: a stored level, part of a new suffix array, or spans already detected.
# With very many shards, the parts are too small to compress individually and are sent uncompressed (_LOOSE).
_SHARD_BLOCK_SCHEMA = (
    "shard int, kind int, position bigint, records binary, places binary"
)
_SHARD_BLOCK_ARROW_TYPES = {
    "shard": pa.int32(),
    "kind": pa.int32(),
    "position": pa.int64(),
    "records": pa.binary(),
    "places": pa.binary(),
}
_LEVEL, _PACKED, _LOOSE, _SPANS = range(4)
_MIN_PACK_SIZE = 64

_SPAN_COLUMNS = ("doc_id", "variant", "start", "length")
_SPAN_SCHEMA = ", ".join(f"{name} bigint" for name in _SPAN_COLUMNS)
_REMOVAL_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, length: bigint>>, kept_bytes binary"

_ARROW_BYTES = 4 << 20
_SCAN_BATCH = 120_000
_SHARD_BATCH = 30_000

# Hot seeds beyond this limit are still matched, but each stays on a single shard.
_MAX_HOT_SEEDS = 100_000
_HOT_SEED_THRESHOLD = 16


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning of suffixes into shards. Sharding affects work distribution, never the results."""

    geometry: MatchConfig
    shards: int
    hot_seeds: tuple[int, ...] = ()


def plan_layout(
    docs: DataFrame, min_match: int = 50, shard_bytes: int = 3 << 20
) -> ShardLayout:
    """Choose the shard count and hot seeds. A shard's task needs about 25 times ``shard_bytes`` of memory."""
    geometry = MatchConfig(min_match)
    n_partitions = shuffle_partitions(docs.sparkSession)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    # A seed is hot if it would fill about an eighth of a shard.
    suffixes_per_shard = 2 * shard_bytes / (geometry.reach + 2)
    sample = docs.select("text").sample(
        min(1.0, 8 * _HOT_SEED_THRESHOLD / suffixes_per_shard), seed=0
    )
    occurrences = sample.mapInArrow(
        partial(_emit_seed_occurrences, geometry), "seed bigint, context bigint"
    )
    counts = (
        occurrences.distinct()
        .groupBy("seed")
        .count()
        .where(F.col("count") >= _HOT_SEED_THRESHOLD)
    )
    hot_seeds = counts.orderBy(F.desc("count"), "seed").limit(_MAX_HOT_SEEDS).collect()
    return ShardLayout(
        geometry,
        max(n_partitions, -(-total_bytes // shard_bytes)),
        tuple(row.seed for row in hot_seeds),
    )


def remove_duplicate_spans(
    docs: DataFrame,
    layout: ShardLayout | None = None,
    passes: int = 2,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every window (50 bytes by default) that also occurs in a document with a smaller id.

    The result is exact, and all windows are matched against the original input. Adds ``n_bytes``,
    ``n_removed``, the maximal removed ``spans`` with zero-based starts, and the remaining ``kept_bytes``.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows
    with a null id are kept intact and excluded from matching.

    Args:
        passes: number of passes to split the shards across. More passes reread the texts more often but
            hold less shuffle data at once: about 2.5 times the text size, divided by ``passes``.
        whole_characters: expand spans to character boundaries so the output remains valid UTF-8.
    """
    layout, workspace = layout or plan_layout(docs), Workspace(
        docs.sparkSession, _ARROW_BYTES
    )
    variants = _number_text_variants(docs, workspace)
    blocks_by_pass = (
        _partition_by_shard(_build_index(docs, variants, layout, part, passes), passes)
        for part in range(passes)
    )
    find_spans = partial(_find_spans, layout.geometry)
    spans = [
        workspace.materialize(blocks.mapInArrow(find_spans, _SPAN_SCHEMA))
        for blocks in blocks_by_pass
    ]
    return _remove_spans(docs, variants, union_all(spans), whole_characters)


def extend_index(
    levels: DataFrame | None,
    docs: DataFrame,
    layout: ShardLayout,
    whole_characters: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate an incremental load against all previous loads without rereading their texts.

    Returns the updated index levels and the documents in the format of ``remove_duplicate_spans``. Persist
    the levels and pass them in with the next load, using the same layout. Previous loads are not
    updated, so ids should increase from one load to the next.
    """
    workspace = Workspace(docs.sparkSession, _ARROW_BYTES)
    variants = _number_text_variants(docs, workspace)
    blocks = _build_index(docs, variants, layout, part=0, passes=1)
    if levels is not None:
        blocks = blocks.unionByName(levels)
    scan = partial(_scan_shards, layout.geometry, True)
    scanned = workspace.materialize(
        _partition_by_shard(blocks, passes=1).mapInArrow(scan, _SHARD_BLOCK_SCHEMA)
    )
    spans = (
        scanned.where(F.col("kind") == _SPANS)
        .select("places")
        .mapInArrow(_unpack_spans, _SPAN_SCHEMA)
    )
    return scanned.where(F.col("kind") == _LEVEL), _remove_spans(
        docs, variants, spans, whole_characters
    )


def _number_text_variants(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign variant numbers to distinct texts that share an id. Usually ids are unique and all variants are 0."""
    keys = (
        docs.where(F.isnotnull("doc_id"))
        .select("doc_id", document_key().alias("key"))
        .distinct()
    )
    duplicate_ids = keys.groupBy("doc_id").count().where("count > 1")
    ranked = workspace.ranked(
        lookup(keys, duplicate_ids, "doc_id", "left_semi"), F.col("key")
    )
    return workspace.materialize(ranked.selectExpr("key", "rank AS variant"))


def _build_index(
    docs: DataFrame, variants: DataFrame, layout: ShardLayout, part: int, passes: int
) -> DataFrame:
    docs_with_id = docs.where(F.isnotnull("doc_id")).select("doc_id", "text")
    texts = attach(docs_with_id, document_key(), variants).fillna({"variant": 0})
    # Sort so that a task retried after executor loss produces the same batches.
    sorted_texts = texts.sortWithinPartitions("doc_id", "variant")
    return sorted_texts.mapInArrow(
        partial(_index_texts, layout, part, passes), _SHARD_BLOCK_SCHEMA
    )


def _partition_by_shard(blocks: DataFrame, passes: int) -> DataFrame:
    partition_id = F.floor(F.col("shard") / passes).cast("int")
    partitioned = blocks.repartitionById(
        shuffle_partitions(blocks.sparkSession), partition_id
    )
    return partitioned.sortWithinPartitions("shard", "kind", "position")


def _remove_spans(
    docs: DataFrame, variants: DataFrame, spans: DataFrame, whole_characters: bool
) -> DataFrame:
    # The collected list scales with a document's length, not with its number of duplicates.
    spans_by_doc = spans.groupBy("doc_id", "variant").agg(
        F.collect_list(F.struct("start", "length")).alias("found")
    )
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", document_key().alias("key")
    )
    rows = rows.join(variants, "key", "left").fillna({"variant": 0})
    rows = lookup(rows, spans_by_doc, ["doc_id", "variant"])
    removal_result = stream_udf(
        partial(_remove_spans_from_batches, whole_characters), _REMOVAL_SCHEMA
    )(F.struct("row.text", "found"))
    temp_col = unique_column_name(docs)
    return with_struct_fields(
        rows.select("row.*", removal_result.alias(temp_col)), F.col(temp_col)
    ).drop(temp_col)


def _emit_seed_occurrences(
    geometry: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for anchors in find_anchors(TextArray.of(batch["text"]), geometry):
            context = anchors.hashes(anchors.first, geometry.match) + anchors.hashes(
                anchors.last, geometry.match
            )
            yield pa.record_batch(
                {"seed": anchors.hashes(anchors.at, geometry.seed), "context": context}
            )


def _index_texts(
    layout: ShardLayout, part: int, passes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build bounded-size suffix arrays for the shards assigned to this pass."""
    hot_seeds = pd.Index(layout.hot_seeds, np.int64)
    pending = []
    shards = []
    for batch in batches:
        doc_keys = np.column_stack([batch["doc_id"], batch["variant"]]).astype(np.int64)
        for anchor_batch in find_anchors(TextArray.of(batch["text"]), layout.geometry):
            for anchors, shard_ids in _route_anchors(anchor_batch, layout, hot_seeds):
                selected = np.flatnonzero(shard_ids % passes == part)
                pending.append(
                    Suffixes.at(anchors.take(selected), doc_keys, layout.geometry)
                )
                shards.append(shard_ids[selected])
            if sum(map(len, shards)) >= _SCAN_BATCH:
                yield from _split_into_shard_blocks(
                    Suffixes.concatenate(pending), np.concatenate(shards)
                )
                pending, shards = [], []
    if sum(map(len, shards)):
        yield from _split_into_shard_blocks(
            Suffixes.concatenate(pending), np.concatenate(shards)
        )


def _route_anchors(
    anchors: Anchors, layout: ShardLayout, hot_seeds: pd.Index
) -> Iterator[tuple[Anchors, np.ndarray]]:
    """Yield anchors with their shard ids, partitioned by seed hash or, for hot seeds, by window hash."""
    seeds = anchors.hashes(anchors.at, layout.geometry.seed)
    is_hot = hot_seeds.get_indexer(seeds) >= 0
    yield anchors.take(~is_hot), seeds[~is_hot] % layout.shards
    if is_hot.any():
        hot_anchors = anchors.take(is_hot)
        counts = hot_anchors.last - hot_anchors.first + 1
        starts = concat_ranges(hot_anchors.first, counts)
        windows = replace(
            hot_anchors.take(offsets_to_run_ids(lengths_to_offsets(counts))),
            first=starts,
            last=starts,
        )
        yield windows, windows.hashes(starts, layout.geometry.match) % layout.shards


def _split_into_shard_blocks(
    suffixes: Suffixes, shards: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sort a batch, emit the spans of its duplicates, and split the remaining rows into one block per shard."""
    order = suffixes.order()
    suffixes, min_doc_id = suffixes.take(order), suffixes.places[:, DOC_ID].min()
    retained_rows, duplicate_spans = suffixes.drop_copies()
    if len(duplicate_spans):
        yield _shard_blocks_to_batch(
            [
                (
                    shards[min_doc_id % len(shards)],
                    _SPANS,
                    min_doc_id,
                    None,
                    pack_locations(merge_spans(duplicate_spans)),
                )
            ]
        )

    chain_rows, suffixes = suffixes.take(retained_rows).chain()
    shards = shards[order[retained_rows[chain_rows]]]
    shard_order = np.argsort(shards, kind="stable")
    offsets = run_offsets(shards[shard_order])
    target_shards = shards[shard_order[offsets[:-1]]]
    if len(suffixes) >= _MIN_PACK_SIZE * len(target_shards):
        parts = (
            suffixes.take(shard_order[start:stop]) for start, stop in pairwise(offsets)
        )
        yield _shard_blocks_to_batch(
            (shard, _PACKED, min_doc_id, *part.pack())
            for shard, part in zip(target_shards, parts)
        )
    else:
        key_columns = [
            target_shards,
            np.full_like(target_shards, _LOOSE),
            np.full_like(target_shards, min_doc_id),
        ]
        yield pa.record_batch(
            [*key_columns, *suffixes.take(shard_order).to_arrow(offsets)],
            pa.schema(_SHARD_BLOCK_ARROW_TYPES),
        )


def _find_spans(
    geometry: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _unpack_spans(_scan_shards(geometry, False, batches))


def _scan_shards(
    geometry: MatchConfig, keep_levels: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, groups in groupby(_group_by_shard_and_kind(batches), itemgetter(0)):
        index = TieredSuffixIndex()
        for spans in _ingest_shard_blocks(index, groups, geometry):
            if len(spans):
                yield _shard_blocks_to_batch(
                    [(shard, _SPANS, 0, None, pack_locations(spans))]
                )
        if keep_levels:
            yield _shard_blocks_to_batch(
                (shard, _LEVEL, -size_tier(level), *level.pack())
                for level in index.levels
            )


def _group_by_shard_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        kinds = batch["kind"].to_numpy()
        for start, stop in pairwise(
            np.union1d(run_offsets(shards), run_offsets(kinds))
        ):
            yield shards[start], kinds[start], batch[start:stop]


def _ingest_shard_blocks(
    index: TieredSuffixIndex,
    groups: Iterable[tuple[int, int, pa.RecordBatch]],
    geometry: MatchConfig,
) -> Iterator[np.ndarray]:
    """Add a shard's blocks to its index in merged batches, yielding both incoming and newly detected spans."""
    pending, n_pending_rows = [], 0
    for _, kind, blocks in groups:
        records, locations = blocks["records"], blocks["places"]
        unpacked = (
            Suffixes.unpack(recs.as_py(), locs.as_py(), geometry)
            for recs, locs in zip(records, locations)
        )
        if kind == _SPANS:
            yield from (unpack_locations(spans.as_py()) for spans in locations)
        elif kind == _LEVEL:
            index.levels += unpacked
        else:
            for part in (
                unpacked
                if kind == _PACKED
                else [Suffixes.from_arrow(records, locations, geometry)]
            ):
                pending.append(part)
                n_pending_rows += len(part)
                if n_pending_rows >= _SHARD_BATCH:
                    yield index.add(Suffixes.merge(pending))
                    pending, n_pending_rows = [], 0
    if pending:
        yield index.add(Suffixes.merge(pending))


def _shard_blocks_to_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_SHARD_BLOCK_ARROW_TYPES))
    )


def _unpack_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch["places"]:
            yield pa.record_batch(
                dict(zip(_SPAN_COLUMNS, unpack_locations(packed.as_py()).T))
            )


def _remove_spans_from_batches(
    whole_characters: bool, batches: Iterator[pa.StructArray]
) -> Iterator[pa.StructArray]:
    for batch in batches:
        texts = TextArray.of(batch.field("text"))
        spans = batch.field("found")
        for rows in slice_by_size(texts.offsets, BLOCK_BYTES):
            yield _remove_spans_from_block(texts[rows], spans[rows], whole_characters)


def _remove_spans_from_block(
    texts: TextArray, spans: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    row_ids = offsets_to_run_ids(list_offsets(spans))
    starts, lengths = (values.to_numpy() for values in spans.flatten().flatten())
    starts, ends = (
        starts + texts.offsets[row_ids],
        starts + lengths + texts.offsets[row_ids],
    )
    if whole_characters:
        is_boundary = np.append(is_utf8_start(texts.data), True)
        is_boundary[texts.offsets] = True
        for _ in range(3):
            starts = starts - ~is_boundary[starts]
            ends = ends + ~is_boundary[ends]

    row_ids, starts, ends = merge_intervals(row_ids, starts, ends)
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    kept_bytes = texts.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    n_removed = run_sums(ends - starts, offsets)
    return struct_array(
        n_bytes=texts.lengths,
        n_removed=n_removed,
        spans=list_array(
            offsets,
            struct_array(start=starts - texts.offsets[row_ids], length=ends - starts),
        ),
        kept_bytes=TextArray(
            kept_bytes, lengths_to_offsets(texts.lengths - n_removed)
        ).to_arrow(),
    )
