"""Executor-side functions for ``neighbors``. Each processes one *cell*: a bounded hash partition of the nodes.

Vectors are shuffled as quantized *codes*: a scale factor and 16-bit integers. Their inner products are exact
in double precision, so a pair gets the same score in every task and ties are broken deterministically.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.llm.arrays import (
    TextArray,
    list_array,
    list_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
)

NEIGHBOR_LISTS_SCHEMA = "node bigint, code binary, neighbors array<bigint>, scores array<double>, fresh array<boolean>"
CANDIDATES_SCHEMA = (
    "cell int, nodes array<bigint>, neighbors array<bigint>, scores array<double>"
)
PROBES_SCHEMA = (
    "cell int, node bigint, code binary, floor double, candidates array<bigint>"
)
SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"

_PRIME, _MULTIPLIER = 2**31 - 1, 1_583_458_089
_SCORES_PER_BATCH = 1 << 19
_CANDIDATES_PER_BATCH = 1 << 19


def cell_column(node_col: str, n_cells: int) -> Column:
    """Return the Spark column expression equivalent to ``cell_of``."""
    return (
        (F.pmod(node_col, _PRIME) * _MULTIPLIER % _PRIME % n_cells)
        .cast("int")
        .alias("cell")
    )


def cell_of(nodes: np.ndarray, n_cells: int) -> np.ndarray:
    return (nodes % _PRIME * _MULTIPLIER % _PRIME % n_cells).astype(np.int32)


class NeighborCandidates(NamedTuple):
    """Scored candidates for the nodes' neighbor lists."""

    nodes: np.ndarray
    neighbors: np.ndarray
    scores: np.ndarray

    @staticmethod
    def concatenate(parts: list[NeighborCandidates]) -> NeighborCandidates:
        return NeighborCandidates(*map(np.concatenate, zip(*parts)))

    def take(self, rows: np.ndarray) -> NeighborCandidates:
        return NeighborCandidates(*(column[rows] for column in self))

    def best(self, k: int) -> np.ndarray:
        """Return the ranked row indices of each node's top ``k`` neighbors, keeping the first of any duplicates."""
        order = np.lexsort((self.neighbors, -self.scores, self.nodes))
        is_first = np.ones(len(order), bool)
        is_first[1:] = (np.diff(self.nodes[order]) != 0) | (
            np.diff(self.neighbors[order]) != 0
        )
        order = order[is_first]
        return order[concat_ranges(0, np.diff(run_offsets(self.nodes[order]))) < k]

    def by_cell(self, n_cells: int) -> pa.RecordBatch:
        cell_ids = cell_of(self.nodes, n_cells)
        order = np.argsort(cell_ids, kind="stable")
        offsets = run_offsets(cell_ids[order])
        list_columns = {
            name: list_array(offsets, column)
            for name, column in self.take(order)._asdict().items()
        }
        return pa.record_batch({"cell": cell_ids[order[offsets[:-1]]], **list_columns})


def encode_vectors(
    dimensions: int, batches: Iterator[pa.ListArray]
) -> Iterator[pa.BinaryArray]:
    for batch in batches:
        vectors = _to_matrix(batch, dimensions)
        max_abs = np.maximum(
            np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        parts = (max_abs / 32767, np.rint(vectors / max_abs * 32767).astype(np.int16))
        codes = np.hstack([part.view(np.uint8) for part in parts])
        yield TextArray(
            codes.ravel(), np.arange(len(batch) + 1) * codes.shape[1]
        ).to_arrow()


def brute_force(
    queries: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's candidates for every query's ``k`` nearest neighbors, excluding self-matches."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = queries["vector"].combine_chunks()
    dimensions = int(np.diff(list_offsets(query_vectors)).max(initial=1))
    query_vectors = _to_matrix(query_vectors, dimensions)
    block_rows = _SCORES_PER_BATCH // (len(queries) + 1) + k
    for block in (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    ):
        ids = block["vec_id"].to_numpy()
        scores = query_vectors @ _to_matrix(block["vector"], dimensions).T
        thresholds = np.sort(scores, axis=1)[:, [-min(k + 1, len(ids))]]
        query_idx, row_idx = np.nonzero(
            (scores >= thresholds) & (query_ids[:, None] != ids)
        )
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx],
                "vec_id": ids[row_idx],
                "score": scores[query_idx, row_idx],
            }
        )


def join_locally(degree: int, n_cells: int, members: pa.Table) -> pa.Table:
    """Run the NN-descent local join: score pairs within each hub and emit those meeting the node's threshold.

    Pairs in which neither node is ``fresh`` are skipped because they have already been compared.
    """
    members = members.sort_by(
        [("hub", "ascending"), ("node", "ascending"), ("fresh", "descending")]
    )
    hubs, nodes, is_new, thresholds = (
        members[name].to_numpy() for name in ("hub", "node", "fresh", "floor")
    )
    scales, quantized = _decode(members["code"].combine_chunks())
    distinct_idx = np.union1d(run_offsets(hubs), run_offsets(nodes))[:-1]
    offsets = run_offsets(hubs[distinct_idx])
    hub_rows = np.full((len(offsets) - 1, np.diff(offsets).max()), -1)
    hub_rows[offsets_to_run_ids(offsets), concat_ranges(0, np.diff(offsets))] = (
        distinct_idx
    )

    def generate_candidates() -> Iterator[NeighborCandidates]:
        off_diagonal = ~np.eye(hub_rows.shape[1], dtype=bool)
        for rows in np.array_split(
            hub_rows,
            min(
                len(hub_rows),
                hub_rows.size * hub_rows.shape[1] // _SCORES_PER_BATCH + 1,
            ),
        ):
            vectors = quantized[rows].astype(np.float64)
            left = rows[:, :, None]
            right = rows[:, None, :]
            scores = vectors @ np.ascontiguousarray(vectors.swapaxes(1, 2))
            scores *= scales[left] * scales[right]
            is_candidate = (
                (scores >= thresholds[left])
                & (is_new[left] | is_new[right])
                & (left >= 0)
                & (right >= 0)
                & off_diagonal
            )
            pair_idx = np.flatnonzero(is_candidate)
            node_idx, neighbor_idx = np.divmod(pair_idx, rows.shape[1])
            yield NeighborCandidates(
                nodes[rows.take(node_idx)],
                nodes[rows[node_idx // rows.shape[1], neighbor_idx]],
                scores.take(pair_idx),
            )

    return pa.Table.from_batches(
        list(_prune_candidates(generate_candidates(), degree, n_cells))
    )


def merge_candidates(
    k: int, neighbor_lists: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Merge candidates into each node's top ``k`` neighbors, flagging newly added ones as ``fresh``."""
    neighbor_lists = neighbor_lists.sort_by("node")
    nodes = neighbor_lists["node"].to_numpy()
    existing_offsets = list_offsets(neighbor_lists["neighbors"].combine_chunks())
    existing = NeighborCandidates(
        nodes[offsets_to_run_ids(existing_offsets)],
        _flatten_to_numpy(neighbor_lists["neighbors"]),
        _flatten_to_numpy(neighbor_lists["scores"]),
    )
    merged = NeighborCandidates.concatenate(
        [
            existing,
            NeighborCandidates(
                *(
                    _flatten_to_numpy(candidates[name])
                    for name in NeighborCandidates._fields
                )
            ),
        ]
    )
    top_idx = merged.best(k)
    offsets = np.append(np.searchsorted(merged.nodes[top_idx], nodes), len(top_idx))
    columns = {
        "neighbors": merged.neighbors[top_idx],
        "scores": merged.scores[top_idx],
        "fresh": top_idx >= existing_offsets[-1],
    }
    return pa.table(
        {
            "node": nodes,
            "code": neighbor_lists["code"],
            **{n: list_array(offsets, c) for n, c in columns.items()},
        }
    )


def route_probes(n_cells: int, beams: pa.Table, expansions: pa.Table) -> pa.Table:
    """Route each query to the cells of its candidate nodes, skipping nodes already in its beam."""
    beams = beams.sort_by("node")
    neighbor_lists = [
        table["neighbors"].combine_chunks() for table in (beams, expansions)
    ]
    beam_rows = [
        np.arange(len(beams)),
        np.searchsorted(beams["node"], expansions["node"]),
    ]
    query_idx = np.concatenate(
        [
            rows[offsets_to_run_ids(list_offsets(neighbors))]
            for rows, neighbors in zip(beam_rows, neighbor_lists)
        ]
    )
    candidates = np.concatenate(
        [neighbors.flatten().to_numpy() for neighbors in neighbor_lists]
    )

    routing_keys = query_idx * n_cells + cell_of(candidates, n_cells)
    order = np.lexsort((candidates, routing_keys))
    order = order[
        np.union1d(run_offsets(routing_keys[order]), run_offsets(candidates[order]))[
            :-1
        ]
    ]
    order = order[order >= len(neighbor_lists[0].flatten())]
    offsets = run_offsets(routing_keys[order])
    beam_idx, cell_ids = np.divmod(routing_keys[order[offsets[:-1]]], n_cells)
    query_columns = {
        name: beams[name].take(beam_idx) for name in ("node", "code", "floor")
    }
    return pa.table(
        {
            "cell": cell_ids.astype(np.int32),
            **query_columns,
            "candidates": list_array(offsets, candidates[order]),
        }
    )


def score_probes(
    width: int, query_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's indexed nodes and score the streamed probes against them.

    Within a cell, the indexed nodes (rows with null ``candidates``) must come first, sorted by id.
    """

    def generate_candidates() -> Iterator[NeighborCandidates]:
        node_batches, buffered_key = [], None
        for batch in batches:
            run_keys = 2 * batch["cell"].to_numpy() + batch[
                "candidates"
            ].is_valid().to_numpy(zero_copy_only=False)
            for start, stop in pairwise(run_offsets(run_keys)):
                rows = batch[start:stop]
                if run_keys[start] % 2:
                    yield from _score_probes(pa.concat_batches(node_batches), rows)
                else:
                    node_batches = [
                        *(node_batches if buffered_key == run_keys[start] else []),
                        rows,
                    ]
                    buffered_key = run_keys[start]

    return _prune_candidates(generate_candidates(), width, query_cells)


def _score_probes(
    indexed_nodes: pa.RecordBatch, probes: pa.RecordBatch
) -> Iterator[NeighborCandidates]:
    (scales, quantized), (query_scales, query_quantized) = _decode(
        indexed_nodes["code"]
    ), _decode(probes["code"])
    nodes = indexed_nodes["node"].to_numpy()
    queries = probes["node"].to_numpy()
    thresholds = probes["floor"].to_numpy()
    probe_idx = offsets_to_run_ids(list_offsets(probes["candidates"]))
    candidates = probes["candidates"].flatten().to_numpy()
    chunk_size = _SCORES_PER_BATCH // quantized.shape[1] + 1
    for start in range(0, len(candidates), chunk_size):
        query_idx = probe_idx[start : start + chunk_size]
        node_idx = np.searchsorted(nodes, candidates[start : start + chunk_size])
        pairs = (
            query_quantized.take(query_idx, axis=0).astype(np.float64),
            quantized.take(node_idx, axis=0).astype(np.float64),
        )
        scores = np.vecdot(*pairs) * (query_scales[query_idx] * scales[node_idx])
        yield NeighborCandidates(queries[query_idx], nodes[node_idx], scores).take(
            scores >= thresholds[query_idx]
        )


def _prune_candidates(
    batches: Iterator[NeighborCandidates], k: int, n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate candidates and keep the top ``k`` per node, in bounded batches, before the shuffle."""
    for batch in batches:
        parts, size = [batch], len(batch.nodes)
        while size < _CANDIDATES_PER_BATCH and (next_batch := next(batches, None)):
            parts.append(next_batch)
            size += len(next_batch.nodes)
        pending = NeighborCandidates.concatenate(parts)
        yield pending.take(pending.best(k)).by_cell(n_cells)


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dimensions``."""
    vectors = pc.list_slice(vectors, 0, dimensions)
    offsets = list_offsets(vectors)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[offsets_to_run_ids(offsets), concat_ranges(0, np.diff(offsets))] = (
        vectors.flatten()
    )
    return matrix


def _decode(codes: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    rows = TextArray.of(codes).data.reshape(len(codes), -1)
    return rows[:, :8].copy().view(np.float64)[:, 0], rows[:, 8:].copy().view(np.int16)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()
