"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized to scratch space, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.joins import lookup, union_all
from cardflow.sources.scratch import Scratch

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JUMPS_PER_PASS = 3
_BATCHES_PER_CHUNK = 100


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given edges from ``node`` to its single ``parent``.

    Both are null if the node's ancestors form a cycle. Each iteration runs several pointer-jumping
    steps, and nodes leave the active set once they reach a root.
    """
    scratch = Scratch(edges.sparkSession)
    active = scratch.materialize(
        edges.selectExpr("node", "parent AS root", "1L AS depth", "false AS arrived")
    )
    resolved_dfs = []
    while True:
        ancestors = union_all([active, *resolved_dfs]).selectExpr(
            "node AS root", "struct(root, depth, arrived) AS onward"
        )
        for _ in range(_JUMPS_PER_PASS):
            active = lookup(active, ancestors, "root").selectExpr(
                "node",
                "coalesce(onward.root, root) AS root",
                "depth + coalesce(onward.depth, 0) AS depth",
                "coalesce(onward.arrived, true) AS arrived",
            )
        checkpoint = scratch.materialize(active)
        resolved_dfs.append(checkpoint.filter("arrived"))
        active = checkpoint.filter("NOT arrived")
        # A chain has nodes at every depth, so if an iteration resolves none, only cycles remain.
        any_resolved, all_resolved = checkpoint.agg(
            F.bool_or("arrived"), F.bool_and("arrived")
        ).first()
        if all_resolved or not any_resolved:
            resolved = union_all(resolved_dfs).drop("arrived")
            return resolved.unionByName(active.select("node"), allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest id in its component, given edges from ``high`` to ``low`` ids.

    Returns ``node`` and ``component``, excluding each component's smallest node. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), and also merges edges locally within each partition.
    """
    scratch = Scratch(edges.sparkSession)
    while True:
        # Sort so that a retried task merges the same chunks.
        sorted_edges = edges.select("high", "low").sortWithinPartitions("low", "high")
        merged = sorted_edges.mapInArrow(_merge_locally, "high bigint, low bigint")
        edges = scratch.materialize(merged.distinct())
        if _is_star_forest(edges):
            return edges.selectExpr("high AS node", "low AS component")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbor, if any."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup(edges, min_neighbors, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbors to its smallest neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return lookup(edges, min_neighbors, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every high endpoint appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    violates_star = (F.bool_or("is_high") & (F.count("*") > 1)).alias("tangled")
    return endpoints.groupBy("node").agg(violates_star).filter("tangled").isEmpty()


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each bounded chunk of edges to a star forest with the same components and no more edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, endpoints = np.unique(edges, return_inverse=True)
        labels = np.arange(len(nodes))
        endpoints = endpoints.reshape(edges.shape)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
            while (labels[labels] != labels).any():
                labels = labels[labels]
            endpoints = labels[endpoints]
        is_leaf = nodes[labels] != nodes
        yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[labels[is_leaf]]})
