"""Approximate nearest neighbors by inner product, using greedy beam search on an NN-descent graph.

NN-descent assumes that a neighbor of a neighbor is likely also a neighbor (Dong, Charikar and Li, "Efficient
K-Nearest Neighbor Graph Construction for Generic Similarity Measures", 2011). Each iteration joins every
node's forward and reverse neighbors with their vectors, scores them pairwise, and keeps the best. A search
maintains a beam of the best nodes so far and joins newly added nodes with the graph until it converges.

The graph is stored as a table. Nothing is broadcast or collected, and every iteration is materialized to
shared storage. Identical vectors are deduplicated into one node, and reverse neighbors are capped per node.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cardflow.llm import neighbor_tasks as tasks
from cardflow.llm.frames import Workspace, bounded_sample, stream_udf
from cardflow.operators.joins import lookup, union_all

# Target cell sizes: hub members when building the graph, query candidates when searching it.
_MEMBERS_PER_CELL = 100_000
_CANDIDATES_PER_CELL = 2_000_000
_RANDOM_HUBS = 4


@dataclass(frozen=True)
class NeighborGraph:
    """An approximate nearest neighbor index of embeddings.

    Attributes:
        members: Maps each valid ``vec_id`` to its ``node``, the smallest id with the same vector.
        nodes: Each ``node`` with its ``vector`` and quantized ``code``.
        links: Adjacency lists of each ``node`` and the ``neighbors`` that a search expands to.
    """

    members: DataFrame
    nodes: DataFrame
    links: DataFrame
    dimensions: int
    degree: int
    cells: int

    @staticmethod
    def build(
        embeddings: DataFrame, degree: int = 32, tolerance: float = 0.1
    ) -> NeighborGraph:
        """Index rows of ``vec_id`` and ``embedding``, iterating until at most ``tolerance`` of the edges are new.

        Rows are skipped if the id is null, or the vector is null, zero, or has a null or non-finite
        element. Duplicate ids keep their lexicographically largest vector. Short vectors are zero-padded.
        """
        workspace = Workspace(embeddings.sparkSession)
        vectors = workspace.materialize(_clean_embeddings(embeddings))
        dimensions = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
        members, nodes = _deduplicate_vectors(vectors, dimensions, workspace)
        n_nodes = nodes.count()
        n_cells = _choose_cell_count(nodes, n_nodes * 2 * degree, _MEMBERS_PER_CELL)

        neighbor_lists = _init_neighbor_lists(nodes)
        hub_hashes = F.array(
            *(F.xxhash64("node", F.lit(seed)) for seed in range(_RANDOM_HUBS))
        )
        neighborhoods = nodes.select(
            "node", F.lit(True).alias("fresh"), F.explode(hub_hashes).alias("hub")
        )
        neighborhoods = neighborhoods.withColumn(
            "hub", F.pmod("hub", max(1, _RANDOM_HUBS * (n_nodes // (2 * degree))))
        )
        for iteration in count():
            neighbor_lists = workspace.materialize(
                _run_nn_descent_step(neighbor_lists, neighborhoods, degree, n_cells)
            )
            n_new_edges, n_edges = _count_new_edges(neighbor_lists)
            if n_new_edges <= tolerance * n_edges:
                break
            neighborhoods = _build_neighborhoods(neighbor_lists, degree, iteration)
        links = workspace.materialize(_add_reverse_edges(neighbor_lists, degree))
        return NeighborGraph(members, nodes, links, dimensions, degree, n_cells)

    def search(self, queries: DataFrame, k: int, beam: int = 160) -> DataFrame:
        """Find ``k`` approximate nearest neighbors for rows of ``vec_id`` and ``embedding``, excluding self-matches.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in double
        precision. Ties go to the smaller id. Queries are cleaned as in ``build``. A search starts at the
        query's own node if its vector is indexed. A wider ``beam`` improves recall at a higher cost.
        """
        workspace = Workspace(queries.sparkSession)
        width = max(beam, 2 * k)
        query_members, query_nodes = _deduplicate_vectors(
            workspace.materialize(_clean_embeddings(queries)),
            self.dimensions,
            workspace,
        )
        query_cells = _choose_cell_count(
            query_nodes,
            query_nodes.count() * width * 2 * self.degree,
            _CANDIDATES_PER_CELL,
        )

        entry_point = F.coalesce("own", self.nodes.agg(F.min("node")).scalar())
        query_matches = query_nodes.join(
            self.nodes.selectExpr("vector", "node AS own"), "vector", "left"
        )
        expansions = query_matches.select(
            "node", F.array_compact(F.array(entry_point)).alias("neighbors")
        )
        beams = _init_neighbor_lists(query_nodes)
        converged = []
        while True:
            beams = workspace.materialize(
                self._step(beams, expansions, width, query_cells)
            )
            converged.append(beams.filter(~F.array_contains("fresh", True)))
            beams = beams.filter(F.array_contains("fresh", True))
            if beams.isEmpty():
                break
            frontier = _explode_edges(beams).filter("fresh").select("node", "neighbor")
            expansions = lookup(
                frontier, self.links.toDF("neighbor", "neighbors"), "neighbor", "inner"
            ).drop("neighbor")

        candidates = union_all(converged).select(
            "node", F.explode(F.slice("neighbors", 1, 2 * k)).alias("neighbor")
        )
        return self._rank(candidates, query_nodes, query_members, k)

    def _step(
        self, beams: DataFrame, expansions: DataFrame, width: int, query_cells: int
    ) -> DataFrame:
        """Route each query to the cells of its candidate nodes, score them, and merge them into its beam."""
        n_cells = self.cells
        grouped_beams = _group_by_cell(
            beams.select("node", "code", "neighbors", _score_threshold(width)),
            "node",
            query_cells,
        )
        probes = grouped_beams.cogroup(
            _group_by_cell(expansions, "node", query_cells)
        ).applyInArrow(
            lambda left, right: tasks.route_probes(n_cells, left, right),
            tasks.PROBES_SCHEMA,
        )
        indexed_nodes = self.nodes.select(
            tasks.cell_column("node", n_cells), "node", "code"
        )
        candidates = (
            probes.unionByName(indexed_nodes, allowMissingColumns=True)
            .repartition("cell")
            .sortWithinPartitions("cell", F.isnotnull("candidates"), "node")
            .mapInArrow(
                partial(tasks.score_probes, width, query_cells), tasks.CANDIDATES_SCHEMA
            )
        )
        return _merge(beams, candidates, width, query_cells)

    def _rank(
        self,
        candidates: DataFrame,
        query_nodes: DataFrame,
        query_members: DataFrame,
        k: int,
    ) -> DataFrame:
        """Rerank candidates using the unquantized vectors and map nodes back to their original ids."""
        pairs = candidates.join(
            query_nodes.selectExpr("node", "vector AS asked"), "node"
        )
        pairs = lookup(
            pairs, self.nodes.selectExpr("node AS neighbor", "vector"), "neighbor"
        )
        products = F.zip_with(
            "asked", "vector", lambda a, b: F.zeroifnull(a.cast("double") * b)
        )
        scored = pairs.select(
            "node",
            "neighbor",
            F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias("score"),
        )

        # Keep k + 1 rows because the query's self-match is filtered out below.
        neighbor_ids = _top_n_per_key(
            self.members, "node", [F.col("vec_id")], k + 1
        ).selectExpr("node AS neighbor", "vec_id")
        nearest_first = [F.desc("score"), F.col("vec_id")]
        results = _top_n_per_key(
            lookup(scored, neighbor_ids, "neighbor"), "node", nearest_first, k + 1
        )
        results = lookup(
            query_members.withColumnRenamed("vec_id", "query_id"),
            results,
            "node",
            "inner",
        )
        ranked = _top_n_per_key(
            results.filter("query_id != vec_id"), "query_id", nearest_first, k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    results: DataFrame,
    queries: DataFrame,
    embeddings: DataFrame,
    k: int,
    sample: int = 1000,
) -> float:
    """Return recall@k of the search ``results``, or 1 if there are no true neighbors.

    At most ``sample`` queries are sent to the tasks and compared with every row by brute force.
    """
    sampled_queries = bounded_sample(_clean_embeddings(queries), sample).toArrow()
    scores = _clean_embeddings(embeddings).mapInArrow(
        partial(tasks.brute_force, sampled_queries, k), tasks.SCORES_SCHEMA
    )
    ground_truth = _top_n_per_key(
        scores, "query_id", [F.desc("score"), F.col("vec_id")], k
    )
    joined = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_rows = embeddings.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )


def _deduplicate_vectors(
    vectors: DataFrame, dimensions: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the id-to-node mapping and the node table, which has one row per distinct vector."""
    code = stream_udf(partial(tasks.encode_vectors, dimensions), "binary")(
        F.slice("vector", 1, dimensions)
    )
    nodes = workspace.materialize(
        vectors.groupBy("vector")
        .agg(F.min("vec_id").alias("node"))
        .withColumn("code", code)
    )
    return lookup(vectors, nodes, "vector").select("vec_id", "node"), nodes


def _choose_cell_count(df: DataFrame, total_load: int, load_per_cell: int) -> int:
    """Choose enough cells to bound the load per cell, and to use all cores unless the total load is tiny."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        -(-total_load // load_per_cell), min(cores, 1 + 8 * total_load // load_per_cell)
    )


def _group_by_cell(df: DataFrame, node_col: str, n_cells: int) -> GroupedData:
    # Re-alias the columns so Spark can cogroup two DataFrames that share lineage.
    return (
        df.select("*", tasks.cell_column(node_col, n_cells))
        .toDF(*df.columns, "cell")
        .groupBy("cell")
    )


def _init_neighbor_lists(nodes: DataFrame) -> DataFrame:
    element_types = {"neighbors": "bigint", "scores": "double", "fresh": "boolean"}
    return nodes.select(
        "node",
        "code",
        *(
            F.array().cast(f"array<{dtype}>").alias(name)
            for name, dtype in element_types.items()
        ),
    )


def _score_threshold(width: int) -> Column:
    """Return the minimum score a candidate needs to enter a neighbor list."""
    return F.coalesce(F.get("scores", width - 1), F.lit(float("-inf"))).alias("floor")


def _explode_edges(neighbor_lists: DataFrame) -> DataFrame:
    entries = F.arrays_zip("neighbors", "scores", "fresh")
    return neighbor_lists.select(
        "node", F.inline(entries).alias("neighbor", "score", "fresh")
    )


def _count_new_edges(neighbor_lists: DataFrame) -> tuple[int, int]:
    return _explode_edges(neighbor_lists).agg(F.count_if("fresh"), F.count("*")).first()


def _top_n_per_key(
    df: DataFrame, key: str, order_by: list[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key with their ``rank``. Spark pushes the limit below the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def _build_neighborhoods(
    neighbor_lists: DataFrame, degree: int, seed: int
) -> DataFrame:
    """Group each node (the ``hub``) with its neighbors and a new sample of its reverse neighbors."""
    edges = _explode_edges(neighbor_lists).drop("score")
    reverse_edges = _top_n_per_key(
        edges, "neighbor", [F.xxhash64("node", "neighbor", F.lit(seed))], degree
    )
    return union_all(
        [
            neighbor_lists.selectExpr("node", "false AS fresh", "node AS hub"),
            edges.selectExpr("neighbor AS node", "fresh", "node AS hub"),
            reverse_edges.selectExpr("node", "fresh", "neighbor AS hub"),
        ]
    )


def _run_nn_descent_step(
    neighbor_lists: DataFrame, neighborhoods: DataFrame, degree: int, n_cells: int
) -> DataFrame:
    members = lookup(
        neighborhoods,
        neighbor_lists.select("node", "code", _score_threshold(degree)),
        "node",
    )
    candidates = _group_by_cell(members, "hub", n_cells).applyInArrow(
        lambda table: tasks.join_locally(degree, n_cells, table),
        tasks.CANDIDATES_SCHEMA,
    )
    return _merge(neighbor_lists, candidates, degree, n_cells)


def _merge(
    neighbor_lists: DataFrame, candidates: DataFrame, width: int, n_cells: int
) -> DataFrame:
    cogrouped = _group_by_cell(neighbor_lists, "node", n_cells).cogroup(
        candidates.groupBy("cell")
    )
    return cogrouped.applyInArrow(
        lambda left, right: tasks.merge_candidates(width, left, right),
        tasks.NEIGHBOR_LISTS_SCHEMA,
    )


def _add_reverse_edges(neighbor_lists: DataFrame, degree: int) -> DataFrame:
    """Add each node's nearest reverse neighbors to its neighbor list so that a search can reach every node."""
    reverse_edges = _top_n_per_key(
        _explode_edges(neighbor_lists),
        "neighbor",
        [F.desc("score"), F.col("node")],
        degree,
    )
    reverse_neighbors = (
        reverse_edges.groupBy("neighbor")
        .agg(F.collect_list("node"))
        .toDF("node", "listed_by")
    )
    merged = F.coalesce(F.array_union("neighbors", "listed_by"), "neighbors")
    return neighbor_lists.join(reverse_neighbors, "node", "left").select(
        "node", merged.alias("neighbors")
    )
