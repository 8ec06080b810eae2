"""Near-duplicate document clustering using MinHash LSH with sequential Bayesian verification.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Each LSH bucket's most central node (the pivot) is compared with the other members. This connects a
   cluster of near-duplicates of any size in linear time.
3. Buckets that are still large, typically due to boilerplate, are pruned with an exact upper bound: the
   overlap of two texts cannot exceed the number of shingles that either shares with other components.
4. In buckets that still span multiple components, the remaining cross-component pairs are compared.

Comparisons run in *tiles*: pairs of bounded-size blocks of a bucket, distributed across the cluster. Each
tile filters its pairs by signature first, fetches texts only for the remaining pairs, and emits fewer
edges than it has members. Candidate pairs are never materialized or shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.frames import (
    Workspace,
    attach,
    document_key,
    map_texts,
    with_struct_fields,
)
from cardflow.llm.minhash import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    confirm_tiles,
    screen_tiles,
    shingle_lists,
    sketch,
)
from cardflow.operators.graphs import connected_components
from cardflow.operators.joins import lookup

_SKETCH_BYTES = 1 << 19
_BLOCK_SHINGLES = 500_000
_TILE_MEMBERS_SCHEMA = "tile bigint, side int, band int, node bigint, component bigint"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and add the ``n_shingles``, ``component_id`` and ``kept`` columns.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is
    the row's own id. Null ids sort last, so ``component_id`` is null only if the component has no other id.

    ASCII letters are lowercased before comparison. Texts that are null or have no words never match.
    Rows with the same id are evaluated independently, each on its own text.

    Args:
        block_rows: Approximate number of bucket members on each side of a tile.
    """
    assignments = _group_near_duplicates(docs, similarity, block_rows).selectExpr(
        "key",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "key.doc_id <=> keeper.doc_id AS kept",
    )
    return attach(docs, document_key(), assignments)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 512,
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest id, even if that row has exact duplicates."""
    canonical_keys = (
        _group_near_duplicates(docs, similarity, block_rows)
        .filter("key = keeper")
        .select("key")
    )
    return attach(docs, document_key(), canonical_keys, "left_semi", distinct=True)


def _group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return each document key with its ``n_shingles`` and its cluster's smallest key as ``keeper``."""
    workspace = Workspace(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), "text")
    sketches = with_struct_fields(
        texts, map_texts(partial(sketch, similarity), SKETCH_SCHEMA, _SKETCH_BYTES)
    )
    sketches = workspace.materialize(sketches.drop("text"))

    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    nodes = by_fingerprint.agg(
        F.min(F.struct("key", "n_shingles", "signature", "buckets")).alias("first")
    )
    nodes = workspace.materialize(
        nodes.select(
            F.monotonically_increasing_id().alias("node"), "fingerprint", "first.*"
        )
    )

    components = _find_components(nodes, texts, similarity, block_rows, workspace)
    labeled = _with_component(nodes.select("node", "fingerprint", "key"), components)
    canonical_keys = lookup(
        labeled,
        labeled.groupBy("component").agg(F.min("key").alias("keeper")),
        "component",
    )
    members = sketches.select("key", "n_shingles", "fingerprint").distinct()
    grouped = lookup(
        members, canonical_keys.select("fingerprint", "keeper"), "fingerprint"
    )
    return workspace.materialize(
        grouped.selectExpr("key", "n_shingles", "coalesce(keeper, key) AS keeper")
    )


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Map each connected ``node`` to its ``component``, omitting the smallest node of each component."""
    candidates = _find_candidates(nodes, texts, workspace)
    members = candidates.select("node", "n_shingles", "centrality", F.inline("shared"))
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).node.alias("pivot")
    )
    members = workspace.materialize(
        lookup(members, pivots, "bucket").filter("node != pivot").drop("centrality")
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        return workspace.materialize(
            _verify_candidates(_seat(groups, block_rows), candidates, similarity)
        )

    pivot_edges = find_edges(workspace.materialize(_build_star_groups(members)))
    components = connected_components(pivot_edges)
    buckets = members.selectExpr(
        "bucket AS group", "node", "n_shingles", "band", "false AS aloof"
    )
    unresolved = workspace.materialize(
        _find_unresolved_groups(_with_component(buckets, components))
    )
    extra_edges = find_edges(
        _prune_large_groups(unresolved, candidates, similarity, block_rows, workspace)
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(pivot_edges.union(extra_edges))
    )


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return nodes that share a bucket, with their shared buckets, those buckets' total size, and their text."""
    entries = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    shared_buckets = (
        lookup(entries, bucket_sizes, "bucket", "inner")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("band", "bucket")).alias("shared"),
            F.sum("count").alias("centrality"),
        )
    )
    # Materialize first so the bucket shuffle files are cleaned up before the texts are shuffled.
    candidates = workspace.materialize(
        nodes.drop("fingerprint").join(shared_buckets, "node")
    )
    return workspace.materialize(
        candidates.join(texts.dropDuplicates(["key"]), "key").drop("key")
    )


def _build_star_groups(members: DataFrame) -> DataFrame:
    """Build one group per pivot. The other nodes form the core, so they are compared only with the pivot."""
    star_members = members.selectExpr(
        "pivot AS group", "stack(2, node, n_shingles, pivot, 1L) AS (node, n_shingles)"
    )
    return star_members.distinct().selectExpr(
        "*", "0 AS band", "node AS component", "node != group AS core"
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return groups that may contain more edges, each with a ``core`` that needs no internal comparisons.

    The core is the largest component, or the ``aloof`` members if they outnumber it.
    """
    component_sizes = members.groupBy("group", "component").agg(
        F.count("*").alias("size"), F.count_if("aloof").alias("n_aloof")
    )
    groups = component_sizes.groupBy("group").agg(
        F.max(F.struct("size", "component")).alias("largest"),
        F.sum("n_aloof").alias("n_aloof"),
        F.sum("size").alias("size"),
    )
    is_core = F.expr("if(n_aloof > largest.size, aloof, component = largest.component)")
    unresolved = lookup(
        members,
        groups.filter("greatest(largest.size, n_aloof) < size"),
        "group",
        "inner",
    )
    return unresolved.select(
        "group", "node", "n_shingles", "band", "component", is_core.alias("core")
    )


def _prune_large_groups(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Prune pairs that cannot match from groups with more than ``block_rows`` non-core members.

    At Jaccard threshold t, the overlap of a matching pair covers at least t of each set and 2t / (1 + t) of
    the smaller one. Members whose fraction of shared shingles is below the first bound are dropped. Those
    below the second are flagged ``aloof``: no two such members can match each other.
    """
    large_groups = (
        members.filter("NOT core")
        .groupBy("group")
        .count()
        .filter(F.col("count") > block_rows)
    )
    if large_groups.isEmpty():
        return members
    large_group_members = lookup(members, large_groups, "group", "left_semi")
    nodes = workspace.materialize(
        large_group_members.select("node", "component").distinct()
    )
    shared_counts = _count_shared_shingles(
        nodes.join(candidates.select("node", "text"), "node"), similarity, workspace
    )

    n_shared = F.col("n_shared")
    scaled_min_overlap = similarity.percent * F.col("n_shingles")
    eligible = lookup(large_group_members, shared_counts, "node", "inner").filter(
        100 * n_shared >= scaled_min_overlap
    )
    pruned = _find_unresolved_groups(
        eligible.withColumn(
            "aloof", (100 + similarity.percent) * n_shared < 2 * scaled_min_overlap
        )
    )
    return workspace.materialize(
        lookup(members, large_groups, "group", "left_anti").unionByName(pruned)
    )


def _count_shared_shingles(
    texts: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Count each node's shingles that also occur in another component as ``n_shared``, omitting zero counts."""
    shingle_sets = map_texts(
        partial(shingle_lists, similarity.shingle_words), "array<bigint>", _SKETCH_BYTES
    )
    shingles = texts.select(
        "node", "component", F.explode(shingle_sets).alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_shingles = workspace.materialize(
        shingle_flags.filter("is_shared").select("shingle")
    )
    matched = lookup(shingles, shared_shingles, "shingle", "left_semi")
    return workspace.materialize(
        matched.groupBy("node").agg(F.count("*").alias("n_shared"))
    )


def _seat(members: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each group into blocks and assign a tile to every block pair except core-core pairs."""

    def count_blocks(condition: Column) -> Column:
        n_rows = F.count_if(condition)
        n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        return F.least(
            n_rows,
            F.ceil(F.greatest(n_rows / block_rows, n_shingles / _BLOCK_SHINGLES)),
        )

    is_core = F.col("core")
    block_counts = members.groupBy("group").agg(
        count_blocks(~is_core).alias("outer_blocks"),
        count_blocks(is_core).alias("core_blocks"),
    )
    block_pairs = lookup(members, block_counts, "group").selectExpr(
        "*",
        "if(core, outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks)) AS own",
        "explode(sequence(0, outer_blocks + if(core, 0, core_blocks) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "xxhash64(group, least(own, other), greatest(own, other)) AS tile",
        "int(sign(own - other)) AS side",
        "band",
        "node",
        "component",
    )


def _verify_candidates(
    tile_members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the candidate pairs in each tile and return edges from a ``high`` to a ``low`` component."""

    def build_tiles(members: DataFrame, *columns: str) -> DataFrame:
        enriched = lookup(
            members, candidates.select("node", "signature", "buckets", *columns), "node"
        )
        return enriched.repartition("tile").sortWithinPartitions("tile", "side", "node")

    screened = build_tiles(tile_members).mapInArrow(
        partial(screen_tiles, similarity), _TILE_MEMBERS_SCHEMA
    )
    return build_tiles(screened, "text").mapInArrow(
        partial(confirm_tiles, similarity), "high bigint, low bigint"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(rows, components, "node").withColumn(
        "component", F.coalesce("component", "node")
    )
