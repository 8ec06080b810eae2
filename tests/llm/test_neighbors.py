"""Tests for nearest-neighbor search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardflow.llm import jobs
from cardflow.llm.neighbor_tasks import cell_column, cell_of
from cardflow.llm.neighbors import NeighborGraph, measure_recall
from tests.support import make_bigint_df, collect_sorted_rows


def make_embeddings(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>"
    ).coalesce(2)
    return df.selectExpr("*", "0 AS node", "1 AS vector", "2 AS score", "3 AS rank")


def brute_force_neighbors(vectors, queries, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    results = []
    for query_id, query in sorted(queries.items()):
        scores = (matrix * query).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        results += [
            (query_id, rank, ids[i], pytest.approx(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected):
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_job_has_high_recall_and_exact_scores(spark, large_corpus):
    rows = pq.read_table(f"{large_corpus}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    actual = collect_sorted_rows(jobs.nearest_neighbors(spark, large_corpus))
    assert (
        recall(
            actual,
            brute_force_neighbors(
                vectors, {n: v for n, v in vectors.items() if n % 20 == 0}, 20
            ),
        )
        >= 0.95
    )
    assert all(
        abs(score - np.dot(vectors[query_id], vectors[vec_id])) < 1e-12
        for query_id, _, vec_id, score in actual
    )


def test_recall_with_varying_norms_duplicates_and_unindexed_queries(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(900, 8)) * rng.lognormal(size=(900, 1))
    matrix[::3] = 3.0
    vectors = dict(enumerate(matrix.tolist()))
    queries = {n: vectors[n] for n in range(0, 900, 20)} | dict(
        enumerate(rng.normal(size=(20, 8)).tolist(), 1000)
    )
    graph = NeighborGraph.build(make_embeddings(spark, vectors.items()), degree=16)
    actual = collect_sorted_rows(
        graph.search(make_embeddings(spark, queries.items()), k=10, beam=60)
    )
    assert recall(actual, brute_force_neighbors(vectors, queries, 10)) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = {
        -(2**63): [1.0, 0.0],
        2: [1.0, 0.0],
        3: [0.0, 1.0],
        4: [1.0, 1.0],
        5: [-2.0, 0.0],
        2**63 - 1: [1e30, 1.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *(valid | {5: [-2.0]}).items(),
        (4, [1.0, 1.0]),
        (4, [0.5, 9.0]),
        (None, [1.0]),
        *enumerate(invalid, 10),
    ]
    df = make_embeddings(spark, rows)
    assert collect_sorted_rows(
        NeighborGraph.build(df).search(df, k=20)
    ) == brute_force_neighbors(valid, valid, 20)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_returns_empty_without_candidates(spark, rows):
    assert (
        NeighborGraph.build(make_embeddings(spark, rows))
        .search(make_embeddings(spark, [(1, [1.0])]), k=3)
        .collect()
        == []
    )


def test_recall_is_fraction_of_true_neighbors_retrieved(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(200, 4)).tolist()))
    ground_truth = brute_force_neighbors(vectors, {n: vectors[n] for n in range(10)}, 4)
    neighbors_df = make_bigint_df(
        spark,
        "query_id vec_id",
        [
            (query_id, vec_id if rank > 1 else -1)
            for query_id, rank, vec_id, _ in ground_truth
        ],
    )
    embeddings_df = make_embeddings(spark, vectors.items())
    assert (
        measure_recall(
            neighbors_df,
            embeddings_df.filter("vec_id < 10"),
            embeddings_df,
            k=4,
            sample=6,
        )
        == 0.75
    )
    assert (
        measure_recall(
            neighbors_df, embeddings_df.filter("vec_id < 0"), embeddings_df, k=4
        )
        == 1
    )


def test_spark_and_numpy_cell_assignments_match(spark):
    ids = [-(2**63), -1, 0, 7, 2**31 - 1, 2**63 - 1]
    cells_df = make_bigint_df(spark, "node", zip(ids)).select(
        "node", cell_column("node", 11)
    )
    assert collect_sorted_rows(cells_df) == list(zip(ids, cell_of(np.array(ids), 11)))
