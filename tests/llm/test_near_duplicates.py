"""Tests for near-duplicate detection against an all-pairs reference. All texts are synthetic."""

import random

import numpy as np
import pytest

from cardflow.llm import jobs, jobs_sql, near_duplicates
from cardflow.llm.arrays import TextArray
from cardflow.llm.minhash import SimilarityConfig, sketch
from cardflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.brute_force import near_duplicate_groups
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_and_assert_preserved,
    make_documents,
    replace_words,
    edge_case_texts,
    random_text,
)
from tests.support import assert_matches_sql


def assert_exact(result_rows):
    expected = near_duplicate_groups([(row.doc_id, row.text) for row in result_rows])
    assert [(row.n_shingles, row.component_id) for row in result_rows] == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in result_rows)


def test_job_matches_sql(spark, corpus):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, corpus),
        corpus,
        jobs_sql.NEAR_DUPLICATE_GROUPS,
    )


def test_edge_cases_and_jaccard_threshold_boundary(spark):
    at_threshold = random_text("edge", 104).split()
    below_threshold = random_text("below", 104).split()
    boundary_cases = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:78],
        ["a", "b"],
        ["A\tb"],
        ["a", "b", "c"],
        ["É"],
        ["é"],
    ]
    rows = [*edge_case_texts(), *enumerate(map(" ".join, boundary_cases), 20)]
    result_rows = collect_and_assert_preserved(
        find_near_duplicates(
            make_documents(spark, rows, (*CONFLICTING_COLUMNS, "kept"))
        ),
        rows,
    )
    assert_exact(result_rows)
    assert {
        row.doc_id
        for row in result_rows
        if row.doc_id in range(20, 30) and not row.kept
    } == {21, 25}


def test_sparse_clusters_and_chains_are_merged_across_tiles(spark):
    rng = random.Random(3)
    original = random_text("original", 100)
    chain_words = random_text("ribbon", 700).split()
    texts = [
        replace_words(original, *rng.sample(range(100), rng.randint(2, 4)))
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)]
    docs_df = make_documents(spark, enumerate(rng.sample(texts, len(texts))))
    result_rows = find_near_duplicates(docs_df, block_rows=4).collect()
    assert_exact(result_rows)
    assert 10 < sum(row.kept for row in result_rows) < 140


def make_boilerplate_texts(unique_word_counts):
    """Build one text per count, with 84 shared boilerplate shingles plus that many unique shingles."""
    return [
        f"{random_text('boilerplate', 88)} {random_text(seed, count, 10**9)}"
        for seed, count in enumerate(unique_word_counts)
    ]


def test_large_group_sharing_only_boilerplate_needs_no_tiling(spark, monkeypatch):
    original_seat = near_duplicates._seat
    max_group_sizes = []

    def seat_spy(members_df, block_rows):
        sizes_df = members_df.filter("NOT core").groupBy("group").count()
        max_group_sizes.append(sizes_df.agg({"count": "max"}).first()[0] or 0)
        return original_seat(members_df, block_rows)

    monkeypatch.setattr(near_duplicates, "_seat", seat_spy)
    texts = make_boilerplate_texts([15, 28, 29, 40] * 40)
    docs_df = make_documents(
        spark, enumerate([*texts, *(f"{text} more" for text in texts[:20])])
    )
    result_rows = find_near_duplicates(docs_df, block_rows=8).collect()
    assert_exact(result_rows)
    assert sum(row.kept for row in result_rows) == len(texts)
    assert max_group_sizes[-1] <= 8


@pytest.mark.parametrize(
    ("own_words", "dropped"), [([14, 14], 1), ([13, 15], 1), ([0, 28, 28], 2)]
)
def test_pruning_large_group_keeps_pairs_at_threshold(spark, own_words, dropped):
    texts = make_boilerplate_texts([*own_words, *[29] * 60])
    # Near duplicates of one document make it the pivot of most buckets, leaving the pairs to the large-group path.
    texts += [f"{texts[-1]} copy{i}" for i in range(100)]
    result_rows = find_near_duplicates(
        make_documents(spark, enumerate(texts)), block_rows=1
    ).collect()
    assert_exact(result_rows)
    assert sum(not row.kept for row in result_rows) == 100 + dropped


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = random_text("copy", 60)
    rows = [
        (3, text),
        (3, text),
        (3, replace_words(text, 0)),
        (4, text),
        (None, text),
        (None, "alone"),
        (5, None),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, rows, CONFLICTING_COLUMNS)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 3, 5, 6]


def test_signature_match_rate_is_consistent_with_independent_hashes():
    word_lists = [random_text(seed, 104).split() for seed in range(400)]
    texts = TextArray.of(
        [
            " ".join(words[:length]).encode()
            for words in word_lists
            for length in (104, 79)
        ]
    )
    signatures = TextArray.of(
        sketch(SimilarityConfig(), texts).field("signature")
    ).data.reshape(len(word_lists), 2, -1)
    match_rates = (signatures[:, 0] == signatures[:, 1]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.75, abs=0.01)
    assert match_rates.std() == pytest.approx(
        np.sqrt(0.75 * 0.25 / SimilarityConfig().hashes), rel=0.2
    )


def test_pair_is_pruned_exactly_when_posterior_falls_below_miss_probability():
    checkpoints = SimilarityConfig(miss_probability=0.01).checkpoints()
    grid = np.linspace(0, 1, 100_001)
    for hashes, min_matches in checkpoints:
        densities = [
            grid**matches * (1 - grid) ** (hashes.stop - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        pruned_posterior, kept_posterior = (
            density[grid >= 0.75].sum() / density.sum() for density in densities
        )
        assert pruned_posterior < 0.01 / len(checkpoints) <= kept_posterior


def test_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
