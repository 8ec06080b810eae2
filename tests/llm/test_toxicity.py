"""Tests for toxicity scoring. All texts, including the insults, are synthetic."""

import zlib
from itertools import product

import numpy as np

from cardflow.llm import jobs
from cardflow.llm.toxicity import TrainingLimits, ToxicityModel
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_and_assert_preserved,
    make_documents,
    edge_case_texts,
    random_text,
    sample_labels,
)
from tests.support import make_bigint_df, collect_sorted_rows


def test_toxicity_job_is_accurate_on_held_out_labels(spark, large_corpus):
    rows = jobs.toxicity_scores(spark, large_corpus).collect()
    labels = sample_labels(large_corpus, "toxic")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    clean_preds, toxic_preds = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.85
    assert np.mean(clean_preds) < 0.01


def test_factors_learn_term_interactions_that_linear_model_cannot(spark):
    term_pairs = list(product(["zorbs", "soups"], ["vile", "tasty"]))
    rows = [
        (n, " ".join([*term_pairs[n % 4], random_text(n, 3, vocabulary=20)]))
        for n in range(600)
    ]
    docs = make_documents(spark, rows)
    labels = make_bigint_df(
        spark, "doc_id toxic", [(n, int(n % 4 in (0, 3))) for n in range(400)]
    )

    def compute_accuracy(factors):
        scored_df = ToxicityModel.fit(docs, labels, factors=factors).score(
            docs.filter("doc_id >= 400")
        )
        return np.mean(
            [
                (score > 0.5) == (n % 4 in (0, 3))
                for n, score in collect_sorted_rows(scored_df, "doc_id", "score")
            ]
        )

    assert compute_accuracy(factors=4) > 0.95
    assert compute_accuracy(factors=0) < 0.8


def test_edge_case_scores_depend_only_on_text(spark):
    docs = make_documents(
        spark, edge_case_texts(), (*CONFLICTING_COLUMNS, "score", "terms")
    )
    labels = make_bigint_df(
        spark,
        "doc_id toxic",
        [(5, 0), (6, 0), (8, 1), (8, 1), (9, 0), (10, None), (None, 1), (11, 0)],
    )
    model = ToxicityModel.fit(
        docs, labels, TrainingLimits(telling_terms=50, frequent_terms=10)
    )
    rows = collect_and_assert_preserved(model.score(docs), edge_case_texts())
    assert len(model.terms) <= 60
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


def test_fit_and_score_handle_empty_input(spark):
    model = ToxicityModel.fit(
        make_documents(spark, []), make_bigint_df(spark, "doc_id toxic", [])
    )
    assert model.score(make_documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        model.score(make_documents(spark, [(1, "any text"), (2, None)])), "score"
    ) == [(0.5,), (0.5,)]
