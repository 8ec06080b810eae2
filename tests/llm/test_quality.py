"""Tests for rule statistics and the quality filter. All texts, including low-quality ones, are synthetic."""

import random

import numpy as np

from cardflow.llm import jobs, jobs_sql
from cardflow.llm.corpus import Corpus
from cardflow.llm.isolation_forest import IsolationForest
from cardflow.llm.quality import (
    DEFAULT_THRESHOLD,
    QualityModel,
    with_rule_statistics,
    materialize_rule_statistics,
)
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_and_assert_preserved,
    make_documents,
    edge_case_texts,
    random_text,
    sample_labels,
)
from tests.support import assert_matches_sql, make_bigint_df, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_job_matches_sql(spark, corpus):
    verdicts_df = jobs.quality_verdicts(spark, corpus)
    assert_matches_sql(
        verdicts_df.drop("kept", "anomaly"), corpus, jobs_sql.RULE_STATISTICS
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_rule_statistics_match_brute_force_on_edge_cases(spark):
    rng, fragments = random.Random(0), [
        "a",
        "a ",
        "b ",
        "\n",
        "\r\n",
        " ",
        "é",
        "\xa0",
        "#",
        "<|",
        "a long word, ",
    ]
    rows = [
        *edge_case_texts(),
        *((n, "".join(rng.choices(fragments, k=n % 40))) for n in range(300)),
    ]
    result_rows = collect_and_assert_preserved(
        with_rule_statistics(
            make_documents(spark, rows, (*CONFLICTING_COLUMNS, "n_words"))
        ),
        rows,
    )
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS)
        == brute_force.rule_statistics(row.text)
        for row in result_rows
    )


def test_predictions_match_held_out_labels(spark, large_corpus):
    dataset = Corpus(spark, large_corpus)
    stats_df = materialize_rule_statistics(dataset.texts)
    labels = sample_labels(large_corpus, "quality")
    model = QualityModel.fit(stats_df, dataset.read("labels").filter("doc_id % 2 = 0"))
    predictions = collect_sorted_rows(
        model.judge(stats_df).filter("doc_id % 2 = 1 AND NOT base_failed"),
        "doc_id",
        "kept",
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    kept == label
                    for doc_id, kept in predictions
                    if labels.get(doc_id) == label
                ]
            )
            > 0.98
        )


def test_fixed_rules_at_threshold_boundaries(spark):
    def make_text(n_repeated, n_words):
        return " ".join(
            ["x"] * n_repeated + [f"w{n}" for n in range(n_words - n_repeated)]
        )

    docs_df = make_documents(
        spark,
        enumerate(
            [
                make_text(0, 49),
                make_text(0, 50),
                make_text(30, 60),
                make_text(31, 61),
                None,
            ]
        ),
        CONFLICTING_COLUMNS,
    )
    filtered_df = QualityModel(None).keep(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,), (2,)]


def test_invalid_labels_are_ignored_and_single_symbol_is_not_anomalous(spark):
    rows = [(n, random_text(n, 80)) for n in range(200)]
    rows += [
        (200, random_text("junk", 80).replace(" ", "### ")),
        (201, random_text("price", 80) + " 5%"),
        *edge_case_texts()[:3],
    ]
    labels = [(n, 1) for n in range(150)] + [
        (None, 0),
        (200, 0),
        (200, 1),
        (3, None),
        (4, 7),
    ]
    stats_df = materialize_rule_statistics(make_documents(spark, rows))
    model = QualityModel.fit(stats_df, make_bigint_df(spark, "doc_id quality", labels))
    assert model.threshold == DEFAULT_THRESHOLD
    assert collect_sorted_rows(
        model.judge(stats_df).filter("NOT (kept OR base_failed)"), "doc_id"
    ) == [(200,)]


def test_isolation_forest_detects_outliers_between_and_beyond_clusters():
    inliers = np.random.default_rng(0).normal(size=(1000, 2)) + np.repeat(
        [[0, 0], [20, 20]], 500, axis=0
    )
    forest = IsolationForest.fit(inliers)
    outliers = np.array([[0, 20], [10, 10], [90, 0]])
    assert forest.score(outliers, 0.01).min() > np.quantile(
        forest.score(inliers, 0.01), 0.97
    )


def test_empty_input(spark):
    stats_df = materialize_rule_statistics(make_documents(spark, []))
    assert (
        QualityModel.fit(stats_df, make_bigint_df(spark, "doc_id quality", []))
        .judge(stats_df)
        .collect()
        == []
    )
