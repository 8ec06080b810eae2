"""Tests for the GRU language model. All texts are synthetic."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from cardflow.llm import jobs, jobs_sql
from cardflow.llm.arrays import lengths_to_offsets
from cardflow.llm.gru import END_SYMBOL, Network, Trainer
from cardflow.llm.language_model import LanguageModel, TrainingConfig
from tests.llm.brute_force import lower_words
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_and_assert_preserved,
    make_documents,
    edge_case_texts,
    random_text,
    sample_texts,
)
from tests.support import assert_matches_sql

CLASSES = np.array([0, 3, 6, 7])


@pytest.fixture
def network():
    untrained = Network.untrained(CLASSES, np.ones(7), hidden=3)
    return replace(
        untrained, weights=np.random.default_rng(0).normal(size=len(untrained.weights))
    )


def reference_forward_pass(network, symbols):
    """Compute per-symbol log probabilities for one document with a step-by-step GRU recurrence."""
    layers = network.layers(network.weights)
    state = np.zeros(network.hidden)
    log_probs = []
    for prev_symbol, symbol in zip([END_SYMBOL, *symbols], symbols):
        input_proj = (
            layers.embedding[prev_symbol] @ layers.gate_input + layers.gate_bias[:, 0]
        )
        hidden_proj = state @ layers.gate_state
        update_gate, reset_gate = np.clip(
            (input_proj[:2] + hidden_proj[:2]) / 4 + 0.5, 0, 1
        )
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id = np.searchsorted(CLASSES, symbol, "right") - 1
        class_scores = np.exp(layers.class_weight @ state + layers.class_bias[:, 0])
        symbol_scores = np.exp(layers.symbol_weight @ state + layers.symbol_bias[:, 0])
        within_class_prob = (
            symbol_scores[symbol]
            / symbol_scores[CLASSES[class_id] : CLASSES[class_id + 1]].sum()
        )
        log_probs.append(
            np.log(class_scores[class_id] / class_scores.sum() * within_class_prob)
        )
    return log_probs


def test_hidden_state_resets_only_at_document_boundaries(network):
    rng = np.random.default_rng(1)
    docs = [
        [*rng.integers(1, 7, length), END_SYMBOL]
        for length in (0, 3, 9000, 0, 0, 17, 40, 1)
    ]
    log_probs = network.log_probabilities(
        np.concatenate(docs), lengths_to_offsets(list(map(len, docs)))
    )
    assert log_probs == pytest.approx(
        [log_prob for doc in docs for log_prob in reference_forward_pass(network, doc)]
    )


def test_gradient_matches_finite_differences(network):
    batch = [
        [[1, 4, 6, END_SYMBOL], [2, 5, END_SYMBOL]],
        [[3, 3, 1, 6, 2, 4, END_SYMBOL]],
    ]
    targets = np.array([np.concatenate(sequence) for sequence in batch]).T

    def compute_loss(delta):
        perturbed = replace(network, weights=network.weights + delta)
        return -sum(
            sum(reference_forward_pass(perturbed, doc))
            for sequence in batch
            for doc in sequence
        )

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.weights))
    ]
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, np.zeros((2, 3))
    )
    assert gradient == pytest.approx(expected, abs=1e-5)


def test_training_learns_long_range_dependencies():
    docs = np.array([[1, 3, 3, 3, 4, END_SYMBOL], [2, 3, 3, 3, 5, END_SYMBOL]])
    trainer = Trainer(Network.untrained(CLASSES, np.ones(7), hidden=8), rate=0.05)
    for seed in range(6):
        trainer.learn(np.random.default_rng(seed).choice(docs, 1000).ravel())
    probs = np.exp(
        trainer.network.log_probabilities(docs.ravel(), np.array([0, 6, 12]))
    )
    assert probs[[4, 10]].min() > 0.9


def test_job_matches_sql_and_beats_baseline_on_held_out_texts(spark, corpus):
    scores_df = jobs.language_model_scores(spark, corpus)
    held_out_ids = [
        doc_id
        for doc_id, _ in sample_texts(corpus)
        if zlib.crc32(str(doc_id).encode()) % 5 == 1
    ]
    assert_matches_sql(
        scores_df.drop("score"),
        corpus,
        jobs_sql.UNIGRAM_SCORES.replace("$held_out", str(held_out_ids)),
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.15
    )


def test_scores_edge_cases_when_most_token_counts_are_joined(spark):
    rows = edge_case_texts()
    train_rows = [
        (1, random_text("train", 3000)),
        (1, "One one"),
        (1, "One one"),
        (2, None),
    ]
    model = LanguageModel.fit(
        make_documents(spark, train_rows),
        TrainingConfig(shortlist=8, shipped_counts=20, averagings=1),
    )
    scored_rows = collect_and_assert_preserved(
        model.score(make_documents(spark, rows, (*CONFLICTING_COLUMNS, "score"))), rows
    )

    counts = Counter(
        token for _, text in train_rows for token in [*lower_words(text), ""]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row in scored_rows:
        token_counts = [counts[token] for token in [*lower_words(row.text), ""]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts)
        )
        assert -math.inf < row.score < 0

    lexicon = model.lexicon
    truncated_model = replace(
        model,
        lexicon=replace(lexicon, tokens=lexicon.tokens[:8], counts=lexicon.counts[:8]),
    )
    rescored_rows = truncated_model.score(make_documents(spark, rows)).collect()
    assert sorted(row.score for row in rescored_rows) == pytest.approx(
        sorted(row.score for row in scored_rows)
    )
    assert (
        lexicon.shape_totals.sum() + (lexicon.counts[:8] + 0.5).sum()
        == smoothed_total + 0.5 * 7
    )


def test_empty_input(spark):
    model = LanguageModel.fit(make_documents(spark, []), TrainingConfig(averagings=1))
    assert model.score(make_documents(spark, [])).collect() == []
    scored_row = model.score(make_documents(spark, [(1, "never seen")])).first()
    assert (scored_row.n_tokens, scored_row.n_known, scored_row.base_score) == (
        3,
        0,
        pytest.approx(0),
    )
    assert scored_row.score == pytest.approx(-3 * math.log10(9))
