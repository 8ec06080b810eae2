"""Tests for each corpus pipeline stage against a brute-force reference. The added texts are synthetic."""

from collections import Counter
from hashlib import sha256

from tokenizers import Tokenizer

import corpus_pipeline
from cardflow.llm.corpus import Corpus
from cardflow.llm.jobs import TRAINING_TOKENIZER
from cardflow.llm.tokenizer_files import read_tokenizer
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents,
    edge_case_texts,
    random_text,
    sample_labels,
)
from tests.support import make_bigint_df


def texts(rows):
    return [(row.doc_id, row.text) for row in rows]


def test_each_stage_processes_previous_stage_output(spark, small_corpus, tmp_path):
    sample_rows = [
        (row.doc_id, row.text, row.source)
        for row in Corpus(spark, small_corpus).read("documents").collect()
    ]
    extra_rows = [
        (doc_id and doc_id % 1000 + 1000, text, None)
        for doc_id, text in edge_case_texts()
    ] + [(3000, random_text("long", 90), "new")]
    docs_df = make_documents(
        spark,
        sample_rows + extra_rows,
        (*CONFLICTING_COLUMNS, "kept", "spans", "copies"),
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, small_corpus).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, spans_removed, mixed, encoded = stage_outputs

    labels = sample_labels(small_corpus, "quality")
    kept_ids = {row.doc_id for row in filtered}
    for doc_id, text, _ in sample_rows:
        if doc_id in labels:
            assert (doc_id in kept_ids) == (
                labels[doc_id] == 1 and len(brute_force.words(text)) >= 50
            )

    groups = brute_force.near_duplicate_groups(texts(filtered))
    representatives = {
        doc
        for doc, (_, component_id) in zip(texts(filtered), groups)
        if doc[0] == component_id
    }
    assert Counter(texts(deduplicated)) == Counter(representatives)

    remaining_texts = [
        data.decode(errors="ignore")
        for _, data in brute_force.remove_repeated_spans(texts(deduplicated))
    ]
    assert Counter(texts(spans_removed)) == Counter(
        (row.doc_id, text) for row, text in zip(deduplicated, remaining_texts) if text
    )
    assert all(row.n_chars == len(row.text) for row in spans_removed)
    assert len(spans_removed) < len(deduplicated) < len(filtered)

    assert set(mixed) < set(spans_removed)
    assert max(Counter(mixed).values()) == 3

    tokenizer = Tokenizer.from_str(read_tokenizer(TRAINING_TOKENIZER))
    expected = [
        (doc_id, *tokenizer.encode(text).ids, sha256(text.encode()).hexdigest())
        for doc_id, text in texts(mixed)
    ]
    assert Counter(
        (row.doc_id, *row.token_ids, row.decoded_sha256) for row in encoded
    ) == Counter(expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_bigint_df(spark, "doc_id quality", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
