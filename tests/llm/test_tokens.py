"""Test token counts and BPE against the reference tokenizer libraries run on whole texts. All texts are synthetic."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardflow.llm import jobs
from cardflow.llm.arrays import TextArray
from cardflow.llm.bpe import Vocabulary, audit_round_trip, encode_documents
from cardflow.llm.jobs import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from cardflow.llm.token_counts import (
    OffsetEncoder,
    SentencePieceEncoder,
    count_tokens_per_text,
    count_tokens,
)
from cardflow.llm.tokenizer_files import read_tokenizer, resolve_tokenizer_path
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_and_assert_preserved,
    make_documents,
    edge_case_texts,
    sample_texts,
)
from tests.support import collect_sorted_rows

PIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *"'s 't 're 've 'm 'll 'd 'S ' l a the 1 ½ ! . = <| |> <|endoftext|> <|startoftext|> é İ Σ 日本 \U0001f6d2".split(),
    *" \n\t\r\x1c\x85\xa0 　\0̸̣́क़각",
    "   ",
    "a" * 70,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    min_size=8,
)
UNBROKEN_TEXT = st.lists(st.sampled_from(FRAGMENTS[:26]), min_size=100).map("".join)


def get_reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


def record_chunk_sizes(monkeypatch, encoder):
    """Patch the encoder and return a list that records the size of each chunk it encodes."""
    original_encode, sizes = encoder.encode, []

    def encode_spy(chunks):
        sizes.extend(chunk.stop - chunk.start for chunk in chunks)
        return original_encode(chunks)

    monkeypatch.setattr(encoder, "encode", encode_spy)
    return sizes


@pytest.fixture(scope="module")
def libraries():
    return {
        name: Tokenizer.from_str(read_tokenizer(name))
        for name in (COUNTING_TOKENIZER, TRAINING_TOKENIZER)
    }


@pytest.fixture(scope="module")
def encoders(libraries):
    return {name: OffsetEncoder(read_tokenizer(name)) for name in libraries}


@pytest.fixture(scope="module")
def piece_library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def seam_encoder():
    return SentencePieceEncoder(resolve_tokenizer_path(PIECE_MODEL).read_bytes())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(TRAINING_TOKENIZER)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
@settings(max_examples=60)
@given(
    texts=TEXTS,
    unbroken=UNBROKEN_TEXT,
    chunk_size=st.integers(4, 200),
    overlap=st.integers(1, 80),
)
def test_chunked_counts_are_exact_for_any_chunk_boundaries(
    libraries, encoders, name, texts, unbroken, chunk_size, overlap
):
    texts = [*texts, "".join(texts) * 3, unbroken * 3, unbroken.join(texts[:3])]
    counts = count_tokens_per_text(
        encoders[name], TextArray.of(pa.array(texts)), chunk_size, overlap
    )
    assert counts == list(map(len, get_reference_token_ids(libraries[name], texts)))


@pytest.mark.parametrize(
    ("text", "widens"),
    [("ab, " * 2000, False), ("日本。" * 2000, False), ("a" * 5000, True)],
)
def test_overlap_widens_only_when_it_has_no_boundary(
    libraries, encoders, monkeypatch, text, widens
):
    encoder = encoders[COUNTING_TOKENIZER]
    sizes = record_chunk_sizes(monkeypatch, encoder)
    [count] = count_tokens_per_text(encoder, TextArray.of([text.encode()]), 500, 100)
    assert count == len(libraries[COUNTING_TOKENIZER].encode(text))
    assert (max(sizes) > 604) == widens


@settings(max_examples=60)
@given(
    texts=TEXTS,
    unbroken=UNBROKEN_TEXT,
    chunk_size=st.integers(4, 200),
    overlap=st.integers(1, 80),
)
def test_chunked_sentencepiece_counts_are_exact(
    piece_library, seam_encoder, texts, unbroken, chunk_size, overlap
):
    texts = [
        *texts,
        "<s> \u2581</s>".join(texts) * 3,
        unbroken * 3,
        " " * 300 + unbroken,
    ]
    counts = count_tokens_per_text(
        seam_encoder, TextArray.of(pa.array(texts)), chunk_size, overlap
    )
    assert counts == [len(piece_library.encode(text)) for text in texts]


def test_sentencepiece_chunks_stay_small_for_prose(
    small_corpus, piece_library, seam_encoder, monkeypatch
):
    text = " ".join(text for _, text in sample_texts(small_corpus))
    sizes = record_chunk_sizes(monkeypatch, seam_encoder)
    assert count_tokens_per_text(
        seam_encoder, TextArray.of([text.encode()]), 4096, 256
    ) == [len(piece_library.encode(text))]
    assert max(sizes) < 8192 < len(text)


def test_count_tokens_handles_edge_cases_with_sentencepiece(spark, piece_library):
    docs = make_documents(spark, edge_case_texts(), (*CONFLICTING_COLUMNS, "n_tokens"))
    rows = collect_and_assert_preserved(
        count_tokens(docs, PIECE_MODEL), edge_case_texts()
    )
    assert all(
        row.n_tokens == len(piece_library.encode(row.text or "")) for row in rows
    )


@settings(max_examples=150)
@given(texts=TEXTS)
@example(
    texts=[
        "a'",
        "s",
        " 's",
        "\n's",
        "!'s",
        "''ll'll",
        "a \xa0b",
        "a  <|endoftext|>  's",
        "." * 99,
        "0" * 33,
    ]
)
def test_token_ids_match_reference_and_round_trip(libraries, vocabulary, texts):
    ids = pa.concat_arrays(
        vocabulary.encode_batches([pa.array(texts[:4]), pa.array(texts[4:])])
    )
    assert ids.to_pylist() == get_reference_token_ids(
        libraries[TRAINING_TOKENIZER], texts
    )
    assert pa.concat_arrays(vocabulary.decode_batches([ids])).to_pylist() == texts


@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decoding_arbitrary_ids_matches_reference(libraries, vocabulary, ids):
    [decoded] = vocabulary.decode_batches([pa.array([ids, None], pa.list_(pa.int32()))])
    assert decoded.to_pylist() == [
        libraries[TRAINING_TOKENIZER].decode(ids, skip_special_tokens=False),
        "",
    ]


def test_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="Only byte-level"):
        Vocabulary.load(COUNTING_TOKENIZER)


def test_document_tokens_job_matches_reference(spark, corpus, libraries):
    docs = sorted(sample_texts(corpus))
    counts = map(
        len,
        get_reference_token_ids(
            libraries[COUNTING_TOKENIZER], [text for _, text in docs]
        ),
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for (doc_id, text), count in zip(docs, counts)
    ]
    assert collect_sorted_rows(jobs.document_tokens(spark, corpus)) == expected


def test_token_round_trip_job_matches_reference(spark, corpus, libraries):
    docs = sorted(sample_texts(corpus))
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            docs,
            get_reference_token_ids(
                libraries[TRAINING_TOKENIZER], [text for _, text in docs]
            ),
        )
    ]
    assert collect_sorted_rows(jobs.token_round_trip(spark, corpus)) == expected


def test_count_tokens_handles_edge_cases(spark, libraries):
    docs = make_documents(spark, edge_case_texts(), (*CONFLICTING_COLUMNS, "n_tokens"))
    rows = collect_and_assert_preserved(
        count_tokens(docs, COUNTING_TOKENIZER), edge_case_texts()
    )
    expected = get_reference_token_ids(
        libraries[COUNTING_TOKENIZER], [row.text for row in rows]
    )
    assert [row.n_tokens for row in rows] == list(map(len, expected))
    assert all(row.n_bytes == len((row.text or "").encode()) for row in rows)


def test_encode_and_decode_handle_edge_cases(spark, libraries, vocabulary):
    encoded_df = encode_documents(
        make_documents(spark, edge_case_texts(), (*CONFLICTING_COLUMNS, "token_ids")),
        vocabulary,
    )
    rows = collect_and_assert_preserved(
        encoded_df.withColumn("decoded", vocabulary.decode("token_ids")),
        edge_case_texts(),
    )
    assert [row.token_ids for row in rows] == get_reference_token_ids(
        libraries[TRAINING_TOKENIZER], [row.text for row in rows]
    )
    assert all(row.decoded == (row.text or "") for row in rows)


def test_invalid_utf8_counts_as_replacement_characters(spark, libraries, vocabulary):
    # The bytes are corrupted on purpose.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert docs.select(vocabulary.decode(vocabulary.encode("text"))).first()[0] == "a�b"
    row = count_tokens(docs, COUNTING_TOKENIZER).first()
    assert row.n_tokens == len(libraries[COUNTING_TOKENIZER].encode("a�b"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    docs = make_documents(spark, [])
    assert (
        count_tokens(docs, COUNTING_TOKENIZER).collect()
        == audit_round_trip(docs, vocabulary).collect()
        == []
    )
