"""Test token counts against SentencePiece and Hugging Face Tokenizers."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from nearstock.llm.queries import DEFAULT_VOCABULARY, token_counts
from nearstock.llm.token_counts import PieceCounter, Vocabulary, count_tokens
from tests.compare import assert_rows_equal
from tests.llm.texts import create_documents_df, generate_text, read_sample_table

# Appending these bytes to a model file sets the model type in its trainer spec to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"
UNUSED_CHARACTER = "\U0010fffd"


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary.from_sentencepiece(str(model_file))


def build_reference_tokenizer(vocabulary):
    min_score = min(vocabulary.scores.values())
    fallback_pieces = [UNUSED_CHARACTER, *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [
            *((piece, min_score) for piece in fallback_pieces),
            *vocabulary.scores.items(),
        ],
        0,
        vocabulary.byte_fallback,
    )


def compute_expected_token_counts(vocabulary, rows):
    tokenizer = build_reference_tokenizer(vocabulary)
    return [
        (doc_id, len(tokenizer.tokenize(" " + text.replace("▁", " "))) if text else 0)
        for doc_id, text in rows
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=25,
    ),
    st.booleans(),
    st.text("aaabbb  éz😀", min_size=1, max_size=30),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, text
):
    vocabulary = Vocabulary(scores, byte_fallback)
    counter = PieceCounter(vocabulary)
    segments, _ = counter.segments(pa.array([text]))
    assert sum(map(counter.count_segment, segments.to_pylist())) == len(
        build_reference_tokenizer(vocabulary).tokenize(text)
    )


def test_tied_paths_prefer_longest_final_piece():
    scores = {"a": -1.0, "b": -1.0, "c": -2.0, "d": -1.0, "cd": -2.0, "abc": -3.0}
    assert PieceCounter(Vocabulary(scores)).count_segment(b"abcd") == len(
        ["a", "b", "cd"]
    )


def test_per_word_token_counts_match_sentencepiece(model_file, vocabulary):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=model_file.read_bytes() + UNIGRAM_TRAINER_SPEC
    )
    words = [*generate_text(2000, 1).split(), "<s>", "<0x41>", "a\U000e0101"]
    counter = PieceCounter(vocabulary)
    assert [counter.count_segment(f" {word}".encode()) for word in words] == list(
        map(len, tokenizer.encode(words))
    )


def test_edge_case_rows_match_reference_tokenizer(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "a▁b   c\n\n\td",
        "😀梦\x00",
        "<s>",
        "=" * 50_000,
        generate_text(150_000, 1),
    ]
    rows = [*enumerate(texts), (2, " "), (None, "nameless")]
    assert_rows_equal(
        count_tokens(
            create_documents_df(spark, rows, n_tokens="clash"), vocabulary
        ).drop("text"),
        compute_expected_token_counts(vocabulary, rows),
    )
    assert count_tokens(create_documents_df(spark, []), vocabulary).collect() == []


def test_query_matches_reference_tokenizer(spark, sample, vocabulary):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_table(sample, "documents")
    ]
    assert_rows_equal(
        token_counts(spark, sample), compute_expected_token_counts(vocabulary, rows)
    )
