"""Test the vectorised helpers against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nearstock.llm.arrays import TokenizedTexts, text_slices, align_batches_to_groups
from tests.llm.texts import split_words

TEXT_LISTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x00\xa0😀", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXT_LISTS)
def test_tokens_match_reference_and_map_one_to_one_to_hashes(texts):
    tokens = TokenizedTexts.of(pa.array(["left out", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert tokens.per_text.tolist() == [len(split_words(text)) for text in texts]
    assert [
        tokens.data[offset : offset + length].tobytes().decode()
        for offset, length in zip(tokens.starts, tokens.lengths)
    ] == expected
    hashes = tokens.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_token_hash_depends_on_every_byte_and_position():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(TokenizedTexts.of(pa.array(variants)).hashes())) == 100


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * 5000, None, "", "b" * 700, "c" * 700, "d" * 700])
    chunks = [texts[text_slice] for text_slice in text_slices(texts, 1000)]
    assert len(chunks) > 2 and pa.concat_arrays(chunks) == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 7))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        group
        for batch, bounds in align_batches_to_groups(batches, "key")
        for group in np.split(batch["key"].to_numpy(), bounds[1:-1])
    ]
    assert [group.tolist() for group in groups] == [
        [key] * keys.count(key) for key in sorted(set(keys))
    ]
