import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import split_by_size
from tallyhouse.llm.words import is_word_character, hash_shingles, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aAbé É1_-\n漢😀\u0301\x00") | st.characters(codec="utf-8"),
            max_size=40,
        )
    )
)
def test_splits_on_non_word_characters_with_one_unique_hash_per_word(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    words = split_words(column)
    actual = [
        words.data[start : start + length].tobytes().decode()
        for start, length in zip(words.starts, words.lengths)
    ]

    normalized_texts = (
        "".join(c if is_word_character(c) else " " for c in text)
        for text in pc.utf8_lower(column).to_pylist()
    )
    expected = [re.findall("[^ ]+", text) for text in normalized_texts]
    assert [
        actual[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    texts = [a + b + c, a + c + b, b + a + c, "x" * 999 + "y", "x" * 1000, "x" * 1001]
    assert len(set(split_words(pa.array(texts)).hashes)) == len(texts)


def test_shingles_respect_document_boundaries_and_word_order():
    words = split_words(pa.array(["a b c", "d", "", "b c b a"]))
    hashes, offsets = hash_shingles(words.hashes, words.offsets, 2)
    assert offsets.tolist() == [0, 2, 2, 2, 5]
    assert hashes[1] == hashes[2] and len(set(hashes)) == 4


def test_split_by_size_covers_all_items_and_splits_after_oversized_item():
    assert list(split_by_size(np.array([4, 4, 50, 0, 3]), 10)) == [(0, 3), (3, 5)]
    assert list(split_by_size(np.array([], int), 10)) == []
