"""Tests for splitting, hashing and slicing text batches within a task."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.batches import SLICE_BYTES, split_words, text_slices, hash_words
from tests.llm import plain


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n\x0b\x1c\xa0😀", max_size=12), max_size=6))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert [decoded[a:b] for a, b in pairwise(words.bounds)] == list(
        map(plain.words, texts)
    )


def test_word_hashes_are_distinct_and_position_independent():
    words = ["ab", "ba", "", "a", "a\0", "é"]
    hashes = hash_words(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert hash_words(pa.array(["x", *reversed(words)])[1:]).tolist() == hashes[::-1]


def test_slices_cover_all_rows_with_bounded_size():
    texts = ["a" * (SLICE_BYTES // 3)] * 7 + [None, "b" * 3 * SLICE_BYTES, ""]
    batches = [texts[row_slice] for row_slice in text_slices(pa.array(texts))]
    assert sum(batches, []) == texts
    assert max(map(len, batches)) <= 3
    assert not list(text_slices(pa.array([], pa.string())))
