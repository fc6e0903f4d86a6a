"""Tests for the array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_on_whitespace
from tourlake.llm.arrays import Words
from tourlake.llm.tasks import iter_text_slices, rebatch_by_key

TEXTS = st.lists(st.text("ab ä\n\t\0\N{NO-BREAK SPACE}", max_size=12), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_reference_and_shingles_hash_one_to_one(texts):
    words = Words.of(pa.array(["cut off", *texts])[1:])
    expected = [split_on_whitespace(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.values().to_pylist() == [
        word.encode() for tokens in expected for word in tokens
    ]
    bigrams = [pair for tokens in expected for pair in zip(tokens, tokens[1:])]
    hashes = words.shingles(2)[1].tolist()
    assert len(bigrams) == len(hashes) and len(set(bigrams)) == len(set(hashes)) == len(
        set(zip(bigrams, hashes))
    )


def test_slices_are_size_bounded_without_splitting_texts():
    texts = pa.array(["aa", "", "bbb", "c" * 9, "d", "ee"])
    actual = [texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 5)]
    assert actual == [["aa", "", "bbb"], ["c" * 9], ["d", "ee"]]


def test_rebatch_keeps_each_key_in_one_batch():
    batches = (
        pa.record_batch({"key": np.array(keys)})
        for keys in ([1, 1], [1, 2], [2, 3, 4], [4])
    )
    actual = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert actual == [[1, 1, 1], [2, 2, 3], [4, 4]]
