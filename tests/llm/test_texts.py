"""Tests for the text array views shared by all operators."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loreloom.llm.texts import iter_slices, word_hashes
from tests.llm.corpus import lower, split_words


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAb\0é \n", max_size=40), max_size=12),
    st.integers(1, 60),
)
def test_word_hashes_match_iff_words_match_across_slices(texts, max_bytes):
    hashes = [
        row.tolist()
        for _, batch in iter_slices(pa.array(texts, pa.string()), max_bytes)
        for row in word_hashes(batch).rows()
    ]
    expected_words = [split_words(lower(text)) for text in texts]
    assert list(map(len, hashes)) == list(map(len, expected_words))
    pairs = set(zip(sum(hashes, []), sum(expected_words, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )
