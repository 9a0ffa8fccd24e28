"""Tests for byte-level word splitting and hashing against a regex-based string reference."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from medalshift.llm.words import hash_shingles, split_words
from tests.llm.corpus import spaced_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "É", "\0", " ", "\n", "\N{NO-BREAK SPACE}", "abcdefgh", "hgfedcba"]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_on_sliced_array(texts):
    words = split_words(pa.array(["left out", *texts])[1:])
    assert words.counts.tolist() == [len(spaced_words(text)) for text in texts]
    assert words.spellings().to_pylist() == [
        word.encode() for text in texts for word in spaced_words(text)
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_hashes_match_iff_shingles_are_equal(texts, shingle_size):
    words = split_words(pa.array(texts))
    hashes, counts = hash_shingles(words.hashes(), words.counts, shingle_size)
    expected = [
        tuple(tokens[start : start + shingle_size])
        for tokens in map(spaced_words, texts)
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    assert counts.sum() == len(expected)
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )
