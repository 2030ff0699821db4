import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_shingles
from tripflow.llm.text import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    hash_sets,
    split_words,
    chunk_texts,
    text_shingles,
)

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x00",
    "\x1c",
    "\xa0",
    "a",
    "A",
    "É",
    "é",
    ",",
    "_",
    "7",
    "abcdefgh",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=6
)
TOKEN_PATTERNS = {
    WHITESPACE_SPLIT_TABLE: rb"[^\x20\x09-\x0D]+",
    PUNCTUATION_SPLIT_TABLE: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.sampled_from(list(TOKEN_PATTERNS)))
def test_split_words_matches_regex_without_hash_collisions(texts, split_table):
    actual = split_words(to_binary_array(texts), split_table)
    matches = [
        list(re.finditer(TOKEN_PATTERNS[split_table], text.encode().lower()))
        for text in texts
    ]
    words = [match[0] for row in matches for match in row]
    assert actual.hashes.sizes.tolist() == [len(row) for row in matches]
    assert list(zip(actual.starts, actual.ends)) == [
        match.span() for row in matches for match in row
    ]
    assert len(set(zip(words, actual.hashes.values))) == len(set(words))
    assert len(set(actual.hashes.values)) == len(set(words))


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_hashed_shingle_overlap_matches_reference(texts):
    hashed = text_shingles(to_binary_array(texts), 5)
    reference = [reference_shingles(text) for text in texts]
    set_hashes = hash_sets(hashed)
    for i, left in enumerate(reference):
        for j, right in enumerate(reference):
            assert len(np.intersect1d(hashed[i], hashed[j], True)) == len(left & right)
            assert (set_hashes[i] == set_hashes[j]) == (left == right)


def test_chunking_preserves_every_text_without_splitting():
    texts = to_binary_array(["", "ab", "c" * 50, "", "de", "f"])
    chunks = [chunk.to_pylist() for chunk in chunk_texts(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist()
    assert [len(chunk) for chunk in chunks] == [3, 3]
    assert list(chunk_texts(texts[:0])) == []
