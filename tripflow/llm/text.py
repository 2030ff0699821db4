"""Tokenize batches of text into hashed words, n-grams and shingle sets within a task.

Text is passed to Python as UTF-8 bytes. Word splitting and case folding apply only to ASCII
characters, so no decoding is needed. Words and n-grams are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripflow.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    sizes_to_offsets,
    changes,
    sliding_uint64_view,
    concat_ranges,
    mix64,
)

CHUNK_BYTES = 1 << 19

_SPACE = ord(" ")
_LOWER_CASE = bytes(range(256)).lower()
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)

# Tables for ``bytes.translate`` that lowercase A-Z and replace every separator with a space.
WHITESPACE_SPLIT_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in _LOWER_CASE
)
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in _LOWER_CASE
)


@dataclass(frozen=True)
class Words:
    """Tokenized texts: one row of word hashes per text, and each word's byte offsets in its text."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, aliased as ``text``. Nulls become empty byte strings."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias("text")


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, about ``chunk_bytes`` each, to keep intermediate arrays small."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(changes(offsets // chunk_bytes)), len(texts)]
    ):
        yield texts[start:end]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches at the ``chunk_texts`` boundaries of their ``text`` column."""
    for batch in batches:
        offset = 0
        for texts in chunk_texts(batch["text"], chunk_bytes):
            yield batch.slice(offset, len(texts))
            offset += len(texts)


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes = WHITESPACE_SPLIT_TABLE
) -> Words:
    """Split each text into hashed words, lowercasing A-Z."""
    items = texts.to_pylist()
    text_offsets = sizes_to_offsets([len(item) + 1 for item in items]) + 1
    data = b" ".join([b"", *items, b" " * 16]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    hashes = Ragged(
        hash_slices(data, starts, ends), np.searchsorted(starts, text_offsets)
    )
    base_offsets = np.repeat(text_offsets[:-1], hashes.sizes)
    return Words(hashes, starts - base_offsets, ends - base_offsets)


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice of ``data``, which must extend at least eight bytes past the last slice."""
    uint64_view = sliding_uint64_view(data)
    sizes = ends - starts
    first_block = uint64_view[starts] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip")
    hashes = mix64(first_block + sizes.astype(np.uint64) * HASH_MULTIPLIER)
    over_8_bytes = np.flatnonzero(sizes > 8)
    second_block = uint64_view[starts[over_8_bytes] + 8] & _BYTE_PREFIX_MASKS.take(
        sizes[over_8_bytes] - 8, mode="clip"
    )
    hashes[over_8_bytes] = mix64(hashes[over_8_bytes] ^ second_block)
    over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
    slices = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.array(
        [xxh3_64_intdigest(data[start:end]) for start, end in slices], np.uint64
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the input."""
    padded = np.concatenate([hashes, np.zeros(ngram_size, np.uint64)])
    ngram_hashes = np.full(len(hashes), ngram_size, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += padded[offset : offset + len(hashes)]
    return mix64(ngram_hashes)


def valid_ngram_starts(rows: Ragged, ngram_size: int) -> np.ndarray:
    """Return the start positions of n-grams that do not cross a row boundary."""
    return concat_ranges(rows.bounds[:-1], np.maximum(rows.sizes - ngram_size + 1, 0))


def shingle_sets(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, shingle_size: int
) -> Ragged:
    """Return the sorted, distinct shingles of each word span given by ``starts`` and ``lengths``.

    A span shorter than ``shingle_size`` produces a single shingle, and an empty span produces none.
    """
    sizes = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = Ragged(
        hash_ngrams(hashes, shingle_size)[concat_ranges(starts, sizes)],
        sizes_to_offsets(sizes),
    )
    for span in np.flatnonzero(lengths < shingle_size):
        shingles[span][:] = xxh3_64_intdigest(
            hashes[starts[span] :][: lengths[span]].tobytes()
        )
    for start, end in pairwise(shingles.bounds.tolist()):
        shingles.values[start:end].sort()
    distinct = np.flatnonzero(changes(shingles.values, shingles.owners))
    return Ragged(shingles.values[distinct], np.searchsorted(distinct, shingles.bounds))


def text_shingles(texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> Ragged:
    """Compute ``shingle_sets`` with each whole text as one span."""
    words = split_words(texts).hashes
    return shingle_sets(words.values, words.bounds[:-1], words.sizes, shingle_size)


def hash_sets(sets: Ragged) -> np.ndarray:
    """Return a signed hash of each set, to identify equal sets without comparing their elements."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets.values)])
    return np.diff(prefix_sums[sets.bounds]).view(np.int64)
