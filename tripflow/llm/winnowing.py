"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): sparse fingerprints that detect all long matches.

Each window of ``window_size`` tokens selects its minimum k-gram hash as a fingerprint. Adjacent
windows usually select the same one, which keeps the output small, and identical windows always do,
regardless of position. Tokens may be words, lines or bytes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import Ragged, to_list_array, changes
from tripflow.llm.text import hash_ngrams, valid_ngram_starts

FINGERPRINT_SCHEMA = "fingerprint long, first int, length int, context array<long>"

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_PADDING_TOKEN = 0


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``width`` hashes, by upper 32 bits.

    Ties go to the leftmost position, so the selection depends only on the window's contents.
    """
    keys = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & _LOW_32_BITS_MASK).view(np.int64)


def fingerprints(
    ids: pa.RecordBatch,
    tokens: Ragged,
    ngram_size: int,
    window_size: int,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.RecordBatch:
    """Fingerprint rows of token hashes, returning the ``ids`` and ``FINGERPRINT_SCHEMA`` columns.

    ``context`` holds the tokens of all windows that contain the k-gram, starting at token index
    ``first`` in the row. ``hash_filter`` optionally selects which fingerprints to return, by hash.
    """
    ngram_hashes = hash_ngrams(tokens.values, ngram_size)
    selected = sliding_window_argmin(ngram_hashes, window_size - ngram_size + 1)[
        valid_ngram_starts(tokens, window_size)
    ]
    selected = selected[changes(selected)]
    if hash_filter is not None:
        selected = selected[hash_filter(ngram_hashes[selected].view(np.int64))]
    rows = np.searchsorted(tokens.bounds, selected, side="right") - 1
    context_indices = selected[:, None] + np.arange(
        ngram_size - window_size, window_size
    )
    in_bounds = (context_indices >= tokens.bounds[rows, None]) & (
        context_indices < tokens.bounds[rows + 1, None]
    )
    context = np.full(context_indices.shape, _PADDING_TOKEN, np.uint64)
    context[in_bounds] = tokens.values[context_indices[in_bounds]]
    return pa.record_batch(
        {
            **{name: ids[name].take(rows) for name in ids.column_names},
            "fingerprint": ngram_hashes[selected].view(np.int64),
            "first": (context_indices[:, 0] - tokens.bounds[rows]).astype(np.int32),
            "length": np.full(len(selected), window_size, np.int32),
            "context": to_list_array(
                context.ravel(), np.arange(len(selected) + 1) * context_indices.shape[1]
            ),
        }
    )


def extend(hits_df: DataFrame, *id_cols: str) -> DataFrame:
    """Expand each fingerprint hit into all complete token windows that contain it.

    Returns the id columns, the window's ``start`` and ``end`` token indices, and ``run``, a hash of
    its tokens. Two hits match on a window if and only if both produce it, so matches can be found by
    grouping, without generating all pairs of hits for a frequent fingerprint.
    """
    shifts = F.explode(F.sequence(F.lit(0), F.size("context") - F.col("length"))).alias(
        "shift"
    )
    tokens = F.slice("context", F.col("shift") + 1, F.col("length"))
    start = F.col("first") + F.col("shift")
    return (
        hits_df.select("*", shifts)
        .filter(~F.array_contains(tokens, _PADDING_TOKEN))
        .select(
            *id_cols,
            F.xxhash64(tokens).alias("run"),
            start.alias("start"),
            (start + F.col("length")).alias("end"),
        )
    )
