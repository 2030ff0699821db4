"""Detect passages duplicated verbatim across otherwise different paragraphs.

Passages are located by *anchors* (the ``mark`` column): word n-grams whose minimum-hash trigram is
their first or last (closed syncmers; Edgar, 2021). Anchor selection is context-independent, so all
copies of a passage share the same anchors, which cover all but a few words at either end. Those
words are recovered by comparing the n-grams adjacent to every occurrence of the boundary anchors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import changes, concat_ranges
from tripflow.llm.spans import merge_spans
from tripflow.llm.tables import Scratch, with_group_aggregates
from tripflow.llm.text import (
    chunk_batches,
    hash_ngrams,
    split_words,
    valid_ngram_starts,
)
from tripflow.llm.winnowing import sliding_window_argmin

_TRIGRAM_SIZE = 3
_ANCHOR_SCHEMA = (
    "mark long, doc_id long, start int, n_words int, first_byte int, n_bytes int"
)
_RUN_SCHEMA = "run long, doc_id long, start int, end int"


def find_duplicate_passages(
    texts: DataFrame, min_words: int, scratch: Scratch
) -> DataFrame:
    """Return byte spans (``doc_id``, ``start``, ``end``) that duplicate an earlier passage.

    Texts must be binary. Every duplicate of at least ``min_words`` words is found in full. Shorter
    ones are found if their anchors cover about half that many words. A duplicate may overlap its
    original, so for a consecutively repeated word or phrase, all but the first copy is reported.
    """
    if min_words < 16:
        raise ValueError("a passage needs at least 16 words")
    ngram_size = min_words // 4 + _TRIGRAM_SIZE + 1
    margin = ngram_size - _TRIGRAM_SIZE - 1
    min_covered_words = min_words - 2 * margin

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_anchors(chunk, ngram_size) for chunk in chunk_batches(batches))

    with Scratch(texts.sparkSession, "marks") as local_scratch:
        anchors = local_scratch.store(texts.mapInArrow(emit_anchors, _ANCHOR_SCHEMA))
        repeated_hashes = local_scratch.store(
            anchors.groupBy("mark").count().filter("count > 1").select("mark")
        )
        repeated_anchors = local_scratch.store(
            anchors.join(repeated_hashes, "mark", "semi")
        )
        position = F.struct("doc_id", "start")
        duplicates = with_group_aggregates(
            repeated_anchors, "mark", origin=F.min(position)
        ).filter(position > F.col("origin"))
        passages = merge_spans(
            duplicates.withColumn("end", F.col("start") + F.col("n_words")),
            "doc_id",
            first_byte=F.min("first_byte"),
            end_byte=F.max(F.col("first_byte") + F.col("n_bytes")),
            first_mark=F.min_by("mark", "first_byte"),
            last_mark=F.max_by("mark", "first_byte"),
        ).filter(F.col("end") - F.col("start") >= min_covered_words)
        passages = local_scratch.note(passages)
        anchor_spans = passages.selectExpr(
            "doc_id", "first_byte AS start", "end_byte AS end"
        )
        adjacent_spans = _find_adjacent_duplicate_runs(
            passages, repeated_anchors, texts, ngram_size, margin, local_scratch
        )
        spans = anchor_spans.withColumn("outlined", F.lit(True)).unionByName(
            adjacent_spans, True
        )
        extended_spans = merge_spans(
            spans, "doc_id", outlined=F.bool_or("outlined")
        ).filter("outlined")
        return scratch.note(extended_spans.drop("outlined"))


def _find_adjacent_duplicate_runs(
    passages: DataFrame,
    anchors: DataFrame,
    texts: DataFrame,
    ngram_size: int,
    margin: int,
    scratch: Scratch,
) -> DataFrame:
    """Return byte spans of duplicate n-grams up to ``margin`` words beyond a boundary anchor.

    Every occurrence of the anchor is scanned, since the earliest may share only part of the passage.
    N-grams are grouped by hash, which avoids pairwise comparisons for frequent anchors.
    """
    unpivot_expr = "stack(2, first_mark, true, last_mark, false) AS (mark, leftwards)"
    boundary_anchors = scratch.note(passages.selectExpr(unpivot_expr).distinct())
    # For identical, evenly spaced anchors, the first and last cover every distinct context.
    anchor_starts = F.array_distinct(
        F.array("start", F.col("start") + F.col("n_words") - ngram_size)
    )
    occurrences = anchors.join(boundary_anchors, "mark").select(
        "doc_id", "leftwards", F.explode(anchor_starts).alias("at")
    )
    scan_start = F.col("at") + F.when(F.col("leftwards"), -margin).otherwise(1)
    starts_by_doc = occurrences.groupBy("doc_id").agg(
        F.collect_list(scan_start).alias("firsts")
    )

    def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_runs(chunk, ngram_size, margin) for chunk in chunk_batches(batches)
        )

    ngrams = scratch.store(
        texts.join(starts_by_doc, "doc_id").mapInArrow(emit_ngrams, _RUN_SCHEMA)
    )
    position = F.struct("doc_id", "start")
    repeated_ngrams = with_group_aggregates(
        ngrams, "run", "copies > 1", copies=F.count("*"), origin=F.min(position)
    )
    return repeated_ngrams.filter(position > F.col("origin")).select(
        "doc_id", "start", "end"
    )


def _extract_runs(chunk: pa.RecordBatch, ngram_size: int, count: int) -> pa.RecordBatch:
    """Extract ``count`` consecutive n-grams per offset in ``firsts``, skipping any out of bounds."""
    words = split_words(chunk["text"])
    hashes = words.hashes
    scan_starts = chunk["firsts"].flatten().to_numpy()
    rows = np.repeat(np.arange(len(chunk)), chunk["firsts"].value_lengths())
    low = np.maximum(scan_starts, 0)
    high = np.minimum(scan_starts + count, hashes.sizes[rows] - ngram_size + 1)
    starts = np.sort(
        concat_ranges(hashes.bounds[rows] + low, np.maximum(high - low, 0))
    )
    starts = starts[changes(starts)]
    return pa.record_batch(
        {
            "run": hash_ngrams(hashes.values, ngram_size)[starts].view(np.int64),
            "doc_id": chunk["doc_id"].take(hashes.owners[starts]),
            "start": words.starts[starts].astype(np.int32),
            "end": words.ends[starts + ngram_size - 1].astype(np.int32),
        }
    )


def _extract_anchors(chunk: pa.RecordBatch, ngram_size: int) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    hashes = words.hashes
    starts = valid_ngram_starts(words.hashes, ngram_size)
    min_positions = sliding_window_argmin(
        hash_ngrams(hashes.values, _TRIGRAM_SIZE), ngram_size - _TRIGRAM_SIZE + 1
    )[starts]
    starts = starts[
        (min_positions == starts)
        | (min_positions == starts + ngram_size - _TRIGRAM_SIZE)
    ]
    anchors = hash_ngrams(hashes.values, ngram_size)[starts]
    rows = np.searchsorted(hashes.bounds, starts, side="right") - 1
    # A consecutively repeated phrase yields the same anchor at a fixed stride. The first may be the
    # original, so it keeps its own row; the rest collapse into one row that spans them all.
    strides = np.where(changes(anchors, rows), 0, np.diff(starts, prepend=0))
    is_group_start = changes(anchors, rows, strides)
    ends = starts[np.roll(is_group_start, -1)] + ngram_size
    anchors = anchors[is_group_start]
    rows = rows[is_group_start]
    starts = starts[is_group_start]
    return pa.record_batch(
        {
            "mark": anchors.view(np.int64),
            "doc_id": chunk["doc_id"].take(rows),
            "start": (starts - hashes.bounds[rows]).astype(np.int32),
            "n_words": (ends - starts).astype(np.int32),
            "first_byte": words.starts[starts].astype(np.int32),
            "n_bytes": (words.ends[ends - 1] - words.starts[starts]).astype(np.int32),
        }
    )
