"""Exact substring deduplication across a corpus, using one suffix array per shard.

A *window* is a substring of the minimum duplicate length, and its *anchor* (minimizer) is its
k-gram with the smallest hash. Consecutive windows with the same anchor form a *segment*. Equal
windows have equal anchors, so partitioning segments by anchor puts all occurrences of a window in
the same suffix array, regardless of corpus size.

Only the first of a group of identical segments is suffix-sorted, since all windows in the others
are duplicates. Segments that share their anchor with no distinct segment are also skipped, since
nothing could match them.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    changes,
    sliding_uint64_view,
    concat_ranges,
)
from tripflow.llm.spans import extract_span_text, remove_spans, collect_spans
from tripflow.llm.spill import SpillableArray, steps, zeros
from tripflow.llm.suffix_sort import MAX_DEPTH, PADDING, SuffixSorter
from tripflow.llm.tables import (
    Scratch,
    deduplicate_by_id,
    get_num_tasks,
    with_group_aggregates,
)
from tripflow.llm.text import chunk_batches, hash_slices, text_bytes
from tripflow.llm.winnowing import sliding_window_argmin

# If an anchor has more distinct segments than this, they are split again using longer anchors.
MAX_PIECES_PER_ANCHOR = 1_000

_SCAN_BYTES = 1 << 16
_PIECE_COLUMNS = "anchor long, digest long, doc_id long, base int, start int, end int"
# A segment's offset in its document (start) and in its shard's text buffer (place).
_HEADER = np.dtype([(name, np.int64) for name in ("doc_id", "start", "place", "size")])


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 4 << 20,
    memory_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Texts are treated
    as UTF-8; substrings never cross documents, may overlap, and are matched against the original
    input. ``length`` must be between 8 and 255. ``shard_bytes`` is the text size per suffix array,
    and ``memory_bytes`` is the spill threshold for each of its queues and arrays; neither affects
    the result.

    The output columns match ``remove_spans``. Null, empty and short texts, and rows without an id,
    are returned unchanged. Rows that share an id are deduplicated, keeping the most complete one.
    """
    if not 8 <= length <= MAX_DEPTH:
        raise ValueError(f"length must lie between 8 and {MAX_DEPTH} bytes")
    docs, spark = deduplicate_by_id(docs), docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), F.lit(0).alias("base"), text_bytes()
    ).dropna()
    doc_span_exprs = "doc_id", "base + start AS start", "base + end AS end"

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(
            _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            yield from _find_duplicate_spans(shard, length, memory_bytes)

    with Scratch(spark, "suffix-dedup") as scratch:
        duplicate_dfs, candidate_dfs, total_bytes, materialize = (
            [],
            [],
            0,
            scratch.store,
        )
        # The final pass uses whole windows as anchors, which distinct segments never share.
        for anchor_bytes in sorted(
            {max(8, length // 4), max(8, length - length // 6), length}
        ):
            segments = materialize(
                _find_candidate_segments(texts, anchor_bytes, length)
            )
            duplicate_dfs.append(segments.filter("is_copy").selectExpr(*doc_span_exprs))
            candidates = segments.filter("NOT is_copy").drop("is_copy")
            candidates = with_group_aggregates(
                candidates, "anchor", crowded=F.count("*") > MAX_PIECES_PER_ANCHOR
            )
            candidates = materialize(
                extract_span_text(texts, candidates, ["doc_id", "base"])
            )
            candidate_dfs.append(
                candidates.filter("NOT crowded").selectExpr(
                    "anchor", *doc_span_exprs, "text"
                )
            )
            sizes = dict(
                candidates.groupBy("crowded").agg(F.expr("sum(end - start)")).collect()
            )
            total_bytes += sizes.get(False, 0)
            if True not in sizes:
                break
            texts = candidates.filter("crowded").selectExpr(
                "doc_id", "base + start AS base", "text"
            )
            materialize = scratch.note

        min_shards = max(
            ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
        )
        n_tasks = get_num_tasks(spark, min_shards)
        sorted_segments = (
            reduce(DataFrame.union, candidate_dfs)
            .repartition(n_tasks, "anchor")
            .selectExpr(
                f"pmod(anchor, {ceil(min_shards / n_tasks)}) AS shard",
                "doc_id",
                "start",
                "text",
            )
            .sortWithinPartitions("shard", "doc_id", "start")
        )
        duplicate_dfs.append(
            sorted_segments.mapInArrow(search_shards, "doc_id long, start int, end int")
        )
        spans_to_remove = scratch.keep(
            collect_spans(reduce(DataFrame.union, duplicate_dfs))
        )
    return remove_spans(docs, spans_to_remove)


def _find_candidate_segments(
    texts: DataFrame, anchor_bytes: int, length: int
) -> DataFrame:
    """Return segments that repeat an earlier one (``is_copy``) or share an anchor with a distinct one.

    Each text starts at byte ``base`` of its document, and segment offsets are relative to the text.
    """

    def segment_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, 128 * _SCAN_BYTES):
            segment_batches = [
                _extract_segments(chunk, anchor_bytes, length)
                for chunk in chunk_batches([batch], _SCAN_BYTES)
            ]
            yield _salt_hot_anchors(pa.concat_batches(segment_batches))

    window_spec = Window.partitionBy("anchor", "lane").orderBy(
        "digest", "doc_id", "base", "start"
    )
    prev_digest = F.lag("digest").over(window_spec)
    digest = F.col("digest")
    unbounded_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_digest = F.last("digest").over(unbounded_spec)
    # Salts depend on which texts share a batch, so batching must be the same across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id", "base")
    segments = sorted_texts.mapInArrow(
        segment_texts, f"{_PIECE_COLUMNS}, lane long"
    ).withColumns(
        {
            "is_copy": (F.col("lane") < 0) | prev_digest.eqNullSafe(digest),
            "has_rival": (F.col("lane") > 0)
            | prev_digest.isNotNull()
            | (last_digest != digest),
        }
    )
    return segments.filter("is_copy OR has_rival").drop("digest", "lane", "has_rival")


def _extract_segments(
    chunk: pa.RecordBatch, anchor_bytes: int, length: int
) -> pa.RecordBatch:
    texts = chunk["text"].to_pylist()
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    data = b"".join([*texts, bytes(length + PADDING)])
    uint64_view = sliding_uint64_view(data)
    kgrams_per_window = length - anchor_bytes + 1

    start_chunks = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for block in steps(text_offsets[-1], 16 * _SCAN_BYTES):
        kgram_hashes = np.zeros(
            block.stop - block.start + kgrams_per_window - 1, np.uint64
        )
        for offset in {0, (anchor_bytes - 8) // 2, anchor_bytes - 8}:
            kgram_hashes += uint64_view[block.start + offset :][: len(kgram_hashes)]
            kgram_hashes *= HASH_MULTIPLIER
        minimizers = sliding_window_argmin(kgram_hashes, kgrams_per_window)
        is_segment_start = changes(minimizers)
        is_segment_start[
            text_offsets[(text_offsets >= block.start) & (text_offsets < block.stop)]
            - block.start
        ] = True
        local_starts = np.flatnonzero(is_segment_start)
        start_chunks.append(local_starts + block.start)
        anchors.append(minimizers[local_starts] + block.start)

    starts = np.concatenate(start_chunks)
    anchors = np.concatenate(anchors)
    rows = np.searchsorted(text_offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], text_offsets[-1]) + length - 1, text_offsets[rows + 1]
    )
    valid = np.flatnonzero(ends - starts >= length)
    starts = starts[valid]
    ends = ends[valid]
    anchors = anchors[valid]
    rows = rows[valid]
    return pa.record_batch(
        {
            "anchor": hash_slices(data, anchors, anchors + anchor_bytes).view(np.int64),
            "digest": hash_slices(data, starts, ends).view(np.int64),
            "doc_id": chunk["doc_id"].to_numpy()[rows],
            "base": chunk["base"].to_numpy()[rows],
            "start": (starts - text_offsets[rows]).astype(np.int32),
            "end": (ends - text_offsets[rows]).astype(np.int32),
        }
    )


def _salt_hot_anchors(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Add a salt column, ``lane``, that spreads a hot anchor across tasks.

    Only the first two distinct segments per anchor need to be compared across batches, and they get
    salt 0. Further distinct segments are known candidates and get positive salts, while known
    duplicates get negative salts.
    """
    sort_keys = "start", "base", "doc_id", "digest", "anchor"
    columns = {name: segments[name].to_numpy() for name in sort_keys}
    anchor_order = np.argsort(columns["anchor"])
    is_group_start = changes(columns["anchor"][anchor_order])
    rows = anchor_order[~(is_group_start & np.append(is_group_start[1:], True))]
    rows = rows[np.lexsort([columns[name][rows] for name in sort_keys])]

    start, base, doc_id, digest, anchor = (columns[name][rows] for name in sort_keys)
    is_first = changes(anchor, digest)
    digest_rank = np.cumsum(is_first)
    digest_rank -= np.maximum.accumulate(np.where(changes(anchor), digest_rank, 0))
    salts = np.zeros(len(segments), np.int64)
    salts[rows] = np.where(
        is_first,
        np.where(digest_rank < 2, 0, (digest & 0xFFFF) + 1),
        ~((doc_id + start) & 0xFFFF),
    )
    return segments.append_column("lane", pa.array(salts))


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard_starts = np.flatnonzero(changes(batch["shard"].to_numpy()))
        yield from (
            batch[start:end] for start, end in pairwise([*shard_starts, len(batch)])
        )


def _find_duplicate_spans(batches: Iterator[pa.RecordBatch], length: int, memory: int):
    """Yield the spans of windows that also occur earlier, given segments in corpus order."""
    text, headers = _buffer_segments(batches, memory)
    header_chunks = [headers[block] for block in steps(len(headers), _SCAN_BYTES // 8)]
    is_window_start = zeros(len(text), bool, memory)
    for segments in header_chunks:
        is_window_start[
            concat_ranges(segments["place"], segments["size"] - length + 1)
        ] = True
    is_duplicate = _mark_duplicate_windows(
        SuffixSorter(text, length, memory), is_window_start, length, memory
    )

    for segments in header_chunks:
        offsets = segments["place"]
        duplicate_positions = (
            np.flatnonzero(
                is_duplicate[offsets[0] : offsets[-1] + segments["size"][-1]]
            )
            + offsets[0]
        )
        is_run_start = changes(
            duplicate_positions - np.arange(len(duplicate_positions))
        )
        starts, ends = (
            duplicate_positions[is_run_start],
            duplicate_positions[np.roll(is_run_start, -1)] + length,
        )
        source_segments = segments[np.searchsorted(offsets, starts, side="right") - 1]
        spans = (
            (positions - source_segments["place"] + source_segments["start"]).astype(
                np.int32
            )
            for positions in (starts, ends)
        )
        yield pa.record_batch(
            [source_segments["doc_id"], *spans], ["doc_id", "start", "end"]
        )


def _buffer_segments(
    batches: Iterator[pa.RecordBatch], memory: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated segment bytes with trailing padding, and a ``_HEADER`` per segment."""
    text = SpillableArray(np.uint8, memory)
    headers = SpillableArray(_HEADER, memory)
    total_bytes = 0
    for chunk in chunk_batches(batches):
        texts = chunk["text"].to_pylist()
        offsets = total_bytes + sizes_to_offsets([len(segment) for segment in texts])
        fields = [chunk["doc_id"], chunk["start"], offsets[:-1], np.diff(offsets)]
        headers.append(np.rec.fromarrays(fields, _HEADER))
        text.append(np.frombuffer(b"".join(texts), np.uint8))
        total_bytes = offsets[-1]
    text.append(np.zeros(PADDING))
    return text.finish(), headers.finish()


def _mark_duplicate_windows(
    sorter: SuffixSorter, is_window_start: np.ndarray, length: int, memory: int
):
    """Return a mask of windows that also occur earlier, found by adjacency in suffix order."""
    is_duplicate = zeros(len(is_window_start), bool, memory)
    # Earliest position so far in the previous batch's last group of equal windows.
    carryover = np.empty(0, np.int64)
    for positions, lcp in sorter.descending():
        all_group_ids = np.cumsum(lcp < length)
        rows = np.flatnonzero(is_window_start[positions])
        positions = np.append(carryover, positions[rows])
        group_ids = np.append(0 * carryover, all_group_ids[rows])
        first_occurrences = np.minimum.reduceat(
            positions, np.flatnonzero(changes(group_ids))
        )
        is_duplicate[positions] = True
        is_duplicate[first_occurrences] = False
        carryover = first_occurrences[-1:][group_ids[-1:] == all_group_ids[-1]]
    return is_duplicate
