"""Remove duplicate and near-duplicate paragraphs using MinHash LSH banding."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import Ragged, to_list_array, sizes_to_offsets, mix64
from tripflow.llm.components import with_component
from tripflow.llm.passages import find_duplicate_passages
from tripflow.llm.set_links import (
    JaccardThreshold,
    cluster_similar_sets,
    find_shared_keys,
)
from tripflow.llm.spans import extract_span_text, remove_spans, collect_spans
from tripflow.llm.tables import Scratch, deduplicate_by_id, with_group_aggregates
from tripflow.llm.text import (
    chunk_batches,
    hash_sets,
    shingle_sets,
    split_words,
    text_bytes,
)

_PARAGRAPH_SCHEMA = (
    "doc_id long, start int, end int, set_id long, size long, keys array<long>"
)


@dataclass(frozen=True)
class Banding:
    """LSH banding of ``bands`` times ``rows`` MinHash values. Sets collide if any band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Choose the most rows per band that achieve ``recall``, to minimize false positives.

        The target applies to sets exactly at the threshold; recall rises steeply above it.
        """
        if not 0 < recall < 1:
            raise ValueError("recall must lie between 0 and 1")
        for rows in range(max_hashes, 0, -1):
            band_miss_prob = 1 - threshold**rows
            if band_miss_prob ** (max_hashes // rows) <= 1 - recall:
                return cls(
                    ceil(log(1 - recall, band_miss_prob)) if band_miss_prob else 1, rows
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: Ragged) -> np.ndarray:
        """Return one row per set with one LSH key per band. All sets must be non-empty."""
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        multipliers = (seeds.astype(np.uint32) | 1).reshape(self.bands, self.rows)
        shingles = sets.values.astype(np.uint32)
        keys = np.tile(seeds[: self.bands], (len(sets), 1))
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                min_hashes = np.minimum.reduceat(
                    shingles * multiplier, sets.bounds[:-1]
                )
                keys[:, band] = mix64(keys[:, band] + min_hashes)
        return keys


def remove_similar_paragraphs(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    min_words: int = 20,
    recall: float = 0.99,
    passage_words: int | None = 50,
) -> DataFrame:
    """Deduplicate similar paragraphs, keeping the first occurrence in each cluster.

    A paragraph is a line with at least ``min_words`` words. Paragraphs whose signatures collide are
    linked if the exact Jaccard similarity of their shingles meets the threshold, and clusters are
    the connected components. Occurrences are ordered by ``doc_id``, then by start offset.

    Paragraph similarity misses a passage copied into the middle of another paragraph. Unless
    ``passage_words`` is None, later copies found by ``find_duplicate_passages`` are also removed.

    Returns the same columns as ``remove_spans``; whitespace around a paragraph is preserved. Rows
    with null or empty text, or a null id, are returned unchanged. For duplicate ids, the most
    complete row is kept.
    """
    if min_words < 1:
        raise ValueError("a paragraph needs at least one word")
    docs = deduplicate_by_id(docs)
    banding = Banding.tuned(similarity.threshold, recall)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield _compute_paragraph_signatures(
                chunk, min_words, similarity.shingle_words, banding
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes()).dropna()
    with Scratch(docs.sparkSession, "paragraph-dedup") as scratch:
        spans = (
            [find_duplicate_passages(texts, passage_words, scratch)]
            if passage_words
            else []
        )
        paragraphs = scratch.store(
            texts.mapInArrow(compute_signatures, _PARAGRAPH_SCHEMA)
        )
        spans.append(_find_duplicate_paragraphs(texts, paragraphs, similarity, scratch))
        removals = scratch.keep(collect_spans(reduce(DataFrame.unionByName, spans)))
    return remove_spans(docs, removals)


def _find_duplicate_paragraphs(
    texts: DataFrame,
    paragraphs: DataFrame,
    similarity: JaccardThreshold,
    scratch: Scratch,
) -> DataFrame:
    """Return the spans of all paragraphs except the first in each connected component."""
    span = F.struct("doc_id", "start", "end")
    first_spans = (
        paragraphs.groupBy("set_id")
        .agg(F.min(span).alias("at"))
        .select("set_id", "at.*")
    )
    candidates = scratch.note(
        find_shared_keys(paragraphs, scratch).join(first_spans, "set_id")
    )
    components = cluster_similar_sets(
        extract_span_text(texts, candidates, ["doc_id"]), similarity, scratch
    )

    labelled = with_component(paragraphs, "set_id", components)
    labelled = scratch.store(labelled.select("component", span.alias("at")))
    grouped = with_group_aggregates(
        labelled, "component", "n > 1", n=F.count("*"), first=F.min("at")
    )
    return grouped.filter("at > first").select("at.*")


def _compute_paragraph_signatures(
    chunk: pa.RecordBatch, min_words: int, shingle_words: int, banding: Banding
) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    texts = chunk["text"].to_pylist()
    row_idx = words.hashes.owners
    offsets = (
        sizes_to_offsets([len(text) + 1 for text in texts])[row_idx] + words.starts
    )
    newline_offsets = np.flatnonzero(
        np.frombuffer(b"\n".join(texts), np.uint8) == ord("\n")
    )
    line_bounds = np.concatenate(
        [[0], np.searchsorted(offsets, newline_offsets), [len(offsets)]]
    )
    paragraph_idx = np.flatnonzero(np.diff(line_bounds) >= min_words)
    starts = line_bounds[paragraph_idx]
    ends = line_bounds[paragraph_idx + 1]

    sets = shingle_sets(words.hashes.values, starts, ends - starts, shingle_words)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(row_idx[starts]),
            "start": words.starts[starts].astype(np.int32),
            "end": words.ends[ends - 1].astype(np.int32),
            "set_id": hash_sets(sets),
            "size": sets.sizes,
            "keys": to_list_array(
                banding.keys(sets).ravel(), np.arange(len(sets) + 1) * banding.bands
            ),
        }
    )
