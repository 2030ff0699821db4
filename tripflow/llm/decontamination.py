"""Detect benchmark contamination in training documents using winnowing fingerprints."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.spans import coalesce_spans, collect_spans
from tripflow.llm.tables import Scratch, join_annotations
from tripflow.llm.text import (
    PUNCTUATION_SPLIT_TABLE,
    chunk_batches,
    split_words,
    text_bytes,
    chunk_texts,
)
from tripflow.llm.winnowing import FINGERPRINT_SCHEMA, extend, fingerprints

FILTER_BITS_PER_FINGERPRINT = 512
MAX_FILTER_BITS = 1 << 27


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find spans where documents share ``window`` consecutive words with a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter
    than ``window`` must match in full. Both sides are fingerprinted by winnowing n-grams of
    ``gram`` words and joined on fingerprint. Each candidate is then expanded to its surrounding
    windows, so there are no false negatives. A bitmap filter of at most 16 MB prunes non-matching
    fingerprints before the join, so the benchmark can be any size.

    Adds ``n_words``, ``hits`` (word index ranges covered by matching windows), ``item_ids`` (sorted
    and distinct) and ``contaminated``. Each row's result depends only on its text, even if its id
    is null or duplicated. Null and empty texts have zero words on either side. An item with a null
    id produces hits but is omitted from ``item_ids``.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    row_key = F.xxhash64("doc_id", "text")

    with Scratch(docs.sparkSession, "decontamination") as scratch:
        benchmark_fps = scratch.store(_fingerprint_benchmark(benchmark, window, gram))
        texts = docs.select(row_key.alias("row"), text_bytes())
        candidates = _find_candidate_fingerprints(texts, benchmark_fps, gram).join(
            benchmark_fps, "fingerprint", "semi"
        )
        windows = scratch.note(
            extend(benchmark_fps, "item_id").select("run", "item_id").distinct()
        )
        matches = scratch.store(extend(candidates, "row").join(windows, "run"))
        items = matches.groupBy("row").agg(
            F.sort_array(F.collect_set("item_id")).alias("items")
        )
        annotations = scratch.keep(collect_spans(matches, "row").join(items, "row"))

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            split_words(chunk, PUNCTUATION_SPLIT_TABLE).hashes.sizes
            for chunk in chunk_texts(texts)
        ]
        return pa.array(np.concatenate(counts))

    def build_columns(annotation: Column) -> dict[str, Column]:
        empty_items = F.array().cast(annotations.schema["items"].dataType)
        return {
            "n_words": count_words(text_bytes()),
            "hits": coalesce_spans(annotation["spans"]),
            "item_ids": F.coalesce(annotation["items"], empty_items),
            "contaminated": annotation["row"].isNotNull(),
        }

    return join_annotations(docs, row_key, annotations, build_columns)


def _fingerprint_benchmark(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            lengths = np.minimum(
                split_words(chunk["text"], PUNCTUATION_SPLIT_TABLE).hashes.sizes, window
            )
            for length in np.unique(lengths[lengths > 0]).tolist():
                items = chunk.filter(lengths == length)
                words = split_words(items["text"], PUNCTUATION_SPLIT_TABLE).hashes
                yield fingerprints(
                    items.select(["item_id"]), words, min(gram, length), length
                )

    items = benchmark.select("item_id", text_bytes())
    return items.mapInArrow(
        fingerprint_batches, f"item_id {items.dtypes[0][1]}, {FINGERPRINT_SCHEMA}"
    )


def _find_candidate_fingerprints(
    texts: DataFrame, benchmark_fps: DataFrame, gram: int
) -> DataFrame:
    """Fingerprint texts at each benchmark window length and prefilter with a broadcast bitmap."""
    n_fingerprints, lengths = benchmark_fps.agg(
        F.count("*"), F.collect_set("length")
    ).first()
    n_bits = min(
        1 << (FILTER_BITS_PER_FINGERPRINT * (n_fingerprints + 1)).bit_length(),
        MAX_FILTER_BITS,
    )
    masks = (
        benchmark_fps.selectExpr(f"fingerprint & {n_bits - 1} AS bit")
        .groupBy(F.expr("bit DIV 64 AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS mask"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[masks["cell"].to_numpy()] = masks["mask"].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def might_match(hashes: np.ndarray) -> np.ndarray:
        return (
            broadcast_bitmap.value[(hashes & (n_bits - 1)) >> 6] >> (hashes & 63)
        ) & 1 == 1

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = split_words(chunk["text"], PUNCTUATION_SPLIT_TABLE).hashes
            for length in lengths:
                yield fingerprints(
                    chunk.select(["row"]), words, min(gram, length), length, might_match
                )

    return texts.mapInArrow(fingerprint_batches, f"row long, {FINGERPRINT_SCHEMA}")
