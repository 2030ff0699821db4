"""Line-level deduplication: long runs of lines are found by winnowing, short runs by counting."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripflow.llm.arrays import Ragged, sizes_to_offsets
from tripflow.llm.spans import coalesce_spans, collect_spans
from tripflow.llm.tables import (
    Scratch,
    join_annotations,
    deduplicate_by_id,
    find_duplicates_by_key,
    with_group_aggregates,
)
from tripflow.llm.text import chunk_batches, hash_ngrams, text_bytes, valid_ngram_starts
from tripflow.llm.winnowing import FINGERPRINT_SCHEMA, extend, fingerprints

_SHORT_RUN_SCHEMA = (
    "doc_id long, run long, start int, end int, n_words long, whole boolean"
)


def remove_repeated_lines(
    docs: DataFrame,
    min_run: int = 3,
    gram: int = 2,
    min_words: int = 6,
    min_copies: int = 10,
) -> DataFrame:
    """Remove runs of lines that also start earlier in the corpus, except likely chance matches.

    Duplicate runs of at least ``min_run`` lines are always removed. A shorter run, even a single
    line, is removed if it has at least ``min_words`` words, occurs at least ``min_copies`` times in
    the corpus, or makes up both its entire document and an entire earlier document.

    Occurrences are ordered by ``doc_id``, then by position in the document. Runs may overlap and
    are evaluated against the original input. Lines are split on line feeds and stripped of
    surrounding whitespace for comparison. Blank lines do not count toward or break a run, and are
    removed along with any run that contains them.

    Each fingerprint hashes ``gram`` lines; this setting affects only performance. Duplicate
    fingerprints are extended in both directions, and overlapping matches merge into maximal runs.

    Replaces ``text`` and adds ``removed_lines``: the removed ranges, indexed by non-blank line.
    Rows with null or empty text, or a null id, are returned unchanged. For duplicate ids, the most
    complete row is kept.
    """
    if not 1 <= gram <= min_run:
        raise ValueError("gram must lie between 1 and min_run")
    docs = deduplicate_by_id(docs)

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            hashes = _hash_lines(_split_lines(chunk["text"]))
            yield fingerprints(chunk.select(["doc_id"]), hashes, gram, min_run)

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes()).dropna()
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        line_fingerprints = scratch.store(
            texts.mapInArrow(compute_fingerprints, f"doc_id long, {FINGERPRINT_SCHEMA}")
        )
        runs = scratch.store(
            extend(find_duplicates_by_key(line_fingerprints, "fingerprint"), "doc_id")
        )
        position = F.struct("doc_id", "start")
        long_duplicates = with_group_aggregates(
            runs, "run", earliest=F.min(position)
        ).filter(position > F.col("earliest"))
        short_duplicates = _find_duplicate_short_runs(
            texts, min_run, min_words, min_copies, scratch
        )
        deletions = scratch.keep(
            collect_spans(
                long_duplicates.select(short_duplicates.columns).unionByName(
                    short_duplicates
                )
            )
        )

    @F.arrow_udf("binary")
    def remove_lines(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                _remove_line_spans(text, doc_spans) if doc_spans else None
                for text, doc_spans in rows
            ],
            pa.binary(),
        )

    def build_columns(annotation: Column) -> dict[str, Column]:
        # Mark the UDF nondeterministic so a filter on the new text does not evaluate it again.
        remove_lines_udf = remove_lines.asNondeterministic()
        cleaned_text = remove_lines_udf(
            F.when(annotation["spans"].isNotNull(), text_bytes()), annotation["spans"]
        )
        return {
            "text": F.coalesce(cleaned_text.cast("string"), "text"),
            "removed_lines": coalesce_spans(annotation["spans"]),
        }

    # Deletions grow with the corpus, so they should not be broadcast. A shuffle hash join moves
    # each text once and avoids sorting the texts, which could spill to disk.
    return join_annotations(
        docs, F.col("doc_id"), deletions.hint("shuffle_hash"), build_columns
    )


def _find_duplicate_short_runs(
    texts: DataFrame, min_run: int, min_words: int, min_copies: int, scratch: Scratch
) -> DataFrame:
    """Return the spans of duplicate runs under ``min_run`` lines that qualify for removal."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield from _iter_short_runs(chunk, min_run)

    runs = scratch.store(texts.mapInArrow(extract_runs, _SHORT_RUN_SCHEMA))
    position = F.struct("doc_id", "start")
    whole_doc_id = F.when(F.col("whole"), F.col("doc_id"))
    aggregates = {
        "copies": F.count("*"),
        "earliest": F.min(position),
        "original": F.min(whole_doc_id),
    }
    duplicates = with_group_aggregates(runs, "run", "copies > 1", **aggregates).filter(
        position > F.col("earliest")
    )
    is_long = F.col("n_words") >= min_words
    is_common = F.col("copies") >= min_copies
    is_duplicate_doc = whole_doc_id > F.col("original")
    return duplicates.filter(is_long | is_common | is_duplicate_doc).select(
        "doc_id", "start", "end"
    )


def _iter_short_runs(chunk: pa.RecordBatch, min_run: int) -> Iterator[pa.RecordBatch]:
    lines = _split_lines(chunk["text"])
    hashes = _hash_lines(lines)
    word_offsets = sizes_to_offsets(
        [len(line.split()) for row in lines for line in row]
    )
    for length in range(1, min_run):
        flat_starts = valid_ngram_starts(hashes, length)
        row_idx = hashes.owners[flat_starts]
        starts = (flat_starts - hashes.bounds[row_idx]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                "run": hash_ngrams(hashes.values, length)[flat_starts].view(np.int64),
                "start": starts,
                "end": starts + length,
                "n_words": word_offsets[flat_starts + length]
                - word_offsets[flat_starts],
                "whole": hashes.sizes[row_idx] == length,
            }
        )


def _split_lines(texts: pa.Array) -> list[list[bytes]]:
    return [
        [line for line in map(bytes.strip, text.split(b"\n")) if line]
        for text in texts.to_pylist()
    ]


def _hash_lines(lines: list[list[bytes]]) -> Ragged:
    hashes = np.array(
        [xxh3_64_intdigest(line) for row in lines for line in row], np.uint64
    )
    return Ragged(hashes, sizes_to_offsets([len(row) for row in lines]))


def _remove_line_spans(text: bytes, spans: list[dict]) -> bytes:
    lines = text.split(b"\n")
    non_blank_idx = [i for i, line in enumerate(lines) if line.strip()]
    output_lines, cursor = [], 0
    for span in spans:
        output_lines += lines[cursor : non_blank_idx[span["start"]]]
        cursor = non_blank_idx[span["end"] - 1] + 1
    return b"\n".join(output_lines + lines[cursor:])
