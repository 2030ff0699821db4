"""Utilities for merging, extracting and removing ``[start, end)`` spans within documents."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tripflow.llm.tables import join_annotations
from tripflow.llm.text import chunk_batches, text_bytes

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, end: int>>)"


def merge_spans(spans: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans per key and compute ``aggregates`` per merged span."""
    window = Window.partitionBy(key).orderBy("start", "end")
    start = F.col("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_starts = spans.withColumn(
        "opens", F.when(start <= prev_max_end, None).otherwise(start)
    )
    run_start = F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    runs = with_run_starts.withColumn("start", run_start).groupBy(key, "start")
    return runs.agg(
        F.max("end").alias("end"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def collect_spans(spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per document with a sorted array of its merged ``spans``."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return merge_spans(spans, key).groupBy(key).agg(sorted_spans.alias("spans"))


def coalesce_spans(spans: Column) -> Column:
    """Replace a null span array with an empty array."""
    return F.coalesce(spans, F.expr(_EMPTY_SPANS_SQL))


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of the spans in an array."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def extract_span_text(
    texts: DataFrame, spans: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add a ``text`` column with each span's bytes from the binary text matching ``join_keys``.

    Each text is processed once for all its spans; a join and ``substring`` would copy it per span.
    """
    span_columns = [name for name in spans.columns if name not in join_keys]
    grouped_spans = spans.groupBy(*join_keys).agg(
        F.collect_list(F.struct(*span_columns)).alias("spans")
    )

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            rows = np.repeat(np.arange(len(chunk)), chunk["spans"].value_lengths())
            fields = dict(zip(span_columns, chunk["spans"].flatten().flatten()))
            full_texts = chunk["text"].to_pylist()
            ranges = np.column_stack([rows, fields["start"], fields["end"]]).tolist()
            span_texts = pa.array(
                [full_texts[row][start:end] for row, start, end in ranges], pa.binary()
            )
            key_columns = {key: chunk[key].take(rows) for key in join_keys}
            yield pa.record_batch({**key_columns, **fields, "text": span_texts})

    schema = StructType(
        [
            *spans.select(*join_keys, *span_columns).schema,
            StructField("text", BinaryType()),
        ]
    )
    return texts.join(grouped_spans, list(join_keys)).mapInArrow(slice_texts, schema)


def remove_spans(docs: DataFrame, spans_by_doc: DataFrame) -> DataFrame:
    """Remove the byte ranges produced by ``collect_spans`` from the documents.

    Adds ``removed`` (the ranges) and ``kept_bytes`` (the exact remaining bytes). ``text`` is set to
    the remaining text, dropping any character split by a span boundary. A null text stays null.
    """

    @F.arrow_udf("struct<bytes: binary, text: string>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        remainders = [
            _remove_byte_ranges(text, ranges) if ranges else None
            for text, ranges in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(
            remainders, pa.struct({"bytes": pa.binary(), "text": pa.string()})
        )

    def build_columns(annotation: Column) -> dict[str, Column]:
        remainder = remove_spans_udf(
            F.when(annotation["spans"].isNotNull(), text_bytes()), annotation["spans"]
        )
        return {
            "text": F.coalesce(remainder["text"], "text"),
            "kept_bytes": F.coalesce(remainder["bytes"], text_bytes()),
            "removed": coalesce_spans(annotation["spans"]),
        }

    return join_annotations(docs, F.col("doc_id"), spans_by_doc, build_columns)


def _remove_byte_ranges(text: bytes, spans: list[dict]) -> tuple[bytes, str]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    parts = [text[start:end] for start, end in zip(starts, ends)]
    return b"".join(parts), "".join(part.decode(errors="ignore") for part in parts)
