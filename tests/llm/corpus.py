"""Small test corpora and naive reference implementations. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "anchor base component count end first key lot n point row set_id start a.b".split()
)


class TextGenerator:
    """Generates deterministic random text with no accidental duplicate passages."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        letters = "abcdefghiklmnoprstuéñ"
        return [
            "".join(self.random.choices(letters, k=self.random.randint(2, 9)))
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with ``n_edits`` randomly chosen words replaced."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.text(1)
        return " ".join(words)


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, source])`` tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": [*source, "web"][0],
            "n_chars": len(text or ""),
        }
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Return ``make_documents_table`` as a repartitioned DataFrame with ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        spark.createDataFrame(make_documents_table(rows)).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that ``CONFLICTING_COLUMNS`` are unchanged."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert not [name for name in df.columns if name.startswith("_")]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Map each id to its column value, or to a tuple for multiple columns. Ids must be unique."""
    rows = collect_records(df)
    by_id = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(by_id) == len(rows)
    return (
        by_id
        if len(columns) > 1
        else {doc_id: value for doc_id, (value,) in by_id.items()}
    )


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_shingles(text: str | None) -> set[tuple]:
    words = reference_tokenize(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def are_near_duplicates(left: set, right: set) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def positions_to_spans(positions: Iterable[int]) -> list[dict]:
    """Merge consecutive positions into half-open ``[start, end)`` spans."""
    spans = []
    for position in sorted(positions):
        if spans and spans[-1]["end"] == position:
            spans[-1]["end"] += 1
        else:
            spans.append({"start": position, "end": position + 1})
    return spans
