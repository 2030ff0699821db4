"""Test the built-in queries on the sample tables against SQL or Python reference implementations."""

import html
import re
from collections import Counter
from math import log10
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_tables_equal
from tests.llm import test_line_dedup
from tests.llm.corpus import reference_shingles, reference_tokenize
from tests.llm.test_language_model import ReferenceKneserNey
from tripflow.llm import queries, queries_sql

# Synthetic edge cases: texts with few or no words, and vectors near the similarity threshold.
EDGE_CASE_TEXTS_SQL = (
    "unnest([NULL, '', ' ', 'Odd one', 'odd ONE', repeat('é ', 80)]) AS text"
)
EXTRA_ROWS_SQL = {
    "documents": f"SELECT -unnest(range(1, 7)) AS doc_id, {EDGE_CASE_TEXTS_SQL}",
    "benchmark": f"SELECT -unnest(range(1, 7)) AS item_id, {EDGE_CASE_TEXTS_SQL}",
    "embeddings": """
        SELECT -1 - vec_id AS vec_id, nullif(label, 0) AS label,
               [x + 0.4 * embedding[i % len(embedding) + 1] FOR x, i IN embedding] AS embedding
        FROM embeddings""",
}


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def table(folder):
    def read_rows(name: str, *columns: str) -> list[tuple]:
        values = pq.read_table(folder / f"{name}.parquet").to_pydict()
        return list(zip(*(values[column] for column in columns)))

    return read_rows


@pytest.fixture(scope="module")
def texts(table) -> dict:
    return dict(table("documents", "doc_id", "text"))


@pytest.fixture
def result(spark, folder):
    def run_query(query, schema: str) -> dict:
        """Run the query, check its leading columns against the schema and key them by the first."""
        expected_dtypes = [tuple(column.split()) for column in schema.split(", ")]
        df = query(spark, str(folder))
        assert df.dtypes[: len(expected_dtypes)] == expected_dtypes
        rows = df.collect()
        assert len(rows) == len({row[0] for row in rows})
        return {row[0]: tuple(row[1 : len(expected_dtypes)]) for row in rows}

    return run_query


@pytest.mark.parametrize(
    "name",
    [
        "repeated_strings",
        "embedding_groups",
        "benchmark_overlap",
        "near_duplicate_groups",
    ],
)
def test_query_matches_reference_sql_on_samples_and_edge_cases(
    spark, folder, tmp_path, name
):
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for table, extra_rows_sql in EXTRA_ROWS_SQL.items():
            conn.execute(f"CREATE TABLE {table} AS FROM '{folder}/{table}.parquet'")
            conn.execute(f"INSERT INTO {table} BY NAME {extra_rows_sql}")
            conn.execute(f"COPY {table} TO '{tmp_path}/{table}.parquet'")
        expected = conn.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_tables_equal(getattr(queries, name)(spark, str(tmp_path)), expected)


def test_quality_scores(result, table, texts):
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    actual = result(queries.quality_scores, schema)
    assert {i: row[0] for i, row in actual.items()} == {
        i: crc32(b"%d" % i) % 4 == 2 for i in texts
    }
    assert all(predicted == (score >= 0.7) for _, score, predicted in actual.values())
    held_out = [
        (label, actual[i][2])
        for i, label in table("labels", "doc_id", "quality")
        if actual[i][0]
    ]
    for class_id in (0, 1):
        assert (
            np.mean(
                [
                    predicted == class_id
                    for label, predicted in held_out
                    if label == class_id
                ]
            )
            >= 0.9
        )


def test_repeated_lines(result, texts):
    schema = "doc_id bigint, n_removed_lines bigint, n_runs bigint, text string"
    actual = {
        doc_id: row[2] for doc_id, row in result(queries.repeated_lines, schema).items()
    }
    assert actual == test_line_dedup.brute_force_dedup(texts) != texts


def test_language_model_scores(result, texts):
    held_out = {doc_id: crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    counts = Counter(
        token for text in train_texts for token in [*reference_tokenize(text), "end"]
    )
    reference_model = ReferenceKneserNey(train_texts, 3)
    total = counts.total()
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint"
    actual = result(
        queries.language_model_scores, f"{schema}, base_score double, score double"
    )
    for doc_id, text in texts.items():
        freqs = [counts[token] for token in [*reference_tokenize(text), "end"]]
        base_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        assert actual[doc_id][:4] == (
            held_out[doc_id],
            len(freqs),
            np.count_nonzero(freqs),
            total,
        )
        assert actual[doc_id][4:] == pytest.approx(
            (base_score, reference_model.score(text)), rel=1e-9
        )


def test_page_texts(result, table):
    expected = {}
    for page_id, url, page_html in table("pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id] = url, text, len(text)
    schema = "page_id bigint, url string, text string, n_chars bigint"
    assert result(queries.page_texts, schema) == expected


def test_similar_paragraphs(result, texts):
    schema = "doc_id bigint, n_removed bigint, n_spans bigint, text string"
    actual = result(queries.similar_paragraphs, schema)
    lines = (
        tuple(reference_tokenize(line))
        for row in actual.values()
        for line in row[2].split("\n")
    )
    assert max(Counter(line for line in lines if len(line) >= 20).values()) == 1

    seen, original_ids = set(), []
    for doc_id, text in sorted(texts.items()):
        if (
            len(reference_shingles(text) - seen)
            > len(reference_tokenize(text)) - 4 - 12
        ):
            original_ids.append(doc_id)
        seen |= reference_shingles(text)
    assert len(original_ids) > len(texts) / 2
    assert all(actual[doc_id] == (0, 0, texts[doc_id]) for doc_id in original_ids)


def test_source_mix(result, table, texts):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    actual = result(queries.source_mix, schema)
    source_sizes = Counter()
    sampled_sizes = Counter()
    plans = {}
    for doc_id, source in table("documents", "doc_id", "source"):
        size, *plans[source], n_sampled = actual[doc_id]
        assert (
            size == len(reference_tokenize(texts[doc_id]))
            and 0 <= n_sampled <= 3 * size
        )
        source_sizes[source] += size
        sampled_sizes[source] += n_sampled
    assert sum(target for _, target in plans.values()) == pytest.approx(
        source_sizes.total()
    )
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    words_per_weight = max(
        plans[source][1] / weight for source, weight in weights.items()
    )
    for source, weight in weights.items():
        target = min(weight * words_per_weight, 3 * source_sizes[source])
        assert plans[source] == [source_sizes[source], pytest.approx(target)]
        assert sampled_sizes[source] == pytest.approx(target, abs=0.5)
