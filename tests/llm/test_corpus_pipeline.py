"""The low-quality documents here are synthetic, made by deliberately corrupting random text."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_documents_table,
    collect_records,
)

TEXT_GENERATOR = TextGenerator()
QUESTION = TEXT_GENERATOR.text(25)
STORY = TEXT_GENERATOR.text(150)
BOILERPLATE = "\n".join(TEXT_GENERATOR.text(12) for _ in range(3))
CLEAN_TEXTS = {
    i: TEXT_GENERATOR.text(40 + 3 * i).replace(" ", "\n", i % 6) for i in range(60)
}
LOW_QUALITY_TEXTS = {
    100 + i: TEXT_GENERATOR.text(80).upper().replace(" ", "!!! ") for i in range(15)
}
INJECTED_TEXTS = {
    200: f"{BOILERPLATE}\n{TEXT_GENERATOR.text(80)}",
    201: f"{TEXT_GENERATOR.text(80)}\n{BOILERPLATE}",
    202: BOILERPLATE,
    210: STORY,
    211: STORY,
    212: TEXT_GENERATOR.edited(STORY, 2),
    220: f"{TEXT_GENERATOR.text(50)} {QUESTION} {TEXT_GENERATOR.text(50)}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents_table(
            (CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items()
        ),
        "labels": pa.table(
            {
                "doc_id": [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS],
                "quality": [1] * 60 + [0] * 15,
            }
        ),
        "benchmark": pa.table({"item_id": [1], "text": [QUESTION]}),
    }
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, folder):
    rows = run(spark, folder).collect()
    deduplicated_texts = {
        200: INJECTED_TEXTS[200],
        201: INJECTED_TEXTS[201].split("\n")[0],
        210: STORY,
    }
    assert {row.doc_id: row.text for row in rows} == CLEAN_TEXTS | deduplicated_texts
    assert all(row.n_chars == len(row.text) for row in rows)
    assert [row.position for row in rows] == sorted(row.position for row in rows)


@pytest.mark.parametrize(
    "name, stage", STAGES[:-1], ids=[name for name, _ in STAGES[:-1]]
)
def test_filter_stage_handles_edge_cases_and_preserves_input_columns(
    spark, folder, name, stage
):
    rows = [
        (1, CLEAN_TEXTS[20]),
        (1, CLEAN_TEXTS[20]),
        (None, CLEAN_TEXTS[21], None),
        (2, None),
        (3, ""),
    ]
    conflicting_names = ["score", "kept", "removed_lines", "contaminated", "given"]
    docs = documents(spark, [*rows, (4, TEXT_GENERATOR.text(50_000))])
    docs = docs.withColumns({column: F.lit("mine") for column in conflicting_names})
    result_df = stage(spark, docs, folder)
    output_rows = collect_records(result_df)
    assert result_df.dtypes == docs.dtypes
    assert all(
        row[column] == "mine" for row in output_rows for column in conflicting_names
    )
    ids = [row["doc_id"] for row in output_rows]
    assert ids.count(1) == (1 if "dedup" in name else 2) and None in ids
    assert name == "quality_classifier" or {2, 3, 4} <= set(ids)


def test_all_stages_handle_empty_input(spark, folder):
    docs = documents(spark, [])
    for _, stage in STAGES:
        docs = stage(spark, docs, folder)
    assert docs.collect() == []
