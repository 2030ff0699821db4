"""Quality model tests. Low-quality examples are synthesized by corrupting randomly generated text."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import TextGenerator, collect_by_id, documents, collect_records
from tripflow.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tripflow.llm.quality import FeatureExtractor, QualityModel, fit_quality_model

LABELS_SCHEMA = "doc_id long, label int"
TEXT_CORRUPTIONS = [
    lambda text: text.upper(),
    lambda text: text.replace(" ", "### "),
    lambda text: f"{text[:12]} " * 40,
]


def make_labelled_texts(count: int, seed: int) -> tuple[dict, dict]:
    generator = TextGenerator(seed)
    labels = {i: int(i % 4 > 0) for i in range(count)}
    texts = {i: generator.text(generator.random.randint(30, 200)) for i in labels}
    return {
        i: text if labels[i] else TEXT_CORRUPTIONS[i % 3](text)
        for i, text in texts.items()
    }, labels


def test_sum_of_squares_formula_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(0, 0.3, (4, 9)))
    features = np.array([0, 2, 3, 7, 8])
    values = rng.normal(size=5)
    pairs = combinations(zip(features, values), 2)
    logit = 0.3 + model.weights[features] @ values
    logit += sum(
        model.factors[:, i] @ model.factors[:, j] * x * y for (i, x), (j, y) in pairs
    )
    actual = model.probabilities(SparseRows(features, values, np.array([0, 5])))
    assert actual == pytest.approx([1 / (1 + np.exp(-logit))])


def test_factorization_machine_learns_feature_interactions():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([1, 0, 0, 1])
    model = fit_factorization_machine(rows, labels, width=4, rank=2, steps=500, seed=0)
    assert model.probabilities(rows) == pytest.approx(labels, abs=0.1)


def test_classifies_unseen_texts_regardless_of_partitioning(spark):
    (texts, labels), (test_texts, test_labels) = make_labelled_texts(
        200, 0
    ), make_labelled_texts(200, 1)
    edge_case_labels = [(0, 0), (1, None), (None, 0), (999, 0)]
    labels_df = spark.createDataFrame(
        [*labels.items(), *edge_case_labels], LABELS_SCHEMA
    )
    model, repartitioned_model = (
        fit_quality_model(
            documents(spark, texts.items(), n), labels_df, max_examples=120
        )
        for n in (1, 5)
    )
    scores = collect_by_id(model.score(documents(spark, test_texts.items())), "score")
    assert {
        doc_id: int(score >= 0.7) for doc_id, score in scores.items()
    } == test_labels
    assert model == repartitioned_model


def test_scores_depend_only_on_text_and_selected_metadata_and_survive_reload(
    spark, tmp_path
):
    rows = [
        (i, ["plain", "scams"][i % 2], ["web", "spam", None][i % 3]) for i in range(60)
    ]
    docs_df = documents(spark, rows)
    labels = {i: int(text == "plain" and source != "spam") for i, text, source in rows}
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(labels.items(), LABELS_SCHEMA),
        FeatureExtractor(["source"]),
    )
    scores = collect_by_id(model.score(docs_df), "score")
    assert {doc_id: round(score) for doc_id, score in scores.items()} == labels
    altered_df = docs_df.withColumns(
        {"lang": F.lit("xx"), "n_chars": F.lit(-1), "score": F.lit("old")}
    )
    model.save(spark, model_path := str(tmp_path / "model"))
    assert (
        collect_by_id(QualityModel.load(spark, model_path).score(altered_df), "score")
        == scores
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    texts, labels = make_labelled_texts(100, 0)
    labels_df = spark.createDataFrame(labels.items(), LABELS_SCHEMA)
    model = fit_quality_model(
        documents(spark, texts.items()), labels_df, max_cells=5_000
    )
    clean_text = TextGenerator().text(20_000)
    rows = [
        (1, None),
        (1, ""),
        (None, ""),
        (2, clean_text),
        (3, clean_text + " ### JUNK" * 200_000),
    ]
    scored_rows = collect_records(model.score(documents(spark, rows)))
    scores = {row["text"]: row["score"] for row in scored_rows}
    assert len(scored_rows) == 5 and all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""]
    assert scores[rows[-1][1]] < min(scores[clean_text], 0.1)


def test_empty_training_set_accepts_all_documents(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_by_id(model.score(documents(spark, [(1, "text")])), "score") == {
        1: 1.0
    }
    assert model.score(documents(spark, [])).collect() == []
