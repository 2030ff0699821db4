"""Test model predictions against a reference node-by-node tree traversal."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.builders import INF, NAN, Tree, make_df, model, make_step_tree
from tests.compare import collect_column
from tripflow.schemas import FEATURES, GOLD_FEATURES

# Thresholds and values are drawn from the same small set, so values often equal a threshold.
number_strategy = st.integers(-4, 4).map(lambda n: n / 2)
trees = st.recursive(
    st.floats(-50, 50),
    lambda subtrees: st.tuples(
        st.sampled_from(FEATURES), number_strategy, subtrees, subtrees
    ),
    max_leaves=40,
)
forest_strategy = st.lists(trees, min_size=1, max_size=4)
feature_rows_strategy = st.lists(
    st.tuples(*[number_strategy | st.sampled_from([INF, -INF])] * 8),
    min_size=1,
    max_size=20,
)
WIDE_TREE = make_step_tree("hour", {step / 20 - 2: float(step) for step in range(80)})


def reference_predict(tree: Tree, row: tuple) -> float:
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if row[FEATURES.index(feature)] <= threshold else right
    return tree


def to_column_arrays(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array(column) for column in zip(*rows)]


@settings(deadline=None, database=None)
@given(forest_strategy, feature_rows_strategy)
@example([WIDE_TREE, 1.0], [(step / 1000 - 2.5,) * 8 for step in range(5000)] * 4)
def test_scores_and_staged_errors_match_reference_traversal(forest, rows):
    staged_predictions = np.cumsum(
        [[reference_predict(tree, row) for tree in forest] for row in rows], axis=1
    )
    ensemble = model(*forest).trees
    assert ensemble.score(to_column_arrays(rows), -INF).to_pylist() == pytest.approx(
        staged_predictions[:, -1], abs=1e-9
    )

    labels = np.arange(len(rows), dtype=float)
    errors = np.abs(staged_predictions - labels[:, None])
    expected = np.array([np.square(errors).sum(axis=0), errors.sum(axis=0)])
    assert ensemble.error_sums(
        to_column_arrays(rows), pa.array(labels)
    ) == pytest.approx(expected, abs=1e-9)


@settings(deadline=None, database=None)
@given(forest_strategy, feature_rows_strategy)
def test_score_variants_exactly_matches_individual_scores(forest, rows):
    ensemble = model(*forest).trees
    hour_idx = FEATURES.index("hour")
    hours = [list(row[: 1 + i % 4]) for i, row in enumerate(rows)]
    features = to_column_arrays(rows)
    features[hour_idx] = pa.array(hours)
    exploded_rows = [
        (*row[:hour_idx], h, *row[hour_idx + 1 :])
        for row, row_hours in zip(rows, hours)
        for h in row_hours
    ]
    curves = ensemble.score_variants(features, 3.0)
    assert curves.value_lengths().to_pylist() == list(map(len, hours))
    assert curves.flatten() == ensemble.score(to_column_arrays(exploded_rows), 3.0)


def test_predictions_are_floored_and_missing_features_give_null(spark):
    fare_model = model(("trip_distance", 1, -2.0, 8.0))
    rows = [
        {**dict.fromkeys(FEATURES, 1), "trip_distance": d}
        for d in (1.0, 1.5, None, NAN)
    ]
    df = make_df(spark, rows, GOLD_FEATURES)
    assert collect_column(df, fare_model.output()) == [-2.0, 8.0, None, None]
    assert collect_column(df, fare_model.predict()) == [3.0, 8.0, None, None]
    assert collect_column(df, fare_model.predict(trip_distance=F.lit(9))) == [8.0] * 4


def test_predict_rejects_unknown_feature(spark):
    with pytest.raises(ValueError, match="miles"):
        model(1.0).predict(miles=F.lit(9))


def test_model_unpickles_without_package_on_executor(tmp_path):
    load_script = "import pickle, sys; sys.modules['tripflow'] = None; pickle.load(sys.stdin.buffer)"
    pickled_scorer = cloudpickle.dumps(model(WIDE_TREE).trees.score)
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_scorer,
        cwd=tmp_path,
        check=True,
    )
