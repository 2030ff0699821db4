"""Test histogram-based training on packed trips, used for large tables, against Spark ML."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F

from tests.builders import trip, trips
from tests.compare import get_executed_plan
from tests.odd_tables import make_valid_trips
from tripflow.errors import MissingInputError
from tripflow.models import histograms
from tripflow.models.export import (
    to_ensemble_tree,
    export_nodes,
    extract_regressor_nodes,
)
from tripflow.models.serving import DURATION, FARE, Model
from tripflow.models.training import (
    PACKING_THRESHOLD,
    Boosting,
    TrainingSet,
    with_prediction,
)
from tripflow.models.trials import run_trial
from tripflow.models.validation import predict_latest_month
from tripflow.operators.features import training_table
from tripflow.schemas import FEATURES

FULL_SAMPLE_BOOSTING = Boosting(trees=4, depth=3, subsample=1.0)


def max_prediction_diff(rows, pipeline_a, pipeline_b) -> float:
    scored_df = with_prediction(
        with_prediction(rows, pipeline_a, "one"), pipeline_b, "other"
    )
    return scored_df.selectExpr("max(abs(one - other))").first()[0]


@pytest.fixture(scope="module")
def rows(spark):
    duplicates = [trip(miles=2.0, fare=8.5)] * 500
    return training_table(trips(spark, make_valid_trips(1500, seed=8) + duplicates))


@pytest.fixture(scope="module")
def packed(rows):
    return TrainingSet(rows, pack_above=0)


@pytest.fixture(scope="module")
def merged(rows):
    return TrainingSet(rows)


@pytest.fixture(scope="module")
def fitted(packed):
    return packed.fit(DURATION.label, FULL_SAMPLE_BOOSTING)


@pytest.fixture(scope="module")
def by_spark_ml(merged):
    return merged.fit(DURATION.label, FULL_SAMPLE_BOOSTING)


def test_large_table_uses_packed_training(spark, monkeypatch):
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("the trips were not packed")
    )
    large_df = spark.range(PACKING_THRESHOLD + 1).selectExpr(
        *(f"int(pmod(hash(id, {i}), 7)) AS {name}" for i, name in enumerate(FEATURES)),
        "if(hour > 2, 20D, 5D) AS fare_amount",
        "double(NULL) AS duration_min",
    )
    pipeline = TrainingSet(large_df).fit(FARE.label, Boosting(trees=2))
    assert (
        with_prediction(large_df, pipeline, "fare")
        .filter("fare != fare_amount")
        .isEmpty()
    )


def test_predictions_match_spark_ml_without_subsampling(rows, fitted, by_spark_ml):
    assert max_prediction_diff(rows, fitted, by_spark_ml) < 1e-4


def test_packing_keeps_every_trip(packed, merged):
    assert packed.packed.blocks.agg(F.sum("fare_amount_count")).first()[0] == 2000
    assert packed.label_means == pytest.approx(merged.label_means)


def test_subsampling_depends_on_seed_not_partitioning(rows, packed, monkeypatch):
    boosting = Boosting(trees=3, depth=2)
    baseline = packed.fit(FARE.label, boosting)
    assert (
        max_prediction_diff(
            rows, baseline, packed.fit(FARE.label, Boosting(trees=3, depth=2, seed=1))
        )
        > 0
    )
    monkeypatch.setattr(histograms, "TREES_PER_LINEAGE", 2)
    refitted = TrainingSet(rows.repartition(3), pack_above=0).fit(FARE.label, boosting)
    assert max_prediction_diff(rows, baseline, refitted) == 0


def test_trial_metrics_match_registered_pipeline(rows, packed):
    trial = run_trial(Mock(), packed, rows, DURATION, Boosting(trees=2, depth=2))
    scored_df = with_prediction(rows, trial.as_version().pipeline, "predicted")
    mae = scored_df.selectExpr("avg(abs(predicted - duration_min))").first()[0]
    assert (trial.n_train, trial.errors["mae"]) == (2000, pytest.approx(mae))


def test_packed_training_scans_input_twice_for_any_number_of_fits(spark, rows):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    training_set = TrainingSet(rows.mapInArrow(count_rows, rows.schema), pack_above=0)
    training_set.fit_all(
        [(target.label, Boosting(trees=2, depth=1)) for target in (FARE, DURATION)]
    )
    assert rows_read.value == 2 * 2000


@pytest.mark.parametrize("depth", [7, 9])
def test_deep_trees_distinguish_all_leaves(spark, depth):
    feature_exprs = {
        "hour": "id % 8",
        "day_of_week": "id div 8 % 8",
        "month_num": "id div 64",
    }
    grid_df = spark.range(2**depth).selectExpr(
        *(f"{feature_exprs.get(name, 0)} AS {name}" for name in FEATURES),
        "double(id) AS fare_amount",
        "double(id) AS duration_min",
    )
    boosting = Boosting(trees=2, depth=depth, subsample=1.0)
    pipeline = TrainingSet(grid_df, pack_above=0).fit(DURATION.label, boosting)
    assert (
        with_prediction(grid_df, pipeline, "minutes")
        .filter("minutes != duration_min")
        .isEmpty()
    )


def test_incremental_packed_training_matches_single_fit(spark, rows, packed, fitted):
    rounds = enumerate(packed.grow(DURATION.label, FULL_SAMPLE_BOOSTING))
    trees = [
        to_ensemble_tree(export_nodes(spark, tree), index, weight)
        for index, (tree, weight) in rounds
    ]
    abs_diff = F.abs(Model(DURATION, pa.concat_tables(trees)).output() - F.col("whole"))
    assert with_prediction(rows, fitted, "whole").agg(F.max(abs_diff)).first()[0] < 1e-9


def test_split_gains_match_spark_ml(spark, fitted, by_spark_ml):
    def sum_gain_by_tree(pipeline) -> dict[int, float]:
        nodes_by_tree = extract_regressor_nodes(spark, pipeline.stages[-1]).groupBy(
            "tree_no"
        )
        return dict(
            nodes_by_tree.agg(F.expr("sum(error_removed * tree_weight)")).collect()
        )

    assert sum_gain_by_tree(fitted) == pytest.approx(
        sum_gain_by_tree(by_spark_ml), rel=1e-4
    )


def test_pipeline_fitted_on_packed_trips_can_be_saved_and_loaded(
    rows, fitted, tmp_path
):
    fitted.save(path := str(tmp_path / "pipeline"))
    assert max_prediction_diff(rows, fitted, PipelineModel.load(path)) == 0


def test_null_labels_are_excluded_per_target(rows):
    label_exprs = {
        "fare_amount": "if(hour < 12, 8D, NULL)",
        "duration_min": "double(NULL)",
    }
    with_nulls_df = rows.withColumns(
        {label: F.expr(expr) for label, expr in label_exprs.items()}
    )
    training_set = TrainingSet(with_nulls_df, pack_above=0)
    with pytest.raises(MissingInputError, match="no values of duration_min"):
        training_set.fit(DURATION.label)
    pipeline = training_set.fit(FARE.label, Boosting(trees=2))
    assert with_prediction(rows, pipeline, "fare").filter("fare != 8").isEmpty()


def test_latest_month_is_scored_in_batches(rows):
    two_months_df = rows.withColumn(
        "month", F.expr("if(hour < 12, '2024-01', '2024-02')")
    )
    plan = get_executed_plan(
        predict_latest_month(two_months_df, Boosting(trees=1, depth=2))
    )
    assert "score_trees(" in plan and "UDF(" not in plan


def test_packing_reads_single_array_column_and_preserves_nulls(rows, monkeypatch):
    input_dtypes = []
    original_map_in_arrow = type(rows).mapInArrow

    def spy_map_in_arrow(df, *args):
        input_dtypes.extend(dtype for _, dtype in df.dtypes)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    with_nulls_df = rows.withColumn(
        "fare_amount", F.expr("if(hour < 12, fare_amount, NULL)")
    )
    blocks_df = TrainingSet(with_nulls_df, pack_above=0).packed.blocks
    assert input_dtypes == ["array<double>"]
    actual = blocks_df.selectExpr(
        "sum(fare_amount_count)", "sum(fare_amount_total)"
    ).first()
    expected = with_nulls_df.selectExpr(
        "count(fare_amount)", "sum(fare_amount)"
    ).first()
    assert tuple(actual) == pytest.approx(tuple(expected))


@pytest.mark.parametrize("n_leaves", [1, 2, 8, 9, 64, 65, 128, 200])
def test_leaf_mask_lookup_matches_tree_traversal(n_leaves):
    rng = np.random.default_rng(n_leaves)
    fields = histograms._build_field_layout([range(31)] * 3)
    bins = rng.integers(32, size=(3, 5000))
    codes = np.array([bins[0] | bins[1] << 5, bins[2]], np.uint16)
    tree, row_leaf_ids = [histograms.Node(0.0, 0.0)], np.zeros(5000, int)
    for _ in range(n_leaves - 1):
        node_id, feature, left_id = (
            np.bincount(row_leaf_ids).argmax(),
            rng.integers(3),
            len(tree),
        )
        split_bin = int(np.median(bins[feature, row_leaf_ids == node_id]))
        tree[node_id] = histograms.Node(0.0, 0.0, feature, split_bin, left_id)
        tree += [
            histograms.Node(0.0, left_id / 4),
            histograms.Node(0.0, (left_id + 1) / 4),
        ]
        row_leaf_ids = np.where(
            row_leaf_ids == node_id, left_id + (bins[feature] > split_bin), row_leaf_ids
        )

    leaves = [node_id for node_id, node in enumerate(tree) if node.feature < 0]
    for offset, masks in histograms._build_leaf_masks(fields, tree, leaves).items():
        bits = {
            leaf: 1 << bit_index
            for bit_index, leaf in enumerate(leaves[offset : offset + 64])
        }
        assert histograms._route_to_leaves(masks, codes).tolist() == [
            bits.get(leaf_id, 0) for leaf_id in row_leaf_ids
        ]
    block = (
        codes,
        np.zeros(5000, np.uint16),
        histograms._quantize_residuals(row_leaf_ids / 4),
    )
    ((_, _, residuals),) = histograms._update_residuals(fields, [(tree, 1.0)], [block])
    assert not residuals.any()


def test_incremental_training_exports_model_once_per_step(
    rows, packed, fitted, monkeypatch
):
    monkeypatch.setattr(
        GBTRegressionModel, "load", load_spy := Mock(wraps=GBTRegressionModel.load)
    )
    steps = packed.grow_in_steps(DURATION.label, FULL_SAMPLE_BOOSTING, step=2)
    partial_model, full_model = (Model(DURATION, nodes) for nodes in steps)
    assert (
        partial_model.trees.n_trees,
        full_model.trees.n_trees,
        load_spy.call_count,
    ) == (2, 4, 2)
    abs_diff = F.abs(full_model.output() - F.col("at_once"))
    assert (
        with_prediction(rows, fitted, "at_once").agg(F.max(abs_diff)).first()[0] < 1e-9
    )


def test_only_packed_blocks_are_shuffled(rows, monkeypatch):
    monkeypatch.setattr(
        histograms, "materialize", materialize_spy := Mock(wraps=histograms.materialize)
    )
    TrainingSet(rows, pack_above=0)
    after_packing, before_packing = get_executed_plan(
        *materialize_spy.call_args.args
    ).rsplit("MapInArrow", 1)
    assert "Exchange" in after_packing and "Exchange" not in before_packing
