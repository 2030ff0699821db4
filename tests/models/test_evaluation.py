import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from tests.builders import model, make_step_tree, trip, trips
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.odd_tables import make_valid_trips
from tripflow.models.evaluation import compare_with_production, score_models
from tripflow.models.registry import ModelRegistry
from tripflow.operators.features import training_table


@pytest.fixture(scope="module")
def rows(spark):
    return training_table(trips(spark, make_valid_trips(200, seed=7)))


def test_single_pass_metrics_match_spark_ml_evaluator(rows):
    fare_model = model(make_step_tree("trip_distance", {2: 1.0, 5: 12.0, 9: 21.0}))
    scored_df = rows.withColumn("prediction", fare_model.output())
    metrics = score_models(rows, [fare_model]).first()
    for name in ("rmse", "mae", "r2"):
        evaluator = RegressionEvaluator(labelCol="fare_amount", metricName=name)
        assert metrics[name] == pytest.approx(evaluator.evaluate(scored_df))


def test_r2_is_null_for_constant_label(spark):
    constant_df = training_table(trips(spark, [trip(fare=10.1)] * 7))
    assert_rows_equal(
        score_models(constant_df, [model(2.1)]), [("xgb_fare", 1, 7, 8.0, 8.0, None)]
    )


def test_version_comparison_is_independent_of_models_per_pass(spark, rows, odd_dir):
    registry = ModelRegistry(spark, odd_dir)
    baseline_df = compare_with_production(rows, registry)
    assert baseline_df.count() == 4
    assert_tables_equal(
        compare_with_production(rows, registry, models_per_pass=2), baseline_df
    )
