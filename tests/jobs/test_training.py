import math

import pytest
from pyspark.sql import functions as F

from tests.builders import trips
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tests.odd_tables import make_valid_trips
from tripflow.errors import MissingInputError, TrainingError
from tripflow.jobs import training as training_job
from tripflow.jobs.gold import write_gold
from tripflow.jobs.training import train_models
from tripflow.models.registry import ModelRegistry
from tripflow.models.serving import DURATION, FARE, TARGETS
from tripflow.models.training import Boosting, with_prediction
from tripflow.operators.features import split_for_training, training_table
from tripflow.plans import inputs, training
from tripflow.plans.training_sql import REQUEST_FARE_HISTORY
from tripflow.sources.lake import Lake
from tripflow.tracking.reports import build_leaderboard, build_scorecard
from tripflow.tracking.run_log import RunLog

# Maximum MAE per model, as a fraction of the baseline MAE (always predicting the mean).
MAX_ERROR_BY_MODEL = {"xgb_fare": 0.35, "xgb_duration": 0.6}
SCORE_COLUMNS = ["model_name", "rmse", "mae", "r2"]


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    """Train both models with default settings and return the lake, features and training report."""
    lake = Lake.under(str(tmp_path_factory.mktemp("trained")))
    clean_df = inputs.clean_trips(spark, str(data_root / "sf0.01"))
    features = write_gold(clean_df, lake.gold_dir, "features")
    return (
        lake,
        features,
        train_models(spark, lake.gold_dir, lake.registry_dir, lake.log_dir),
    )


def test_both_models_meet_error_thresholds_on_test_set(trained):
    _, features, report = trained
    n_rows = features.count()
    assert {row.model_name for row in report.collect()} == set(MAX_ERROR_BY_MODEL)
    for row in report.collect():
        assert (row.model_version, row.stage) == (1, "Production")
        assert row.total_rows == row.train_rows + row.test_rows == n_rows
        assert row.train_rows / n_rows == pytest.approx(
            0.8, abs=0.01 + 2 / math.sqrt(n_rows)
        )
        assert row.mae <= min(
            row.rmse, MAX_ERROR_BY_MODEL[row.model_name] * row.baseline_mae
        )


def test_scorecard_and_leaderboard_match_training_report(spark, trained):
    lake, _, report = trained
    log = RunLog(spark, lake.log_dir)
    versions = ModelRegistry(spark, lake.registry_dir).versions()
    scorecard = build_scorecard(log.runs(), log.metrics())
    assert collect_sorted_rows(
        scorecard, *SCORE_COLUMNS, "total_rows"
    ) == collect_sorted_rows(report, *SCORE_COLUMNS, "total_rows")
    leaderboard = build_leaderboard(versions, log.metrics(), log.params()).toArrow()
    assert collect_sorted_rows(leaderboard, *SCORE_COLUMNS) == collect_sorted_rows(
        report, *SCORE_COLUMNS
    )
    assert (
        collect_sorted_rows(leaderboard, "max_iter", "max_depth") == [("50", "5")] * 2
    )


@pytest.mark.parametrize("target", TARGETS, ids=lambda target: target.label)
def test_served_model_predictions_match_saved_pipeline(spark, trained, target):
    lake, features, _ = trained
    registry = ModelRegistry(spark, lake.registry_dir)
    scored_df = with_prediction(
        features, registry.load_pipeline(target.model_name), "saved"
    )
    predictions_df = scored_df.withColumn("served", registry.load(target)[0].output())
    assert (
        predictions_df.agg(F.max(F.abs(F.col("saved") - F.col("served")))).first()[0]
        < 1e-9
    )


def test_failed_promotion_is_logged_and_keeps_new_versions(
    spark, odd_dir, monkeypatch, caplog
):
    def fail_promotion(*_):
        raise OSError("the registry is read-only")

    monkeypatch.setattr(ModelRegistry, "promote", fail_promotion)
    report = training.train_and_register_models(
        spark, odd_dir, Boosting(trees=1, depth=1)
    )
    versions = collect_sorted_rows(report, "model_name", "model_version", "stage")
    assert versions == [("xgb_duration", 5, "None"), ("xgb_fare", 13, "None")]
    assert "could not be promoted" in caplog.text


@pytest.mark.parametrize(("failing", "side_by_side"), [(DURATION, False), (FARE, True)])
def test_model_is_promoted_when_other_model_fails(spark, lake, failing, side_by_side):
    training_df = training_table(trips(spark, make_valid_trips(200, seed=1)))
    null_label_df = training_df.withColumn(failing.label, F.expr("double(NULL)"))
    null_label_df.write.parquet(f"{lake.gold_dir}/features")
    dirs = lake.gold_dir, lake.registry_dir, lake.log_dir
    with pytest.raises(TrainingError) as exc_info:
        train_models(
            spark, *dirs, boosting=Boosting(trees=1), side_by_side=side_by_side
        )
    assert isinstance(exc_info.value.causes.pop(failing.model_name), MissingInputError)
    assert not exc_info.value.causes

    (successful_model,) = (
        target.model_name for target in TARGETS if target is not failing
    )
    versions = ModelRegistry(spark, lake.registry_dir).versions()
    log = RunLog(spark, lake.log_dir)
    assert collect_sorted_rows(versions, "model_name", "stage") == [
        (successful_model, "Production")
    ]
    assert dict(collect_sorted_rows(log.runs(), "run_name", "status")) == {
        "taxi_model_training": "FAILED",
        f"train_{failing.model_name}": "FAILED",
        f"train_{successful_model}": "FINISHED",
    }
    failed_run = log.runs().filter(F.col("run_name") == f"train_{failing.model_name}")
    params = dict(
        collect_sorted_rows(
            log.params().join(failed_run, "run_id"), "param_key", "param_value"
        )
    )
    assert (params["label"], params["gbt_partitions"]) == (failing.label, "8")
    assert log.metrics().join(failed_run, "run_id").isEmpty()


def test_features_are_scanned_three_times(spark, lake, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def split_and_count_rows(features_df, seed):
        split_df = split_for_training(features_df, seed=seed)
        return split_df.mapInArrow(count_rows, split_df.schema)

    monkeypatch.setattr(training_job, "split_for_training", split_and_count_rows)
    write_gold(trips(spark, make_valid_trips(200, seed=1)), lake.gold_dir, "features")
    train_models(
        spark,
        lake.gold_dir,
        lake.registry_dir,
        lake.log_dir,
        boosting=Boosting(trees=1),
    )
    assert rows_read.value == 3 * 200


def test_retrained_model_quotes_are_unchanged_after_save_and_load(spark, odd_dir):
    quotes = training.retrain_and_quote(spark, odd_dir, Boosting(trees=2)).toArrow()
    assert (
        quotes["fare"] == quotes["fare_before_save"]
        and min(quotes["fare"].to_pylist()) >= 3
    )
    history = run_sql(odd_dir, REQUEST_FARE_HISTORY)
    assert_tables_equal(quotes.select(history.column_names), history)
