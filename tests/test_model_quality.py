"""Check each training query against its quality threshold, using default settings."""

import math
from functools import partial

import pytest

from tripflow.plans import inputs, training
from tripflow.runtime import run_concurrently

# Maximum ratio of model MAE to the MAE of a baseline that always predicts the mean.
FARE_ERROR, DURATION_ERROR = 0.35, 0.6

TRAINING_QUERIES = [
    training.boost_until_converged,
    training.tune_duration_model,
    training.lakehouse_end_to_end,
    training.train_and_register_models,
    training.holdout_predictions,
    training.retrain_and_quote,
    training.forward_month_validation,
    training.feature_importance,
]


@pytest.fixture(scope="module")
def results(spark, data_root):
    """Map each query function to its result. Queries run concurrently, as fitting mostly waits."""

    def run_query(query):
        return query, query(spark, str(data_root / "sf0.01")).toArrow().to_pandas()

    return dict(
        run_concurrently(
            spark, [partial(run_query, query) for query in TRAINING_QUERIES]
        )
    )


def relative_error(predicted, actual, training_mean: float) -> float:
    return (predicted - actual).abs().mean() / (training_mean - actual).abs().mean()


def test_registered_models_meet_error_thresholds(results):
    models = results[training.train_and_register_models].set_index("model_name")
    mae_ratios = models.mae / models.baseline_mae
    assert (
        mae_ratios.xgb_fare <= FARE_ERROR and mae_ratios.xgb_duration <= DURATION_ERROR
    )


def test_end_to_end_models_meet_error_thresholds(results):
    mae_ratios = results[training.lakehouse_end_to_end].set_index("artefact").mae_ratio
    assert (
        mae_ratios.xgb_fare <= FARE_ERROR and mae_ratios.xgb_duration <= DURATION_ERROR
    )


def test_holdout_predictions_meet_error_thresholds(results):
    predictions = results[training.holdout_predictions]
    train, test = (
        predictions[predictions.split_name == split] for split in ("train", "test")
    )
    assert len(train) / len(predictions) == pytest.approx(
        0.8, abs=0.01 + 2 / math.sqrt(len(predictions))
    )
    fares = test.predicted_fare, test.fare_amount, train.fare_amount.mean()
    durations = (
        test.predicted_duration_min,
        test.duration_min,
        train.duration_min.mean(),
    )
    assert (
        relative_error(*fares) <= FARE_ERROR
        and relative_error(*durations) <= DURATION_ERROR
    )


def test_quotes_after_retraining_are_close_to_historical_fares(results):
    quotes = results[training.retrain_and_quote].dropna(subset="history_fare")
    assert (
        (quotes.fare - quotes.history_fare).abs() / quotes.history_fare
    ).mean() <= 0.2


def test_out_of_time_validation_meets_error_threshold(spark, data_root, results):
    trips = (
        inputs.features(spark, str(data_root / "sf0.01"), "month").toArrow().to_pandas()
    )
    training_mean = trips.fare_amount[trips.month < trips.month.max()].mean()
    predictions = results[training.forward_month_validation]
    assert (
        relative_error(
            predictions.predicted_fare, predictions.fare_amount, training_mean
        )
        <= FARE_ERROR
    )


def test_trip_distance_has_highest_feature_importance(results):
    assert (
        results[training.feature_importance].set_index("place").feature[1]
        == "trip_distance"
    )


def test_tuned_depth_meets_error_threshold(results):
    best = results[training.tune_duration_model].query("is_best").squeeze()
    assert best.mae <= DURATION_ERROR * best.baseline_mae


def test_best_tree_count_reduces_validation_rmse(results):
    curve = results[training.boost_until_converged].set_index("n_trees")
    assert (
        curve.query("is_best").validation_rmse.item() <= 0.85 * curve.validation_rmse[0]
    )
