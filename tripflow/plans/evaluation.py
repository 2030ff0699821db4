"""Queries that evaluate registered models against historical trips."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.serving import predict_trips, production_models
from tripflow.models.evaluation import (
    compare_with_production,
    error_by_tree_count,
    error_by_disabled_rule,
    error_by_segment,
    error_from_route_distance,
    round_metrics,
    score_models,
)
from tripflow.models.registry import ModelRegistry
from tripflow.operators.drift import drift_by_month
from tripflow.operators.pairs import forecast_from_earlier_months
from tripflow.plans import inputs
from tripflow.runtime import scratch_dir


def batch_predict_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all clean trips with both Production models, then write and return the result."""
    target_dir = scratch_dir(spark, "predictions")
    return predict_trips(inputs.features(spark, data_dir), data_dir, target_dir)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared for both Production models on all clean trips."""
    features, models = inputs.load_concurrently(
        spark, data_dir, inputs.features, production_models
    )
    return round_metrics(score_models(features, models))


def prediction_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Production model errors by fleet, file month, hour and pickup borough."""
    trips, models = inputs.load_concurrently(
        spark, data_dir, inputs.clean_trips, production_models
    )
    return error_by_segment(trips, inputs.zones(spark, data_dir), *models)


def candidate_vs_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model version with Production on the same trips to inform promotion."""
    return compare_with_production(
        inputs.features(spark, data_dir), ModelRegistry(spark, data_dir)
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Production model's error per boosting round to help tune the tree count."""
    features, models = inputs.load_concurrently(
        spark, data_dir, inputs.features, production_models
    )
    return error_by_tree_count(features, models)


def quote_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy lost by quoting with mean route distance instead of metered distance."""
    loaders = inputs.clean_trips, inputs.distances, inputs.fare_model
    return error_from_route_distance(
        *inputs.load_concurrently(spark, data_dir, *loaders)
    )


def rule_change_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cleaning rule, compute fare model error on the trips rejected only by that rule."""
    trips, model = inputs.load_concurrently(
        spark, data_dir, inputs.raw_trips, inputs.fare_model
    )
    return error_by_disabled_rule(trips, model)


def pair_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that forecasts each month from the zone-pair means of prior months."""
    return forecast_from_earlier_months(inputs.clean_trips(spark, data_dir))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's feature and label drift from prior months as a retraining signal."""
    return drift_by_month(inputs.features(spark, data_dir, "month"))
