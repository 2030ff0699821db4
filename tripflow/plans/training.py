"""Queries that prepare training data and fit new models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.frames.lookups import materialize_lookup
from tripflow.functions.numeric import clip_lower
from tripflow.jobs.gold import write_gold
from tripflow.jobs.lakehouse import run_lakehouse
from tripflow.jobs.training import retrain, train_models
from tripflow.jobs.tuning import train_with_early_stopping, tune_depth
from tripflow.models.registry import ModelRegistry
from tripflow.models.serving import FARE
from tripflow.models.training import DEFAULT_BOOSTING, Boosting, with_prediction
from tripflow.models.validation import (
    predict_latest_month,
    predict_with_holdout,
    rank_features,
)
from tripflow.operators.features import apply_scaler, fit_scaler, split_by_content
from tripflow.plans import inputs
from tripflow.quoting.scenarios import to_scenarios
from tripflow.runtime import scratch_dir
from tripflow.schemas import FEATURES, ZONE_PAIR_KEY
from tripflow.sources.lake import Lake
from tripflow.sources.sinks import create_table
from tripflow.sources.tables import read_parquet


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training table 80:20 deterministically, regardless of row order or file layout."""
    return split_by_content(inputs.features(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight features with their z-scores, persisting the fitted scaler for reuse."""
    features = inputs.features(spark, data_dir).select(*FEATURES)
    scaler = fit_scaler(features)
    scaler_dir = scratch_dir(spark, "feature-scale")
    create_table(scaler, scaler_dir)
    return apply_scaler(features, read_parquet(spark, scaler_dir, dict(scaler.dtypes)))


def train_and_register_models(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Train, evaluate, register and promote both models in a copy of the ``data_dir`` registry."""
    lake = _lake_with_registry(spark, data_dir)
    write_gold(inputs.clean_trips(spark, data_dir), lake.gold_dir, "features")
    lake_dirs = lake.gold_dir, lake.registry_dir, lake.log_dir
    return train_models(spark, *lake_dirs, boosting=boosting, side_by_side=True)


def lakehouse_end_to_end(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Run the pipeline from raw files to promoted models and list the persisted outputs."""
    return run_lakehouse(
        spark, data_dir, _lake_with_registry(spark, data_dir), boosting=boosting
    )


def retrain_and_quote(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Quote all requests with a retrained fare model, in memory and reloaded from the registry.

    The route's historical mean fare is included as a sanity check.
    """
    registry_dir = scratch_dir(spark, "registry")
    fitted = retrain(inputs.features(spark, data_dir), registry_dir, FARE, boosting)
    loaded = ModelRegistry(spark, registry_dir).load_pipeline(FARE.model_name)
    pair_means = inputs.means(spark, data_dir).select(
        *ZONE_PAIR_KEY, "dist_media_miles", "fare_media"
    )
    requests = inputs.requests(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    scenarios = to_scenarios(requests, zones, materialize_lookup(pair_means))
    return with_prediction(
        with_prediction(scenarios, fitted, "fitted"), loaded, "loaded"
    ).select(
        "request_id",
        "trip_distance",
        F.col("fare_media").alias("history_fare"),
        clip_lower(F.col("loaded"), FARE.floor).alias("fare"),
        clip_lower(F.col("fitted"), FARE.floor).alias("fare_before_save"),
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Score every trip with models fitted on a random 80% split, for holdout error analysis."""
    features = write_gold(
        inputs.clean_trips(spark, data_dir), scratch_dir(spark, "gold"), "features"
    )
    return predict_with_holdout(features, boosting)


def forward_month_validation(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Predict the latest month's fares with a model trained only on earlier months."""
    return predict_latest_month(inputs.features(spark, data_dir, "month"), boosting)


def feature_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Rank the eight features by importance in a fare model fitted on all trips."""
    return rank_features(inputs.features(spark, data_dir), FARE.label, boosting)


def tune_duration_model(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Evaluate duration models of depth 3, 5 and 7 on the latest month and save the best."""
    lake = Lake.under(scratch_dir(spark, "lake"))
    features = inputs.features(spark, data_dir, "month")
    return tune_depth(features, lake.registry_dir, lake.log_dir, boosting=boosting)


def boost_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the duration model with early stopping, evaluating every ten trees; save the best."""
    lake = Lake.under(scratch_dir(spark, "lake"))
    features = inputs.features(spark, data_dir, "month")
    return train_with_early_stopping(features, lake.registry_dir, lake.log_dir)


def _lake_with_registry(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.under(scratch_dir(spark, "lake"))
    ModelRegistry(spark, data_dir).copy_to(lake.registry_dir)
    return lake
