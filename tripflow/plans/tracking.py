"""Queries on the run log and the model registry."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.models.promotion import highest_version, newest_unstaged
from tripflow.models.registry import ModelRegistry, PromotionPolicy
from tripflow.runtime import scratch_dir
from tripflow.sources.tables import read_table
from tripflow.tracking.reports import (
    latest_run_metrics,
    merge_latest_training_metrics,
    build_leaderboard,
    build_load_history,
    build_scorecard,
)


def promote_latest_unstaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's latest unstaged version to Production in a persisted registry copy."""
    return _promote_in_registry_copy(spark, data_dir, newest_unstaged)


def promote_highest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's highest version to Production in a persisted registry copy."""
    return _promote_in_registry_copy(spark, data_dir, highest_version)


def latest_training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the metrics of each experiment's latest training run for display with the quotes."""
    return merge_latest_training_metrics(
        *_read_tables(spark, data_dir, "tracking_runs", "run_metrics")
    )


def training_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test metrics and training table size from the latest training runs."""
    return build_scorecard(
        *_read_tables(spark, data_dir, "tracking_runs", "run_metrics")
    )


def latest_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and final metrics of each experiment's most recent run."""
    return latest_run_metrics(
        *_read_tables(spark, data_dir, "tracking_runs", "run_metrics")
    )


def etl_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics per monthly file and load, compared with the previous load."""
    return build_load_history(
        *_read_tables(spark, data_dir, "tracking_runs", "run_metrics")
    )


def model_version_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's versions by logged test error and include their hyperparameters."""
    return build_leaderboard(
        *_read_tables(spark, data_dir, "model_versions", "run_metrics", "run_params")
    )


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _promote_in_registry_copy(
    spark: SparkSession, data_dir: str, policy: PromotionPolicy
) -> DataFrame:
    registry_copy = ModelRegistry(spark, scratch_dir(spark, "registry"))
    registry_copy.publish(policy(read_table(spark, data_dir, "model_versions"), None))
    return registry_copy.versions()
