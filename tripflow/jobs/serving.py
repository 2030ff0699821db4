"""Serve the Production models: model loading, batch prediction and readiness checks."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.frames.typed import create_df_from_rows
from tripflow.models.evaluation import with_predictions
from tripflow.models.promotion import PRODUCTION
from tripflow.models.registry import ModelRegistry
from tripflow.models.serving import DURATION, FARE, Model
from tripflow.schemas import GOLD_FEATURES, PAIR_MEANS, ZONES
from tripflow.sources.bronze import BronzeFolder
from tripflow.sources.lake import Lake
from tripflow.sources.sinks import create_table
from tripflow.sources.storage import join_path
from tripflow.sources.tables import read_if_present, read_parquet

PREDICTIONS_SCHEMA = {
    **GOLD_FEATURES,
    "predicted_fare": "double",
    "predicted_duration_min": "double",
}

# Registered model names, in (fare, duration) order.
MODEL_NAMES = (FARE.model_name, DURATION.model_name)


def production_models(
    spark: SparkSession, registry_dir: str, model_names: Sequence[str] = MODEL_NAMES
) -> list[Model]:
    """Load the Production fare and duration models. Raises if either is missing."""
    fare_name, duration_name = model_names
    targets = replace(FARE, model_name=fare_name), replace(
        DURATION, model_name=duration_name
    )
    return ModelRegistry(spark, registry_dir).load(*targets)


def predict_trips(
    features: DataFrame,
    registry_dir: str,
    output_dir: str,
    model_names: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Add fare and duration predictions, write the table to a new directory and return it."""
    spark = features.sparkSession
    models = production_models(spark, registry_dir, model_names)
    create_table(with_predictions(features, *models), output_dir)
    return read_parquet(spark, output_dir, PREDICTIONS_SCHEMA)


def check_lake(
    spark: SparkSession,
    bronze_dir: str,
    lake: Lake,
    model_names: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Run ``check_readiness`` on the stored data, treating missing tables as empty."""
    bronze = BronzeFolder(spark, bronze_dir)
    zones = (
        bronze.zones() if bronze.zone_file else create_df_from_rows(spark, [], ZONES)
    )
    pair_means = read_if_present(
        spark, join_path(lake.gold_dir, "dist_media"), PAIR_MEANS
    )
    return check_readiness(
        pair_means,
        zones,
        ModelRegistry(spark, lake.registry_dir).versions(),
        model_names,
    )


def check_readiness(
    pair_means: DataFrame,
    zones: DataFrame,
    versions: DataFrame,
    model_names: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Return a count and a readiness flag for each table and model required to serve quotes.

    Tables must be non-empty. Every model that is registered or listed in ``model_names`` must have
    a Production version. Failed checks are reported as rows rather than raised.
    """
    table_counts = [
        df.selectExpr("'table' AS kind", f"'{name}' AS item", "count(*) AS n_found")
        for name, df in {"dist_media": pair_means, "zone_lookup": zones}.items()
    ]
    name_rows = [(name,) for name in model_names]
    required_models = create_df_from_rows(
        versions.sparkSession, name_rows, {"model_name": "string"}
    )
    model_counts = (
        versions.unionByName(required_models, allowMissingColumns=True)
        .groupBy(F.lit("model").alias("kind"), F.col("model_name").alias("item"))
        .agg(F.count_if(F.col("stage") == PRODUCTION).alias("n_found"))
    )
    checks = reduce(DataFrame.unionByName, [*table_counts, model_counts])
    return checks.withColumn("is_ready", F.col("n_found") > 0)
