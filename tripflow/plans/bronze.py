"""Bronze-layer queries on raw, unfiltered trips."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.silver import quarantine, log_cleaning_stats
from tripflow.operators.quality import failures_by_rule, profile_columns
from tripflow.operators.reconciliation import overcounted_trips
from tripflow.operators.sketches import quantiles_per_file
from tripflow.plans import inputs
from tripflow.runtime import scratch_dir
from tripflow.schemas import FLEETS
from tripflow.sources.tables import table_path


def union_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both fleets' uncleaned records in the common schema, including trip duration."""
    return inputs.raw_trips(spark, data_dir)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, NaNs and min/max per column and monthly file to detect bad deliveries."""
    profiles = (
        profile_columns(spark.read.parquet(table_path(data_dir, fleet.table)), fleet)
        for fleet in FLEETS.values()
    )
    return reduce(DataFrame.unionByName, profiles)


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of raw distance, fare and duration per file, for reviewing the cleaning bounds."""
    return quantiles_per_file(inputs.raw_trips(spark, data_dir))


def etl_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw count, clean count and percent removed per file, and append them to a run log."""
    return log_cleaning_stats(
        inputs.raw_trips(spark, data_dir), scratch_dir(spark, "run-log")
    )


def rejections_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per file that fail each cleaning rule, and those that fail only that rule."""
    return failures_by_rule(inputs.raw_trips(spark, data_dir))


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected records and their failed rules to a quarantine table and return it."""
    clean_dir = scratch_dir(spark, "clean")
    quarantine_dir = scratch_dir(spark, "quarantine")
    return quarantine(inputs.raw_trips(spark, data_dir), clean_dir, quarantine_dir)


def resent_and_reversed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and reversed clean trips per file, and sum the fares they overstate."""
    return overcounted_trips(inputs.raw_trips(spark, data_dir))
