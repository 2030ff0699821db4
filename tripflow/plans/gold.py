"""Queries that build the gold tables and run related analyses."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.gold import (
    build_gold,
    build_pair_table,
    compute_control_totals,
    merge_delivery,
    write_gold,
)
from tripflow.jobs.lakehouse import refresh_months
from tripflow.jobs.silver import load_silver, write_silver
from tripflow.operators.features import with_per_km_ratios
from tripflow.operators.pairs import busiest_pairs
from tripflow.operators.sketches import (
    distinct_pairs_per_period,
    duration_percentiles_per_pair,
)
from tripflow.operators.summaries import describe_columns, pace_by_weekday_hour
from tripflow.plans import inputs
from tripflow.runtime import scratch_dir
from tripflow.schemas import LABELS, ZONE_PAIR_KEY
from tripflow.sources.lake import Lake


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, build the three gold tables from it, and return their control totals."""
    lake = Lake.under(scratch_dir(spark, "lake"))
    write_silver(inputs.raw_trips(spark, data_dir), lake.silver_dir)
    return build_gold(spark, lake.silver_dir, lake.gold_dir, lake.log_dir)


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table: eight features and two labels per clean trip."""
    return write_gold(
        inputs.clean_trips(spark, data_dir), scratch_dir(spark, "gold"), "features"
    )


def gold_pair_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored mean distance, fare and duration of every route with at least five trips."""
    return write_gold(
        inputs.clean_trips(spark, data_dir), scratch_dir(spark, "gold"), "dist_media"
    )


def gold_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard KPIs by fleet and hour of day."""
    return write_gold(
        inputs.clean_trips(spark, data_dir), scratch_dir(spark, "gold"), "agg_hourly"
    )


def pair_means_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone-pair means, merge in the green fleet's redelivery, and return the result."""
    gold_dir = scratch_dir(spark, "gold")
    build_pair_table(inputs.raw_trips(spark, data_dir), gold_dir)
    return merge_delivery(inputs.redelivered_trips(spark, data_dir), gold_dir)


def lakehouse_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver and gold control totals before and after the green fleet's redelivery."""
    lake = Lake.under(scratch_dir(spark, "lake"))
    load_silver(spark, data_dir, lake.silver_dir, lake.log_dir)
    totals_before = build_gold(
        spark, lake.silver_dir, lake.gold_dir, lake.log_dir, with_silver=True
    )
    redelivery = inputs.redelivered_trips(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    refresh_months(redelivery, zones, lake.silver_dir, lake.gold_dir)
    totals_after = compute_control_totals(spark, lake.gold_dir, lake.silver_dir)
    return totals_before.selectExpr("'before' AS phase", "*").unionByName(
        totals_after.selectExpr("'after' AS phase", "*")
    )


def describe_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for fare, duration and distance in the training table."""
    return describe_columns(
        inputs.features(spark, data_dir), [*LABELS, "trip_distance"]
    )


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count, with their means."""
    return busiest_pairs(inputs.means(spark, data_dir))


def per_km_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare (USD) and duration (minutes) per kilometre for each clean trip."""
    return with_per_km_ratios(inputs.clean_trips(spark, data_dir)).select(
        "fleet",
        "pickup_datetime",
        *ZONE_PAIR_KEY,
        "trip_distance",
        *LABELS,
        "usd_per_km",
        "min_per_km"
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare per km and pace by fleet, weekday and hour, comparing pace to the daily mean."""
    return pace_by_weekday_hour(inputs.clean_trips(spark, data_dir))


def approx_pair_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trip duration percentiles per route, for comparison with its mean."""
    return duration_percentiles_per_pair(inputs.clean_trips(spark, data_dir))


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fleet's distinct route count per day, per month and overall."""
    return distinct_pairs_per_period(inputs.clean_trips(spark, data_dir))
