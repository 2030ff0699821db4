"""Dashboard metrics for clean trips. Each uses one scan and shuffles only partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.frames.reshape import explode_rows, named
from tripflow.functions.geo import haversine_miles
from tripflow.functions.numeric import compare_to_benchmark
from tripflow.functions.trips import extract_date, extract_hour, per_km
from tripflow.operators.cleaning import DEFAULT_RULES, CleaningRules
from tripflow.operators.zones import with_zone_names
from tripflow.schemas import FLEET_MONTH_KEY


def hourly_kpis(trips: DataFrame) -> DataFrame:
    """Compute trip averages and counts per fleet and pickup hour. Supports streaming.

    Fare per kilometre is the mean of per-trip ratios, so all trips are weighted equally.
    """
    return trips.groupBy("fleet", _pickup_hour()).agg(
        *_means(
            avg_fare="fare_amount",
            avg_duration_min="duration_min",
            avg_distance_miles="trip_distance",
            avg_usd_per_km=per_km("fare_amount"),
        ),
        _n_trips(),
    )


def hourly_totals(trips: DataFrame) -> DataFrame:
    """Compute additive totals per fleet, file month and pickup hour.

    Each delivery's totals can be merged or replaced to update the hourly KPIs incrementally.
    """
    return trips.groupBy(*FLEET_MONTH_KEY, _pickup_hour()).agg(
        F.sum("fare_amount").alias("fare_total"),
        F.sum("duration_min").alias("minutes_total"),
        F.sum("trip_distance").alias("miles_total"),
        F.sum(per_km("fare_amount")).alias("usd_per_km_total"),
        F.count(per_km("fare_amount")).alias("n_priced"),
        _n_trips(),
    )


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the same result as ``hourly_kpis`` from pre-aggregated ``hourly_totals``."""
    agg_exprs = named(
        avg_fare="sum(fare_total) / sum(n_trips)",
        avg_duration_min="sum(minutes_total) / sum(n_trips)",
        avg_distance_miles="sum(miles_total) / sum(n_trips)",
        avg_usd_per_km="try_divide(sum(usd_per_km_total), sum(n_priced))",
        n_trips="sum(n_trips)",
    )
    return totals.groupBy("fleet", "hour").agg(*agg_exprs)


def count_by_fleet_month(trips: DataFrame) -> DataFrame:
    """Count trips per fleet and file month."""
    return trips.groupBy(*FLEET_MONTH_KEY).agg(_n_trips())


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample stddev, min and max as numbers, not strings."""
    return df.select(
        explode_rows(
            {
                "column_name": f"'{name}'",
                "n_values": f"count({name})",
                "mean_value": f"avg({name})",
                "stddev_value": f"stddev_samp({name})",
                "min_value": f"double(min({name}))",
                "max_value": f"double(max({name}))",
            }
            for name in columns
        )
    )


def flows_between_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips by fleet, month and borough pair. IDs without a borough form a null group."""
    return (
        with_zone_names(trips, zones)
        .groupBy(*FLEET_MONTH_KEY, "puborough", "doborough")
        .agg(
            _n_trips(),
            F.sum("fare_amount").alias("fare_total"),
            *_means(
                avg_distance_miles="trip_distance", avg_duration_min="duration_min"
            ),
        )
    )


def pace_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Compute mean fare and minutes per kilometre by fleet, day of week and hour.

    ``direction`` compares each hour's pace with the average of that day's hourly paces.
    """
    day_of_week = F.dayofweek(extract_date("pickup_datetime")).alias("day_of_week")
    hourly_stats = trips.groupBy("fleet", day_of_week, _pickup_hour()).agg(
        _n_trips(),
        *_means(
            avg_usd_per_km=per_km("fare_amount"), avg_min_per_km=per_km("duration_min")
        ),
    )
    daily_pace = F.avg("avg_min_per_km").over(
        Window.partitionBy("fleet", "day_of_week")
    )
    direction = compare_to_benchmark(
        F.col("avg_min_per_km"), F.col("day_min_per_km"), smallest_benchmark=0
    )
    return hourly_stats.withColumn("day_min_per_km", daily_pace).withColumn(
        "direction", direction
    )


def demand_by_zone_hour(trips: DataFrame) -> DataFrame:
    """Count trips and sum fares per pickup zone in hourly tumbling windows. Supports streaming."""
    hourly_demand = trips.groupBy(
        "pulocationid", F.window("pickup_datetime", "1 hour")
    ).agg(_n_trips(), F.sum("fare_amount").alias("fare_total"))
    return hourly_demand.selectExpr(
        "pulocationid",
        "window.start AS window_start",
        "window.end AS window_end",
        "n_trips",
        "fare_total",
    )


def add_up_demand(windows: DataFrame) -> DataFrame:
    """Merge ``demand_by_zone_hour`` results from multiple batches into one row per zone and hour."""
    agg_exprs = named(n_trips="sum(n_trips)", fare_total="sum(fare_total)")
    return windows.groupBy("pulocationid", "window_start", "window_end").agg(*agg_exprs)


def with_straight_miles(gps_trips: DataFrame) -> DataFrame:
    """Add the great-circle distance between the pickup and dropoff coordinates."""
    miles = haversine_miles(
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"
    )
    return gps_trips.withColumn("straight_miles", miles)


def detours_by_hour(
    gps_trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compare metered and great-circle distances by hour for trips where both are within bounds."""
    metered_miles = F.col("trip_distance")
    straight_miles = F.col("straight_miles")
    valid_trips = with_straight_miles(gps_trips).filter(
        F.col("pickup_datetime").isNotNull()
        & metered_miles.between(*rules.distance_miles)
        & straight_miles.between(*rules.distance_miles)
    )
    return valid_trips.groupBy(_pickup_hour()).agg(
        _n_trips(),
        *_means(
            avg_metered_miles=metered_miles,
            avg_straight_miles=straight_miles,
            avg_detour=metered_miles / straight_miles,
        ),
    )


def _pickup_hour() -> Column:
    return extract_hour("pickup_datetime").alias("hour")


def _n_trips() -> Column:
    return F.count("*").alias("n_trips")


def _means(**measures: Column | str) -> list[Column]:
    return [F.avg(measure).alias(name) for name, measure in measures.items()]
