"""Queries for zone lookups and route distances."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.trips import miles_to_km
from tripflow.operators.routes import fallback_errors, shortest_routes
from tripflow.operators.summaries import detours_by_hour, with_straight_miles
from tripflow.operators.zones import index_by_name, list_boroughs
from tripflow.plans import inputs
from tripflow.quoting.destinations import build_candidate_routes
from tripflow.schemas import ZONE_PAIR_KEY
from tripflow.sources.tables import read_table


def borough_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boroughs available as destination filters, with their sort order."""
    return list_boroughs(inputs.zones(spark, data_dir))


def zone_name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each zone name to its location ID and borough."""
    return index_by_name(inputs.zones(spark, data_dir))


def destination_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote distance for each zone pair: the historical mean or a flagged default."""
    routes = build_candidate_routes(
        inputs.zones(spark, data_dir), inputs.distances(spark, data_dir)
    )
    return routes.select(
        *ZONE_PAIR_KEY,
        "zone",
        "borough",
        "trip_distance",
        miles_to_km().alias("dist_km"),
        "dist_estimated"
    )


def shortest_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths over known routes to improve on the default distance."""
    return shortest_routes(inputs.means(spark, data_dir))


def fallback_distance_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest reverse-route and shortest-path distances against the default on rare routes."""
    routes = shortest_routes(inputs.means(spark, data_dir))
    return fallback_errors(inputs.clean_trips(spark, data_dir), routes)


def haversine_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance of each trip with GPS coordinates."""
    trips = read_table(spark, data_dir, "gps_trips")
    return with_straight_miles(trips).select("gps_trip_id", "straight_miles")


def detour_ratio_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean ratio of metered to great-circle distance by hour of day."""
    return detours_by_hour(read_table(spark, data_dir, "gps_trips"))
