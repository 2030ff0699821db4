"""Batch quote queries that score all requests or zones with the Production models."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.estimator import Estimator
from tripflow.jobs.gold import write_gold
from tripflow.jobs.serving import production_models, check_readiness
from tripflow.models.registry import ModelRegistry
from tripflow.plans import inputs
from tripflow.quoting.destinations import (
    build_candidate_routes,
    rank_for_origins,
    rank_for_requests,
    rank_by_destination_borough,
)
from tripflow.quoting.quotes import (
    compare_to_daily_average,
    departure_features,
    find_min_max_fare_hours,
    build_quote_summaries,
    quotes_with_return_trip,
    quotes_by_hour,
    quotes_by_weekday,
)
from tripflow.quoting.ranges import compute_ratio_quantiles, quotes_with_ranges
from tripflow.quoting.scenarios import (
    coverage_by_origin,
    resolve_requests,
    to_scenarios,
    count_invalid_fields,
)
from tripflow.runtime import scratch_dir
from tripflow.schemas import ZONE_PAIR_KEY


def serving_readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that zone-pair means and zones exist, and that every model has a Production version."""
    versions = ModelRegistry(spark, data_dir).versions()
    return check_readiness(
        inputs.means(spark, data_dir), inputs.zones(spark, data_dir), versions
    )


def request_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model features for each valid request, using its route distance or the default."""
    return inputs.scenarios(spark, data_dir).select(
        "request_id",
        *ZONE_PAIR_KEY,
        "trip_distance",
        "dist_estimated",
        "hour",
        "day_of_week",
        "month_num",
        "is_weekend",
        "fleet_int",
    )


def unanswerable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that cannot be quoted, by invalid form field."""
    requests = inputs.requests(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    return count_invalid_fields(resolve_requests(requests, zones))


def default_distance_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often quotes fall back to the default distance, per origin."""
    return coverage_by_origin(inputs.scenarios(spark, data_dir))


def trip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare, duration, cost per kilometre and speed for each valid request."""
    scenarios, models = inputs.load_concurrently(
        spark, data_dir, inputs.scenarios, production_models
    )
    return build_quote_summaries(scenarios, *models)


def quote_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with empirical 80% prediction intervals for fare and duration."""
    distances, models = inputs.load_concurrently(
        spark, data_dir, inputs.distances, production_models
    )
    ratio_quantiles = compute_ratio_quantiles(
        inputs.clean_trips(spark, data_dir), distances, *models
    )
    requests = inputs.requests(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    return quotes_with_ranges(
        to_scenarios(requests, zones, distances), ratio_quantiles, *models
    )


def return_trip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote each request's outbound and return trips, using each direction's own route distance."""
    distances, models = inputs.load_concurrently(
        spark, data_dir, inputs.distances, production_models
    )
    requests = inputs.requests(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    return quotes_with_return_trip(
        to_scenarios(requests, zones, distances), distances, *models
    )


def whatif_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's fare and duration for every hour of the same day."""
    scenarios, models = inputs.load_concurrently(
        spark, data_dir, inputs.spread_scenarios, production_models
    )
    return quotes_by_hour(scenarios, *models)


def whatif_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's fare and duration for every day of the week at the same hour."""
    scenarios, models = inputs.load_concurrently(
        spark, data_dir, inputs.spread_scenarios, production_models
    )
    return quotes_by_weekday(scenarios, *models)


def quote_vs_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's predicted fare and duration with its route's daily average."""
    scenarios, models = inputs.load_concurrently(
        spark, data_dir, inputs.spread_scenarios, production_models
    )
    return compare_to_daily_average(scenarios, *models)


def cheapest_hour_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest- and highest-fare hours for each known route on the form's default day."""
    means, model = inputs.load_concurrently(
        spark, data_dir, inputs.means, inputs.fare_model
    )
    return find_min_max_fare_hours(means, model, departure_features())


def top_destinations_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom five destinations by fare within each request's borough filter."""
    zones, distances, model = _load_ranking_inputs(spark, data_dir)
    scenarios = to_scenarios(inputs.requests(spark, data_dir), zones, distances)
    return rank_for_requests(
        scenarios, build_candidate_routes(zones, distances), zones, model
    )


def top_destinations_all_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom five destinations by fare per origin, using the form's defaults."""
    zones, distances, model = _load_ranking_inputs(spark, data_dir)
    return rank_for_origins(
        build_candidate_routes(zones, distances), zones, model, departure_features()
    )


def top_destinations_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destinations as in ``top_destinations_all_origins``, within each destination borough."""
    zones, distances, model = _load_ranking_inputs(spark, data_dir)
    return rank_by_destination_borough(
        build_candidate_routes(zones, distances), model, departure_features()
    )


def quote_page_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the estimator page data per request: quote, both what-if curves and both rankings."""
    gold_dir = scratch_dir(spark, "gold")
    write_gold(inputs.clean_trips(spark, data_dir), gold_dir, "dist_media")
    estimator = Estimator(
        inputs.zones(spark, data_dir), gold_dir, registry_dir=data_dir
    )
    return estimator.page(inputs.requests(spark, data_dir))


def _load_ranking_inputs(spark: SparkSession, data_dir: str) -> list:
    return inputs.load_concurrently(
        spark, data_dir, inputs.zones, inputs.distances, inputs.fare_model
    )
