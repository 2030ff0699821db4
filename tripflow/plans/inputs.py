"""Input loaders shared by the queries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripflow.models.registry import ModelRegistry
from tripflow.models.serving import FARE, Model
from tripflow.operators.cleaning import combine_fleets, filter_clean_trips, normalize
from tripflow.operators.features import training_table
from tripflow.operators.pairs import pair_means, route_distances
from tripflow.quoting.scenarios import to_scenarios
from tripflow.runtime import run_concurrently, repartition_to_cores
from tripflow.schemas import FLEETS, GREEN
from tripflow.sources.bronze import BronzeFolder
from tripflow.sources.tables import read_table


def load_concurrently(spark: SparkSession, data_dir: str, *loaders: Callable) -> list:
    """Run loaders concurrently, e.g. to load models while route distances are computed."""
    return run_concurrently(
        spark, [partial(loader, spark, data_dir) for loader in loaders]
    )


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both fleets' monthly files or tables, normalized to the common schema."""
    bronze = BronzeFolder(spark, data_dir)
    if bronze.monthly_files:
        return combine_fleets(bronze.trips())
    return combine_fleets(
        {
            name: read_table(spark, data_dir, fleet.table)
            for name, fleet in FLEETS.items()
        }
    )


def redelivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the green fleet's redelivery, normalized to the common schema."""
    return normalize(read_table(spark, data_dir, "green_redelivery"), GREEN)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips from both fleets that pass all cleaning rules."""
    return filter_clean_trips(raw_trips(spark, data_dir))


def features(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Build the training table, retaining any extra trip columns listed in ``keep``."""
    return training_table(clean_trips(spark, data_dir), keep)


def means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone-pair means over all clean trips."""
    return pair_means(clean_trips(spark, data_dir))


def distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean distance of each route with enough historical trips."""
    return route_distances(means(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table."""
    return BronzeFolder(spark, data_dir).zones()


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all quote requests."""
    return read_table(spark, data_dir, "quote_requests")


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid requests with their eight model features."""
    return to_scenarios(
        requests(spark, data_dir), zones(spark, data_dir), distances(spark, data_dir)
    )


def spread_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scenarios repartitioned across all cores.

    Intended for queries that make dozens of predictions per scenario.
    """
    repartitioned_requests = repartition_to_cores(
        requests(spark, data_dir), "request_id"
    )
    return to_scenarios(
        repartitioned_requests, zones(spark, data_dir), distances(spark, data_dir)
    )


def fare_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the Production fare model, raising an error if there is none."""
    return ModelRegistry(spark, data_dir).load(FARE)[0]
