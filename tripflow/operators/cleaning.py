"""Normalize raw fleet records to a common schema and clean them. Supports batch and streaming."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.frames.typed import conform_to_schema
from tripflow.functions.trips import trip_duration_minutes
from tripflow.operators.zones import with_zone_names
from tripflow.schemas import FLEETS, SILVER, Fleet


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules for trip records. All bounds are inclusive.

    The models are trained only on trips within these bounds; see
    ``tripflow.models.evaluation.error_by_disabled_rule`` before relaxing one.
    """

    distance_miles: tuple[float, float] = (0.18, 100.0)
    fare_usd: tuple[float, float] = (3.0, 600.0)
    duration_min: tuple[float, float] = (1.0, 300.0)
    # Higher IDs are placeholders for unknown locations.
    max_location_id: int = 263

    def conditions(self) -> dict[str, str]:
        """Return SQL predicates by rule name. A rule passes only if true; null and NaN fail."""
        return {
            "distance": _between_sql("trip_distance", *self.distance_miles),
            "fare": _between_sql("fare_amount", *self.fare_usd),
            "duration": _between_sql("duration_min", *self.duration_min),
            "pickup_zone": f"pulocationid <= {self.max_location_id:d}",
            "dropoff_zone": f"dolocationid <= {self.max_location_id:d}",
            "different_zones": "pulocationid != dolocationid",
            "time_order": "pickup_datetime < dropoff_datetime",
        }

    def failures(self) -> dict[str, Column]:
        """Return a non-null boolean column per rule that is true when a trip fails it."""
        return {
            name: F.expr(f"({rule}) IS NOT TRUE")
            for name, rule in self.conditions().items()
        }

    def is_clean(self) -> Column:
        """Return a column that is true if a trip passes every rule, otherwise false or null."""
        return F.expr(" AND ".join(self.conditions().values()))


DEFAULT_RULES = CleaningRules()


def normalize(raw_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Map a fleet's raw records to the common schema and add the trip duration."""
    trips = raw_df.selectExpr(
        f"'{fleet.name}' AS fleet",
        "file_month AS month",
        "vendorid",
        f"{fleet.pickup_column} AS pickup_datetime",
        f"{fleet.dropoff_column} AS dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "double(passenger_count) AS passenger_count",
        "double(payment_type) AS payment_type",
    )
    return trips.withColumn(
        "duration_min", trip_duration_minutes("pickup_datetime", "dropoff_datetime")
    )


def combine_fleets(raw_by_fleet: Mapping[str, DataFrame]) -> DataFrame:
    """Normalize and union the records of the given fleets without filtering."""
    normalized_dfs = (
        normalize(raw_df, FLEETS[name]) for name, raw_df in raw_by_fleet.items()
    )
    return reduce(DataFrame.unionByName, normalized_dfs)


def filter_clean_trips(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return trips that pass every rule. Duplicates are kept because the source has no trip ID."""
    return trips.filter(rules.is_clean())


def keep_rejected(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return trips that ``filter_clean_trips`` drops, with the reasons in ``failed_rules``."""
    reasons = [F.when(failed, name) for name, failed in rules.failures().items()]
    rejected_trips = trips.filter(~rules.is_clean().eqNullSafe(True))
    return rejected_trips.withColumn("failed_rules", F.concat_ws(",", *reasons))


def to_silver(
    trips: DataFrame,
    zones: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean trips and conform them to the silver schema. Zone names are null without ``zones``."""
    clean_trips = filter_clean_trips(trips, rules)
    return conform_to_schema(
        clean_trips if zones is None else with_zone_names(clean_trips, zones), SILVER
    )


def _between_sql(col_name: str, lower: float, upper: float) -> str:
    return f"{col_name} BETWEEN double('{float(lower)}') AND double('{float(upper)}')"
