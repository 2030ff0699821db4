"""Reconcile trip records by composite key, since the source has no trip ID.

Records are matched by grouping and counting instead of joining. Partial aggregation reduces any
number of duplicates to one row per task, whereas a join would produce their Cartesian product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.frames.lookups import materialize_lookup
from tripflow.frames.reshape import named
from tripflow.operators.cleaning import DEFAULT_RULES, CleaningRules, filter_clean_trips
from tripflow.schemas import FLEET_MONTH_KEY, ZONE_PAIR_KEY
from tripflow.sources.snapshots import DELETED

# The ride key is stable across corrections; the detail columns may change.
RIDE_KEY = [*FLEET_MONTH_KEY, "vendorid", "pickup_datetime", "dropoff_datetime"]
DETAIL_COLUMNS = [*ZONE_PAIR_KEY, "trip_distance", "fare_amount"]
# Columns that match a duplicate or reversal to its original record, even across files.
RIDE_VALUE_COLUMNS = [
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    *DETAIL_COLUMNS,
]


def overcounted_trips(
    raw_trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count duplicate and reversed clean trips per file, and sum the fares they overstate.

    Cleaning does not deduplicate. It also keeps the original record of a reversed ride, because
    only the reversal (a copy of the record with a negative fare) fails a rule.
    """
    ride_aggs = named(
        n_records="count_if(NOT is_reversal)", n_reversed="int(bool_or(is_reversal))"
    )
    rides = (
        _records_and_reversals(raw_trips, rules)
        .groupBy(*RIDE_KEY, *DETAIL_COLUMNS)
        .agg(*ride_aggs)
    )
    file_aggs = named(
        n_clean="sum(n_records)",
        n_resent="sum(n_records - 1)",
        n_reversed="sum(n_reversed)",
        fare_total="sum(n_records * fare_amount)",
        overstated_fare="sum((n_records - 1 + n_reversed) * fare_amount)",
    )
    return rides.filter("n_records > 0").groupBy(*FLEET_MONTH_KEY).agg(*file_aggs)


def tally_rides(
    raw_trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count clean records per ride and flag reversed rides with ``is_deleted``.

    A reversal produces a row even if the original record has not arrived yet.
    """
    agg_exprs = named(
        n_records="count_if(NOT is_reversal)", **{DELETED: "bool_or(is_reversal)"}
    )
    return (
        _records_and_reversals(raw_trips, rules)
        .groupBy(*RIDE_VALUE_COLUMNS)
        .agg(*agg_exprs)
    )


def add_up_tallies(tallies: DataFrame) -> DataFrame:
    """Merge ``tally_rides`` results from multiple batches into one row per ride."""
    agg_exprs = named(n_records="sum(n_records)", **{DELETED: f"bool_or({DELETED})"})
    return tallies.groupBy(*RIDE_VALUE_COLUMNS).agg(*agg_exprs)


def delivery_changes(
    existing_trips: DataFrame,
    incoming_trips: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize how loading each incoming raw file would change the existing clean trips.

    A trip counts as corrected if its ``RIDE_KEY`` matches but its zones, distance or fare differ.
    """
    file_keys = materialize_lookup(incoming_trips.select(*FLEET_MONTH_KEY).distinct())
    before_df = existing_trips.join(file_keys, FLEET_MONTH_KEY, "left_semi").selectExpr(
        *RIDE_KEY, *DETAIL_COLUMNS, "true AS old"
    )
    after_df = filter_clean_trips(incoming_trips, rules).selectExpr(
        *RIDE_KEY, *DETAIL_COLUMNS, "false AS old"
    )
    record_aggs = named(before="count_if(old)", after="count_if(NOT old)")
    ride_aggs = named(
        before="sum(before)", after="sum(after)", same="sum(least(before, after))"
    )
    file_aggs = named(
        n_before="sum(before)",
        n_after="sum(after)",
        n_unchanged="sum(same)",
        n_corrected="sum(least(before, after) - same)",
        n_withdrawn="sum(greatest(before - after, 0))",
        n_added="sum(greatest(after - before, 0))",
    )
    return (
        before_df.unionByName(after_df)
        .groupBy(*RIDE_KEY, *DETAIL_COLUMNS)
        .agg(*record_aggs)
        .groupBy(*RIDE_KEY)
        .agg(*ride_aggs)
        .groupBy(*FLEET_MONTH_KEY)
        .agg(*file_aggs)
    )


def _records_and_reversals(raw_trips: DataFrame, rules: CleaningRules) -> DataFrame:
    """Flag negative fares as ``is_reversal``, take absolute fares, and apply the cleaning rules."""
    reversal_cols = {
        "is_reversal": F.col("fare_amount") < 0,
        "fare_amount": F.abs("fare_amount"),
    }
    return filter_clean_trips(raw_trips.withColumns(reversal_cols), rules)
