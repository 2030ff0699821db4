"""Silver to gold: build the training table, zone pair averages and hourly KPIs.

Gold stores partial results per monthly file. The training table is partitioned by fleet and month,
and the two aggregate tables are derived from partial aggregates partitioned the same way. A
corrected file therefore overwrites only its own partition, and the result matches a full rebuild.
Partitions are overwritten rather than adjusted by deltas, so updates are idempotent and
floating-point error does not accumulate.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from tripflow.errors import MissingInputError
from tripflow.frames.reshape import named
from tripflow.jobs.silver import find_months_without_clean_trips, read_silver
from tripflow.operators.cleaning import DEFAULT_RULES, CleaningRules, filter_clean_trips
from tripflow.operators.features import training_table
from tripflow.operators.pairs import means_from_totals, pair_totals
from tripflow.operators.summaries import hourly_totals, kpis_from_totals
from tripflow.runtime import materialize, run_concurrently
from tripflow.schemas import FLEET_MONTH_KEY, GOLD_TABLES
from tripflow.sources.bronze import Dataset
from tripflow.sources.sinks import overwrite_table, replace_partitions
from tripflow.sources.storage import join_path, exists, is_write_complete
from tripflow.sources.tables import read_parquet
from tripflow.tracking.run_log import ETL_EXPERIMENT, GOLD_RUN, RunLog


class GoldTableSpec(NamedTuple):
    """How to compute and store per-file partials and, optionally, derive a gold table from them."""

    shares_table: str
    shares_of: Callable[[DataFrame], DataFrame]
    derive: Callable[[DataFrame], DataFrame] | None = None


GOLD_TABLE_SPECS = {
    "features": GoldTableSpec(
        "features", partial(training_table, keep=FLEET_MONTH_KEY)
    ),
    "dist_media": GoldTableSpec("pair_totals", pair_totals, means_from_totals),
    "agg_hourly": GoldTableSpec("hourly_totals", hourly_totals, kpis_from_totals),
}

# Per table: SQL expressions for a row's trip count and its mean fare, miles and minutes.
_PER_TRIP_MEASURES = ("1", "fare_amount", "trip_distance", "duration_min")
_CONTROL_COLUMNS = {
    "silver": _PER_TRIP_MEASURES,
    "features": _PER_TRIP_MEASURES,
    "dist_media": ("n_trips", "fare_media", "dist_media_miles", "duration_media_min"),
    "agg_hourly": ("n_trips", "avg_fare", "avg_distance_miles", "avg_duration_min"),
}


def build_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    log_dir: str,
    with_silver: bool = False,
) -> DataFrame:
    """Rebuild the three gold tables from the silver table and return their control totals.

    Each table scans only the few columns it needs, which is cheaper than caching silver for all.
    The totals are computed once from the written tables and shared by the run log and the caller,
    so they do not reflect later writes. ``with_silver`` also includes the silver table's totals.
    """
    paths = {
        "gold_features_path": join_path(gold_dir, "features"),
        "gold_dist_path": join_path(gold_dir, "dist_media"),
        "gold_hourly_path": join_path(gold_dir, "agg_hourly"),
    }
    with RunLog(spark, log_dir).start_run(ETL_EXPERIMENT, GOLD_RUN, paths) as run:
        silver = read_silver(spark, silver_dir)
        run_concurrently(
            spark,
            [
                partial(_rebuild_table, silver, gold_dir, name)
                for name in GOLD_TABLE_SPECS
            ],
        )
        totals = compute_control_totals(
            spark, gold_dir, silver_dir if with_silver else None
        )
        metrics = named(
            gold_features_rows="max(if(table_name = 'features', n_rows, NULL))"
        )
        observation = Observation()
        totals = materialize(totals.observe(observation, *metrics))
        run.log_metrics(observation.get)
    return totals


def write_gold(clean_trips: DataFrame, gold_dir: str, name: str) -> DataFrame:
    """Overwrite one gold table, and its partial aggregates if they exist, then read it back."""
    spark = clean_trips.sparkSession
    spec = GOLD_TABLE_SPECS[name]
    if spec.derive is None or exists(spark, join_path(gold_dir, spec.shares_table)):
        _rebuild_table(clean_trips, gold_dir, name)
    else:
        overwrite_table(
            spec.derive(spec.shares_of(clean_trips)), join_path(gold_dir, name)
        )
    return read_gold(spark, gold_dir, name)


def read_gold(spark: SparkSession, gold_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``schemas.GOLD_TABLES``."""
    return read_parquet(spark, join_path(gold_dir, name), GOLD_TABLES[name])


def compute_control_totals(
    spark: SparkSession, gold_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Return each table's row count and its total trips, fares, miles and minutes.

    All totals except row counts must match across tables, though 'dist_media' excludes rare pairs.
    """
    tables = {} if silver_dir is None else {"silver": read_silver(spark, silver_dir)}
    tables.update({name: read_gold(spark, gold_dir, name) for name in GOLD_TABLE_SPECS})

    def compute_table_totals(name: str) -> DataFrame:
        trips, fare, miles, minutes = _CONTROL_COLUMNS[name]
        return tables[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            f"coalesce(sum({trips}), 0) AS n_trips",
            f"coalesce(sum({trips} * {fare}), 0) AS fare_total",
            f"coalesce(sum({trips} * {miles}), 0) AS miles_total",
            f"coalesce(sum({trips} * {minutes}), 0) AS minutes_total",
        )

    return reduce(DataFrame.unionByName, map(compute_table_totals, tables))


def build_pair_table(
    trips: DataFrame, gold_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build zone pair averages from raw trips, with the partials that ``merge_delivery`` needs."""
    _rebuild_table(filter_clean_trips(trips, rules), gold_dir, "dist_media")
    return read_gold(trips.sparkSession, gold_dir, "dist_media")


def merge_delivery(
    trips: DataFrame, gold_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Merge new or corrected monthly files into the pair averages without reading other trips.

    Partial aggregates are also kept for rare pairs, which may later reach the minimum trip count.
    """
    require_partials(trips.sparkSession, gold_dir, ["dist_media"])
    empty_partitions = find_months_without_clean_trips(trips, rules)
    replace_shares(
        filter_clean_trips(trips, rules), empty_partitions, gold_dir, "dist_media"
    )
    return read_gold(trips.sparkSession, gold_dir, "dist_media")


def require_partials(
    spark: SparkSession, gold_dir: str, table_names: Iterable[str]
) -> None:
    """Raise unless the tables' partials are fully written, as incremental updates require."""
    for name in table_names:
        if not is_write_complete(
            spark, path := join_path(gold_dir, GOLD_TABLE_SPECS[name].shares_table)
        ):
            raise MissingInputError(
                f"nothing to merge into at {path}; build the table first"
            )


def replace_shares(
    clean_trips: DataFrame, emptied: Sequence[Dataset], gold_dir: str, name: str
) -> None:
    """Update one table, overwriting these trips' partitions and clearing those in ``emptied``."""
    path = join_path(gold_dir, GOLD_TABLE_SPECS[name].shares_table)
    replace_partitions(
        _compute_partials(clean_trips, name), path, FLEET_MONTH_KEY, emptied
    )
    _write_derived_table(clean_trips.sparkSession, gold_dir, name)


def _rebuild_table(clean_trips: DataFrame, gold_dir: str, name: str) -> None:
    path = join_path(gold_dir, GOLD_TABLE_SPECS[name].shares_table)
    overwrite_table(_compute_partials(clean_trips, name), path, FLEET_MONTH_KEY)
    _write_derived_table(clean_trips.sparkSession, gold_dir, name)


def _compute_partials(clean_trips: DataFrame, name: str) -> DataFrame:
    partials = GOLD_TABLE_SPECS[name].shares_of(clean_trips)
    # Rebalance the small aggregates into one file per partition. Trip-level rows are not shuffled.
    return (
        partials
        if GOLD_TABLE_SPECS[name].derive is None
        else partials.hint("rebalance", *FLEET_MONTH_KEY)
    )


def _write_derived_table(spark: SparkSession, gold_dir: str, name: str) -> None:
    partials_table, _, derive = GOLD_TABLE_SPECS[name]
    if derive is not None:
        overwrite_table(
            derive(read_gold(spark, gold_dir, partials_table)),
            join_path(gold_dir, name),
        )
