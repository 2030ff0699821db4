"""Bronze to silver: load, reload and audit the table of clean trips."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.errors import CheckFailedError
from tripflow.frames.typed import create_df_from_rows
from tripflow.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    combine_fleets,
    keep_rejected,
    to_silver,
)
from tripflow.operators.quality import cleaning_yield, with_removed_pct
from tripflow.runtime import materialize, run_concurrently
from tripflow.schemas import FLEET_MONTH_KEY, SILVER
from tripflow.sources.bronze import BronzeFolder, Dataset
from tripflow.sources.sinks import create_table, overwrite_table, replace_partitions
from tripflow.sources.tables import read_parquet, count_rows_per_partition
from tripflow.tracking.reports import yield_as_metrics
from tripflow.tracking.run_log import (
    ETL_EXPERIMENT,
    SILVER_RUN,
    Run,
    RunLog,
    StartListener,
)

QUARANTINE = {
    "fleet": "string",
    "month": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "failed_rules": "string",
}


def load_silver(
    spark: SparkSession,
    source_dir: str,
    silver_dir: str,
    log_dir: str,
    datasets: Sequence[Dataset] | None = None,
    keep_other_months: bool = False,
    rules: CleaningRules = DEFAULT_RULES,
    on_start: StartListener | None = None,
) -> DataFrame:
    """Clean the bronze trips, add zone names and write them partitioned by fleet and month.

    ``datasets`` lists the fleets and months to load and defaults to all available. An empty list or
    a missing dataset raises before any data is written. The whole table is overwritten unless
    ``keep_other_months`` is set. The run and per-file cleaning statistics go to the run log.
    Returns the written table.

    Trips are fully scanned once and not shuffled. The logged counts come from the raw files' month
    column and the output's Parquet footers, so task retries cannot distort them.
    """
    bronze = BronzeFolder(spark, source_dir)
    datasets_param = "all" if datasets is None else sorted(datasets)
    params = {"datasets": datasets_param, "silver_path": silver_dir}
    with RunLog(spark, log_dir, on_start).start_run(
        ETL_EXPERIMENT, SILVER_RUN, params
    ) as run:
        bronze.require_ready()
        trips = combine_fleets(bronze.trips(datasets))
        write_fn = reload_months if keep_other_months else write_silver
        write_fn(trips, silver_dir, bronze.zones(), rules)
        silver_counts = count_rows_per_partition(spark, silver_dir, FLEET_MONTH_KEY)
        _log_yields(run, _compute_load_stats(trips, silver_counts, datasets or []))
    return read_silver(spark, silver_dir)


def write_silver(
    trips: DataFrame,
    silver_dir: str,
    zones: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Overwrite the silver table with the trips that pass the cleaning rules."""
    overwrite_table(to_silver(trips, zones, rules), silver_dir, FLEET_MONTH_KEY)


def reload_months(
    trips: DataFrame,
    silver_dir: str,
    zones: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> list[Dataset]:
    """Overwrite or add only the fleet and month partitions present in ``trips``.

    Returns the partitions left empty by cleaning.
    """
    empty_partitions = find_months_without_clean_trips(trips, rules)
    replace_partitions(
        to_silver(trips, zones, rules), silver_dir, FLEET_MONTH_KEY, empty_partitions
    )
    return empty_partitions


def find_months_without_clean_trips(
    trips: DataFrame, rules: CleaningRules
) -> list[Dataset]:
    """Return the (fleet, month) pairs with no clean trips; at most one entry per input file."""
    empty_partitions = cleaning_yield(trips, rules).filter("clean_count = 0")
    return [tuple(row) for row in empty_partitions.select(*FLEET_MONTH_KEY).collect()]


def read_silver(
    spark: SparkSession,
    silver_dir: str,
    fleet: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Read the silver table, pruning partitions by fleet or month if given."""
    silver = read_parquet(spark, silver_dir, SILVER)
    for name, value in zip(FLEET_MONTH_KEY, (fleet, month)):
        if value is not None:
            silver = silver.filter(F.col(name) == value)
    return silver


def log_cleaning_stats(
    trips: DataFrame, log_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Log and return the same per-file statistics as a load, without writing silver."""
    with RunLog(trips.sparkSession, log_dir).start_run(
        ETL_EXPERIMENT, SILVER_RUN
    ) as run:
        return _log_yields(run, cleaning_yield(trips, rules))


def quarantine(
    trips: DataFrame,
    clean_dir: str,
    quarantine_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Write clean trips to one new directory and rejected trips, with reasons, to another.

    Raises unless the two row counts sum to the input count. Returns the quarantine table.
    """
    spark = trips.sparkSession
    rejected = keep_rejected(trips, rules).select(*QUARANTINE)
    write_tasks = [
        partial(
            create_table, to_silver(trips, rules=rules), clean_dir, FLEET_MONTH_KEY
        ),
        partial(create_table, rejected, quarantine_dir, FLEET_MONTH_KEY),
    ]
    run_concurrently(spark, write_tasks)
    quarantined = read_parquet(spark, quarantine_dir, QUARANTINE)
    count_tasks = [trips.count, read_silver(spark, clean_dir).count, quarantined.count]
    n_raw, n_clean, n_rejected = run_concurrently(spark, count_tasks)
    if n_clean + n_rejected != n_raw:
        raise CheckFailedError(
            f"{n_clean} clean and {n_rejected} rejected of {n_raw} raw rows"
        )
    return quarantined


def _compute_load_stats(
    trips: DataFrame, silver_counts: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Return cleaning statistics per loaded file, with zeros for requested files that are empty."""
    requested = create_df_from_rows(
        trips.sparkSession, datasets, dict.fromkeys(FLEET_MONTH_KEY, "string")
    )
    partial_counts = (
        trips.selectExpr(*FLEET_MONTH_KEY, "1 AS raw", "0 AS clean")
        .union(silver_counts.selectExpr(*FLEET_MONTH_KEY, "0", "n_rows"))
        .union(requested.selectExpr(*FLEET_MONTH_KEY, "0", "0"))
    )
    counts = partial_counts.groupBy(*FLEET_MONTH_KEY).agg(
        F.sum("raw").alias("raw_count"),
        F.sum("clean").alias("clean_count"),
        (F.min("clean") == 0).alias("was_loaded"),
    )
    return with_removed_pct(counts.filter("was_loaded").drop("was_loaded"))


def _log_yields(run: Run, stats: DataFrame) -> DataFrame:
    stats = materialize(stats)
    run.log_params(
        {"datasets": sorted(map(tuple, stats.select(*FLEET_MONTH_KEY).collect()))}
    )
    run.log_metric_table(yield_as_metrics(stats))
    return stats
