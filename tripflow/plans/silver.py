"""Queries that build, maintain and validate the silver table of clean trips."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.errors import MissingInputError
from tripflow.frames.typed import create_df_from_rows
from tripflow.jobs.silver import load_silver, read_silver, reload_months, write_silver
from tripflow.operators.cleaning import to_silver
from tripflow.operators.quality import pickup_months_per_file
from tripflow.operators.reconciliation import delivery_changes
from tripflow.operators.summaries import count_by_fleet_month, flows_between_boroughs
from tripflow.plans import inputs
from tripflow.runtime import run_concurrently, scratch_dir
from tripflow.schemas import (
    FLEET_MONTH_KEY,
    GREEN,
    LABELS,
    ZONE_PAIR_KEY,
    SILVER,
    YELLOW,
)
from tripflow.sources.bronze import BronzeFolder
from tripflow.sources.lake import Lake
from tripflow.sources.layout import describe_layout, write_balanced
from tripflow.sources.tables import read_if_present
from tripflow.tracking.run_log import Run, RunLog

_TRIP_COLUMNS = [
    *FLEET_MONTH_KEY,
    "pickup_datetime",
    *ZONE_PAIR_KEY,
    "trip_distance",
    *LABELS,
]
_LOAD_OUTCOME = {
    "load_no": "int",
    "n_listed": "bigint",
    "n_missing": "bigint",
    "status_midway": "string",
    "status": "string",
    "n_runs": "bigint",
    "silver_rows": "bigint",
    "fare_total": "double",
}


def raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all available months for both fleets and return the persisted silver table."""
    lake = Lake.under(scratch_dir(spark, "lake"))
    return load_silver(spark, data_dir, lake.silver_dir, lake.log_dir)


def load_with_undelivered_month(
    spark: SparkSession,
    data_dir: str,
    month: str = "2024-01",
    mistyped: str = "2042-01",
) -> DataFrame:
    """Run three loads into the same table: all months, a mistyped month, then the correct month.

    Return one row per load with its in-progress and final run status and the resulting totals.
    """
    lake = Lake.under(scratch_dir(spark, "lake"))
    run_log = RunLog(spark, lake.log_dir)
    available = BronzeFolder(spark, data_dir).datasets()
    batches = available, *(
        [(YELLOW.name, month), (GREEN.name, m)] for m in (mistyped, month)
    )
    started_runs, outcomes = [], []

    def track_run(run: Run) -> None:
        started_runs.append((run.run_id, run_log.status_of(run.run_id)))

    for load_no, datasets in enumerate(batches, start=1):
        with suppress(MissingInputError):
            load_silver(
                spark,
                data_dir,
                lake.silver_dir,
                lake.log_dir,
                datasets,
                on_start=track_run,
            )
        run_id, initial_status = started_runs[-1]
        dataset_counts = len(datasets), len(set(datasets) - set(available))
        run_summary = initial_status, run_log.status_of(run_id), run_log.runs().count()
        silver = read_if_present(spark, lake.silver_dir, SILVER)
        silver_totals = silver.selectExpr(
            "count(*)", "coalesce(sum(fare_amount), 0)"
        ).first()
        outcomes.append((load_no, *dataset_counts, *run_summary, *silver_totals))
    return create_df_from_rows(spark, outcomes, _LOAD_OUTCOME)


def silver_partition_scan(
    spark: SparkSession, data_dir: str, fleet: str = "yellow", month: str = "2024-01"
) -> DataFrame:
    """Write the full silver table, then read one fleet and month using partition pruning."""
    silver_dir = scratch_dir(spark, "silver")
    write_silver(inputs.raw_trips(spark, data_dir), silver_dir)
    return read_silver(spark, silver_dir, fleet, month).select(*_TRIP_COLUMNS)


def silver_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after overwriting or adding the partitions in the green fleet's redelivery."""
    silver_dir = scratch_dir(spark, "silver")
    write_silver(inputs.raw_trips(spark, data_dir), silver_dir)
    reload_months(inputs.redelivered_trips(spark, data_dir), silver_dir)
    return read_silver(spark, silver_dir).select(*_TRIP_COLUMNS)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, corrected, removed and added clean trips in the green fleet's redelivery."""
    green_trips = inputs.clean_trips(spark, data_dir).filter(
        F.col("fleet") == GREEN.name
    )
    return delivery_changes(green_trips, inputs.redelivered_trips(spark, data_dir))


def balance_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and the gold features as evenly sized files, and describe each partition."""

    def write_table(name: str, df: DataFrame, partition_by: list[str]) -> DataFrame:
        path = scratch_dir(spark, name)
        write_balanced(df, path, partition_by)
        layout = describe_layout(spark, path, partition_by)
        return layout.select(F.lit(name).alias("table_name"), "*")

    write_tasks = [
        partial(
            write_table,
            "silver",
            to_silver(inputs.raw_trips(spark, data_dir)),
            FLEET_MONTH_KEY,
        ),
        partial(write_table, "features", inputs.features(spark, data_dir), []),
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, write_tasks))


def trips_by_fleet_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean trips expected in each silver partition."""
    return count_by_fleet_month(inputs.clean_trips(spark, data_dir))


def stray_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's clean trips by pickup month to find late-arriving and misdated records."""
    return pickup_months_per_file(inputs.clean_trips(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts, fares and mean durations by borough pair, fleet and month."""
    trips = inputs.clean_trips(spark, data_dir)
    return flows_between_boroughs(trips, inputs.zones(spark, data_dir))
