"""Queries that stream all available files of a table and return the sink's contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.jobs.serving import production_models
from tripflow.plans import inputs
from tripflow.runtime import scratch_dir
from tripflow.schemas import (
    FLEET_MONTH_KEY,
    GREEN,
    HOURLY_KPIS,
    LABELS,
    ZONE_PAIR_KEY,
    PAIR_MEANS,
    SILVER,
    YELLOW,
    Fleet,
    Schema,
)
from tripflow.sources.snapshots import SnapshotTable
from tripflow.sources.tables import read_if_present, table_path
from tripflow.streaming import jobs
from tripflow.streaming.sinks import Sink, finish
from tripflow.streaming.sources import (
    BACKLOG_FILES_PER_BATCH,
    read_request_stream,
    read_trip_stream,
)


def stream_hot_folder_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append clean yellow trips with features to the gold table, one file per micro-batch."""
    sink = _available_now_sink(spark)
    source = _table_glob(data_dir, YELLOW.table)
    stream = jobs.start_feature_stream(
        spark, source, sink.target_dir, sink.checkpoint_dir, until_caught_up=True
    )
    return _run_append_stream(spark, stream, sink, jobs.STREAMED_FEATURES)


def stream_both_fleets_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both fleets' trips into the silver table, enriched with zone names."""
    sink = _available_now_sink(spark)
    trips = _trips(spark, data_dir, YELLOW, GREEN)
    stream = jobs.start_silver(trips, sink, inputs.zones(spark, data_dir))
    time_cols = ["pickup_datetime", "dropoff_datetime"]
    zone_cols = ["puborough", "doborough", "puzone", "dozone"]
    silver = _run_append_stream(spark, stream, sink, SILVER)
    return silver.select(
        *FLEET_MONTH_KEY,
        *time_cols,
        *ZONE_PAIR_KEY,
        *zone_cols,
        "trip_distance",
        *LABELS
    )


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs per fleet and hour after the last micro-batch."""
    sink = _available_now_sink(spark)
    trips = _trips(spark, data_dir, YELLOW, GREEN)
    return _await_snapshot(
        spark, jobs.start_hourly_kpis(trips, sink), sink, HOURLY_KPIS
    )


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw, clean and removed counts per yellow monthly file after the last micro-batch."""
    sink = _available_now_sink(spark)
    trips = _trips(spark, data_dir, YELLOW)
    stream = jobs.start_quality_counts(trips, sink)
    return _await_snapshot(spark, stream, sink, jobs.QUALITY_COUNTS).drop("fleet")


def stream_pair_means_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert zone-pair means from the yellow stream and return the final snapshot."""
    sink = _available_now_sink(spark)
    trips = _trips(spark, data_dir, YELLOW)
    return _await_snapshot(spark, jobs.start_pair_means(trips, sink), sink, PAIR_MEANS)


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow pickups per zone in hourly event-time windows, including late-arriving trips."""
    sink = _available_now_sink(spark)
    trips = _trips(spark, data_dir, YELLOW)
    return _await_snapshot(
        spark, jobs.start_zone_demand(trips, sink), sink, jobs.ZONE_DEMAND
    )


def stream_settled_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final deduplicated yellow rides with record counts, excluding reversed rides."""
    sink = _available_now_sink(spark)
    trips = _trips(spark, data_dir, YELLOW)
    return _await_snapshot(
        spark, jobs.start_settled_rides(trips, sink), sink, jobs.SETTLED_RIDES
    )


def stream_prediction_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Production models' daily error on the yellow stream after the last micro-batch."""
    sink = _available_now_sink(spark)
    trips = _trips(spark, data_dir, YELLOW)
    stream = jobs.start_error_monitor(trips, sink, *production_models(spark, data_dir))
    return _await_snapshot(spark, stream, sink, jobs.DAILY_ERRORS)


def stream_trip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per streamed quote request, including invalid requests."""
    models = production_models(spark, data_dir)
    requests = read_request_stream(
        spark, _table_glob(data_dir, "quote_requests"), BACKLOG_FILES_PER_BATCH
    )
    sink = _available_now_sink(spark)
    zones = inputs.zones(spark, data_dir)
    stream = jobs.start_quote_stream(
        requests, sink, zones, inputs.means(spark, data_dir), *models
    )
    return _run_append_stream(spark, stream, sink, jobs.QUOTE_RESPONSES)


def _table_glob(data_dir: str, table: str) -> str:
    # The streaming file source rejects a single-file path but accepts a glob matching that file.
    return table_path(data_dir, "{" + table + "}")


def _trips(spark: SparkSession, data_dir: str, *fleets: Fleet) -> DataFrame:
    source_paths = {fleet.name: _table_glob(data_dir, fleet.table) for fleet in fleets}
    return read_trip_stream(spark, source_paths, BACKLOG_FILES_PER_BATCH)


def _available_now_sink(spark: SparkSession) -> Sink:
    return Sink(
        scratch_dir(spark, "stream"),
        scratch_dir(spark, "progress"),
        until_caught_up=True,
    )


def _run_append_stream(
    spark: SparkSession, stream: StreamingQuery, sink: Sink, schema: Schema
) -> DataFrame:
    finish(stream)
    return read_if_present(spark, sink.target_dir, schema)


def _await_snapshot(
    spark: SparkSession, query: StreamingQuery, sink: Sink, schema: Schema
) -> DataFrame:
    finish(query)
    return SnapshotTable(spark, sink.target_dir).read(schema)
