"""Streaming jobs. Each starts and returns a query that reuses the batch operators unchanged.

No job sets a watermark. Trips arrive months late and some timestamps are off by years, so a
watermark would drop valid trips. Only low-cardinality aggregations use Spark's state store; those
keyed by zone and hour, or by ride, keep their state in the target table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.trips import extract_date
from tripflow.models.evaluation import error_by_day
from tripflow.models.serving import Model
from tripflow.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    filter_clean_trips,
    to_silver,
)
from tripflow.operators.features import with_features
from tripflow.operators.pairs import pair_means, route_distances, with_route_distance
from tripflow.operators.quality import cleaning_yield
from tripflow.operators.reconciliation import (
    RIDE_VALUE_COLUMNS,
    add_up_tallies,
    tally_rides,
)
from tripflow.operators.summaries import add_up_demand, demand_by_zone_hour, hourly_kpis
from tripflow.quoting.quotes import with_quote
from tripflow.quoting.scenarios import resolve_requests
from tripflow.schemas import FLEET_MONTH_KEY, ZONE_PAIR_KEY, SILVER, YELLOW
from tripflow.sources.tables import read_if_present
from tripflow.streaming.sinks import TRIGGER_SECONDS, Sink, finish
from tripflow.streaming.sources import (
    BACKLOG_FILES_PER_BATCH,
    FILES_PER_BATCH,
    read_trip_stream,
)

STREAMED_FEATURES = {
    "fleet": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "duration_min": "double",
    "hour": "int",
    "day_of_week": "int",
    "month_num": "int",
    "is_weekend": "int",
    "fleet_int": "int",
    "pickup_datetime": "timestamp_ntz",
    "ingested_at": "timestamp",
}
QUALITY_COUNTS = {
    "fleet": "string",
    "month": "string",
    "raw_count": "bigint",
    "clean_count": "bigint",
    "removed_pct": "double",
}
ZONE_DEMAND = {
    "pulocationid": "bigint",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "n_trips": "bigint",
    "fare_total": "double",
}
SETTLED_RIDES = {
    **{name: SILVER[name] for name in RIDE_VALUE_COLUMNS},
    "n_records": "bigint",
}
DAILY_ERRORS = {
    "pickup_date": "date",
    "n_trips": "bigint",
    "fare_bias": "double",
    "fare_mae": "double",
    "duration_bias": "double",
    "duration_mae": "double",
}
QUOTE_RESPONSES = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "answered": "boolean",
    "trip_distance": "double",
    "fare": "double",
    "duration_min": "double",
}


def start_feature_stream(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    fleet: str = YELLOW.name,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_seconds: int = TRIGGER_SECONDS,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Stream clean trips, with features, from one fleet's landing directory into a gold table."""
    sink = Sink(target_dir, checkpoint_dir, trigger_seconds, until_caught_up)
    return start_features(
        read_trip_stream(spark, {fleet: source_dir}, files_per_batch), sink
    )


def process_feature_backlog(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    fleet: str = YELLOW.name,
) -> DataFrame:
    """Process the files that arrived since the last run, then stop. Intended for scheduled runs.

    Returns hourly trip counts and fare totals over the full table, for reconciliation with the source.
    """
    dirs = source_dir, target_dir, checkpoint_dir
    finish(
        start_feature_stream(
            spark, *dirs, fleet, BACKLOG_FILES_PER_BATCH, until_caught_up=True
        )
    )
    return (
        read_if_present(spark, target_dir, STREAMED_FEATURES)
        .groupBy("hour")
        .agg(F.count("*").alias("n_trips"), F.sum("fare_amount").alias("fare_total"))
    )


def start_features(
    trips: DataFrame, sink: Sink, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Append clean trips with features and an ingestion timestamp, partitioned by hour.

    Every input split contains all 24 hours, so each task would write 24 small files. Rebalancing by
    hour avoids this while still splitting skewed hours across tasks.
    """
    rebalanced_df = with_features(filter_clean_trips(trips, rules)).hint(
        "rebalance", "hour"
    )
    # The stage containing the batch timestamp is recompiled every batch, so it never gets JIT warm-up.
    # Adding the timestamp after the shuffle lets the read-and-clean stage reuse its generated code.
    output_df = rebalanced_df.withColumn("ingested_at", F.current_timestamp())
    return sink.append(output_df.select(*STREAMED_FEATURES), ["hour"])


def start_silver(
    trips: DataFrame, sink: Sink, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Append clean trips with zone names to a silver table, partitioned by fleet and month."""
    return sink.append(to_silver(trips, zones, rules), FLEET_MONTH_KEY)


def start_hourly_kpis(
    trips: DataFrame, sink: Sink, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain the dashboard KPIs per fleet and hour."""
    return sink.republish(hourly_kpis(filter_clean_trips(trips, rules)))


def start_quality_counts(
    trips: DataFrame, sink: Sink, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain the raw count, clean count and percentage removed for each monthly file."""
    return sink.republish(cleaning_yield(trips, rules))


def start_pair_means(
    trips: DataFrame, sink: Sink, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Upsert zone pair means. Pairs below the minimum trip count are kept in state but not emitted."""
    return sink.upsert(pair_means(filter_clean_trips(trips, rules)), ZONE_PAIR_KEY)


def start_zone_demand(
    trips: DataFrame, sink: Sink, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Upsert pickups per zone and hourly window. A late trip rewrites only its month's partition."""
    month = F.trunc(extract_date("window_start"), "month")
    return sink.accumulate(
        filter_clean_trips(trips, rules), demand_by_zone_hour, add_up_demand, month
    )


def start_settled_rides(
    trips: DataFrame, sink: Sink, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain settled rides by deduplicating resent records and removing reversed rides.

    Reversals are kept as permanent tombstones, so arrival order does not matter. Each batch
    rewrites only the partitions for its pickup dates.
    """
    pickup_date = extract_date("pickup_datetime")
    return sink.accumulate(
        trips, partial(tally_rides, rules=rules), add_up_tallies, pickup_date
    )


def start_error_monitor(
    trips: DataFrame,
    sink: Sink,
    fare_model: Model,
    duration_model: Model,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Score incoming trips and maintain daily error metrics for both models."""
    return sink.republish(
        error_by_day(filter_clean_trips(trips, rules), fare_model, duration_model)
    )


def start_quote_stream(
    requests: DataFrame,
    sink: Sink,
    zones: DataFrame,
    zone_pair_means: DataFrame,
    fare_model: Model,
    duration_model: Model,
) -> StreamingQuery:
    """Append one response per request, with ``answered`` false if the request cannot be resolved.

    Route distances are fixed at startup, so rebuilding gold does not affect a running stream.
    """
    scenarios = with_route_distance(
        resolve_requests(requests, zones), route_distances(zone_pair_means)
    )
    responses = with_quote(scenarios, fare_model, duration_model).withColumns(
        {
            "answered": F.col("answerable"),
            "trip_distance": F.when(F.col("answerable"), F.col("trip_distance")),
        }
    )
    return sink.append(responses.select(*QUOTE_RESPONSES))
