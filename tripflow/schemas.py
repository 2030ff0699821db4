"""Table schemas, defined as ordered mappings from column name to Spark type."""

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]

YELLOW_TRIPS = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "file_month": "string",
}

GREEN_TRIPS = {
    "vendorid": "int",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "double",
    "trip_type": "double",
    "congestion_surcharge": "double",
    "file_month": "string",
}

ZONES = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

GPS_TRIPS = {
    "gps_trip_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "pickup_latitude": "double",
    "pickup_longitude": "double",
    "dropoff_latitude": "double",
    "dropoff_longitude": "double",
    "trip_distance": "double",
}

QUOTE_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "origin_zone": "string",
    "destination_zone": "string",
    "pickup_hour": "int",
    "day_name": "string",
    "month_num": "int",
    "fleet_name": "string",
    "borough_filter": "string",
}

TRACKING_RUNS = {
    "run_id": "string",
    "experiment": "string",
    "run_name": "string",
    "parent_run_id": "string",
    "status": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
}

RUN_METRICS = {
    "run_id": "string",
    "metric_key": "string",
    "metric_value": "double",
    "logged_at": "timestamp_ntz",
    "step": "bigint",
}

RUN_PARAMS = {"run_id": "string", "param_key": "string", "param_value": "string"}

MODEL_VERSIONS = {
    "model_name": "string",
    "model_version": "bigint",
    "stage": "string",
    "run_id": "string",
    "created_at": "timestamp_ntz",
}

TREE_NODES = {
    "tree_no": "int",
    "node_no": "int",
    "feature_no": "int",
    "threshold": "double",
    "left_node": "int",
    "right_node": "int",
    "node_value": "double",
    "tree_weight": "double",
}

MODEL_NODES = {"model_name": "string", "model_version": "bigint", **TREE_NODES}

INPUT_TABLES = {
    "yellow_trips": YELLOW_TRIPS,
    "green_trips": GREEN_TRIPS,
    "green_redelivery": GREEN_TRIPS,
    "zone_lookup": ZONES,
    "gps_trips": GPS_TRIPS,
    "quote_requests": QUOTE_REQUESTS,
    "tracking_runs": TRACKING_RUNS,
    "run_metrics": RUN_METRICS,
    "run_params": RUN_PARAMS,
    "model_versions": MODEL_VERSIONS,
    "model_nodes": MODEL_NODES,
}

SILVER = {
    "fleet": "string",
    "vendorid": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "puborough": "string",
    "doborough": "string",
    "puzone": "string",
    "dozone": "string",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
    "passenger_count": "double",
    "payment_type": "int",
    "duration_min": "double",
    "month": "string",
}

GOLD_FEATURES = {
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_distance": "double",
    "hour": "int",
    "day_of_week": "int",
    "month_num": "int",
    "is_weekend": "int",
    "fleet_int": "int",
    "fare_amount": "double",
    "duration_min": "double",
}

PAIR_MEANS = {
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "dist_media_miles": "double",
    "fare_media": "double",
    "duration_media_min": "double",
    "n_trips": "bigint",
}

HOURLY_KPIS = {
    "fleet": "string",
    "hour": "int",
    "avg_fare": "double",
    "avg_duration_min": "double",
    "avg_distance_miles": "double",
    "avg_usd_per_km": "double",
    "n_trips": "bigint",
}

# Partial aggregates per monthly file, used to compute the zone pair means and hourly KPIs.
PAIR_TOTALS = {
    "fleet": "string",
    "month": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "miles_total": "double",
    "fare_total": "double",
    "minutes_total": "double",
    "n_trips": "bigint",
}

HOURLY_TOTALS = {
    "fleet": "string",
    "month": "string",
    "hour": "int",
    "fare_total": "double",
    "minutes_total": "double",
    "miles_total": "double",
    "usd_per_km_total": "double",
    "n_priced": "bigint",
    "n_trips": "bigint",
}

GOLD_TABLES = {
    "features": GOLD_FEATURES,
    "dist_media": PAIR_MEANS,
    "agg_hourly": HOURLY_KPIS,
    "pair_totals": PAIR_TOTALS,
    "hourly_totals": HOURLY_TOTALS,
}

# Model input features. A tree node's ``feature_no`` is an index into this list.
FEATURES = [
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "hour",
    "day_of_week",
    "month_num",
    "is_weekend",
    "fleet_int",
]
LABELS = ["fare_amount", "duration_min"]

# A zone pair identifies a directed route from pickup to dropoff.
ZONE_PAIR_KEY = ["pulocationid", "dolocationid"]

# Trips are ingested, overwritten and partitioned by fleet and by the month in the source file name.
FLEET_MONTH_KEY = ["fleet", "month"]


@dataclass(frozen=True)
class Fleet:
    """A taxi fleet and the schema of its raw files."""

    name: str
    display_name: str
    code: int
    schema: Schema
    pickup_column: str
    dropoff_column: str

    @property
    def table(self) -> str:
        """Name of the table that holds the raw trips for all months."""
        return f"{self.name}_trips"


YELLOW = Fleet(
    "yellow", "Yellow", 1, YELLOW_TRIPS, "tpep_pickup_datetime", "tpep_dropoff_datetime"
)
GREEN = Fleet(
    "green", "Green", 0, GREEN_TRIPS, "lpep_pickup_datetime", "lpep_dropoff_datetime"
)
FLEETS = {fleet.name: fleet for fleet in (YELLOW, GREEN)}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
