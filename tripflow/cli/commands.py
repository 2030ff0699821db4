"""CLI command handlers. Each returns a DataFrame to display, or None if there is no output."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tripflow.errors import MissingInputError
from tripflow.frames.typed import create_df_from_rows
from tripflow.jobs.estimator import Estimator
from tripflow.jobs.gold import (
    build_gold,
    build_pair_table,
    compute_control_totals,
    merge_delivery,
    read_gold,
)
from tripflow.jobs.lakehouse import refresh_months, run_lakehouse
from tripflow.jobs.reports import LakeReports
from tripflow.jobs.serving import check_lake, predict_trips, production_models
from tripflow.jobs.silver import load_silver, quarantine, read_silver
from tripflow.jobs.training import train_models
from tripflow.jobs.tuning import train_with_early_stopping, tune_depth
from tripflow.models.promotion import highest_version, newest_unstaged
from tripflow.models.registry import ModelRegistry
from tripflow.models.serving import TARGETS
from tripflow.models.training import DEFAULT_BOOSTING, Boosting
from tripflow.operators.cleaning import combine_fleets
from tripflow.operators.features import training_table
from tripflow.operators.reconciliation import delivery_changes
from tripflow.plans.catalog import QUERIES
from tripflow.quoting.scenarios import resolve_requests
from tripflow.schemas import (
    FLEET_MONTH_KEY,
    FLEETS,
    HOURLY_KPIS,
    PAIR_MEANS,
    QUOTE_REQUESTS,
)
from tripflow.sources.bronze import BronzeFolder
from tripflow.sources.layout import describe_layout, write_balanced
from tripflow.sources.snapshots import SnapshotTable
from tripflow.sources.storage import join_path
from tripflow.sources.tables import read_parquet
from tripflow.streaming import jobs as streams
from tripflow.streaming.sinks import Sink, finish
from tripflow.streaming.sources import read_request_stream, read_trip_stream
from tripflow.tracking.run_log import utc_now

POLICIES = {"newest_unstaged": newest_unstaged, "highest_version": highest_version}
TRIP_STREAMS = {
    "features": streams.start_features,
    "silver": streams.start_silver,
    "hourly_kpis": streams.start_hourly_kpis,
    "quality_counts": streams.start_quality_counts,
    "pair_means": streams.start_pair_means,
    "zone_demand": streams.start_zone_demand,
    "settled_rides": streams.start_settled_rides,
    "error_monitor": streams.start_error_monitor,
}
PUBLISHED_TABLES = {
    "hourly_kpis": HOURLY_KPIS,
    "quality_counts": streams.QUALITY_COUNTS,
    "pair_means": PAIR_MEANS,
    "zone_demand": streams.ZONE_DEMAND,
    "settled_rides": streams.SETTLED_RIDES,
    "error_monitor": streams.DAILY_ERRORS,
}
REPORTS = {
    name: method
    for name, method in vars(LakeReports).items()
    if not name.startswith("_")
}
VIEWS = {
    name: method for name, method in vars(Estimator).items() if not name.startswith("_")
}

_TARGETS = {target.model_name: target for target in TARGETS}


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the pipeline from raw files to served models, validating each stage."""
    return run_lakehouse(
        spark,
        args.bronze,
        args.lake,
        args.datasets,
        load=not args.no_load,
        train=not args.no_train,
        skip_existing=args.skip_existing,
        boosting=_build_boosting_config(args),
    )


def check_bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the raw files, and fail if trips or zones are missing."""
    return BronzeFolder(spark, args.bronze).report().orderBy("file_name")


def silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean raw trips and write them to silver, partitioned by fleet and month."""
    dirs = args.bronze, args.lake.silver_dir, args.lake.log_dir
    load_silver(spark, *dirs, args.datasets, args.keep_other_months)
    return LakeReports(spark, args.lake).silver_counts()


def changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the trips that loading the raw files would update, delete and insert in silver."""
    silver_df = read_silver(spark, args.lake.silver_dir)
    return delivery_changes(silver_df, _read_raw_trips(spark, args)).orderBy(
        *FLEET_MONTH_KEY
    )


def rejects(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write clean trips and quarantine rejected ones, recording the rules they failed."""
    output_dirs = join_path(args.target, "clean"), join_path(args.target, "quarantine")
    return quarantine(_read_raw_trips(spark, args), *output_dirs)


def balance(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy silver into evenly sized files, e.g. to compact small files written by a stream."""
    trips = read_silver(spark, args.lake.silver_dir)
    write_balanced(trips, args.target, FLEET_MONTH_KEY, args.rows_per_file)
    return describe_layout(spark, args.target, FLEET_MONTH_KEY).orderBy(
        "partition_name"
    )


def gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the training table, zone-pair means and hourly KPIs from silver."""
    return build_gold(
        spark, args.lake.silver_dir, args.lake.gold_dir, args.lake.log_dir
    )


def merge_pairs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the listed datasets into the zone-pair means, or build the table from all datasets."""
    update_fn = merge_delivery if args.datasets else build_pair_table
    return update_fn(_read_raw_trips(spark, args), args.lake.gold_dir)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Refresh silver and gold from new or corrected monthly files without reading other months."""
    zones = BronzeFolder(spark, args.bronze).zones()
    refresh_months(
        _read_raw_trips(spark, args), zones, args.lake.silver_dir, args.lake.gold_dir
    )
    return (
        compute_control_totals(spark, args.lake.gold_dir, args.lake.silver_dir)
        if args.totals
        else None
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate, register and promote both models."""
    dirs = args.lake.gold_dir, args.lake.registry_dir, args.lake.log_dir
    return train_models(
        spark,
        *dirs,
        boosting=_build_boosting_config(args),
        side_by_side=args.side_by_side,
    )


def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune tree depth, validating on the latest month, and register the best model."""
    features = _load_monthly_features(spark, args)
    dirs = (args.lake.registry_dir, args.lake.log_dir)
    return tune_depth(
        features, *dirs, _TARGETS[args.model], args.depths, _build_boosting_config(args)
    )


def grow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train with early stopping, validating on the latest month, and register the model."""
    features = _load_monthly_features(spark, args)
    dirs = (args.lake.registry_dir, args.lake.log_dir)
    return train_with_early_stopping(
        features, *dirs, _TARGETS[args.model], boosting=_build_boosting_config(args)
    )


def promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Promote model versions to Production and list those whose stage changed."""
    registry = ModelRegistry(spark, args.lake.registry_dir)
    registry.promote(POLICIES[args.policy], args.models)
    return (
        registry.versions()
        .filter("stage != old_stage")
        .orderBy("model_name", "model_version")
    )


def check_serving(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check whether the zone-pair means, zones and Production models are available."""
    return check_lake(spark, args.bronze, args.lake, args.models).orderBy(
        "kind", "item"
    )


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the training table with the Production models and write the result."""
    features = read_gold(spark, args.lake.gold_dir, "features")
    return predict_trips(features, args.lake.registry_dir, args.target, args.models)


def quote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate quotes, curves and ranked destinations for a table of requests."""
    requests = read_parquet(spark, args.requests, QUOTE_REQUESTS)
    return _run_estimator_view(requests, BronzeFolder(spark, args.bronze).zones(), args)


def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate a quote for a single request."""
    form_values = (
        args.origin,
        args.destination,
        args.hour,
        args.day,
        args.month,
        args.fleet,
        args.borough,
    )
    request = create_df_from_rows(spark, [(1, utc_now(), *form_values)], QUOTE_REQUESTS)
    zones = BronzeFolder(spark, args.bronze).zones()
    if resolve_requests(request, zones).filter("answerable").isEmpty():
        raise MissingInputError(
            f"{args.origin!r} or {args.destination!r} is not in the zone list"
        )
    result = _run_estimator_view(request, zones, args)
    # Every view starts with its key columns.
    return result.orderBy(*result.columns[:3])


def stream_trips(spark: SparkSession, args: Namespace) -> None:
    """Stream trip files from landing directories into a table."""
    source_dirs = {
        fleet: getattr(args, fleet) for fleet in FLEETS if getattr(args, fleet)
    }
    _require(source_dirs, "the folder of at least one fleet")
    static_inputs = []
    if args.name == "silver":
        _require(args.bronze, "--bronze for the zone list")
        static_inputs = [BronzeFolder(spark, args.bronze).zones()]
    elif args.name == "error_monitor":
        _require(args.lake, "--lake for the models")
        static_inputs = production_models(spark, args.lake.registry_dir, args.models)
    trips = read_trip_stream(spark, source_dirs, args.files_per_batch)
    finish(TRIP_STREAMS[args.name](trips, _build_sink(args), *static_inputs))


def stream_quotes(spark: SparkSession, args: Namespace) -> None:
    """Generate quotes for requests streamed from a landing directory."""
    models = production_models(spark, args.lake.registry_dir, args.models)
    requests = read_request_stream(spark, args.requests, args.files_per_batch)
    zones = BronzeFolder(spark, args.bronze).zones()
    pair_means = read_gold(spark, args.lake.gold_dir, "dist_media")
    finish(
        streams.start_quote_stream(
            requests, _build_sink(args), zones, pair_means, *models
        )
    )


def stream_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the latest snapshot of a table maintained by a stream."""
    table = SnapshotTable(spark, args.table)
    if table.version() < 0:
        raise MissingInputError(f"no stream has published a table at {args.table}")
    return table.read(PUBLISHED_TABLES[args.name])


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on the job outputs stored in the lake."""
    return REPORTS[args.name](LakeReports(spark, args.lake))


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query directly against a directory of input tables."""
    return QUERIES[args.name](spark, args.data)


def _run_estimator_view(
    requests: DataFrame, zones: DataFrame, args: Namespace
) -> DataFrame:
    estimator = Estimator(
        zones, args.lake.gold_dir, args.lake.registry_dir, args.models
    )
    return VIEWS[args.view](estimator, requests)


def _read_raw_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    return combine_fleets(BronzeFolder(spark, args.bronze).trips(args.datasets))


def _load_monthly_features(spark: SparkSession, args: Namespace) -> DataFrame:
    return training_table(read_silver(spark, args.lake.silver_dir), keep=["month"])


def _build_boosting_config(args: Namespace) -> Boosting:
    return Boosting(**{name: getattr(args, name) for name in vars(DEFAULT_BOOSTING)})


def _build_sink(args: Namespace) -> Sink:
    return Sink(
        args.target, args.checkpoint, args.trigger_seconds, args.until_caught_up
    )


def _require(value: object, description: str) -> None:
    if not value:
        raise MissingInputError(f"this stream needs {description}")
