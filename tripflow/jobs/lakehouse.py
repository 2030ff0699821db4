"""End-to-end pipeline from raw files to production models, with validation after every stage."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.errors import CheckFailedError, MissingInputError
from tripflow.frames.reshape import first_per_group, named
from tripflow.jobs.gold import (
    GOLD_TABLE_SPECS,
    build_gold,
    read_gold,
    replace_shares,
    require_partials,
)
from tripflow.jobs.serving import MODEL_NAMES, production_models, check_readiness
from tripflow.jobs.silver import load_silver, read_silver, reload_months
from tripflow.jobs.training import train_models
from tripflow.models.promotion import PRODUCTION
from tripflow.models.registry import ModelRegistry
from tripflow.models.training import DEFAULT_BOOSTING, Boosting
from tripflow.models.trials import BASELINE_METRIC_NAME
from tripflow.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    combine_fleets,
    filter_clean_trips,
)
from tripflow.runtime import run_concurrently
from tripflow.sources.bronze import BronzeFolder, Dataset
from tripflow.sources.lake import Lake
from tripflow.sources.storage import join_path, is_write_complete
from tripflow.tracking.run_log import GOLD_RUN, SILVER_RUN, TRAINING_RUN, RunLog

logger = logging.getLogger(__name__)

STAGES = (SILVER_RUN, GOLD_RUN, TRAINING_RUN)


def run_lakehouse(
    spark: SparkSession,
    source_dir: str,
    lake: Lake,
    datasets: Sequence[Dataset] | None = None,
    load: bool = True,
    train: bool = True,
    skip_existing: bool = False,
    boosting: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Load silver, build gold and train the models, each from the previous stage's stored output.

    ``load`` and ``train`` enable or disable stages. With ``skip_existing``, a rerun resumes at the
    first stage whose output is missing or older than its input. The run stops and raises on the
    first failed stage or check. Returns the lake inventory from ``build_inventory``.
    """
    bronze = BronzeFolder(spark, source_dir)
    bronze.require_ready()
    completed_stages = get_completed_stages(spark, lake) if skip_existing else []
    if completed_stages:
        logger.info("keeping the output of %s", ", ".join(completed_stages))

    if load and SILVER_RUN not in completed_stages:
        load_silver(spark, source_dir, lake.silver_dir, lake.log_dir, datasets)
    _require(
        is_write_complete(spark, lake.silver_dir),
        f"no silver table at {lake.silver_dir}",
    )
    n_clean = read_silver(spark, lake.silver_dir).count()
    _require(n_clean > 0, "no trip passed cleaning")

    if load and GOLD_RUN not in completed_stages:
        build_gold(spark, lake.silver_dir, lake.gold_dir, lake.log_dir)
    _require(
        _gold_is_complete(spark, lake), f"gold tables are missing at {lake.gold_dir}"
    )
    n_features = read_gold(spark, lake.gold_dir, "features").count()
    _require(
        n_features == n_clean, f"gold holds {n_features} of silver's {n_clean} trips"
    )

    if train and TRAINING_RUN not in completed_stages:
        dirs = lake.gold_dir, lake.registry_dir, lake.log_dir
        train_models(spark, *dirs, boosting=boosting, side_by_side=True)
    _require_servable(spark, lake, bronze.zones())
    return build_inventory(spark, lake, combine_fleets(bronze.trips(datasets)))


def refresh_months(
    raw_trips: DataFrame,
    zones: DataFrame,
    silver_dir: str,
    gold_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Incrementally refresh silver and all gold tables from new or corrected monthly files.

    Each file replaces its entire fleet and month partition, even if it has no clean trips. Trips
    from other months are not read, yet every table matches a full rebuild. The refresh is
    idempotent and must be rerun if interrupted.
    """
    spark = raw_trips.sparkSession
    if not is_write_complete(spark, silver_dir):
        raise MissingInputError(f"no loaded silver table to refresh at {silver_dir}")
    require_partials(spark, gold_dir, GOLD_TABLE_SPECS)
    empty_partitions = reload_months(raw_trips, silver_dir, zones, rules)
    update_table = partial(
        replace_shares, filter_clean_trips(raw_trips, rules), empty_partitions, gold_dir
    )
    run_concurrently(spark, [partial(update_table, name) for name in GOLD_TABLE_SPECS])


def get_completed_stages(spark: SparkSession, lake: Lake) -> list[str]:
    """Return completed stages in order, stopping at the first with missing or stale output."""
    runs = RunLog(spark, lake.log_dir).runs().filter(F.col("run_name").isin(*STAGES))
    latest_runs = first_per_group(runs, ["run_name"], [F.desc("start_time")])
    end_times = dict(
        latest_runs.filter("status = 'FINISHED'")
        .select("run_name", "end_time")
        .collect()
    )
    has_output = {
        SILVER_RUN: is_write_complete(spark, lake.silver_dir),
        GOLD_RUN: _gold_is_complete(spark, lake),
        TRAINING_RUN: _get_served_versions(spark, lake).count() == len(MODEL_NAMES),
    }
    completed: list[str] = []
    for stage in STAGES:
        if (
            not has_output[stage]
            or stage not in end_times
            or (completed and end_times[stage] < end_times[completed[-1]])
        ):
            break
        completed.append(stage)
    return completed


def build_inventory(spark: SparkSession, lake: Lake, raw_trips: DataFrame) -> DataFrame:
    """Return each table's row count and each served model's version, row count and error.

    ``mae_ratio`` is a model's test MAE divided by that of a baseline that predicts the mean.
    """
    tables = {
        "bronze": raw_trips,
        "silver": read_silver(spark, lake.silver_dir),
        **{name: read_gold(spark, lake.gold_dir, name) for name in GOLD_TABLE_SPECS},
    }
    counts = (
        table.selectExpr(f"'{name}' AS artefact", "count(*) AS n_rows")
        for name, table in tables.items()
    )
    model_metrics = _get_served_model_metrics(spark, lake)
    return reduce(DataFrame.unionByName, counts).unionByName(
        model_metrics, allowMissingColumns=True
    )


def _get_served_model_metrics(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each served model's training metrics from the run log."""
    run_log = RunLog(spark, lake.log_dir)
    row_counts = (
        run_log.params()
        .filter("param_key IN ('train_rows', 'test_rows')")
        .groupBy("run_id")
        .agg(*named(n_rows="sum(try_cast(param_value AS bigint))"))
    )
    mae_aggs = named(
        mae="max(if(metric_key = model_name || '_mae', metric_value, NULL))",
        baseline=f"max(if(metric_key = model_name || '_{BASELINE_METRIC_NAME}', metric_value, NULL))",
    )
    return (
        _get_served_versions(spark, lake)
        .join(row_counts, "run_id", "left")
        .join(run_log.metrics(), "run_id", "left")
        .groupBy("model_name", "model_version", "n_rows")
        .agg(*mae_aggs)
        .selectExpr(
            "model_name AS artefact",
            "n_rows",
            "model_version AS production_version",
            "try_divide(mae, baseline) AS mae_ratio",
        )
    )


def _get_served_versions(spark: SparkSession, lake: Lake) -> DataFrame:
    versions = ModelRegistry(spark, lake.registry_dir).versions()
    served = versions.filter(
        (F.col("stage") == PRODUCTION) & F.col("model_name").isin(*MODEL_NAMES)
    )
    return first_per_group(served, ["model_name"], [F.desc("model_version")])


def _gold_is_complete(spark: SparkSession, lake: Lake) -> bool:
    return all(
        is_write_complete(spark, join_path(lake.gold_dir, name))
        for name in GOLD_TABLE_SPECS
    )


def _require_servable(spark: SparkSession, lake: Lake, zones: DataFrame) -> None:
    pair_means = read_gold(spark, lake.gold_dir, "dist_media")
    checks = check_readiness(pair_means, zones, _get_served_versions(spark, lake))
    missing = sorted(row.item for row in checks.filter("NOT is_ready").collect())
    _require(not missing, f"not ready to quote without {', '.join(missing)}")
    production_models(spark, lake.registry_dir)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise CheckFailedError(message)
