"""Reports on the run log. The log is skewed toward a few experiments and models, so these reports
avoid processing an entire experiment or model in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.frames.lookups import materialize_lookup, broadcast_if_small
from tripflow.frames.reshape import explode_rows, first_per_group, with_row_number
from tripflow.runtime import materialize
from tripflow.schemas import FLEET_MONTH_KEY, FLEETS
from tripflow.tracking.run_log import SILVER_RUN, TRAINING_RUN

# Per-file metrics logged by a load, under keys of the form FLEET_MONTH_MEASURE.
FILE_METRICS = ("raw_count", "clean_count", "removed_pct")
# Per-model metrics logged by a training run, under keys of the form MODEL_MEASURE.
MODEL_METRICS = ("rmse", "mae", "r2")

# When a run logs a key more than once, the final value is the one that sorts highest on these columns.
_PRECEDENCE = ("step", "logged_at", "metric_value")

_FILE_METRIC_PATTERN = (
    rf"\A({'|'.join(FLEETS)})_([0-9]{{4}}-[0-9]{{2}})_({'|'.join(FILE_METRICS)})\z"
)
_MODEL_METRIC_PATTERN = rf"(?s)\A(.*)_({'|'.join(MODEL_METRICS)})\z"


def yield_as_metrics(yields: DataFrame) -> DataFrame:
    """Unpivot ``cleaning_yield`` output into the key-value metrics read by ``build_load_history``."""
    file_metrics = explode_rows(
        {
            "metric_key": f"concat_ws('_', fleet, month, '{name}')",
            "metric_value": f"double({name})",
        }
        for name in FILE_METRICS
    )
    total = yields.selectExpr(
        "'silver_total_rows' AS metric_key",
        "double(coalesce(sum(clean_count), 0)) AS metric_value",
    )
    return yields.select(file_metrics).unionByName(total)


def final_metric_values(metrics: DataFrame) -> DataFrame:
    """Deduplicate metrics per run and key by highest step, then latest time, then greatest value."""
    return first_per_group(metrics, ["run_id", "metric_key"], _latest_first_order())


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently started run per experiment, breaking ties by smallest run ID."""
    return first_per_group(
        runs, ["experiment"], [F.desc("start_time"), F.asc("run_id")]
    )


def latest_run_metrics(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each experiment's latest run with its final metrics, or one null-metric row if it has none."""
    run_columns = ["experiment", "run_id", "run_name", "status", "start_time"]
    latest = materialize(latest_runs(runs).select(*run_columns))
    # A left join would be simpler, but Spark cannot split a skewed run_id on its right side.
    run_metrics = metrics.join(broadcast_if_small(latest), "run_id")
    runs_without_metrics = latest.join(
        run_metrics.select("run_id").distinct(), "run_id", "left_anti"
    )
    result = final_metric_values(run_metrics).unionByName(
        runs_without_metrics, allowMissingColumns=True
    )
    return result.select(*run_columns, "metric_key", "metric_value")


def merge_latest_training_metrics(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Merge the metrics of each experiment's latest training run and its child runs by key.

    The parent contributes only ``total_rows``, which defaults to 0. Child runs override the parent.
    Among children, the earliest start time takes precedence, then the greatest run ID.
    """
    training_runs = latest_runs(runs.filter(F.col("run_name") == TRAINING_RUN))
    parent_keys = ["experiment", "parent_run_id"]
    parents = materialize(
        training_runs.selectExpr("experiment", "run_id AS parent_run_id")
    )
    child_runs = runs.join(broadcast_if_small(parents), parent_keys).selectExpr(
        *parent_keys, "run_id", "start_time", "1 AS rank"
    )
    parent_runs = parents.selectExpr(
        *parent_keys, "parent_run_id AS run_id", "2 AS rank"
    )
    ranked_runs = materialize_lookup(
        child_runs.unionByName(parent_runs, allowMissingColumns=True)
    )

    run_metrics = metrics.join(ranked_runs, "run_id").filter(
        "rank = 1 OR metric_key = 'total_rows'"
    )
    defaults = parent_runs.selectExpr(
        *parent_keys,
        "run_id",
        "3 AS rank",
        "'total_rows' AS metric_key",
        "0D AS metric_value",
    )
    merged = first_per_group(
        run_metrics.unionByName(defaults, allowMissingColumns=True),
        ["experiment", "metric_key"],
        [F.asc("rank"), F.asc("start_time"), F.desc("run_id"), *_latest_first_order()],
    )
    return merged.selectExpr(
        *parent_keys, "metric_key", "metric_value", "run_id AS source_run_id"
    )


def build_scorecard(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return test metrics and the total row count per model in each experiment's latest training run."""
    model_name = F.regexp_extract("metric_key", _MODEL_METRIC_PATTERN, 1)
    measure = F.regexp_extract("metric_key", _MODEL_METRIC_PATTERN, 2)
    merged = materialize(merge_latest_training_metrics(runs, metrics))
    scores = (
        merged.filter(F.col("metric_key").rlike(_MODEL_METRIC_PATTERN))
        .withColumns({"model_name": model_name, "measure": measure})
        .groupBy("experiment", "parent_run_id", "model_name")
        .agg(
            *(
                _max_for_key("metric_value", "measure", name).alias(name)
                for name in MODEL_METRICS
            )
        )
    )
    row_counts = merged.filter("metric_key = 'total_rows'")
    return scores.join(
        row_counts.selectExpr("experiment", "metric_value AS total_rows"), "experiment"
    )


def build_load_history(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each monthly file's metrics per load, with the previous load's ``removed_pct``."""
    file_metrics = _pivot_metrics(
        metrics, _FILE_METRIC_PATTERN, FLEET_MONTH_KEY, FILE_METRICS
    )
    load_runs = runs.filter(F.col("run_name") == SILVER_RUN)
    history = file_metrics.join(load_runs, "run_id").select(
        "run_id", *FLEET_MONTH_KEY, "experiment", "start_time", *FILE_METRICS
    )
    return with_row_number(
        history,
        group=["experiment", *FLEET_MONTH_KEY],
        order=[F.asc("start_time"), F.asc("run_id")],
        number="load_no",
        previous={"previous_removed_pct": "removed_pct"},
    )


def build_leaderboard(
    versions: DataFrame, metrics: DataFrame, params: DataFrame
) -> DataFrame:
    """Rank each model's versions by RMSE, with their logged test metrics and hyperparameters.

    Ties go to the higher version. NaN is treated as missing, and versions without RMSE are unranked.
    """
    scores = _pivot_metrics(
        metrics, _MODEL_METRIC_PATTERN, ["model_name"], MODEL_METRICS
    )
    param_keys = {"max_iter": "gbt_maxIter", "max_depth": "gbt_maxDepth"}
    hyperparams = (
        params.filter(F.col("param_key").isin(*param_keys.values()))
        .groupBy("run_id")
        .agg(
            *(
                _max_for_key("param_value", "param_key", key).alias(name)
                for name, key in param_keys.items()
            )
        )
    )
    leaderboard = (
        versions.join(materialize_lookup(scores), ["run_id", "model_name"], "left")
        .join(materialize_lookup(hyperparams), "run_id", "left")
        .select(
            "model_name",
            "model_version",
            "stage",
            *(
                F.nanvl(measure, F.lit(None)).alias(measure)
                for measure in MODEL_METRICS
            ),
            *param_keys,
        )
    )
    order = [F.asc_nulls_last("rmse"), F.desc("model_version")]
    ranked = with_row_number(leaderboard, ["model_name"], order, "place")
    return ranked.withColumn("place", F.expr("if(rmse IS NULL, NULL, int(place))"))


def _latest_first_order() -> list[Column]:
    return [F.desc(name) for name in _PRECEDENCE]


def _pivot_metrics(
    metrics: DataFrame, pattern: str, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pivot final values to one column per measure. ``pattern`` captures dimensions, then the measure."""
    parsed_columns = {
        name: F.regexp_extract("metric_key", pattern, group)
        for group, name in enumerate([*dimensions, "measure"], start=1)
    }
    entries = metrics.filter(F.col("metric_key").rlike(pattern)).withColumns(
        {**parsed_columns, "entry": F.struct(*_PRECEDENCE)}
    )
    agg_exprs = (
        _max_for_key("entry", "measure", name)["metric_value"].alias(name)
        for name in measures
    )
    return entries.groupBy("run_id", *dimensions).agg(*agg_exprs)


def _max_for_key(value_col: str, key_col: str, key: str) -> Column:
    """Return an aggregate for the maximum ``value_col`` over rows where ``key_col`` equals ``key``."""
    return F.max(F.when(F.col(key_col) == key, F.col(value_col)))
