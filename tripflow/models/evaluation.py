"""Model evaluation metrics. Scoring and aggregation share a stage; predictions are not shuffled."""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.frames.reshape import explode_rows, named
from tripflow.frames.typed import create_df_from_rows
from tripflow.functions.numeric import is_finite
from tripflow.functions.trips import extract_date
from tripflow.models.promotion import PRODUCTION
from tripflow.models.registry import ModelRegistry
from tripflow.models.serving import TARGETS, Model, Target
from tripflow.operators.cleaning import DEFAULT_RULES, CleaningRules
from tripflow.operators.features import with_features
from tripflow.operators.pairs import with_route_distance
from tripflow.operators.zones import with_zone_names
from tripflow.runtime import materialize
from tripflow.schemas import FEATURES, FLEET_MONTH_KEY, LABELS, ZONE_PAIR_KEY

METRIC_DECIMALS = 4
# Limits how many models are held in memory and scored in a single task at a time.
MODELS_PER_PASS = 16

_SCORES_SCHEMA = {
    "model_name": "string",
    "model_version": "bigint",
    "n_trips": "bigint",
    "rmse": "double",
    "mae": "double",
    "r2": "double",
}
# Per-trip error expressions, keyed by the metric obtained by averaging them.
_QUOTE_ERROR_EXPRS = {
    "fare_bias": "predicted_fare - fare_amount",
    "fare_mae": "abs(predicted_fare - fare_amount)",
    "duration_bias": "predicted_duration_min - duration_min",
    "duration_mae": "abs(predicted_duration_min - duration_min)",
}
_ERROR_SUMS_SCHEMA = {
    "model_name": "string",
    "n_trees": "int",
    "n_rows": "bigint",
    "squared": "double",
    "absolute": "double",
}


def error_metrics(prediction: str, label: str) -> dict[str, str]:
    """Build SQL aggregates for rmse, mae and r2.

    All are null for empty input, and r2 is also null when the label is constant.
    """
    error = f"({prediction} - {label})"
    mse = f"avg({error} * {error})"
    unexplained_ratio = f"try_divide({mse}, var_pop({label}))"
    return {
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs({error}))",
        "r2": f"if(min({label}) < max({label}), 1 - {unexplained_ratio}, NULL)",
    }


def round_metrics(
    scores_df: DataFrame, metrics: Sequence[str] = ("rmse", "mae", "r2")
) -> DataFrame:
    """Round metrics to the precision used for logging and display."""
    return scores_df.withColumns(
        {name: F.round(name, METRIC_DECIMALS) for name in metrics}
    )


def score_models(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute one row of error metrics per model in a single pass over the labelled data."""
    outputs = {f"output_{index}": model.output() for index, model in enumerate(models)}
    metrics = explode_rows(
        {
            "place": str(index),
            "n_trips": "count(*)",
            **error_metrics(output, model.target.label),
        }
        for index, (output, model) in enumerate(zip(outputs, models))
    )
    model_id_cols = {
        "model_name": F.get(
            F.lit([model.target.model_name for model in models]), "place"
        ),
        "model_version": F.get(
            F.lit([model.version for model in models]), "place"
        ).cast("bigint"),
    }
    return (
        df.withColumns(outputs)
        .select(metrics)
        .withColumns(model_id_cols)
        .select(*_SCORES_SCHEMA)
    )


def compare_with_production(
    df: DataFrame,
    registry: ModelRegistry,
    targets: Sequence[Target] = TARGETS,
    models_per_pass: int = MODELS_PER_PASS,
) -> DataFrame:
    """Evaluate every saved version on the same data and flag those with lower rmse than Production."""
    targets_by_name = {target.model_name: target for target in targets}
    join_keys = ["model_name", "model_version"]
    versions_df = registry.versions().filter(
        F.col("model_name").isin(list(targets_by_name))
    )
    saved_df = versions_df.join(
        registry.nodes().filter("tree_no = 0 AND node_no = 0"), join_keys, "left_semi"
    )

    scores_df = create_df_from_rows(df.sparkSession, [], _SCORES_SCHEMA)
    while True:
        unscored_df = (
            saved_df.join(scores_df, join_keys, "left_anti")
            .select(*join_keys)
            .orderBy(*join_keys)
        )
        batch = [
            (targets_by_name[name], version)
            for name, version in unscored_df.take(models_per_pass)
        ]
        if batch:
            batch_scores_df = score_models(df, registry.load_versions(batch))
            scores_df = materialize(scores_df.unionByName(batch_scores_df))
        if len(batch) < models_per_pass:
            break

    production_version = F.when(F.col("stage") == PRODUCTION, F.col("model_version"))
    rmse_ratio = F.try_divide(
        "rmse",
        F.max_by("rmse", production_version).over(Window.partitionBy("model_name")),
    )
    return (
        scores_df.join(versions_df, join_keys)
        .select(*join_keys, "stage", "rmse", "mae", rmse_ratio.alias("rmse_ratio"))
        .withColumn("beats_production", (F.col("rmse_ratio") < 1).eqNullSafe(True))
    )


def error_by_tree_count(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute each model's rmse and mae using only its first ``n_trees`` trees, for every tree count.

    Each task pre-aggregates its errors and emits one row per tree rather than one per trip and tree.
    """
    ensembles = [
        (model.target.model_name, model.target.label, model.trees) for model in models
    ]
    feature_names = list(FEATURES)

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        totals = [np.zeros((2, trees.n_trees)) for _, _, trees in ensembles]
        for batch in batches:
            n_rows += batch.num_rows
            for total, (_, label, trees) in zip(totals, ensembles):
                total += trees.error_sums(
                    batch.select(feature_names).columns, batch[label]
                )
        for (squared, absolute), (name, _, trees) in zip(totals, ensembles):
            yield pa.record_batch(
                {
                    "model_name": [name] * trees.n_trees,
                    "n_trees": np.arange(1, trees.n_trees + 1, dtype=np.int32),
                    "n_rows": [n_rows] * trees.n_trees,
                    "squared": squared,
                    "absolute": absolute,
                }
            )

    # Zero-valued rows ensure that every tree count appears in the output, even for empty input.
    zero_rows = [
        (name, n + 1, 0, 0.0, 0.0)
        for name, _, trees in ensembles
        for n in range(trees.n_trees)
    ]
    zeros_df = create_df_from_rows(df.sparkSession, zero_rows, _ERROR_SUMS_SCHEMA)
    partial_sums_df = df.select(*FEATURES, *LABELS).mapInArrow(
        sum_errors, zeros_df.schema
    )
    return (
        partial_sums_df.unionByName(zeros_df)
        .groupBy("model_name", "n_trees")
        .agg(
            F.sqrt(F.try_divide(F.sum("squared"), F.sum("n_rows"))).alias("rmse"),
            F.try_divide(F.sum("absolute"), F.sum("n_rows")).alias("mae"),
        )
    )


def with_predictions(
    df: DataFrame, fare_model: Model, duration_model: Model
) -> DataFrame:
    """Add the fare and duration that would be quoted for each row's features."""
    return df.withColumns(
        {
            "predicted_fare": fare_model.predict(),
            "predicted_duration_min": duration_model.predict(),
        }
    )


def error_by_day(
    trips: DataFrame, fare_model: Model, duration_model: Model
) -> DataFrame:
    """Compute fare and duration bias and mae per pickup date. Also supports streaming DataFrames."""
    scored_df = with_predictions(with_features(trips), fare_model, duration_model)
    mean_exprs = {name: f"avg({error})" for name, error in _QUOTE_ERROR_EXPRS.items()}
    by_day = scored_df.groupBy(extract_date("pickup_datetime").alias("pickup_date"))
    return by_day.agg(*named(n_trips="count(*)", **mean_exprs))


def error_by_segment(
    trips: DataFrame, zones: DataFrame, fare_model: Model, duration_model: Model
) -> DataFrame:
    """Compute fare and duration bias and mae by fleet, file month, hour and pickup borough.

    Errors are pre-aggregated by all four dimensions, so only the sums are exploded per dimension.
    """
    dimensions = {
        "fleet": "fleet",
        "month": "month",
        "hour": "format_string('%02d', hour)",
        "borough": "puborough",
    }
    segments = explode_rows(
        {"dimension": f"'{dim}'", "segment": expr} for dim, expr in dimensions.items()
    )
    sum_exprs = {name: f"sum({error})" for name, error in _QUOTE_ERROR_EXPRS.items()}
    mean_exprs = {name: f"sum({name}) / sum(n)" for name in sum_exprs}
    scored_df = with_predictions(with_features(trips), fare_model, duration_model)
    return (
        with_zone_names(scored_df, zones, ends=["pu"])
        .groupBy(*FLEET_MONTH_KEY, "hour", "puborough")
        .agg(*named(n="count(*)", **sum_exprs))
        .select("n", *sum_exprs, segments)
        .groupBy("dimension", "segment")
        .agg(*named(n_trips="sum(n)", **mean_exprs))
    )


def error_from_route_distance(
    trips: DataFrame, distances: DataFrame, model: Model
) -> DataFrame:
    """Compare the fare model's mae using the metered distance and the route distance used in quotes."""
    metered_df = with_features(trips).withColumnRenamed("trip_distance", "miles")
    fares = {
        "metered": model.predict(trip_distance=F.col("miles")),
        "quoted": model.predict(),
    }
    mae_exprs = {
        f"{name}_mae": error_metrics(name, "fare_amount")["mae"] for name in fares
    }
    scored_df = with_route_distance(metered_df, distances).withColumns(fares)
    return scored_df.groupBy("fleet", "dist_estimated").agg(
        *named(n_trips="count(*)", **mae_exprs)
    )


def error_by_disabled_rule(
    raw_trips: DataFrame, model: Model, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the fare model's error on the trips that disabling each cleaning rule would admit.

    The 'none' row is the baseline of trips that pass every rule. The two zone caps count as one
    rule. The timestamp order check is omitted because the duration rule implies it.
    """
    failures = rules.failures()
    failures_by_rule = {
        "distance": failures["distance"],
        "fare": failures["fare"],
        "duration": failures["duration"],
        "zone_cap": failures["pickup_zone"] | failures["dropoff_zone"],
        "different_zones": failures["different_zones"],
    }
    n_failed = reduce(
        operator.add, (is_failed.cast("int") for is_failed in failures_by_rule.values())
    )
    failed_rule_names = (
        F.when(is_failed, name) for name, is_failed in failures_by_rule.items()
    )
    scorable_df = raw_trips.dropna(
        subset=["pickup_datetime", "dropoff_datetime", *ZONE_PAIR_KEY]
    ).filter(is_finite("trip_distance") & is_finite("fare_amount") & (n_failed <= 1))
    errors_df = with_features(scorable_df).select(
        F.coalesce(*failed_rule_names, F.lit("none")).alias("rule_name"),
        (model.predict() - F.col("fare_amount")).alias("error"),
    )
    rule_rows = [(name,) for name in (*failures_by_rule, "none")]
    all_rules_df = create_df_from_rows(
        raw_trips.sparkSession, rule_rows, {"rule_name": "string"}
    )
    return (
        errors_df.unionByName(all_rules_df, allowMissingColumns=True)
        .groupBy("rule_name")
        .agg(
            *named(
                n_trips="count(error)",
                fare_bias="avg(error)",
                fare_mae="avg(abs(error))",
            )
        )
    )
