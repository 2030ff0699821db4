"""Hyperparameter tuning, using the latest file month as the validation set.

Both jobs take a training table with a ``month`` column and register the best model as an unstaged
version, so that it can be compared with the Production version before promotion.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.frames.typed import create_df_from_rows, create_df_from_records
from tripflow.models.evaluation import error_by_tree_count, error_metrics
from tripflow.models.export import truncate_ensemble
from tripflow.models.registry import ModelRegistry, NewVersion
from tripflow.models.serving import DURATION, Model, Target
from tripflow.models.training import (
    DEFAULT_BOOSTING,
    Boosting,
    TrainingSet,
    split_by_latest_month,
)
from tripflow.models.trials import Trial, build_fit_params, run_trial
from tripflow.runtime import materialize, run_concurrently
from tripflow.tracking.run_log import MODEL_EXPERIMENT, RunLog

DEPTHS = (3, 5, 7)

# Stop early when, over one interval, new / previous validation RMSE exceeds CONVERGENCE_RATIO.
EVAL_INTERVAL_TREES = 10
CONVERGENCE_RATIO = 0.995
MAX_TREES = 300

_TUNING_RESULT_SCHEMA = {
    "max_depth": "int",
    "train_rows": "bigint",
    "validation_rows": "bigint",
    "baseline_mae": "double",
    "rmse": "double",
    "mae": "double",
    "is_best": "boolean",
}
_LEARNING_CURVE_SCHEMA = {
    "n_trees": "int",
    "train_rmse": "double",
    "validation_rmse": "double",
    "is_best": "boolean",
}


def tune_depth(
    features: DataFrame,
    registry_dir: str,
    log_dir: str,
    target: Target = DURATION,
    depths: Sequence[int] = DEPTHS,
    boosting: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Evaluate tree depths concurrently, each in a child run, and return their validation metrics.

    Selects the depth with the lowest RMSE, breaking ties by the smaller depth.
    """
    spark = features.sparkSession
    with RunLog(spark, log_dir).start_run(
        MODEL_EXPERIMENT, f"tune_{target.model_name}"
    ) as run:
        train_df, validation_df = split_by_latest_month(features)
        training_set = TrainingSet(train_df, boosting.partitions)

        def evaluate_depth(depth: int) -> Trial:
            candidate = replace(boosting, depth=depth)
            params = build_fit_params(target, candidate, training_set.n_rows)
            with run.start_child(f"depth_{depth}", params) as child_run:
                return run_trial(
                    child_run, training_set, validation_df, target, candidate
                )

        trials = run_concurrently(
            spark, [partial(evaluate_depth, depth) for depth in depths]
        )
        best_trial = min(
            trials, key=lambda trial: (trial.errors["rmse"], trial.boosting.depth)
        )
        run.log_params({"best_depth": best_trial.boosting.depth})
        ModelRegistry(spark, registry_dir).register([best_trial.as_version()])

    results = (
        {
            "max_depth": trial.boosting.depth,
            "train_rows": trial.n_train,
            "validation_rows": trial.n_unseen,
            "is_best": trial is best_trial,
            **trial.errors,
        }
        for trial in trials
    )
    return create_df_from_records(spark, results, _TUNING_RESULT_SCHEMA)


def train_with_early_stopping(
    features: DataFrame,
    registry_dir: str,
    log_dir: str,
    target: Target = DURATION,
    max_trees: int = MAX_TREES,
    boosting: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Add trees until validation RMSE plateaus and return the errors at 0, 10, 20 ... trees.

    The zero-tree baseline predicts the training mean. Trees are fitted incrementally, and none are
    fitted after the last evaluation.
    """
    if max_trees < EVAL_INTERVAL_TREES:
        raise ValueError(
            f"the error is first checked after {EVAL_INTERVAL_TREES} trees"
        )
    spark = features.sparkSession
    with RunLog(spark, log_dir).start_run(
        MODEL_EXPERIMENT, f"grow_{target.model_name}"
    ) as run:
        train_df, validation_df = split_by_latest_month(features)
        training_set = TrainingSet(train_df, boosting.partitions)
        label_mean = training_set.label_means[target.label]
        # Materialize the validation set so that each evaluation does not rescan all months.
        validation_df = materialize(validation_df)
        validation_rmse = {0: _compute_baseline_rmse(validation_df, target, label_mean)}
        max_trees_config = replace(boosting, trees=max_trees)
        for nodes in training_set.grow_in_steps(
            target.label, max_trees_config, EVAL_INTERVAL_TREES
        ):
            model = Model(target, nodes)
            validation_rmse |= _compute_rmse_curve(validation_df, model)
            *_, previous_rmse, current_rmse = validation_rmse.values()
            if current_rmse > CONVERGENCE_RATIO * previous_rmse:
                break
        train_rmse = {
            0: _compute_baseline_rmse(train_df, target, label_mean),
            **_compute_rmse_curve(train_df, model),
        }

        best_n_trees = min(validation_rmse, key=lambda n: (validation_rmse[n], n))
        for n, rmse in validation_rmse.items():
            run.log_metrics(
                {"train_rmse": train_rmse[n], "validation_rmse": rmse}, step=n
            )
        run.log_metrics({f"{target.model_name}_rmse": validation_rmse[best_n_trees]})
        run.log_params(
            build_fit_params(
                target, replace(boosting, trees=best_n_trees), training_set.n_rows
            )
        )
        best_version = NewVersion(
            target.model_name,
            run.run_id,
            truncate_ensemble(nodes, best_n_trees, otherwise=label_mean),
        )
        ModelRegistry(spark, registry_dir).register([best_version])

    curve = [
        (n, train_rmse[n], rmse, n == best_n_trees)
        for n, rmse in validation_rmse.items()
    ]
    return create_df_from_rows(spark, curve, _LEARNING_CURVE_SCHEMA)


def _compute_baseline_rmse(df: DataFrame, target: Target, label_mean: float) -> float:
    return df.selectExpr(
        error_metrics(f"{label_mean!r}D", target.label)["rmse"]
    ).first()[0]


def _compute_rmse_curve(df: DataFrame, model: Model) -> dict[int, float]:
    tree_counts = list(
        range(EVAL_INTERVAL_TREES, model.trees.n_trees + 1, EVAL_INTERVAL_TREES)
    )
    curve = error_by_tree_count(df, [model]).filter(F.col("n_trees").isin(tree_counts))
    return dict(sorted(curve.select("n_trees", "rmse").collect()))
