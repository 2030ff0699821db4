"""Gold to production models: train, register and promote."""

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tripflow.errors import TrainingError
from tripflow.frames.typed import create_df_from_records
from tripflow.jobs.gold import read_gold
from tripflow.models.export import export_nodes
from tripflow.models.promotion import PRODUCTION, UNSTAGED, newest_unstaged
from tripflow.models.registry import ModelRegistry, NewVersion
from tripflow.models.serving import TARGETS, Target
from tripflow.models.training import DEFAULT_BOOSTING, Boosting, TrainingSet
from tripflow.models.trials import Trial, build_fit_params, run_trial
from tripflow.operators.features import is_training_row, split_for_training
from tripflow.runtime import run_concurrently
from tripflow.sources.storage import join_path
from tripflow.tracking.run_log import (
    MODEL_EXPERIMENT,
    TRAINING_RUN,
    Run,
    RunLog,
    StartListener,
)

logger = logging.getLogger(__name__)

_TRAINING_RESULT = {
    "model_name": "string",
    "label": "string",
    "model_version": "bigint",
    "stage": "string",
    "total_rows": "bigint",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "rmse": "double",
    "mae": "double",
    "r2": "double",
    "baseline_mae": "double",
}


def train_models(
    spark: SparkSession,
    gold_dir: str,
    registry_dir: str,
    log_dir: str,
    targets: Sequence[Target] = TARGETS,
    boosting: Boosting = DEFAULT_BOOSTING,
    side_by_side: bool = False,
    on_start: StartListener | None = None,
) -> DataFrame:
    """Train and evaluate models on an 80/20 split of the gold features, then promote them.

    Logs a parent run and one child run per model. Each model is registered and promoted as soon as
    it is evaluated and is not rolled back if another fails; failures are raised afterwards as a
    ``TrainingError``. A failed promotion is only logged and leaves the new version unstaged.
    Models are trained sequentially. Set ``side_by_side`` to train them concurrently if the cluster
    can hold the data for all fits at once. Returns one row of metrics per model.

    The features are scanned three times: for scaling and binning, for caching, and for evaluation.
    """
    registry = ModelRegistry(spark, registry_dir)
    registry_lock = Lock()
    run_log = RunLog(spark, log_dir, on_start)
    run_params = {"gold_path": join_path(gold_dir, "features")}
    with run_log.start_run(
        MODEL_EXPERIMENT, TRAINING_RUN, run_params
    ) as run, ExitStack() as cleanup:
        split_df = split_for_training(
            read_gold(spark, gold_dir, "features"), seed=boosting.seed
        )
        test_df = split_df.filter(~is_training_row()).persist()
        cleanup.callback(test_df.unpersist)
        build_training_set = partial(
            TrainingSet, split_df.filter(is_training_row()), boosting.partitions
        )
        training_set, n_test = run_concurrently(
            spark, [build_training_set, test_df.count]
        )
        run.log_metrics({"total_rows": training_set.n_rows + n_test})
        results, failures = {}, {}

        def train_target(target: Target) -> None:
            name = target.model_name
            params = build_fit_params(target, boosting, training_set.n_rows)
            try:
                with run.start_child(f"train_{name}", params) as child_run:
                    trial = run_trial(
                        child_run, training_set, test_df, target, boosting
                    )
                    version = trial.as_version()
                    with registry_lock:
                        (version_number,) = registry.register([version])
                        stage = _try_promote(registry, name, child_run)
                results[name] = _summarize_trial(trial, version_number, stage)
            except Exception as error:
                failures[name] = error

        max_workers = len(targets) if side_by_side else 1
        run_concurrently(
            spark, [partial(train_target, target) for target in targets], max_workers
        )
        if failures:
            raise TrainingError(failures) from next(iter(failures.values()))
    return create_df_from_records(
        spark, (results[t.model_name] for t in targets), _TRAINING_RESULT
    )


def retrain(
    rows: DataFrame,
    registry_dir: str,
    target: Target,
    boosting: Boosting = DEFAULT_BOOSTING,
) -> PipelineModel:
    """Fit a model on all rows with fixed hyperparameters and promote it to Production."""
    spark = rows.sparkSession
    pipeline = TrainingSet(rows, boosting.partitions).fit(target.label, boosting)
    version = NewVersion(
        target.model_name, None, export_nodes(spark, pipeline), pipeline
    )
    registry = ModelRegistry(spark, registry_dir)
    registry.register([version])
    registry.promote(newest_unstaged, [target.model_name])
    return pipeline


def _try_promote(registry: ModelRegistry, name: str, run: Run) -> str:
    """Promote the new version and return its stage. Errors are logged and do not fail training."""
    try:
        registry.promote(newest_unstaged, [name])
    except Exception as error:
        logger.exception("%s stays registered but could not be promoted", name)
        run.log_params({"promotion_error": repr(error)})
        return UNSTAGED
    return PRODUCTION


def _summarize_trial(trial: Trial, version: int, stage: str) -> dict[str, object]:
    return {
        "model_name": trial.target.model_name,
        "label": trial.target.label,
        "model_version": version,
        "stage": stage,
        "total_rows": trial.n_train + trial.n_unseen,
        "train_rows": trial.n_train,
        "test_rows": trial.n_unseen,
        **trial.rounded_errors(),
    }
