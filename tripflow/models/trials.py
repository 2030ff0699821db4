"""Train a model, evaluate it on a test set, and record the results in the run log."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.models.evaluation import METRIC_DECIMALS, error_metrics
from tripflow.models.export import export_nodes
from tripflow.models.registry import NewVersion
from tripflow.models.serving import Model, Target
from tripflow.models.training import Boosting, TrainingSet
from tripflow.schemas import FEATURES
from tripflow.tracking.run_log import Run

# Must not end in "_mae", or reports would treat it as a separate model's metric.
BASELINE_METRIC_NAME = "mae_of_mean"


@dataclass(frozen=True)
class Trial:
    """A fitted pipeline with its exported tree nodes and test metrics.

    ``errors`` holds ``rmse``, ``mae``, ``r2`` and ``baseline_mae``; undefined metrics are None.
    The baseline always predicts the training mean.
    """

    target: Target
    boosting: Boosting
    run_id: str
    pipeline: PipelineModel
    nodes: pa.Table
    n_train: int
    n_unseen: int
    errors: dict[str, float | None]

    def rounded_errors(self) -> dict[str, float | None]:
        """Return the metrics rounded to the precision used in the run log."""
        return {
            name: None if value is None else round(value, METRIC_DECIMALS)
            for name, value in self.errors.items()
        }

    def as_version(self) -> NewVersion:
        """Convert this trial to a new version for the model registry."""
        return NewVersion(
            self.target.model_name, self.run_id, self.nodes, self.pipeline
        )


def run_trial(
    run: Run,
    training_set: TrainingSet,
    test_df: DataFrame,
    target: Target,
    boosting: Boosting,
) -> Trial:
    """Fit a model, evaluate it in a single pass, and log its metrics.

    ``run`` should have been started with the parameters from ``build_fit_params``.
    """
    pipeline = training_set.fit(target.label, boosting)
    nodes = export_nodes(test_df.sparkSession, pipeline)
    metric_exprs = error_metrics("predicted", target.label)
    metric_exprs["baseline_mae"] = error_metrics("mean", target.label)["mae"]
    label_mean = F.lit(training_set.label_means[target.label])
    scored_df = test_df.withColumns(
        {"predicted": Model(target, nodes).output(), "mean": label_mean}
    )
    n_test, *metric_values = scored_df.selectExpr(
        "count(*)", *metric_exprs.values()
    ).first()

    metrics = dict(zip(metric_exprs, metric_values))
    trial = Trial(
        target,
        boosting,
        run.run_id,
        pipeline,
        nodes,
        training_set.n_rows,
        n_test,
        metrics,
    )
    run.log_params({"test_rows": n_test})
    rounded_metrics = trial.rounded_errors()
    rounded_metrics[BASELINE_METRIC_NAME] = rounded_metrics.pop("baseline_mae")
    run.log_metrics(
        {
            f"{target.model_name}_{name}": value
            for name, value in rounded_metrics.items()
        }
    )
    return trial


def build_fit_params(
    target: Target, boosting: Boosting, n_train: int
) -> dict[str, object]:
    """Build the training parameters to record in the run log."""
    hyperparams = {**boosting.spark_params(), "partitions": boosting.partitions}
    gbt_params = {f"gbt_{name}": value for name, value in hyperparams.items()}
    return {
        "label": target.label,
        "features": FEATURES,
        "train_rows": n_train,
        **gbt_params,
    }
