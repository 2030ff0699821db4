"""Holdout validation and feature importance. Models trained here are not registered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.frames.typed import create_df_from_rows
from tripflow.models.export import export_nodes, extract_regressor_nodes
from tripflow.models.serving import DURATION, FARE, Model
from tripflow.models.training import (
    DEFAULT_BOOSTING,
    Boosting,
    TrainingSet,
    split_by_latest_month,
)
from tripflow.operators.features import is_training_row, split_for_training
from tripflow.schemas import FEATURES

_IMPORTANCE_SCHEMA = {
    "feature": "string",
    "train_rows": "bigint",
    "importance": "double",
    "place": "int",
}


def predict_with_holdout(
    df: DataFrame, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Fit fare and duration models on a stored table's training split and score both splits.

    Predictions are raw model outputs, with no lower bound applied.
    """
    targets = {"predicted_fare": FARE, "predicted_duration_min": DURATION}
    split_df = split_for_training(df, seed=boosting.seed)
    if df.isEmpty():
        return split_df.withColumns(
            {name: F.lit(None).cast("double") for name in targets}
        )
    training_set = TrainingSet(split_df.filter(is_training_row()), boosting.partitions)
    pipelines = training_set.fit_all(
        [(target.label, boosting) for target in targets.values()]
    )
    for (name, target), pipeline in zip(targets.items(), pipelines):
        model = Model(target, export_nodes(df.sparkSession, pipeline))
        split_df = split_df.withColumn(name, model.output())
    return split_df


def predict_latest_month(
    df: DataFrame, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Predict fares for the latest file month using a model trained on all earlier months.

    Unlike a random split, out-of-time validation exposes sensitivity to price changes and
    seasonality. ``df`` must be a training table with a ``month`` column. The result is empty if
    there is no earlier month.
    """
    train_df, test_df = split_by_latest_month(df)
    test_df = test_df.select(*FEATURES, FARE.label)
    if train_df.isEmpty():
        return test_df.limit(0).withColumn("predicted_fare", F.lit(None).cast("double"))
    pipeline = TrainingSet(train_df, boosting.partitions).fit(FARE.label, boosting)
    model = Model(FARE, export_nodes(df.sparkSession, pipeline))
    return test_df.withColumn("predicted_fare", model.predict())


def rank_features(
    df: DataFrame, label: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Fit a model and rank features by their share of the total split gain (error reduction).

    Each split's gain is scaled by its tree's weight. Spark ML's built-in importances weight all
    trees equally, which overstates features that later trees use to fit noise. All importances
    are 0 if the model has no splits. Ties are broken by feature name.
    """
    spark = df.sparkSession
    n_rows, gains = 0, {}
    if not df.isEmpty():
        training_set = TrainingSet(df, boosting.partitions)
        nodes = extract_regressor_nodes(
            spark, training_set.fit(label, boosting).stages[-1]
        )
        gains_df = nodes.groupBy("feature_no").agg(
            F.expr("sum(error_removed * tree_weight)")
        )
        n_rows, gains = training_set.n_rows, dict(gains_df.collect())
    total_gain = sum(gains.values()) or 1.0
    importances = {
        name: gains.get(index, 0.0) / total_gain for index, name in enumerate(FEATURES)
    }
    ranking = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, n_rows, importances[name], rank)
        for rank, name in enumerate(ranking, start=1)
    ]
    return create_df_from_rows(spark, rows, _IMPORTANCE_SCHEMA)
