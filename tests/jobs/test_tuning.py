from itertools import pairwise

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tests.builders import trips
from tests.compare import collect_sorted_rows
from tests.odd_tables import make_valid_trips
from tripflow.errors import MissingInputError
from tripflow.jobs.tuning import train_with_early_stopping, tune_depth
from tripflow.models.evaluation import score_models
from tripflow.models.promotion import UNSTAGED
from tripflow.models.registry import ModelRegistry
from tripflow.models.serving import DURATION
from tripflow.models.training import Boosting
from tripflow.operators.features import training_table
from tripflow.plans.training import boost_until_converged, tune_duration_model
from tripflow.tracking.run_log import RunLog

STUMP_BOOSTING = Boosting(depth=1, step=0.5, partitions=1)


@pytest.fixture(scope="module")
def rows(spark):
    return training_table(trips(spark, make_valid_trips(900, seed=10)), keep=["month"])


def load_and_score_model(lake, df):
    registry = ModelRegistry(df.sparkSession, lake.registry_dir)
    (model,) = registry.load(DURATION, stage=UNSTAGED)
    return model, score_models(df.filter("month = '2024-03'"), [model]).first().rmse


def test_depth_with_lowest_error_is_marked_best_and_saved(spark, rows, lake):
    dirs = lake.registry_dir, lake.log_dir
    shallow, deep = tune_depth(
        rows, *dirs, depths=(1, 4), boosting=Boosting(trees=2)
    ).collect()
    assert (shallow.is_best, deep.is_best) == (False, True)
    assert deep.mae <= deep.rmse < shallow.rmse and deep.mae < 0.6 * deep.baseline_mae
    assert (
        deep.validation_rows
        == rows.filter("month = '2024-03'").count()
        == 900 - deep.train_rows
    )
    assert load_and_score_model(lake, rows)[1] == pytest.approx(deep.rmse)

    depths = RunLog(spark, lake.log_dir).params().filter("param_key = 'gbt_maxDepth'")
    assert collect_sorted_rows(depths, "param_value") == [("1",), ("4",)]


def test_early_stopping_ends_at_first_plateau_without_refitting_trees(
    rows, lake, monkeypatch
):
    original_fit, regressors = GBTRegressor.fit, []
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda *args: regressors.append(args[0]) or original_fit(*args),
    )
    noise = F.pmod(F.xxhash64("trip_distance", "hour"), F.lit(800)) / 100
    noisy_df = rows.withColumn("duration_min", F.col("duration_min") + noise)
    dirs = lake.registry_dir, lake.log_dir
    curve = train_with_early_stopping(
        noisy_df, *dirs, boosting=STUMP_BOOSTING
    ).collect()

    assert sum(regressor.getMaxIter() for regressor in regressors) == curve[-1].n_trees
    assert [row.n_trees for row in curve] == list(range(0, 10 * len(curve), 10))
    plateaued = [
        b.validation_rmse > 0.995 * a.validation_rmse for a, b in pairwise(curve)
    ]
    assert len(plateaued) > 1 and plateaued[-1] and not any(plateaued[:-1])
    (best,) = (row for row in curve if row.is_best)
    assert best.validation_rmse == min(row.validation_rmse for row in curve)
    model, rmse = load_and_score_model(lake, noisy_df)
    assert (model.trees.n_trees, rmse) == (
        best.n_trees,
        pytest.approx(best.validation_rmse),
    )


def test_saves_mean_baseline_when_trees_increase_validation_error(rows, lake):
    inverted_label = F.expr("if(month = '2024-03', 33 - duration_min, duration_min)")
    drifted_df = rows.withColumn("duration_min", inverted_label)
    dirs = (lake.registry_dir, lake.log_dir)
    curve = train_with_early_stopping(
        drifted_df, *dirs, max_trees=10, boosting=STUMP_BOOSTING
    ).collect()
    assert [(row.n_trees, row.is_best) for row in curve] == [(0, True), (10, False)]
    assert load_and_score_model(lake, drifted_df)[1] == pytest.approx(
        curve[0].validation_rmse
    )


@pytest.mark.parametrize("query", [tune_duration_model, boost_until_converged])
def test_tuning_fails_without_training_rows(spark, idle_dir, query):
    with pytest.raises(MissingInputError, match="no rows to train on"):
        query(spark, idle_dir)
