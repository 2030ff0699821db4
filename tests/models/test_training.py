"""Test model training, export and validation. A few trees are enough to test the mechanics."""

import json
import math
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tests.builders import trip, trips
from tests.compare import assert_rows_equal, assert_tables_equal, collect_column
from tests.odd_tables import make_valid_trips
from tripflow.errors import MissingInputError
from tripflow.models.export import to_ensemble_tree, export_nodes, truncate_ensemble
from tripflow.models.serving import FARE, Model
from tripflow.models.training import Boosting, TrainingSet, with_prediction
from tripflow.models.validation import predict_latest_month, rank_features
from tripflow.operators.features import fit_scaler, training_table
from tripflow.plans import inputs, training
from tripflow.schemas import FEATURES, GOLD_FEATURES

FAST_BOOSTING = Boosting(trees=3)

SINGLE_CORE_FIT_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from tripflow.models.training import Boosting, TrainingSet, with_prediction

settings = {"spark.ui.enabled": False, "spark.sql.shuffle.partitions": 3}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
rows = spark.read.parquet(sys.argv[1])
scored = with_prediction(rows, TrainingSet(rows).fit("fare_amount", Boosting(trees=3)), "fare")
print(sorted(row.fare for row in scored.collect()))
"""


def mean_absolute_error(rows, prediction: str, label: str) -> float:
    return rows.agg(F.avg(F.abs(F.expr(prediction) - F.col(label)))).first()[0]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a training table of 1,500 random valid trips and 500 duplicates of one trip."""
    duplicates = [trip(miles=2.0, fare=8.5)] * 500
    return training_table(
        trips(spark, make_valid_trips(1500, seed=8) + duplicates), keep=["month"]
    )


@pytest.fixture(scope="module")
def fitted(rows):
    return TrainingSet(rows).fit(FARE.label, FAST_BOOSTING)


def test_merging_rows_preserves_total_weight_and_label_mean(rows):
    training_set = TrainingSet(rows)
    n_merged, weight = training_set.merged.selectExpr(
        "count(*)", "sum(fare_amount_weight)"
    ).first()
    assert n_merged <= 1501 and weight == training_set.n_rows == 2000
    mean_fare = rows.agg(F.avg(FARE.label)).first()[0]
    assert training_set.label_means[FARE.label] == pytest.approx(mean_fare)


def test_fit_is_independent_of_partitioning(rows, fitted):
    refitted = TrainingSet(rows.repartition(3)).fit(FARE.label, FAST_BOOSTING)
    assert_tables_equal(
        with_prediction(rows, refitted, "fare"), with_prediction(rows, fitted, "fare")
    )


def test_fit_is_independent_of_core_count(rows, fitted, tmp_path):
    rows.write.parquet(path := str(tmp_path / "rows"))
    command = [sys.executable, "-c", SINGLE_CORE_FIT_SCRIPT, path]
    root = Path(__file__).parents[2]
    stdout = subprocess.run(
        command, cwd=root, capture_output=True, check=True, timeout=300
    ).stdout
    expected = sorted(collect_column(with_prediction(rows, fitted, "fare"), "fare"))
    assert json.loads(stdout.splitlines()[-1]) == pytest.approx(expected, abs=1e-9)


def test_pipeline_scaler_matches_statistics_of_unmerged_rows(rows, fitted):
    scaler = fitted.stages[1]
    assert_rows_equal(
        fit_scaler(rows), list(zip(FEATURES, scaler.mean.tolist(), scaler.std.tolist()))
    )


def test_merging_rows_preserves_accuracy_with_skewed_routes(spark):
    def make_noisy_trips(seed: int):
        random_df = spark.range(30_000, numPartitions=2).selectExpr(
            *(
                f"int(rand({seed + n}) * 7) AS {name}"
                for n, name in enumerate(FEATURES)
            ),
            f"rand({seed + 8}) * 15 AS miles",
            f"randn({seed + 9}) * 2 AS noise",
            "id % 3 = 0 AS is_hot",
        )
        feature_exprs = {name: F.expr(f"if(is_hot, 1, {name})") for name in FEATURES}
        skewed_df = random_df.withColumns(
            {**feature_exprs, "trip_distance": F.expr("if(is_hot, 12.5, miles)")}
        )
        fare = F.expr("if(is_hot, 70, 3 + 2.5 * trip_distance + hour) + noise")
        return skewed_df.select(
            *FEATURES, fare.alias(FARE.label), fare.alias("duration_min")
        )

    train_df = make_noisy_trips(0)
    test_df = make_noisy_trips(100)
    boosting = Boosting(trees=10)
    training_set = TrainingSet(train_df)
    assert training_set.merged.agg(F.max("fare_amount_weight")).first()[0] < 10_000 / 12
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    baseline = Pipeline(
        stages=[assembler, GBTRegressor(labelCol=FARE.label, **boosting.spark_params())]
    )
    merged_error, baseline_error = (
        mean_absolute_error(
            with_prediction(test_df, pipeline, "fare"), "fare", FARE.label
        )
        for pipeline in (training_set.fit(FARE.label, boosting), baseline.fit(train_df))
    )
    assert merged_error < 1.05 * baseline_error


def test_incremental_boosting_matches_single_fit(spark, rows):
    training_set = TrainingSet(rows)
    boosting = Boosting(trees=7, depth=2, subsample=1.0)
    iterations = enumerate(training_set.grow(FARE.label, boosting))
    trees = [
        to_ensemble_tree(export_nodes(spark, tree), i, weight)
        for i, (tree, weight) in iterations
    ]
    single_fit_df = with_prediction(
        rows, training_set.fit(FARE.label, boosting), "whole"
    )
    comparison_df = single_fit_df.withColumn(
        "grown", Model(FARE, pa.concat_tables(trees)).output()
    )
    assert mean_absolute_error(comparison_df, "whole", "grown") < 1e-9


def test_model_outperforms_mean_baseline_on_unseen_trips(spark, fitted):
    test_df = training_table(trips(spark, make_valid_trips(300, seed=9)))
    scored_df = with_prediction(test_df, fitted, "predicted")
    assert scored_df.columns == [*GOLD_FEATURES, "predicted"]
    assert mean_absolute_error(
        scored_df, "predicted", FARE.label
    ) < 0.1 * mean_absolute_error(scored_df, "15", FARE.label)


def test_fit_stays_accurate_when_skewed_toward_short_trips(spark, rows):
    exploded_df = rows.limit(1).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(20_000))).alias("n")
    )
    miles = F.expr("if(n < 8000, 0.2D, (n - 7000) / 1000)")
    skewed_df = exploded_df.withColumns(
        {"trip_distance": miles, "fare_amount": 3 * miles}
    )
    pipeline = TrainingSet(skewed_df).fit(FARE.label, Boosting(trees=1, subsample=1.0))
    assert (
        mean_absolute_error(
            with_prediction(skewed_df, pipeline, "fare"), "fare", FARE.label
        )
        < 0.5
    )


def test_exported_trees_match_pipeline_including_at_split_thresholds(
    spark, rows, fitted
):
    nodes = export_nodes(spark, fitted)
    distance_nodes = nodes.filter(
        nodes["feature_no"].to_numpy() == FEATURES.index("trip_distance")
    )
    thresholds = set(distance_nodes["threshold"].to_pylist())
    boundary_values = [
        *thresholds,
        *(math.nextafter(threshold, math.inf) for threshold in thresholds),
    ]
    boundary_df = rows.limit(20).withColumn(
        "trip_distance", F.explode(F.lit([*boundary_values, -1.0, 500.0]))
    )
    scored_df = with_prediction(rows.union(boundary_df), fitted, "predicted")
    abs_diff = F.abs(Model(FARE, nodes).output() - F.col("predicted"))
    assert scored_df.select(abs_diff.alias("gap")).where("gap > 1e-9").isEmpty()

    assert Model(FARE, truncate_ensemble(nodes, 2, otherwise=0.0)).trees.n_trees == 2
    constant_model = Model(FARE, truncate_ensemble(nodes, 0, otherwise=13.5))
    assert_rows_equal(rows.select(constant_model.output()).distinct(), [(13.5,)])


def test_training_set_rejects_empty_input(rows):
    with pytest.raises(MissingInputError):
        TrainingSet(rows.limit(0))


def test_holdout_predictions_cover_all_trips_and_outperform_mean_baseline(
    spark, odd_dir
):
    scored_df = training.holdout_predictions(spark, odd_dir, FAST_BOOSTING)
    assert_tables_equal(
        scored_df.select(*GOLD_FEATURES), inputs.features(spark, odd_dir)
    )
    label_by_prediction = {
        "predicted_fare": "fare_amount",
        "predicted_duration_min": "duration_min",
    }
    distinct_predictions_df = scored_df.select(
        *FEATURES, *label_by_prediction
    ).distinct()
    assert (
        distinct_predictions_df.count()
        == scored_df.select(*FEATURES).distinct().count()
    )

    scored_pdf = scored_df.toArrow().to_pandas()
    train, test = (
        scored_pdf[scored_pdf.split_name == split] for split in ("train", "test")
    )
    for prediction, label in label_by_prediction.items():
        median_abs_error = (test[prediction] - test[label]).abs().median()
        assert (
            median_abs_error < 0.35 * (train[label].mean() - test[label]).abs().median()
        )


def test_latest_month_predictions_have_no_target_leakage(rows):
    inflated_df = rows.withColumn(
        "fare_amount", F.expr("fare_amount + if(month = '2024-03', 100, 0)")
    )
    scored_df = predict_latest_month(inflated_df, FAST_BOOSTING)
    latest_month_df = inflated_df.where("month = '2024-03'").select(
        *FEATURES, FARE.label
    )
    assert_tables_equal(scored_df.drop("predicted_fare"), latest_month_df)
    assert mean_absolute_error(scored_df, "predicted_fare + 100", FARE.label) < 1


def test_latest_month_predictions_are_empty_for_single_month(rows):
    assert predict_latest_month(rows.where("month = '2024-02'")).isEmpty()


def test_distance_ranks_first_and_constant_feature_has_zero_importance(rows):
    ranking = rank_features(rows, FARE.label, FAST_BOOSTING).orderBy("place").collect()
    assert [row.place for row in ranking] == list(range(1, 9))
    assert ranking[0][:2] == ("trip_distance", 2000)
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert {row.feature: row.importance for row in ranking}["fleet_int"] == 0


def test_feature_importances_are_zero_for_constant_label(rows):
    ranking_df = rank_features(
        rows.withColumn(FARE.label, F.lit(8.0)), FARE.label, FAST_BOOSTING
    )
    assert_rows_equal(ranking_df.select("importance").distinct(), [(0.0,)])


def test_validation_queries_handle_empty_input(spark, idle_dir):
    assert training.holdout_predictions(spark, idle_dir).isEmpty()
    assert training.forward_month_validation(spark, idle_dir).isEmpty()
    expected = [
        (name, 0, 0.0, rank) for rank, name in enumerate(sorted(FEATURES), start=1)
    ]
    assert_rows_equal(training.feature_importance(spark, idle_dir), expected)
