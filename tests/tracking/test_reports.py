from tests.builders import NAN, make_df, make_metric, run
from tests.compare import assert_rows_equal
from tripflow.schemas import RUN_METRICS, TRACKING_RUNS
from tripflow.tracking.reports import (
    final_metric_values,
    latest_run_metrics,
    merge_latest_training_metrics,
)
from tripflow.tracking.run_log import TRAINING_RUN


def test_final_metric_is_selected_by_step_then_timestamp_then_value(spark):
    metrics = [
        *(
            make_metric("r", "by step", 1.0, step=1),
            make_metric("r", "by step", 9.0, minute=9),
        ),
        *(make_metric("r", "by time", 2.0, minute=1), make_metric("r", "by time", 9.0)),
        *(make_metric("r", "by size", NAN), make_metric("r", "by size", 9.0)),
    ]
    final_df = final_metric_values(make_df(spark, metrics, RUN_METRICS)).select(
        "metric_key", "metric_value"
    )
    assert_rows_equal(final_df, [("by step", 1.0), ("by time", 2.0), ("by size", NAN)])


def test_includes_latest_run_without_metrics(spark):
    runs = [run("old", "load"), run("b", "load", day=2), run("a", None, day=2)]
    runs_df = make_df(spark, runs, TRACKING_RUNS)
    metrics_df = make_df(
        spark,
        [make_metric("old", "rows", 1.0), make_metric("b", "rows", 2.0)],
        RUN_METRICS,
    )
    latest_df = latest_run_metrics(runs_df, metrics_df).select(
        "run_id", "metric_key", "metric_value"
    )
    assert_rows_equal(latest_df, [("a", None, None)])


def test_merge_prefers_earliest_child_and_takes_only_row_count_from_parent(spark):
    runs = [
        run("parent", TRAINING_RUN),
        run("first", "fit", day=2, parent="parent"),
        run("retry", "fit", day=3, parent="parent"),
        run("foreign", "fit", parent="parent", experiment="elsewhere"),
    ]
    metrics = [
        make_metric(run_id, "rmse", 1.0) for run_id in ("first", "retry", "foreign")
    ]
    metrics += [make_metric("retry", "mae", 2.0), make_metric("parent", "r2", 0.5)]
    merged_df = merge_latest_training_metrics(
        make_df(spark, runs, TRACKING_RUNS), make_df(spark, metrics, RUN_METRICS)
    )
    assert_rows_equal(
        merged_df.select("metric_key", "metric_value", "source_run_id"),
        [("rmse", 1.0, "first"), ("mae", 2.0, "retry"), ("total_rows", 0.0, "parent")],
    )
