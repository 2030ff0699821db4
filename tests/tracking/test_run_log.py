import pytest

from tests.builders import columns
from tests.compare import assert_rows_equal, collect_sorted_rows
from tripflow.tracking.run_log import RunLog


def test_run_is_visible_while_active_and_not_duplicated_on_completion(spark, tmp_path):
    start_statuses = []
    log = RunLog(
        spark,
        str(tmp_path),
        on_start=lambda run: start_statuses.append(log.status_of(run.run_id)),
    )
    with log.start_run("site", "whole", {"months": "all", "target": "silver"}) as run:
        assert_rows_equal(log.runs().select("status", "end_time"), [("RUNNING", None)])
        assert collect_sorted_rows(log.params(), "param_value") == [
            ("all",),
            ("silver",),
        ]
        run.log_params({"months": ["2024-01"]})
        run.log_metric_table(columns(spark, metric_key=["rows"], metric_value=[7]))
        run.log_metrics({"rmse": 1.5, "r2": None}, step=3)

    assert start_statuses == ["RUNNING"]
    assert_rows_equal(
        log.runs().selectExpr("status", "start_time <= end_time"), [("FINISHED", True)]
    )
    assert_rows_equal(
        log.params().drop("run_id"), [("months", "['2024-01']"), ("target", "silver")]
    )
    expected_metrics = [(run.run_id, "rows", 7.0, 0), (run.run_id, "rmse", 1.5, 3)]
    assert_rows_equal(log.metrics().drop("logged_at"), expected_metrics)


def test_child_runs_record_own_status_and_end_time(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    with pytest.raises(OSError), log.start_run("site", "whole") as run:
        with run.start_child("first"):
            pass
        with run.start_child("second"):
            raise OSError
    runs = log.runs().orderBy("end_time").collect()
    assert [(row.run_name, row.status, row.parent_run_id) for row in runs] == [
        ("first", "FINISHED", run.run_id),
        ("second", "FAILED", run.run_id),
        ("whole", "FAILED", None),
    ]
    assert len({row.end_time for row in runs}) == 3


@pytest.mark.parametrize(
    ("error", "status"), [(OSError, "FAILED"), (KeyboardInterrupt, "KILLED")]
)
def test_aborted_run_records_status_and_reraises(spark, tmp_path, error, status):
    log = RunLog(spark, str(tmp_path))
    with pytest.raises(error), log.start_run("site", "doomed"):
        raise error
    assert collect_sorted_rows(log.runs(), "status") == [(status,)]
