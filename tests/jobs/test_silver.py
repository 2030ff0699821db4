from pathlib import Path

import pytest

from tests.builders import (
    get_parquet_mtimes,
    write_input_tables,
    trip,
    trips,
    write_parquet_file,
    zone,
)
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    get_executed_plan,
    collect_sorted_rows,
)
from tripflow.errors import CheckFailedError, MissingInputError, TableInUseError
from tripflow.jobs import silver
from tripflow.schemas import FLEET_MONTH_KEY, FLEETS, GREEN_TRIPS
from tripflow.sources.bronze import BronzeFolder, monthly_file_name
from tripflow.streaming.jobs import start_silver
from tripflow.streaming.sinks import Sink, finish
from tripflow.streaming.sources import read_trip_stream
from tripflow.tracking.reports import build_load_history
from tripflow.tracking.run_log import RunLog


@pytest.fixture
def bronze_dir(tmp_path) -> str:
    return write_input_tables(
        tmp_path / "bronze",
        yellow_trips=[trip(), trip(), trip(fare=0.0), trip(month="2024-02")],
        green_trips=[trip(fare=0.0)],
        zone_lookup=[zone(1, "Harbour")],
    )


def test_load_logs_datasets_and_their_cleaning_stats(spark, bronze_dir, lake):
    datasets = [("green", "2024-01"), ("green", "2024-09"), ("yellow", "2024-01")]
    write_parquet_file(
        Path(bronze_dir, monthly_file_name("green", "2024-09")), [], GREEN_TRIPS
    )
    silver_df = silver.load_silver(
        spark, bronze_dir, lake.silver_dir, lake.log_dir, datasets
    )
    assert_rows_equal(
        silver_df.select(*FLEET_MONTH_KEY, "puzone"),
        [("yellow", "2024-01", "Harbour")] * 2,
    )

    log = RunLog(spark, lake.log_dir)
    assert collect_sorted_rows(log.runs(), "run_name", "status") == [
        ("raw_to_silver_batch", "FINISHED")
    ]
    params = dict(collect_sorted_rows(log.params(), "param_key", "param_value"))
    assert params == {"datasets": str(datasets), "silver_path": lake.silver_dir}
    assert ("silver_total_rows", 2.0) in collect_sorted_rows(
        log.metrics(), "metric_key", "metric_value"
    )
    history_df = build_load_history(log.runs(), log.metrics())
    expected_stats = [(1.0, 0.0, 100.0), (0.0, 0.0, 0.0), (3.0, 2.0, 33.33)]
    assert_rows_equal(
        history_df.select(*FLEET_MONTH_KEY, "raw_count", "clean_count", "removed_pct"),
        [dataset + stats for dataset, stats in zip(datasets, expected_stats)],
    )


def test_load_overwrites_table_unless_keep_other_months_is_set(spark, bronze_dir, lake):
    folders = (bronze_dir, lake.silver_dir, lake.log_dir)
    february = [("yellow", "2024-02")]
    full_table = silver.load_silver(spark, *folders).toArrow()
    assert_tables_equal(
        silver.load_silver(spark, *folders, february, keep_other_months=True),
        full_table,
    )
    assert (
        collect_sorted_rows(
            silver.load_silver(spark, *folders, february), *FLEET_MONTH_KEY
        )
        == february
    )

    totals_df = (
        RunLog(spark, lake.log_dir).metrics().filter("metric_key = 'silver_total_rows'")
    )
    assert_rows_equal(totals_df.select("metric_value"), [(3.0,), (1.0,), (1.0,)])


def test_load_does_not_scan_silver_for_cleaning_stats(
    spark, bronze_dir, lake, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        silver,
        "_log_yields",
        lambda _, stats_df: plans.append(get_executed_plan(stats_df)),
    )
    silver.load_silver(spark, bronze_dir, lake.silver_dir, lake.log_dir)
    assert plans[0].count("FileScan") == len(FLEETS)


def test_load_with_missing_inputs_logs_failure_and_writes_no_table(
    spark, tmp_path, lake
):
    with pytest.raises(MissingInputError):
        silver.load_silver(
            spark, str(tmp_path / "absent"), lake.silver_dir, lake.log_dir
        )
    assert collect_sorted_rows(RunLog(spark, lake.log_dir).runs(), "status") == [
        ("FAILED",)
    ]
    assert not Path(lake.silver_dir).exists()


@pytest.mark.parametrize(
    ("datasets", "complaint"),
    [
        ([("yellow", "2024-01"), ("green", "2042-01")], "green_tripdata_2042-01"),
        ([], "no trip"),
    ],
)
def test_load_with_missing_datasets_leaves_silver_unchanged(
    spark, bronze_dir, lake, datasets, complaint
):
    silver.write_silver(trips(spark, [trip()]), lake.silver_dir)
    original_mtimes = get_parquet_mtimes(Path(lake.silver_dir))
    with pytest.raises(MissingInputError, match=complaint):
        silver.load_silver(spark, bronze_dir, lake.silver_dir, lake.log_dir, datasets)
    assert get_parquet_mtimes(Path(lake.silver_dir)) == original_mtimes
    assert collect_sorted_rows(RunLog(spark, lake.log_dir).runs(), "status") == [
        ("FAILED",)
    ]


def test_streaming_and_batch_writers_cannot_share_a_table(spark, bronze_dir, tmp_path):
    write_parquet_file(tmp_path / "hot" / "today.parquet", [trip()], GREEN_TRIPS)
    streaming_dir = str(tmp_path / "streamed")
    batch_dir = str(tmp_path / "loaded")

    def run_stream(target_dir: str) -> None:
        stream_df = read_trip_stream(spark, {"green": str(tmp_path / "hot")})
        sink = Sink(target_dir, str(tmp_path / "checkpoint"), until_caught_up=True)
        finish(start_silver(stream_df, sink, BronzeFolder(spark, bronze_dir).zones()))

    run_stream(streaming_dir)
    updates_df = trips(spark, [], [trip(fare=20.0)])
    for write_batch in (silver.reload_months, silver.write_silver):
        with pytest.raises(TableInUseError):
            write_batch(updates_df, streaming_dir)
    assert collect_sorted_rows(
        silver.read_silver(spark, streaming_dir), "fare_amount"
    ) == [(10.0,)]

    silver.write_silver(updates_df, batch_dir)
    with pytest.raises(TableInUseError):
        run_stream(batch_dir)
    assert collect_sorted_rows(silver.read_silver(spark, batch_dir), "fare_amount") == [
        (20.0,)
    ]


def test_reload_overwrites_adds_and_clears_only_affected_partitions(spark, tmp_path):
    initial_trips = [trip(month=month) for month in ("2024-01", "2024-02", "2024-03")]
    silver.write_silver(trips(spark, initial_trips[:1], initial_trips), str(tmp_path))
    unaffected_mtimes = get_parquet_mtimes(tmp_path / "fleet=green" / "month=2024-03")
    unaffected_mtimes |= get_parquet_mtimes(tmp_path / "fleet=yellow")

    updates = [
        trip(fare=20.0),
        trip(month="2024-02", fare=0.0),
        trip(month="2024-04", fare=40.0),
    ]
    expected_green = [
        ("green", "2024-01", 20.0),
        ("green", "2024-03", 10.0),
        ("green", "2024-04", 40.0),
    ]
    for _ in range(2):
        silver.reload_months(trips(spark, [], updates), str(tmp_path))
        silver_df = silver.read_silver(spark, str(tmp_path)).select(
            *FLEET_MONTH_KEY, "fare_amount"
        )
        assert_rows_equal(silver_df, [*expected_green, ("yellow", "2024-01", 10.0)])
    assert (
        len(unaffected_mtimes) == 2
        and get_parquet_mtimes(tmp_path).items() >= unaffected_mtimes.items()
    )


def test_reading_one_month_prunes_other_partitions(spark, tmp_path):
    silver.write_silver(
        trips(spark, [trip(), trip(month="2024-02")], [trip()]), str(tmp_path)
    )
    for path in get_parquet_mtimes(tmp_path):
        if "fleet=yellow/month=2024-01" not in path.as_posix():
            # Deliberately corrupt the file so that any attempt to read it fails.
            path.write_bytes(b"not Parquet")
    partition_df = silver.read_silver(spark, str(tmp_path), "yellow", "2024-01")
    assert collect_sorted_rows(partition_df, *FLEET_MONTH_KEY, "fare_amount") == [
        ("yellow", "2024-01", 10.0)
    ]
    assert silver.read_silver(spark, str(tmp_path), "yellow", "1999-01").isEmpty()


def test_log_cleaning_stats_preserves_previous_runs(spark, lake):
    for records in ([trip()], [trip(), trip(fare=0.0)]):
        silver.log_cleaning_stats(trips(spark, records), lake.log_dir)
    log = RunLog(spark, lake.log_dir)
    history_df = build_load_history(log.runs(), log.metrics())
    actual_df = history_df.select("load_no", "removed_pct", "previous_removed_pct")
    assert_rows_equal(actual_df, [(1, 0.0, None), (2, 50.0, 0.0)])


def test_quarantine_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    keep_rejected = silver.keep_rejected
    monkeypatch.setattr(
        silver, "keep_rejected", lambda *args: keep_rejected(*args).distinct()
    )
    raw_df = trips(spark, [trip(), trip(fare=0.0), trip(fare=0.0)])
    with pytest.raises(CheckFailedError, match="1 clean and 1 rejected of 3"):
        silver.quarantine(raw_df, str(tmp_path / "clean"), str(tmp_path / "rejected"))
