from pathlib import Path

import pytest

from tests.builders import (
    get_parquet_mtimes,
    write_input_tables,
    make_df,
    trip,
    trips,
    zone,
)
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.odd_tables import EDGE_CASE_TABLES, make_valid_trips
from tripflow.errors import CheckFailedError, MissingInputError
from tripflow.jobs.gold import GOLD_TABLE_SPECS, build_gold, read_gold, write_gold
from tripflow.jobs.lakehouse import get_completed_stages, refresh_months, run_lakehouse
from tripflow.jobs.silver import load_silver, read_silver, write_silver
from tripflow.models.training import Boosting
from tripflow.operators.cleaning import filter_clean_trips
from tripflow.plans.gold_sql import SILVER_TO_GOLD
from tripflow.plans.training import lakehouse_end_to_end
from tripflow.schemas import ZONES
from tripflow.tracking.run_log import ETL_EXPERIMENT, GOLD_RUN, SILVER_RUN, RunLog


def test_inventory_covers_every_stage(spark, odd_dir):
    gold_counts = dict(
        collect_sorted_rows(run_sql(odd_dir, SILVER_TO_GOLD), "table_name", "n_rows")
    )
    n_raw = len(EDGE_CASE_TABLES["yellow_trips"]) + len(EDGE_CASE_TABLES["green_trips"])
    row_counts = {"bronze": n_raw, "silver": gold_counts["features"], **gold_counts}
    models = [
        ("xgb_fare", gold_counts["features"], 13, True),
        ("xgb_duration", gold_counts["features"], 5, True),
    ]

    inventory_df = lakehouse_end_to_end(spark, odd_dir, Boosting(trees=1, depth=2))
    assert_rows_equal(
        inventory_df.selectExpr(
            "artefact", "n_rows", "production_version", "mae_ratio > 0"
        ),
        [*((name, n_rows, None, None) for name, n_rows in row_counts.items()), *models],
    )


def test_missing_inputs_fail_before_any_write(spark, tmp_path, lake):
    with pytest.raises(MissingInputError):
        run_lakehouse(spark, str(tmp_path), lake)
    assert not any(tmp_path.iterdir())


def test_failed_stage_check_stops_pipeline(spark, tmp_path, lake):
    tables = {"yellow_trips": [trip(fare=0.0)], "zone_lookup": [zone(1, "Harbour")]}
    with pytest.raises(CheckFailedError, match="no trip passed cleaning"):
        run_lakehouse(spark, write_input_tables(tmp_path / "bronze", **tables), lake)
    assert not Path(lake.gold_dir).exists()


def test_skipping_load_requires_existing_silver_table(spark, odd_dir, lake):
    with pytest.raises(CheckFailedError, match="no silver table"):
        run_lakehouse(spark, odd_dir, lake, load=False)


def test_newer_input_invalidates_completed_stage(spark, odd_dir, lake):
    with pytest.raises(CheckFailedError, match="without xgb_duration, xgb_fare"):
        run_lakehouse(spark, odd_dir, lake, train=False)
    assert get_completed_stages(spark, lake) == [SILVER_RUN, GOLD_RUN]

    load_silver(spark, odd_dir, lake.silver_dir, lake.log_dir)
    assert get_completed_stages(spark, lake) == [SILVER_RUN]
    with RunLog(spark, lake.log_dir).start_run(ETL_EXPERIMENT, SILVER_RUN):
        assert get_completed_stages(spark, lake) == []


def test_refresh_matches_full_rebuild_without_reading_other_partitions(
    spark, tmp_path, lake
):
    yellow = make_valid_trips(300, seed=1)
    green = make_valid_trips(300, seed=2)
    zones_df = make_df(spark, [zone(1, "Harbour")], ZONES)
    write_silver(trips(spark, yellow, green), lake.silver_dir, zones_df)
    build_gold(spark, lake.silver_dir, lake.gold_dir, lake.log_dir)

    paths = [
        *get_parquet_mtimes(Path(lake.silver_dir)),
        *get_parquet_mtimes(Path(lake.gold_dir, "features")),
    ]
    original_contents = {
        path: path.read_bytes() for path in paths if "fleet=yellow" in path.parts
    }
    for path in original_contents:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not Parquet")
    updates = [
        trip(fare=99.0),
        trip(fare=0.0, month="2024-02"),
        *[trip(1, 77, month="2024-05")] * 5,
    ]
    for _ in range(2):
        refresh_months(
            trips(spark, [], updates), zones_df, lake.silver_dir, lake.gold_dir
        )
    for path, content in original_contents.items():
        path.write_bytes(content)

    march = [row for row in green if row["file_month"] == "2024-03"]
    expected_trips_df = filter_clean_trips(trips(spark, yellow, march + updates))
    for name in GOLD_TABLE_SPECS:
        rebuilt_df = write_gold(expected_trips_df, str(tmp_path / "rebuilt"), name)
        assert_tables_equal(read_gold(spark, lake.gold_dir, name), rebuilt_df)
    assert read_silver(spark, lake.silver_dir).count() == expected_trips_df.count()
    added_df = read_silver(spark, lake.silver_dir, month="2024-05")
    assert collect_sorted_rows(added_df, "puzone") == [("Harbour",)] * 5


def test_refresh_without_gold_fails_and_leaves_silver_unchanged(spark, lake):
    write_silver(trips(spark, [trip()]), lake.silver_dir)
    original_mtimes = get_parquet_mtimes(Path(lake.silver_dir))
    zones_df = make_df(spark, [], ZONES)
    with pytest.raises(MissingInputError, match="build the table first"):
        refresh_months(
            trips(spark, [trip(fare=20.0)]), zones_df, lake.silver_dir, lake.gold_dir
        )
    assert get_parquet_mtimes(Path(lake.silver_dir)) == original_mtimes
