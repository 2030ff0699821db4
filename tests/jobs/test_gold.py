from unittest.mock import patch

import pytest

from tests.builders import NAN, trip, trips
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    get_executed_plan,
    collect_sorted_rows,
)
from tripflow.errors import MissingInputError
from tripflow.frames.typed import conform_to_schema
from tripflow.jobs.gold import (
    build_gold,
    build_pair_table,
    merge_delivery,
    read_gold,
    write_gold,
)
from tripflow.jobs.silver import read_silver, write_silver
from tripflow.operators.pairs import pair_means
from tripflow.schemas import FLEET_MONTH_KEY, ZONE_PAIR_KEY, SILVER
from tripflow.sources.sinks import overwrite_table
from tripflow.tracking.run_log import RunLog


def test_build_gold_is_idempotent_and_logs_each_run(spark, lake):
    write_silver(trips(spark, [trip()] * 5, [trip(3, 4, fare=30.0)]), lake.silver_dir)
    for _ in range(2):
        assert_rows_equal(
            build_gold(spark, lake.silver_dir, lake.gold_dir, lake.log_dir),
            [
                ("features", 6, 6, 80.0, 12.0, 60.0),
                ("dist_media", 1, 5, 50.0, 10.0, 50.0),
                ("agg_hourly", 2, 6, 80.0, 12.0, 60.0),
            ],
        )
    log = RunLog(spark, lake.log_dir)
    assert (
        collect_sorted_rows(log.metrics(), "metric_key", "metric_value")
        == [("gold_features_rows", 6.0)] * 2
    )
    assert (f"{lake.gold_dir}/dist_media",) in collect_sorted_rows(
        log.params(), "param_value"
    )


@pytest.mark.parametrize("copies", [0, 3])
def test_build_gold_reads_features_once_for_metrics_and_totals(spark, lake, copies):
    raw_df = trips(spark, [trip(), trip(pu=None), trip(fare=NAN)] * copies)
    overwrite_table(conform_to_schema(raw_df, SILVER), lake.silver_dir, FLEET_MONTH_KEY)
    with patch("tripflow.jobs.gold.read_gold", wraps=read_gold) as read_gold_spy:
        totals_df = build_gold(spark, lake.silver_dir, lake.gold_dir, lake.log_dir)
    assert [call.args[2] for call in read_gold_spy.call_args_list].count(
        "features"
    ) == 1
    assert "FileScan" not in get_executed_plan(totals_df)
    assert ("features", copies) in collect_sorted_rows(
        totals_df, "table_name", "n_rows"
    )
    metrics = collect_sorted_rows(
        RunLog(spark, lake.log_dir).metrics(), "metric_key", "metric_value"
    )
    assert metrics == [("gold_features_rows", copies)]


def test_merge_upserts_and_deletes_pairs_idempotently(spark, lake):
    yellow = [trip(1, 2), trip(3, 4), trip(5, 6), trip(7, 8)] * 4
    green = [trip(1, 2), trip(3, 4), trip(7, 8, month="2024-02")]
    initial_df = build_pair_table(trips(spark, yellow, green), lake.gold_dir)
    assert collect_sorted_rows(initial_df, *ZONE_PAIR_KEY) == [(1, 2), (3, 4), (7, 8)]

    updates = [
        trip(1, 2, fare=20.0),
        trip(5, 6, month="2024-05"),
        trip(fare=0.0, month="2024-02"),
    ]
    for _ in range(2):
        merged_df = merge_delivery(trips(spark, [], updates), lake.gold_dir)
        assert_rows_equal(
            merged_df, [(1, 2, 2.0, 12.0, 10.0, 5), (5, 6, 2.0, 10.0, 10.0, 5)]
        )


@pytest.mark.parametrize(
    "steps", [["gold"], ["pair table", "gold"], ["pair table", "one table"]]
)
def test_merge_matches_full_rebuild_regardless_of_last_writer(spark, lake, steps):
    january = [trip(1, 2)] * 5
    february = [trip(3, 4, month="2024-02")] * 5
    write_silver(trips(spark, january + february, january), lake.silver_dir)
    silver_df = read_silver(spark, lake.silver_dir)
    builders = {
        "pair table": lambda: build_pair_table(trips(spark, january), lake.gold_dir),
        "gold": lambda: build_gold(spark, lake.silver_dir, lake.gold_dir, lake.log_dir),
        "one table": lambda: write_gold(silver_df, lake.gold_dir, "dist_media"),
    }
    for step in steps:
        builders[step]()
    updates = [trip(1, 2, fare=40.0)]
    merged_df = merge_delivery(trips(spark, [], updates), lake.gold_dir)
    assert_tables_equal(
        merged_df, pair_means(trips(spark, january + february, updates))
    )


def test_merge_requires_existing_pair_table(spark, lake):
    with pytest.raises(MissingInputError, match="build the table first"):
        merge_delivery(trips(spark, [trip()]), lake.gold_dir)
