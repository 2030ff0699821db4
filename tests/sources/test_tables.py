from tests.builders import trip, trips
from tests.compare import assert_rows_equal, get_executed_plan
from tripflow.jobs.silver import write_silver
from tripflow.schemas import FLEET_MONTH_KEY
from tripflow.sources import tables
from tripflow.sources.tables import read_parquet, count_rows_per_partition


def test_partition_counts_include_duplicates_and_special_values(spark, tmp_path):
    rows_per_month = {"2024-01": 5, "007": 1, "a/b=c": 2, None: 3}
    yellow_trips = [
        trip(month=month)
        for month, n_rows in rows_per_month.items()
        for _ in range(n_rows)
    ]
    write_silver(trips(spark, yellow_trips, [trip()]).repartition(3), str(tmp_path))
    assert_rows_equal(
        count_rows_per_partition(spark, str(tmp_path), FLEET_MONTH_KEY),
        [
            ("green", "2024-01", 1),
            *(("yellow", *entry) for entry in rows_per_month.items()),
        ],
    )


def test_empty_table_has_no_partitions(spark, tmp_path):
    write_silver(trips(spark, [trip(fare=0.0)]), str(tmp_path))
    assert_rows_equal(
        count_rows_per_partition(spark, str(tmp_path), FLEET_MONTH_KEY), []
    )


def test_counts_use_aggregate_pushdown_without_changing_session_config(
    spark, tmp_path, settings, monkeypatch
):
    captured_dfs = []

    def spy_read_parquet(*args):
        captured_dfs.append(read_parquet(*args))
        return captured_dfs[-1]

    write_silver(trips(spark, [trip()]), str(tmp_path))
    monkeypatch.setattr(tables, "read_parquet", spy_read_parquet)
    settings({"spark.sql.shuffle.partitions": "3"})
    original_conf = spark.conf.getAll
    count_rows_per_partition(spark, str(tmp_path), FLEET_MONTH_KEY)
    assert "PushedAggregation: [COUNT(*)]" in get_executed_plan(
        captured_dfs[0].groupBy(*FLEET_MONTH_KEY).count()
    )
    assert captured_dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
