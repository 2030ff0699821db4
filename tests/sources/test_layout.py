import pyarrow.parquet as pq
import pytest

from tests.builders import get_parquet_mtimes
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tripflow.plans.silver import balance_table_files
from tripflow.plans.silver_sql import TRIPS_BY_FLEET_MONTH
from tripflow.sources.layout import describe_layout, write_balanced
from tripflow.sources.tables import read_parquet


@pytest.fixture(scope="module")
def uneven(spark):
    """Return a DataFrame with 9:1 partition skew, where half the larger partition is duplicates."""
    return spark.range(20_000, numPartitions=2).selectExpr(
        "if(id < 9000, 0, id) AS value", "if(id < 18000, 'large', 'small') AS part"
    )


@pytest.mark.parametrize("partition_by", [["part"], []])
def test_files_are_balanced_despite_skew_and_duplicates(
    spark, tmp_path, uneven, partition_by
):
    table_path = str(tmp_path / "table")
    write_balanced(uneven, table_path, partition_by, max_rows_per_file=2000)
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in get_parquet_mtimes(tmp_path)
    ]
    assert rows_per_file == pytest.approx([2000] * 10, rel=0.1)
    assert_tables_equal(read_parquet(spark, table_path, dict(uneven.dtypes)), uneven)

    layout_df = describe_layout(spark, table_path, partition_by)
    expected_partitions = [("part=large", 9, 18_000), ("part=small", 1, 2000)]
    expected = expected_partitions if partition_by else [("", 10, 20_000)]
    assert_rows_equal(layout_df.select("partition_name", "n_files", "n_rows"), expected)


def test_report_row_counts_match_cleaned_trips(spark, odd_dir):
    counts = run_sql(odd_dir, TRIPS_BY_FLEET_MONTH).to_pylist()
    expected_silver = [
        ("silver", "fleet={fleet}/month={month}".format(**row), row["n_trips"])
        for row in counts
    ]
    report_df = balance_table_files(spark, odd_dir).select(
        "table_name", "partition_name", "n_rows"
    )
    assert_rows_equal(
        report_df,
        [*expected_silver, ("features", "", sum(row["n_trips"] for row in counts))],
    )


def test_report_is_empty_for_empty_tables(spark, idle_dir):
    assert balance_table_files(spark, idle_dir).isEmpty()
