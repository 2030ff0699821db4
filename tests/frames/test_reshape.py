import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_tables_equal
from tripflow.frames.reshape import first_per_group, with_row_number


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data: a hot key with a third of the rows, a null key and many small groups."""
    return spark.range(3000, numPartitions=4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 100) END AS name",
        "id",
        "if(id % 7 = 0, NULL, id * 1.5D) AS amount",
    )


def test_range_partitioned_row_number_matches_window_functions(rows, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_number(
        rows, ["name"], [F.desc("id")], "number", {"before": "amount"}
    )
    window = Window.partitionBy("name").orderBy(F.desc("id"))
    expected_columns = {
        "number": F.row_number().over(window).cast("bigint"),
        "before": F.lag("amount").over(window),
    }
    assert_tables_equal(numbered_df, rows.withColumns(expected_columns))


def test_first_per_group_preserves_nulls(rows):
    first_rows_df = first_per_group(rows, ["name"], [F.asc("id")])
    assert first_rows_df.count() == 102
    assert_rows_equal(
        first_rows_df.filter("id < 2"), [("hot", 0, None), (None, 1, 1.5)]
    )
