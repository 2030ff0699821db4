import pytest

from tests.builders import columns
from tests.compare import assert_rows_equal
from tripflow.sources.sinks import overwrite_table, replace_partitions
from tripflow.sources.storage import is_write_complete
from tripflow.sources.tables import read_if_present

TABLE_SCHEMA = {"value": "bigint", "month": "string"}


def test_overwrite_table_replaces_all_partitions_in_dynamic_mode(
    spark, tmp_path, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for value, month in enumerate(["2024-01", "2024-02"]):
        overwrite_table(
            columns(spark, value=[value], month=[month]), str(tmp_path), ["month"]
        )
    assert_rows_equal(
        read_if_present(spark, str(tmp_path), TABLE_SCHEMA), [(1, "2024-02")]
    )


def test_replace_partitions_creates_missing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_if_present(spark, path, TABLE_SCHEMA).isEmpty()
    replace_partitions(columns(spark, value=[1], month=["2024-01"]), path, ["month"])
    assert is_write_complete(spark, path)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_clears_only_listed_partitions_even_with_special_characters(
    spark, tmp_path, settings, mode
):
    settings({"spark.sql.sources.partitionOverwriteMode": mode})
    # Synthetic values that cover path traversal, glob expansion and SQL injection.
    unsafe_values = ["x/../..", "*", "2024-01') --"]
    path = str(tmp_path / "table")
    months = ["2024-01", "2024-02", *unsafe_values]
    df = columns(spark, value=list(range(len(months))), month=months)
    overwrite_table(df, path, ["month"])
    partitions_to_clear = [[month] for month in ("2024-02", "1999-01", *unsafe_values)]
    replace_partitions(df.limit(0), path, ["month"], partitions_to_clear)
    assert_rows_equal(read_if_present(spark, path, TABLE_SCHEMA), [(0, "2024-01")])
