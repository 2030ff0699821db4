"""Helpers for order-insensitive row comparison, with a tolerance for floats."""

import math
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tripflow.schemas import INPUT_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``.

    The tables are loaded first. Parquet statistics exclude NaN, so when querying the files directly
    DuckDB would skip a range filter that only NaN values fail.
    """
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for name in INPUT_TABLES:
            if name in sql:
                path = Path(data_dir, f"{name}.parquet")
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only ``columns``."""
    if columns:
        table = table.select(list(columns))
    table = _to_arrow(table)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_column(df: DataFrame, column: Column | str) -> list:
    """Collect one column's values, preserving row order."""
    return df.select(column).toArrow().column(0).to_pylist()


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: list[tuple], tolerance=1e-9
) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_rows = collect_sorted_rows(actual)
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual_rows, sorted(expected, key=_sort_key)):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance=1e-9
):
    """Assert that the column names, column types and rows match."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert_rows_equal(actual, collect_sorted_rows(expected), tolerance)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def _get_column_types(table: pa.Table) -> list[tuple]:
    def normalize_type(dtype: pa.DataType):
        return (
            [normalize_type(dtype.value_type)]
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Order by exact values, then by floats at reduced precision to ignore rounding error."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value * math.pi + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(
            _close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
