"""Test job output when tasks fail partway and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext

from tests.builders import trips
from tests.compare import assert_tables_equal
from tests.odd_tables import EDGE_CASE_TABLES
from tripflow.jobs.silver import (
    read_silver,
    log_cleaning_stats,
    reload_months,
    write_silver,
)
from tripflow.operators.cleaning import to_silver
from tripflow.operators.quality import cleaning_yield
from tripflow.schemas import FLEET_MONTH_KEY
from tripflow.sources.layout import write_balanced


@pytest.fixture(scope="module")
def steady(spark):
    return trips(
        spark, EDGE_CASE_TABLES["yellow_trips"], EDGE_CASE_TABLES["green_trips"]
    ).coalesce(2)


@pytest.fixture(scope="module")
def flaky(steady):
    """Wrap ``steady`` so that each task fails its first attempt after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return steady.mapInArrow(fail_first_attempt, steady.schema)


def test_write_silver_excludes_rows_from_failed_attempts(spark, lake, steady, flaky):
    write_silver(flaky, lake.silver_dir)
    assert_tables_equal(read_silver(spark, lake.silver_dir), to_silver(steady))


def test_reload_months_excludes_rows_from_failed_attempts(spark, lake, steady, flaky):
    write_silver(steady, lake.silver_dir)
    reload_months(flaky, lake.silver_dir)
    assert_tables_equal(read_silver(spark, lake.silver_dir), to_silver(steady))


def test_write_balanced_does_not_drop_or_duplicate_rows_on_retry(
    spark, lake, steady, flaky
):
    write_balanced(to_silver(flaky), lake.silver_dir, FLEET_MONTH_KEY)
    assert_tables_equal(read_silver(spark, lake.silver_dir), to_silver(steady))


def test_logged_counts_exclude_failed_attempts(lake, steady, flaky):
    assert_tables_equal(log_cleaning_stats(flaky, lake.log_dir), cleaning_yield(steady))
