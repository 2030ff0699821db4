from datetime import datetime

import pytest

from tests.builders import INF, NAN, make_df, trip, trips
from tests.compare import assert_rows_equal
from tripflow.errors import SchemaError
from tripflow.operators import quality
from tripflow.schemas import YELLOW


def test_cleaning_yield_includes_files_without_clean_trips(spark):
    raw_df = trips(spark, [trip(), trip(), trip(fare=0.0)], [trip(miles=None)])
    assert_rows_equal(
        quality.cleaning_yield(raw_df),
        [("yellow", "2024-01", 3, 2, 33.33), ("green", "2024-01", 1, 0, 100.0)],
    )


def test_exclusive_failure_counts_omit_trips_failing_multiple_rules(spark):
    raw_df = trips(spark, [trip(), trip(fare=0.0), trip(fare=0.0, miles=0.0)])
    counts_by_rule = {
        row.rule_name: row[3:] for row in quality.failures_by_rule(raw_df).collect()
    }
    assert counts_by_rule.pop("fare") == (3, 2, 1)
    assert counts_by_rule.pop("distance") == (3, 1, 0)
    assert list(counts_by_rule.values()) == [(3, 0, 0)] * 5


def test_distinguishes_late_and_future_dated_trips_across_years(spark):
    pickups = [datetime(2024, 1, 31, 23, 59)] * 2 + [
        datetime(2023, 11, 30),
        datetime(2025, 2, 1),
    ]
    audit_df = quality.pickup_months_per_file(
        trips(spark, [trip(pickup=time) for time in pickups])
    )
    assert_rows_equal(
        audit_df.drop("fleet", "month"),
        [("2024-01", 0, 2, 0.5), ("2023-11", 2, 1, 0.25), ("2025-02", -13, 1, 0.25)],
    )


def test_profile_distinguishes_null_from_nan_and_uses_finite_min_max(spark):
    records = [
        trip(fare=fare, store_and_fwd_flag="") for fare in (-4.0, 9.0, NAN, INF, None)
    ]
    profile_df = quality.profile_columns(make_df(spark, records, YELLOW.schema), YELLOW)
    stats_by_column = {row.column_name: row[3:] for row in profile_df.collect()}
    assert len(stats_by_column) == 19
    assert stats_by_column["fare_amount"] == (5, 1, 1, -4.0, 9.0)
    assert stats_by_column["store_and_fwd_flag"] == (5, 0, 0, None, None)
    assert stats_by_column["airport_fee"] == (5, 5, 0, None, None)


def test_profile_raises_schema_error_for_missing_column(spark):
    with pytest.raises(SchemaError, match="mta_tax"):
        quality.profile_columns(
            make_df(spark, [], YELLOW.schema).drop("mta_tax"), YELLOW
        )
