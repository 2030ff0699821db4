from datetime import datetime, timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.builders import columns
from tests.compare import collect_column
from tripflow.functions.trips import (
    calendar_features,
    extract_date,
    trip_duration_minutes,
    per_km,
)

LAST_MOMENT_OF_1969 = datetime(1969, 12, 31, 23, 59, 59, 999_999)


def test_duration_truncates_both_timestamps_to_seconds(spark):
    expected_minutes = {
        (
            datetime(2024, 1, 1, 10, 0, 0, 900_000),
            datetime(2024, 1, 1, 10, 1, 0, 400_000),
        ): 1.0,
        (LAST_MOMENT_OF_1969, LAST_MOMENT_OF_1969 + timedelta(minutes=2)): 2.0,
        (datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 9, 59, 30)): -0.5,
        (datetime(2024, 1, 1, 10), None): None,
    }
    pickups, dropoffs = map(list, zip(*expected_minutes))
    df = columns(spark, pickup=pickups, dropoff=dropoffs)
    assert collect_column(df, trip_duration_minutes("pickup", "dropoff")) == list(
        expected_minutes.values()
    )


def test_duration_ignores_dst_in_session_time_zone(spark):
    df = columns(
        spark, pickup=[datetime(2024, 3, 31, 1)], dropoff=[datetime(2024, 3, 31, 4)]
    )
    assert collect_column(df, trip_duration_minutes("pickup", "dropoff")) == [180.0]


@settings(max_examples=5, deadline=None, database=None)
@given(times=st.lists(st.datetimes(), min_size=30, max_size=60))
@example(
    times=[
        LAST_MOMENT_OF_1969,
        datetime.min,
        datetime.max,
        datetime(2024, 3, 31, 2, 30),
    ]
)
def test_calendar_features_match_standard_library(spark, times):
    derived_columns = {"date": extract_date("time"), **calendar_features("time")}
    actual_rows = (
        columns(spark, time=times).withColumns(derived_columns).drop("time").collect()
    )
    assert list(map(tuple, actual_rows)) == [
        (t.date(), t.hour, t.isoweekday() % 7 + 1, t.month, int(t.isoweekday() > 5))
        for t in times
    ]


def test_per_km_returns_null_for_zero_distance(spark):
    df = columns(spark, fare=[16.0934, 5.0], trip_distance=[2.0, 0.0])
    assert collect_column(df, per_km("fare")) == [approx(5.0), None]
