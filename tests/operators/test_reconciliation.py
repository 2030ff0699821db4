from tests.builders import trip, trips
from tests.compare import assert_rows_equal
from tripflow.operators.reconciliation import delivery_changes, overcounted_trips


def test_overcount_includes_each_duplicate_and_each_reversed_trip_once(spark):
    records = [
        trip(minutes=5),
        *[trip(minutes=6)] * 3,
        *[trip(minutes=7, fare=20.0), trip(minutes=7, fare=-20.0)] * 2,
        trip(minutes=5, fare=-11.0),
    ]
    assert_rows_equal(
        overcounted_trips(trips(spark, records)),
        [("yellow", "2024-01", 6, 3, 1, 80.0, 60.0)],
    )


def test_delivery_changes_compares_only_delivered_partitions(spark):
    unchanged, updated, deleted = (trip(minutes=minutes) for minutes in (5, 6, 7))
    existing = [
        unchanged,
        unchanged,
        updated,
        deleted,
        trip(month="2024-02"),
        trip(month="2024-03"),
    ]
    january_trips = [unchanged, {**updated, "fare_amount": 12.0}, trip(minutes=8)]
    incoming = [*january_trips, trip(month="2024-03", fare=0.0), trip(month="2024-04")]
    changes_df = delivery_changes(
        trips(spark, [unchanged], existing), trips(spark, [], incoming)
    )
    assert_rows_equal(
        changes_df,
        [
            ("green", "2024-01", 4, 3, 1, 1, 2, 1),
            ("green", "2024-03", 1, 0, 0, 0, 1, 0),
            ("green", "2024-04", 0, 1, 0, 0, 0, 1),
        ],
    )
