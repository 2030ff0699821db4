from tests.builders import INF, NAN, make_df, trip, trips, zone
from tests.compare import assert_rows_equal, assert_tables_equal, collect_column
from tests.odd_tables import EDGE_CASE_TRIPS
from tripflow.operators.cleaning import (
    CleaningRules,
    filter_clean_trips,
    keep_rejected,
    to_silver,
)
from tripflow.schemas import SILVER, ZONES


def test_cleaning_keeps_boundary_values_and_duplicates(spark):
    records = [
        trip(miles=0.18, fare=3.0, minutes=1, pu=-7, do=0),
        *[trip(miles=100.0, fare=600.0, minutes=300, pu=263, do=262)] * 2,
    ]
    assert filter_clean_trips(trips(spark, records, records)).count() == 6


def test_rejected_trips_list_all_failed_rules(spark):
    cases = [
        (trip(miles=0.1799), "distance"),
        (trip(miles=NAN, fare=INF), "distance,fare"),
        (trip(fare=None), "fare"),
        (trip(minutes=0.5), "duration"),
        (trip(minutes=0), "duration,time_order"),
        (trip(pickup=None), "duration,time_order"),
        (trip(pu=264), "pickup_zone"),
        (trip(do=None), "dropoff_zone,different_zones"),
        (trip(pu=2), "different_zones"),
    ]
    records, expected = zip(*cases)
    assert collect_column(keep_rejected(trips(spark, records)), "failed_rules") == list(
        expected
    )


def test_union_of_clean_and_rejected_trips_equals_input(spark):
    raw_df = trips(spark, EDGE_CASE_TRIPS, EDGE_CASE_TRIPS)
    assert_tables_equal(
        filter_clean_trips(raw_df).union(keep_rejected(raw_df).drop("failed_rules")),
        raw_df,
    )


def test_cleaning_bounds_are_configurable(spark):
    rules = CleaningRules(fare_usd=(0, INF), max_location_id=265)
    raw_df = trips(
        spark, [trip(fare=0.0), trip(fare=9e9, pu=265), trip(fare=NAN), trip(pu=266)]
    )
    assert collect_column(filter_clean_trips(raw_df, rules), "fare_amount") == [
        0.0,
        9e9,
    ]


def test_silver_keeps_trips_with_unmatched_zone_ids(spark):
    zones_df = make_df(spark, [zone(1, "N/A", None), zone(2, "Market")], ZONES)
    silver_df = to_silver(trips(spark, [trip(1, 2), trip(0, 1)]), zones_df)
    assert silver_df.dtypes == list(SILVER.items())
    assert_rows_equal(
        silver_df.select("puborough", "puzone", "doborough", "dozone"),
        [(None, "N/A", "North", "Market"), (None, None, None, "N/A")],
    )


def test_non_integer_or_overflowing_payment_type_becomes_null(spark):
    green_trips = [trip(payment_type=code) for code in (2.0, 2.5, NAN, INF, 3e9, None)]
    silver_df = to_silver(trips(spark, [], green_trips))
    assert collect_column(silver_df, "payment_type") == [
        2,
        None,
        None,
        None,
        None,
        None,
    ]
