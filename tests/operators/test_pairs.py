from tests.builders import columns, make_known_routes, trip, trips
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.odd_tables import make_valid_trips
from tripflow.operators import pairs


def test_pair_means_require_five_trips_per_direction_across_fleets(spark):
    yellow_trips = [trip(1, 2, miles=1.0)] * 3 + [trip(2, 1)] * 4
    means_df = pairs.pair_means(
        trips(spark, yellow_trips, [trip(1, 2, miles=6.0, month="2024-02")] * 2)
    )
    assert_rows_equal(means_df, [(1, 2, 3.0, 10.0, 10.0, 5)])


def test_means_from_monthly_totals_equal_means_from_trips(spark):
    trips_df = trips(spark, make_valid_trips(300, seed=4), make_valid_trips(50, seed=5))
    assert_tables_equal(
        pairs.means_from_totals(pairs.pair_totals(trips_df)), pairs.pair_means(trips_df)
    )


def test_busiest_pairs_break_ties_by_zone_id(spark):
    records = [trip(9, 1)] * 3 + [trip(2, 8), trip(2, 3), trip(3, 1)] * 2
    busiest_df = pairs.busiest_pairs(
        pairs.pair_means(trips(spark, records), min_trips=1), n=3
    )
    assert [row[:3] for row in busiest_df.collect()] == [
        (1, 9, 1),
        (2, 2, 3),
        (3, 2, 8),
    ]


def test_observed_distance_equal_to_default_is_not_flagged_as_estimated(spark):
    routes_df = columns(spark, pulocationid=[1, 2], dolocationid=[2, 1])
    distances_df = pairs.route_distances(make_known_routes(spark, {(1, 2): 5.0}))
    assert_rows_equal(
        pairs.with_route_distance(routes_df, distances_df),
        [(1, 2, 5.0, False), (2, 1, 5.0, True)],
    )


def test_forecast_uses_all_prior_months_and_excludes_current_month(spark):
    records = [
        *[trip(fare=10.0, month="2023-11")] * 4,
        trip(fare=20.0, month="2023-12"),
        trip(fare=15.0, minutes=12, month="2024-03"),
        trip(pu=7, month="2024-03"),
    ]
    assert_rows_equal(
        pairs.forecast_from_earlier_months(trips(spark, records)),
        [
            ("2023-11", 4, 0, None, None),
            ("2023-12", 1, 0, None, None),
            ("2024-03", 2, 1, 3.0, 2.0),
        ],
    )
