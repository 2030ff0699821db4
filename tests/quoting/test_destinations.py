import pytest

from tests.builders import (
    make_df,
    make_known_routes,
    model,
    make_request,
    make_step_tree,
    zone,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tripflow.quoting import destinations
from tripflow.quoting.quotes import departure_features
from tripflow.quoting.scenarios import to_scenarios
from tripflow.schemas import ZONE_PAIR_KEY, QUOTE_REQUESTS, ZONES

# Zones 2 and 3 are below the minimum fare, and zones 5 to 8 differ by less than a cent.
FARE_BY_DESTINATION = {
    1: 50.0,
    2: 2.0,
    3: 1.0,
    4: 4.0,
    5: 7.004,
    6: 7.002,
    7: 6.998,
    8: 6.996,
    9: 30.0,
}
FARE_MODEL = model(make_step_tree("dolocationid", FARE_BY_DESTINATION))


@pytest.fixture(scope="module")
def zones(spark):
    boroughs = {1: "Island", 8: "South", 9: "South", 4: None}
    return make_df(
        spark,
        [zone(n, f"Zone {n}", boroughs.get(n, "North")) for n in FARE_BY_DESTINATION],
        ZONES,
    )


@pytest.fixture(scope="module")
def distances(spark):
    return make_known_routes(spark, {(1, 9): 12.345})


@pytest.mark.parametrize("zones_per_block", [2, 300])
def test_top_destinations_rank_by_rounded_fare_and_break_ties_by_id(
    spark, zones, distances, zones_per_block
):
    filters = [None, "All boroughs", "South", "Island", "Atlantis"]
    requests = [
        make_request(n, "Zone 1", "Zone 2", borough_filter=f)
        for n, f in enumerate(filters)
    ]
    scenarios_df = to_scenarios(
        make_df(spark, requests, QUOTE_REQUESTS), zones, distances
    )
    candidates_df = destinations.build_candidate_routes(
        zones, distances, zones_per_block
    )
    assert collect_sorted_rows(candidates_df, *ZONE_PAIR_KEY) == [
        (a, b) for a in FARE_BY_DESTINATION for b in FARE_BY_DESTINATION if a != b
    ]

    result_df = destinations.with_top_destinations(
        scenarios_df, candidates_df, FARE_MODEL
    )
    unfiltered_ids = [2, 3, 4, 5, 6], [9, 5, 6, 7, 8]
    assert_rows_equal(
        result_df.select("request_id", "cheapest_ids", "priciest_ids"),
        [
            (0, *unfiltered_ids),
            (1, *unfiltered_ids),
            (2, [8, 9], [9, 8]),
            (3, [], []),
            (4, [], []),
        ],
    )


def test_requests_with_same_origin_and_time_each_get_a_ranking(spark, zones, distances):
    requests = [
        make_request(1, "Zone 1", "Zone 2"),
        make_request(2, "Zone 1", "Zone 7"),
    ]
    scenarios_df = to_scenarios(
        make_df(spark, requests, QUOTE_REQUESTS), zones, distances
    )
    candidates_df = destinations.build_candidate_routes(zones, distances)
    expected_rows = [
        ("cheapest", 1, 2, "Zone 2", "North", 5.0, 5.0, 3.0),
        ("priciest", 1, 9, "Zone 9", "South", 12.345, 12.35, 30.0),
    ]
    assert_rows_equal(
        destinations.rank_for_requests(
            scenarios_df, candidates_df, zones, FARE_MODEL, places=1
        ),
        [(request_id, *row) for request_id in (1, 2) for row in expected_rows],
    )


def test_chart_is_scaled_to_highest_listed_fare(zones, distances):
    candidates_df = destinations.build_candidate_routes(zones, distances)
    charts_df = destinations.rank_for_origins(
        candidates_df, zones, FARE_MODEL, departure_features(), places=2
    )
    assert_rows_equal(
        charts_df.filter("pulocationid = 2").drop("pulocationid"),
        [
            ("cheapest", 1, 3, "Zone 3", 3.0, "$3.00", 4.0),
            ("cheapest", 2, 4, "Zone 4", 4.0, "$4.00", 4.0),
            ("priciest", 1, 1, "Zone 1", 50.0, "$50.00", 50.0),
            ("priciest", 2, 9, "Zone 9", 30.0, "$30.00", 50.0),
        ],
    )
