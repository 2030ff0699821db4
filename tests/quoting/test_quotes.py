"""Test quote generation from requests, using models simple enough to verify by hand."""

import pytest

from tests.builders import make_df, make_known_routes, model, make_request, zone
from tests.compare import assert_rows_equal
from tripflow.models.serving import DURATION
from tripflow.quoting import quotes
from tripflow.quoting.scenarios import (
    coverage_by_origin,
    resolve_requests,
    to_scenarios,
    count_invalid_fields,
)
from tripflow.schemas import FEATURES, QUOTE_REQUESTS, ZONES

# Fare: $10 before noon, else $20, plus $5 on weekends. Duration: 30 min, negative on short routes.
FARE_MODEL = model(("hour", 11, 10.0, 20.0), ("is_weekend", 0, 0.0, 5.0))
DURATION_MODEL = model(("trip_distance", 1, -4.0, 30.0), target=DURATION)


@pytest.fixture(scope="module")
def zones(spark):
    return make_df(
        spark, [zone(1, "Harbour"), zone(2, "Market", "South"), zone(3, "Hill")], ZONES
    )


@pytest.fixture(scope="module")
def distances(spark):
    return make_known_routes(spark, {(1, 2): 10.0, (1, 3): 0.0})


@pytest.fixture(scope="module")
def ask(spark, zones, distances):
    return lambda *requests: to_scenarios(
        make_df(spark, requests, QUOTE_REQUESTS), zones, distances
    )


def test_valid_requests_are_converted_to_model_features(ask):
    scenarios_df = ask(
        make_request(
            1, pickup_hour=23, day_name="Domingo", month_num=12, fleet_name="Green"
        ),
        make_request(2, "Hill", "Hill"),
        make_request(3, "harbour"),
        make_request(4, pickup_hour=24),
    )
    assert_rows_equal(
        scenarios_df.select("request_id", *FEATURES),
        [(1, 1, 2, 10.0, 23, 1, 12, 1, 0), (2, 3, 3, 5.0, 8, 2, 1, 0, 1)],
    )


def test_invalid_fields_are_counted_as_missing_or_unknown(spark, zones):
    requests = [
        make_request(1),
        make_request(2, None),
        make_request(3, "Atlantis", month_num=0),
    ]
    report_df = count_invalid_fields(
        resolve_requests(make_df(spark, requests, QUOTE_REQUESTS), zones)
    )
    assert_rows_equal(
        report_df.filter("n_missing + n_unknown > 0"),
        [("origin_zone", 3, 1, 1, 1), ("month_num", 3, 0, 1, 0)],
    )


def test_coverage_counts_all_requests_and_distinct_missing_routes(ask):
    scenarios_df = ask(
        make_request(1),
        make_request(2, "Hill"),
        make_request(3, "Hill"),
        make_request(4, "Hill", "Hill"),
    )
    assert_rows_equal(
        coverage_by_origin(scenarios_df),
        [(1, "Harbour", 1, 0, 0.0, 0), (3, "Hill", 3, 3, 1.0, 2)],
    )


def test_quote_summary_uses_floored_predictions_and_handles_zero_distance(ask):
    summaries_df = quotes.build_quote_summaries(
        ask(make_request(1), make_request(2, destination="Hill")),
        FARE_MODEL,
        DURATION_MODEL,
    )
    assert_rows_equal(
        summaries_df,
        [
            (
                1,
                1,
                2,
                "North",
                "South",
                "Ene",
                16.0934,
                False,
                10.0,
                30.0,
                10 / 16.0934,
                32.1868,
            ),
            (2, 1, 3, "North", "North", "Ene", 0.0, False, 10.0, 1.0, 0.0, 0.0),
        ],
    )


def test_return_trip_uses_reverse_route_distance(ask, distances):
    round_trip_df = quotes.quotes_with_return_trip(
        ask(make_request(1, destination="Hill")), distances, FARE_MODEL, DURATION_MODEL
    )
    assert_rows_equal(
        round_trip_df, [(1, 1, 3, 0.0, False, 10.0, 1.0, 5.0, True, 10.0, 30.0)]
    )


def test_hourly_curve_flags_requested_hour(ask):
    curve_df = quotes.quotes_by_hour(
        ask(make_request(1, pickup_hour=12)), FARE_MODEL, DURATION_MODEL
    )
    assert_rows_equal(
        curve_df, [(1, h, 10.0 if h < 12 else 20.0, 30.0, h == 12) for h in range(24)]
    )


def test_weekday_curve_recomputes_weekend_flag_per_day(ask):
    curve_df = quotes.quotes_by_weekday(
        ask(make_request(1, day_name="Sábado")), FARE_MODEL, DURATION_MODEL
    )
    weekdays = [(label, 10.0, False) for label in ("Lun", "Mar", "Mié", "Jue", "Vie")]
    assert_rows_equal(
        curve_df.select("day_label", "fare", "is_requested"),
        [*weekdays, ("Sáb", 15.0, True), ("Dom", 15.0, False)],
    )


def test_compares_requested_hour_to_daily_average(ask):
    assert_rows_equal(
        quotes.compare_to_daily_average(
            ask(make_request(1)), FARE_MODEL, DURATION_MODEL
        ),
        [
            (1, "fare", 10.0, 15.0, "down", -5.0, -100 / 3, "good"),
            (1, "duration", 30.0, 30.0, "neutral", None, None, None),
        ],
    )


def test_min_max_fare_hours_break_rounded_fare_ties_by_earliest_hour(spark):
    fare_model = model(("hour", 5, 9.0, ("hour", 9, 7.004, ("hour", 20, 6.996, 9.004))))
    min_max_df = quotes.find_min_max_fare_hours(
        make_known_routes(spark, {(1, 2): 1.0}), fare_model, quotes.departure_features()
    )
    assert_rows_equal(min_max_df.drop("avg_fare"), [(1, 2, 6, 7.0, 0, 9.0)])
