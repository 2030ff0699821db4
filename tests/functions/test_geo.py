import math

import pytest

from tests.builders import INF, NAN, make_df
from tests.compare import collect_column
from tripflow.functions.geo import EARTH_RADIUS_MILES, haversine_miles

COORDINATES_SCHEMA = dict.fromkeys(["lat1", "lon1", "lat2", "lon2"], "double")
MILES_PER_DEGREE = EARTH_RADIUS_MILES * math.pi / 180


def compute_distances(spark, *coordinates: tuple) -> list:
    df = make_df(
        spark,
        [dict(zip(COORDINATES_SCHEMA, row)) for row in coordinates],
        COORDINATES_SCHEMA,
    )
    return collect_column(df, haversine_miles(*COORDINATES_SCHEMA))


def test_haversine_matches_known_arc_lengths(spark):
    arc_degrees = {
        (10.0, 20.0, 10.0, 20.0): 0,
        (10.0, 20.0, 11.0, 20.0): 1,
        (11.0, 20.0, 10.0, 20.0): 1,
        (0.0, 179.0, 0.0, -179.0): 2,
        (80.0, 0.0, 100.0, 0.0): 20,
    }
    expected = [angle * MILES_PER_DEGREE for angle in arc_degrees.values()]
    assert compute_distances(spark, *arc_degrees) == pytest.approx(expected)


def test_antipodal_distance_is_half_the_circumference(spark):
    antipodes = [(lat / 7, 11.3, -lat / 7, -168.7) for lat in range(600)]
    assert compute_distances(spark, *antipodes) == pytest.approx(
        [180 * MILES_PER_DEGREE] * 600
    )


def test_null_or_non_finite_coordinate_returns_null(spark):
    invalid_coordinates = [
        tuple(invalid_value if index == invalid_index else 1.0 for index in range(4))
        for invalid_value in (None, NAN, INF, -INF)
        for invalid_index in range(4)
    ]
    assert set(compute_distances(spark, *invalid_coordinates)) == {None}
