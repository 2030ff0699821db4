"""Synthetic input tables covering the edge cases that their schemas allow."""

import random
from datetime import datetime, timedelta

from tests.builders import (
    INF,
    MONDAY_MORNING,
    NAN,
    make_metric,
    make_request,
    run,
    make_step_tree,
    make_tree_nodes,
    trip,
    version,
    zone,
)
from tripflow.functions.labels import DAY_NAMES
from tripflow.schemas import GPS_TRIPS

ZONES = [
    zone(1, "Harbour"),
    zone(2, "Market"),
    zone(3, "Twin", None),
    zone(4, "Twin", "South"),
    zone(5, None, "N/A"),
    zone(6, "", ""),
    zone(7, "harbour", "All boroughs"),
    zone(8, ' Quay "Ö", pier \\ 🚕 and a name too long for a label ', "north"),
    *(zone(zone_id, f"Field {zone_id}", "South") for zone_id in range(9, 22)),
    zone(-1, "Below zero", "Über"),
    zone(264, "N/A", "Unknown"),
    zone(2**40, "Far away"),
]

VERSIONS = [
    version("xgb_fare", 1, "Production", "t1a"),
    version("xgb_fare", 9, "None", "t2a"),
    version("xgb_fare", 10, "Production", "t2b"),
    version("xgb_fare", 12, "Archived"),
    version("xgb_duration", 3, "Production", "t2c"),
    version("xgb_duration", 4, "Staging", "gone"),
    version("XGB_FARE", 1, "production", "t2a"),
]

# This tree has 41 leaves, so its leaf bitmask spans more than one word.
_DISTANCE_TREE = make_step_tree(
    "trip_distance", {step / 4 + 0.01: step * 0.731 for step in range(41)}
)
_TIME_TREE = (
    "hour",
    8,
    ("is_weekend", 0, 0.513, -2.0),
    ("day_of_week", 3, 1.207, 0.001),
)
_LOCATION_TREE = (
    "dolocationid",
    11,
    ("pulocationid", 1, 0.0, 0.003),
    ("fleet_int", 0, -1.0, 0.4),
)
NODES = [
    *make_tree_nodes(12.0, model_name="xgb_fare", model_version=1),
    *make_tree_nodes(
        _DISTANCE_TREE, weight=0.5, model_name="xgb_fare", model_version=9
    ),
    *make_tree_nodes(
        _DISTANCE_TREE,
        _TIME_TREE,
        _LOCATION_TREE,
        model_name="xgb_fare",
        model_version=10,
    ),
    *make_tree_nodes(
        _TIME_TREE, _DISTANCE_TREE, -0.5, model_name="xgb_duration", model_version=3
    ),
    *make_tree_nodes(7.0, model_name="xgb_duration", model_version=77),
]

EDGE_CASE_TRIPS = [
    *(
        trip(miles=miles)
        for miles in (0.18, 0.1799, 100.0, 100.01, 0.0, -1.0, NAN, INF, None)
    ),
    *(trip(fare=fare) for fare in (3.0, 2.99, 600.0, 600.01, -10.0, NAN, -INF, None)),
    *(trip(minutes=minutes) for minutes in (1, 0.99, 300, 300.02, 0, -5, None)),
    *(trip(pu=zone_id) for zone_id in (0, -1, -(2**52), 263, 264, 2**40, 2, None)),
    *(trip(do=zone_id) for zone_id in (0, 263, 264, None)),
    trip(pu=264, do=265),
    trip(pickup=None),
    trip(pickup=datetime(2024, 1, 15, 10, 0, 0, 900_000), minutes=59.5 / 60),
    trip(pickup=datetime(1969, 12, 31, 23, 59, 59, 500_000), minutes=1),
    trip(pickup=datetime(1901, 2, 3, 4, 5, 6, 7)),
    trip(pickup=datetime(2098, 12, 31, 23, 59)),
    # This timestamp falls in the DST gap of the test session's time zone.
    trip(pickup=datetime(2024, 3, 31, 2, 30), minutes=45),
    trip(month="2022-12", fare=0.0),
    trip(pu=None, do=None, miles=None, fare=None, pickup=None),
    trip(payment_type=2**40, vendorid=6, store_and_fwd_flag="", total_amount=NAN),
]


def make_valid_trips(n: int, seed: int) -> list[dict]:
    """Generate valid trips among eight zones over three months, priced mostly by distance."""
    rng = random.Random(seed)

    def make_random_trip() -> dict:
        pickup = datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(90 * 86_400))
        miles = round(rng.uniform(0.5, 9), 4)
        fare = 3 + 2.5 * miles + rng.random()
        minutes = 2 + 3 * miles + rng.random()
        return trip(
            *rng.sample(range(1, 9), 2), miles, fare, minutes, pickup, f"{pickup:%Y-%m}"
        )

    return [make_random_trip() for _ in range(n)]


def _make_requests() -> list[dict]:
    cases = [
        *[{}] * 10,
        *(
            {"origin": name}
            for name in ("Twin", "", "harbour", "Harbour ", "Market", "N/A", None)
        ),
        *({"destination": name} for name in ("Twin", "Far away", "Nowhere", None)),
        *({"pickup_hour": hour} for hour in (0, 23, 24, -1, None)),
        *({"day_name": name} for name in (*DAY_NAMES, "Sabado", "lunes", None)),
        *({"month_num": month} for month in (0, 12, 13, None)),
        *({"fleet_name": name} for name in ("Green", "green", None)),
        *(
            {"borough_filter": name}
            for name in ("All boroughs", "North", "South", "N/A", "", "?")
        ),
        {"origin": "Below zero", "borough_filter": "Über"},
        {"origin": None, "day_name": "?"},
    ]
    return [
        make_request(i * 3, **overrides) for i, overrides in enumerate(cases, start=-2)
    ]


def _make_gps_trips() -> list[dict]:
    endpoints = [
        (48.10, 11.50, 48.15, 11.60),
        (48.10, 11.50, 48.10, 11.50),
        (48.10, 11.50, -48.10, -168.50),
        (0.0, 0.0, 0.0, 0.5),
        (131.90, 191.50, 48.15, 11.60),
        *((48.10, 11.50, 48.15, invalid) for invalid in (None, NAN, INF)),
    ]
    meter_readings = [(MONDAY_MORNING, miles) for miles in (7.5, 0.0, NAN, None)] + [
        (None, 7.5)
    ]
    rows = [
        (pickup, *coords, miles)
        for coords in endpoints
        for pickup, miles in meter_readings
    ]
    return [dict(zip(GPS_TRIPS, (trip_id, *row))) for trip_id, row in enumerate(rows)]


_RUNS = [
    run("t1", "taxi_model_training", day=1),
    run("t1a", "train_xgb_fare", day=1, parent="t1"),
    run("t2", "taxi_model_training", day=2),
    run("t3", "taxi_model_training", day=2),
    run("t2a", "train_xgb_fare", day=3, parent="t2"),
    run("t2b", "train_xgb_fare", day=3, parent="t2"),
    run("t2c", None, day=4, parent="t2"),
    run("stranger", "train_xgb_fare", day=1, parent="t2", experiment="other"),
    run("silent", "taxi_model_training", day=9, experiment="other"),
    run("shouting", "TAXI_MODEL_TRAINING", day=9, experiment="third"),
    *(
        run(f"l{n}", "raw_to_silver_batch", day=1 + n // 2, experiment="loads")
        for n in range(6)
    ),
]

_METRICS = [
    make_metric("t1a", "xgb_fare_rmse", 4.0),
    make_metric("t2", "total_rows", 10.0),
    make_metric("t2", "total_rows", 7.0, step=1),
    make_metric("t2", "xgb_fare_r2", 0.1),
    make_metric("t2a", "xgb_fare_rmse", 4.0),
    make_metric("t2a", "xgb_fare_mae", 2.0),
    make_metric("t2b", "xgb_fare_rmse", 3.0, minute=5),
    make_metric("t2b", "xgb_fare_rmse", INF),
    make_metric("t2c", "xgb_duration_rmse", 1.0),
    make_metric("t2c", "xgb_duration_rmse", NAN),
    make_metric("t2c", "xgb_fare_mae", 9.0),
    make_metric("stranger", "xgb_fare_r2", 0.5),
    make_metric("orphan", "total_rows", 1.0),
    *(make_metric(f"l{n}", "yellow_2024-01_raw_count", 100.0 + n) for n in range(6)),
    *(
        make_metric(f"l{n}", "yellow_2024-01_removed_pct", float(n))
        for n in (0, 1, 3, 4)
    ),
    make_metric("l1", "green_2024-01_clean_count", NAN),
    *(
        make_metric("l2", key, 1.0)
        for key in ("green_2024-01_raw_count\n", "green_2024-1_raw_count")
    ),
]

_PARAMS = [
    {"run_id": "t2a", "param_key": "gbt_maxIter", "param_value": "fifty"},
    {"run_id": "t2a", "param_key": "gbt_maxDepth", "param_value": " 5"},
    {"run_id": "t2b", "param_key": "GBT_MAXITER", "param_value": "1"},
]

# Tables required for serving. A directory with only these has no trips, requests or runs.
STATIC_TABLES = {"zone_lookup": ZONES, "model_versions": VERSIONS, "model_nodes": NODES}

# A third of the yellow rows are duplicates of one trip.
EDGE_CASE_TABLES = {
    **STATIC_TABLES,
    "yellow_trips": [
        *make_valid_trips(260, seed=1),
        *EDGE_CASE_TRIPS,
        *[trip(miles=2.3456)] * 150,
    ],
    "green_trips": [
        *make_valid_trips(80, seed=2),
        *EDGE_CASE_TRIPS,
        *(trip(payment_type=code) for code in (1.0, 1.5, NAN, INF)),
    ],
    "green_redelivery": [
        *[trip(pu=20, do=21)] * 5,
        trip(month="2024-02", miles=0.0),
        trip(month="2024-05"),
        trip(month="2024-06", fare=None),
    ],
    "gps_trips": _make_gps_trips(),
    "quote_requests": _make_requests(),
    "tracking_runs": _RUNS,
    "run_metrics": _METRICS,
    "run_params": _PARAMS,
}
