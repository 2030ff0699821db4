"""Quotes and what-if curves for scenarios.

All computations are row-wise and need no shuffle, so frequently repeated requests, such as the
form's defaults, do not cause data skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.frames.reshape import explode_rows
from tripflow.functions.labels import day_label, month_label
from tripflow.functions.numeric import (
    compare_to_benchmark,
    divide_or_zero,
    to_cents,
    classify_direction,
)
from tripflow.functions.trips import (
    HOURS,
    MONDAY,
    WEEK_FROM_MONDAY,
    WEEKEND,
    miles_to_km,
    weekend_flag,
)
from tripflow.models.serving import Model
from tripflow.quoting.scenarios import reverse_scenarios
from tripflow.schemas import ZONE_PAIR_KEY, YELLOW, Fleet


def departure_features(
    hour: int = 8, day_of_week: int = MONDAY, month_num: int = 1, fleet: Fleet = YELLOW
) -> dict[str, Column]:
    """Return the five time and fleet features as literal columns. Defaults match the form's."""
    return {
        "hour": F.lit(hour),
        "day_of_week": F.lit(day_of_week),
        "month_num": F.lit(month_num),
        "is_weekend": F.lit(int(day_of_week in WEEKEND)),
        "fleet_int": F.lit(fleet.code),
    }


def hourly_curve(model: Model) -> Column:
    """Return an array of 24 hourly predictions per scenario, starting at hour 0."""
    return model.predict_each(hour=_int_array(HOURS))


def weekday_curve(model: Model) -> Column:
    """Return an array of 7 daily predictions at the scenario's hour, starting on Monday."""
    return model.predict_each(
        day_of_week=_int_array(WEEK_FROM_MONDAY),
        is_weekend=_int_array(day in WEEKEND for day in WEEK_FROM_MONDAY),
    )


def with_quote(
    scenarios: DataFrame, fare_model: Model, duration_model: Model
) -> DataFrame:
    """Add ``fare`` and ``duration_min``; null where a feature is missing. Supports streaming."""
    return scenarios.withColumns(
        {"fare": fare_model.predict(), "duration_min": duration_model.predict()}
    )


def build_quote_summaries(
    scenarios: DataFrame, fare_model: Model, duration_model: Model
) -> DataFrame:
    """Return each scenario's fare, duration, cost per kilometre and speed, with route labels."""
    distance_km = miles_to_km()
    return with_quote(scenarios, fare_model, duration_model).select(
        "request_id",
        *ZONE_PAIR_KEY,
        "origin_borough",
        "destination_borough",
        month_label("month_num").alias("month_label"),
        distance_km.alias("dist_km"),
        "dist_estimated",
        "fare",
        "duration_min",
        divide_or_zero(F.col("fare"), distance_km).alias("usd_per_km"),
        divide_or_zero(distance_km, F.col("duration_min") / 60).alias("speed_kmh"),
    )


def quotes_with_return_trip(
    scenarios: DataFrame, distances: DataFrame, fare_model: Model, duration_model: Model
) -> DataFrame:
    """Quote each scenario's outbound and return trips for the same hour and day."""
    quote_cols = ["trip_distance", "dist_estimated", "fare", "duration_min"]
    outbound = with_quote(scenarios, fare_model, duration_model)
    return_trips = reverse_scenarios(
        outbound.withColumn("outward", F.struct(*ZONE_PAIR_KEY, *quote_cols)), distances
    )
    return with_quote(return_trips, fare_model, duration_model).selectExpr(
        "request_id", "outward.*", *(f"{name} AS return_{name}" for name in quote_cols)
    )


def quotes_by_hour(
    scenarios: DataFrame, fare_model: Model, duration_model: Model
) -> DataFrame:
    """Return 24 rows per scenario: its fare and duration at each hour of the same day."""
    points = _explode_curves(
        "hour", HOURS, hourly_curve(fare_model), hourly_curve(duration_model)
    )
    return scenarios.select(
        "request_id", F.col("hour").alias("requested"), points
    ).selectExpr(
        "request_id", "hour", "fare", "duration_min", "hour = requested AS is_requested"
    )


def quotes_by_weekday(
    scenarios: DataFrame, fare_model: Model, duration_model: Model
) -> DataFrame:
    """Return 7 rows per scenario: its fare and duration by day of week, at the same hour."""
    fares = weekday_curve(fare_model)
    durations = weekday_curve(duration_model)
    points = _explode_curves("day_of_week", WEEK_FROM_MONDAY, fares, durations)
    day = F.col("day_of_week")
    return scenarios.select("request_id", day.alias("requested"), points).select(
        "request_id",
        day,
        day_label("day_of_week").alias("day_label"),
        weekend_flag(day).alias("is_weekend"),
        "fare",
        "duration_min",
        (day == F.col("requested")).alias("is_requested"),
    )


def compare_to_daily_average(
    scenarios: DataFrame, fare_model: Model, duration_model: Model
) -> DataFrame:
    """Compare the fare and duration at the requested hour with their daily averages.

    A difference under 1% is 'neutral' and has null ``diff``, ``pct`` and ``verdict``.
    """
    curves = {
        "fare": hourly_curve(fare_model),
        "duration": hourly_curve(duration_model),
    }
    exploded_measures = explode_rows(
        {"measure": f"'{name}'", "curve": name} for name in curves
    )
    predicted = F.col("predicted")
    average = F.col("daily_avg")
    direction = compare_to_benchmark(predicted, average)
    diff = F.when(direction != "neutral", predicted - average)
    return (
        scenarios.withColumns(curves)
        .select("request_id", "hour", exploded_measures)
        .select(
            "request_id",
            "measure",
            F.get("curve", "hour").alias("predicted"),
            _array_mean("curve").alias("daily_avg"),
        )
        .withColumns(
            {
                "direction": direction,
                "diff": diff,
                "pct": F.try_divide(100 * diff, average),
                "verdict": classify_direction(direction),
            }
        )
    )


def find_min_max_fare_hours(
    pair_means: DataFrame, fare_model: Model, departure_cols: dict[str, Column]
) -> DataFrame:
    """Find each known zone pair's cheapest and priciest hour for the day in ``departure_features``.

    Fares are compared in cents, and ties are broken by the earliest hour.
    """
    routes = pair_means.selectExpr(
        *ZONE_PAIR_KEY, "dist_media_miles AS trip_distance"
    ).withColumns(departure_cols)
    curves = routes.select(*ZONE_PAIR_KEY, hourly_curve(fare_model).alias("curve"))
    rounded_curves = curves.select(
        *ZONE_PAIR_KEY,
        _array_mean("curve").alias("avg_fare"),
        F.transform("curve", to_cents).alias("fares"),
    )
    return rounded_curves.selectExpr(
        *ZONE_PAIR_KEY,
        "avg_fare",
        "int(array_position(fares, array_min(fares)) - 1) AS cheapest_hour",
        "array_min(fares) AS cheapest_fare",
        "int(array_position(fares, array_max(fares)) - 1) AS priciest_hour",
        "array_max(fares) AS priciest_fare",
    )


def _int_array(values) -> Column:
    return F.expr(f"array({', '.join(str(int(value)) for value in values)})")


def _explode_curves(
    axis_col: str, axis_values, fares: Column, durations: Column
) -> Column:
    """Return a generator expression that explodes fare and duration curves to one row per point."""
    arrays = (
        _int_array(axis_values).alias(axis_col),
        fares.alias("fare"),
        durations.alias("duration_min"),
    )
    return F.inline(F.arrays_zip(*arrays))


def _array_mean(array_col: str) -> Column:
    return F.expr(
        f"aggregate({array_col}, 0D, (total, value) -> total + value) / size({array_col})"
    )
