"""Historical aggregates per zone pair, including the route distances used for quotes.

All aggregates reduce to sums and counts, which Spark partially aggregates before the shuffle. This
avoids skew: even a route with a third of all trips shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.frames.lookups import materialize_lookup
from tripflow.frames.reshape import named
from tripflow.schemas import FLEET_MONTH_KEY, ZONE_PAIR_KEY

# Minimum sample size for a reliable mean.
MIN_TRIPS = 5
# Fallback distance for routes with insufficient history.
DEFAULT_MILES = 5.0


def pair_means(trips: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Mean distance, fare and duration of each pair with enough trips. Works on streams too."""
    agg_exprs = named(
        dist_media_miles="avg(trip_distance)",
        fare_media="avg(fare_amount)",
        duration_media_min="avg(duration_min)",
        n_trips="count(*)",
    )
    return (
        trips.groupBy(*ZONE_PAIR_KEY)
        .agg(*agg_exprs)
        .filter(f"n_trips >= {min_trips:d}")
    )


def pair_totals(
    trips: DataFrame, by: Sequence[str] = tuple(FLEET_MONTH_KEY)
) -> DataFrame:
    """Compute additive totals per zone pair and ``by`` group (one per delivery by default).

    Totals can be merged or replaced to update the pair means incrementally.
    """
    agg_exprs = named(
        miles_total="sum(trip_distance)",
        fare_total="sum(fare_amount)",
        minutes_total="sum(duration_min)",
        n_trips="count(*)",
    )
    return trips.groupBy(*by, *ZONE_PAIR_KEY).agg(*agg_exprs)


def means_from_totals(totals: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Compute the same result as ``pair_means`` from pre-aggregated ``pair_totals``."""
    agg_exprs = named(
        dist_media_miles="sum(miles_total) / sum(n_trips)",
        fare_media="sum(fare_total) / sum(n_trips)",
        duration_media_min="sum(minutes_total) / sum(n_trips)",
        n_trips="sum(n_trips)",
    )
    return (
        totals.groupBy(*ZONE_PAIR_KEY)
        .agg(*agg_exprs)
        .filter(f"n_trips >= {min_trips:d}")
    )


def busiest_pairs(means_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` zone pairs by trip count, ranked in ``place``; ties go to lower IDs."""
    sort_cols = [F.desc("n_trips"), *ZONE_PAIR_KEY]
    rank = F.row_number().over(Window.orderBy(*sort_cols))
    return means_df.orderBy(*sort_cols).limit(n).select(rank.alias("place"), "*")


def route_distances(means_df: DataFrame) -> DataFrame:
    """Materialize the mean distance per zone pair as a reusable lookup table."""
    return materialize_lookup(means_df.select(*ZONE_PAIR_KEY, "dist_media_miles"))


def with_route_distance(
    routes: DataFrame, distances: DataFrame, default_miles: float = DEFAULT_MILES
) -> DataFrame:
    """Set ``trip_distance`` to the zone pair's mean, falling back to ``default_miles``.

    ``dist_estimated`` flags rows that use the fallback.
    """
    distance_cols = {
        "trip_distance": F.coalesce("dist_media_miles", F.lit(default_miles)),
        "dist_estimated": F.isnull("dist_media_miles"),
    }
    return (
        routes.join(distances, ZONE_PAIR_KEY, "left")
        .withColumns(distance_cols)
        .drop("dist_media_miles")
    )


def forecast_from_earlier_months(
    trips: DataFrame, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Backtest zone pair means from all earlier months, returning coverage and MAE per month.

    This is the baseline that a model must beat. Running means are computed from monthly totals, so
    each window partition holds one row per month regardless of the pair's trip count.
    """
    history_window = (
        Window.partitionBy(*ZONE_PAIR_KEY)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total_cols = "n_trips", "fare_total", "minutes_total"
    running_totals = {name: F.sum(name).over(history_window) for name in total_cols}
    history = pair_totals(trips, by=["month"]).withColumns(running_totals)
    forecasts = history.filter(f"n_trips >= {min_trips:d}").selectExpr(
        "month",
        *ZONE_PAIR_KEY,
        "fare_total / n_trips AS fare_forecast",
        "minutes_total / n_trips AS duration_forecast",
    )
    metric_exprs = named(
        n_trips="count(*)",
        n_covered="count(fare_forecast)",
        fare_mae="avg(abs(fare_forecast - fare_amount))",
        duration_mae="avg(abs(duration_forecast - duration_min))",
    )
    return (
        trips.join(materialize_lookup(forecasts), ["month", *ZONE_PAIR_KEY], "left")
        .groupBy("month")
        .agg(*metric_exprs)
    )
