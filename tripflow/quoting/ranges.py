"""Prediction intervals for quotes, based on the actual-to-predicted ratios of historical trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.frames.lookups import materialize_lookup
from tripflow.models.serving import Model
from tripflow.operators.features import with_features
from tripflow.operators.pairs import with_route_distance
from tripflow.quoting.quotes import with_quote

# The interval excludes 10% of trips in each tail.
RANGE_QUANTILES = (0.1, 0.9)
# The approximate quantiles have a relative rank error of about 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Quotes that use the default distance have much larger errors, so they are segmented separately.
_SEGMENT_KEY = ["fleet_int", "dist_estimated"]


def compute_ratio_quantiles(
    trips: DataFrame, distances: DataFrame, fare_model: Model, duration_model: Model
) -> DataFrame:
    """Compute each segment's trip count and lower and upper actual-to-predicted ratio quantiles.

    Trips are scored like requests, using the route distance instead of the recorded distance. Each
    task emits one quantile sketch per segment, so no trip rows are shuffled.
    """
    features = with_route_distance(with_features(trips), distances)
    models = {"fare_ratios": fare_model, "duration_ratios": duration_model}
    ratios = {
        name: F.col(model.target.label) / model.predict()
        for name, model in models.items()
    }
    quantiles = (
        F.percentile_approx(name, RANGE_QUANTILES, PERCENTILE_ACCURACY).alias(name)
        for name in ratios
    )
    segments = features.withColumns(ratios).groupBy(*_SEGMENT_KEY)
    return materialize_lookup(segments.agg(F.count("*").alias("n_trips"), *quantiles))


def quotes_with_ranges(
    scenarios: DataFrame,
    ratio_quantiles: DataFrame,
    fare_model: Model,
    duration_model: Model,
) -> DataFrame:
    """Quote each scenario with prediction intervals, which are null if its segment has no trips."""
    quotes = with_quote(scenarios, fare_model, duration_model)
    return quotes.join(ratio_quantiles, _SEGMENT_KEY, "left").selectExpr(
        "request_id",
        "dist_estimated",
        "coalesce(n_trips, 0) AS n_trips",
        "fare",
        "fare * fare_ratios[0] AS fare_low",
        "fare * fare_ratios[1] AS fare_high",
        "duration_min",
        "duration_min * duration_ratios[0] AS duration_low",
        "duration_min * duration_ratios[1] AS duration_high",
    )
