"""Convert raw quote requests into scenarios, which hold the eight model features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.frames.reshape import explode_rows, named
from tripflow.functions.labels import ALL_BOROUGHS, encode_day_of_week, encode_fleet
from tripflow.functions.trips import weekend_flag
from tripflow.operators.pairs import with_route_distance
from tripflow.operators.zones import index_by_name
from tripflow.schemas import ZONE_PAIR_KEY

# Maps each form field to its feature column.
FORM_FIELDS = {
    "origin_zone": "pulocationid",
    "destination_zone": "dolocationid",
    "pickup_hour": "hour",
    "day_name": "day_of_week",
    "month_num": "month_num",
    "fleet_name": "fleet_int",
}


def resolve_requests(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Add feature columns derived from each request's form fields. Supports streaming.

    Strings must match exactly. A missing, unknown or out-of-range field produces a null feature
    and sets ``answerable`` to false. The ``form`` struct preserves the original values.
    """
    zones_by_name = index_by_name(zones)
    for prefix, id_col in zip(("origin", "destination"), ZONE_PAIR_KEY):
        zone_lookup = zones_by_name.selectExpr(
            f"zone AS {prefix}_zone",
            f"locationid AS {id_col}",
            f"borough AS {prefix}_borough",
        )
        requests = requests.join(zone_lookup, f"{prefix}_zone", "left")
    resolved = requests.withColumns(
        {
            "form": F.struct(*FORM_FIELDS),
            "hour": F.expr("if(pickup_hour BETWEEN 0 AND 23, pickup_hour, NULL)"),
            "day_of_week": encode_day_of_week("day_name"),
            "month_num": F.expr("if(month_num BETWEEN 1 AND 12, month_num, NULL)"),
            "fleet_int": encode_fleet("fleet_name"),
            "borough_filter": F.coalesce("borough_filter", F.lit(ALL_BOROUGHS)),
        }
    )
    has_all_features = " AND ".join(
        f"{feature} IS NOT NULL" for feature in FORM_FIELDS.values()
    )
    return resolved.withColumns(
        {
            "is_weekend": weekend_flag(F.col("day_of_week")),
            "answerable": F.expr(has_all_features),
        }
    )


def to_scenarios(
    requests: DataFrame, zones: DataFrame, distances: DataFrame
) -> DataFrame:
    """Return valid requests with all eight features, using the output of ``route_distances``."""
    return with_route_distance(
        resolve_requests(requests, zones).filter("answerable"), distances
    )


def coverage_by_origin(scenarios: DataFrame) -> DataFrame:
    """Count the requests and distinct routes that fall back to the default distance, per origin."""
    route_counts = scenarios.groupBy(
        *ZONE_PAIR_KEY, "origin_zone", "dist_estimated"
    ).count()
    coverage_metrics = named(
        n_requests="sum(count)",
        n_estimated="sum(if(dist_estimated, count, 0))",
        estimated_share="sum(if(dist_estimated, count, 0)) / sum(count)",
        n_missing_pairs="count_if(dist_estimated)",
    )
    return route_counts.groupBy("pulocationid", *named(zone="origin_zone")).agg(
        *coverage_metrics
    )


def reverse_scenarios(scenarios: DataFrame, distances: DataFrame) -> DataFrame:
    """Swap the origin and destination IDs and look up the distance of the reversed route."""
    origin, destination = ZONE_PAIR_KEY
    swapped = scenarios.withColumns(
        {origin: F.col(destination), destination: F.col(origin)}
    )
    return with_route_distance(swapped, distances)


def count_invalid_fields(resolved: DataFrame) -> DataFrame:
    """Count invalid values per form field in the output of ``resolve_requests``.

    A value is missing if it is null, and unknown if it is non-null but not one of the form's
    options. ``n_only`` counts the requests in which this is the only invalid field.
    """
    n_invalid_expr = " + ".join(
        f"int({feature} IS NULL)" for feature in FORM_FIELDS.values()
    )
    counts = explode_rows(
        {
            "field_name": f"'{field}'",
            "n_requests": "count(*)",
            "n_missing": f"count_if(form.{field} IS NULL)",
            "n_unknown": f"count_if(form.{field} IS NOT NULL AND {feature} IS NULL)",
            "n_only": f"count_if({feature} IS NULL AND n_unusable = 1)",
        }
        for field, feature in FORM_FIELDS.items()
    )
    return resolved.withColumn("n_unusable", F.expr(n_invalid_expr)).select(counts)
