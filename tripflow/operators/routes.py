"""Estimate distances for routes without history using shortest paths over known routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.frames.lookups import materialize_lookup, broadcast_if_small
from tripflow.frames.reshape import explode_rows, named
from tripflow.operators.pairs import DEFAULT_MILES
from tripflow.runtime import materialize
from tripflow.schemas import ZONE_PAIR_KEY

EXTENSIONS_PER_CHECKPOINT = 4

# Floating-point tolerance: summing the same edges in a different order is not an improvement.
_IMPROVEMENT_FACTOR = 1 - 1e-13


def shortest_routes(means_df: DataFrame) -> DataFrame:
    """Compute shortest-path distances between all zones connected by known routes.

    Runs Bellman-Ford from all origins at once until convergence. Each step extends only the routes
    that just improved, using all routes from the last checkpoint as edges, so the number of
    checkpoints is logarithmic in the longest path's hop count.

    Extending a route preserves its origin. Partitioning by origin therefore lets several extensions
    run in one stage without a shuffle, provided the edges are small enough to broadcast.
    """
    distance_cols = named(
        route_miles="dist_media_miles", direct_miles="dist_media_miles"
    )
    routes = materialize(
        means_df.select(*ZONE_PAIR_KEY, *distance_cols, F.lit(True).alias("improved"))
    )
    n_partitions = means_df.sparkSession.sparkContext.defaultParallelism
    while not routes.filter("improved").isEmpty():
        edges = _build_edges(routes)
        routes = routes.repartition(n_partitions, "pulocationid")
        for _ in range(EXTENSIONS_PER_CHECKPOINT):
            routes = _extend_routes(routes, edges)
        routes = materialize(routes)
    return routes.drop("improved")


def fallback_errors(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the MAE of three fallback distance estimates on trips whose zone pair has no mean.

    The methods are a constant ('default'), the reverse route's mean ('way_back'), and the distance
    from ``shortest_routes`` ('chained'). Each is evaluated on the trips it covers, alongside the
    default's MAE on the same trips.
    """
    reverse_routes = routes.selectExpr(
        "dolocationid AS pulocationid",
        "pulocationid AS dolocationid",
        "direct_miles AS back_miles",
    )
    distance_lookup = materialize_lookup(
        routes.join(reverse_routes, ZONE_PAIR_KEY, "full")
    )
    default_sql = f"{DEFAULT_MILES}D"
    estimates = {
        "default": default_sql,
        "way_back": "back_miles",
        "chained": "route_miles",
    }
    metrics = explode_rows(
        {
            "method": f"'{method}'",
            "n_trips": "count(*)",
            "n_covered": f"count({estimate})",
            "mae_miles": f"avg(abs({estimate} - trip_distance))",
            "default_mae_miles": f"avg(nvl2({estimate}, abs({default_sql} - trip_distance), NULL))",
        }
        for method, estimate in estimates.items()
    )
    return (
        trips.join(distance_lookup, ZONE_PAIR_KEY, "left")
        .filter("direct_miles IS NULL")
        .select(metrics)
    )


def _build_edges(routes: DataFrame) -> DataFrame:
    edges = routes.select(*ZONE_PAIR_KEY, "route_miles").toDF(
        "stop", "next_stop", "miles"
    )
    # Zero-length self-loops preserve existing routes through the join.
    self_loops = edges.selectExpr(
        "next_stop AS stop", "next_stop", "0D AS miles"
    ).distinct()
    return broadcast_if_small(edges.unionByName(self_loops))


def _extend_routes(routes: DataFrame, edges: DataFrame) -> DataFrame:
    join_condition = "dolocationid = stop AND pulocationid != next_stop AND (improved OR stop = next_stop)"
    agg_exprs = named(
        shortest="min(route_miles + miles)",
        before="min(if(stop = next_stop, route_miles, NULL))",
        direct_miles="min(if(stop = next_stop, direct_miles, NULL))",
    )
    return (
        routes.join(edges, F.expr(join_condition))
        .groupBy("pulocationid", "next_stop")
        .agg(*agg_exprs)
        .selectExpr(
            "pulocationid",
            "next_stop AS dolocationid",
            "shortest AS route_miles",
            "direct_miles",
            f"before IS NULL OR shortest < before * {_IMPROVEMENT_FACTOR}D AS improved",
        )
    )
