"""Build candidate routes and rank the cheapest and priciest destinations for each origin.

Candidates are processed in *blocks*: one row that holds, as arrays, a subset of the destinations
matching an origin and a borough filter. Each block is scored within its row, and only its local
top N (including ties) reach the final ranking. The rest are never shuffled or sorted as rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.frames.lookups import (
    materialize_lookup,
    apply_broadcast_hint,
    estimate_total_bytes,
)
from tripflow.frames.reshape import explode_rows, named
from tripflow.functions.labels import ALL_BOROUGHS, fare_label, zone_label
from tripflow.functions.numeric import round_mean, to_cents
from tripflow.models.serving import Model
from tripflow.operators.pairs import with_route_distance
from tripflow.operators.zones import is_borough

TOP_N = 5
RANK_DIRECTIONS = ("cheapest", "priciest")
ZONES_PER_BLOCK = 300

# The columns that determine a ranking. The requested destination does not affect it.
QUERY_KEY = [
    "pulocationid",
    "borough_filter",
    "hour",
    "day_of_week",
    "month_num",
    "is_weekend",
    "fleet_int",
]


def build_candidate_routes(
    zones: DataFrame, distances: DataFrame, zones_per_block: int = ZONES_PER_BLOCK
) -> DataFrame:
    """Return every route between two different zones, with the distance used for quoting.

    The output is quadratic in the number of zones and independent of trip or request volume.
    Destinations are hashed into blocks to keep the per-block arrays small as the zone lookup
    grows. Origins are repartitioned across all cores first, so that routes are generated in
    parallel.
    """
    n_zones, size_bytes = zones.select(
        F.count("*"), estimate_total_bytes(zones)
    ).first()
    n_blocks = max(1, math.ceil(n_zones / zones_per_block))
    origins = (
        zones.selectExpr("locationid AS pulocationid")
        .repartition(zones.sparkSession.sparkContext.defaultParallelism, "pulocationid")
        .selectExpr("pulocationid", f"explode(sequence(0, {n_blocks - 1})) AS block")
    )
    destinations = _as_destinations(zones).withColumn(
        "block", F.pmod(F.hash("dolocationid"), n_blocks)
    )
    routes = origins.join(apply_broadcast_hint(destinations, size_bytes), "block")
    return with_route_distance(routes.filter("pulocationid != dolocationid"), distances)


def rank_for_requests(
    scenarios: DataFrame,
    candidates: DataFrame,
    zones: DataFrame,
    fare_model: Model,
    places: int = TOP_N,
) -> DataFrame:
    """Rank destinations, returning one row per scenario, ``side`` and ``place``.

    Fares are compared in cents, and ties are broken by the lowest destination ID.
    """
    ranked = _rank_distinct_queries(scenarios, candidates, fare_model, places)
    rank_lookup = materialize_lookup(
        ranked.withColumn("dist_mi", round_mean(F.col("trip_distance"), 2))
    )
    destination_cols = [
        "dolocationid",
        "zone",
        "borough",
        "trip_distance",
        "dist_mi",
        "fare",
    ]
    return (
        scenarios.select("request_id", *QUERY_KEY)
        .join(rank_lookup, QUERY_KEY)
        .join(_as_destinations(zones), "dolocationid", "left")
        .select("request_id", "side", "place", *destination_cols)
    )


def with_top_destinations(
    scenarios: DataFrame, candidates: DataFrame, fare_model: Model, places: int = TOP_N
) -> DataFrame:
    """Add ``cheapest_ids`` and ``priciest_ids`` in rank order; empty if no destination matches."""
    ranked = _rank_distinct_queries(scenarios, candidates, fare_model, places)

    def build_ids_expr(side: str) -> str:
        conditions = (
            f"side = '{side}' AND place = {rank}" for rank in range(1, places + 1)
        )
        id_exprs = ", ".join(
            f"max(if({condition}, dolocationid, NULL))" for condition in conditions
        )
        return f"array_compact(array({id_exprs}))"

    agg_exprs = {f"{side}_ids": build_ids_expr(side) for side in RANK_DIRECTIONS}
    rank_lookup = materialize_lookup(
        ranked.groupBy(*QUERY_KEY).agg(*named(**agg_exprs))
    )
    coalesced_cols = {name: F.coalesce(name, F.array()) for name in agg_exprs}
    return scenarios.join(rank_lookup, QUERY_KEY, "left").withColumns(coalesced_cols)


def rank_for_origins(
    candidates: DataFrame,
    zones: DataFrame,
    fare_model: Model,
    departure_cols: dict[str, Column],
    places: int = TOP_N,
) -> DataFrame:
    """Rank destinations per origin for the given ``departure_features``, with bar chart columns."""
    blocks = _group_candidates_into_blocks(candidates, F.lit(ALL_BOROUGHS)).withColumns(
        departure_cols
    )
    max_fare = F.max("fare").over(Window.partitionBy("pulocationid", "side"))
    ranked = _rank_top_n(blocks, ["pulocationid"], fare_model, places).withColumn(
        "max_fare", max_fare
    )
    return ranked.join(_as_destinations(zones), "dolocationid", "left").select(
        "pulocationid",
        "side",
        "place",
        "dolocationid",
        zone_label("zone").alias("zone_label"),
        "fare",
        fare_label("fare").alias("fare_label"),
        "max_fare",
    )


def rank_by_destination_borough(
    candidates: DataFrame,
    fare_model: Model,
    departure_cols: dict[str, Column],
    places: int = TOP_N,
) -> DataFrame:
    """Rank destinations per origin and destination borough for the given ``departure_features``."""
    blocks = _group_candidates_into_blocks(
        candidates.filter(is_borough("borough")), F.col("borough")
    ).withColumns(departure_cols)
    return _rank_top_n(
        blocks, ["pulocationid", "borough_filter"], fare_model, places
    ).selectExpr(
        "pulocationid",
        "borough_filter AS borough",
        "side",
        "place",
        "dolocationid",
        "fare",
    )


def _as_destinations(zones: DataFrame) -> DataFrame:
    return zones.selectExpr("locationid AS dolocationid", "zone", "borough")


def _group_candidates_into_blocks(
    candidates: DataFrame, borough_filter: Column
) -> DataFrame:
    keys = ["pulocationid", "borough_filter"]
    return (
        candidates.withColumn("borough_filter", borough_filter)
        .groupBy(*keys, "block")
        .agg(F.collect_list(F.struct("dolocationid", "trip_distance")).alias("menu"))
        .selectExpr(*keys, "menu.dolocationid AS ids", "menu.trip_distance AS miles")
    )


def _rank_distinct_queries(
    scenarios: DataFrame, candidates: DataFrame, model: Model, places: int
) -> DataFrame:
    """Rank destinations once per distinct ``QUERY_KEY``.

    The form's options bound the key's cardinality, which caps scoring cost as requests grow.
    """
    matching_filters = F.array_distinct(
        F.array_compact(F.array("borough", F.lit(ALL_BOROUGHS)))
    )
    blocks = materialize_lookup(
        _group_candidates_into_blocks(candidates, F.explode(matching_filters))
    )
    # Partition by core count rather than size: each small query row needs hundreds of predictions.
    n_partitions = scenarios.sparkSession.sparkContext.defaultParallelism
    queries = (
        scenarios.select(*QUERY_KEY).distinct().repartition(n_partitions, *QUERY_KEY)
    )
    return _rank_top_n(
        queries.join(blocks, ["pulocationid", "borough_filter"]),
        QUERY_KEY,
        model,
        places,
    )


def _rank_top_n(
    blocks: DataFrame, keys: Sequence[str], model: Model, places: int
) -> DataFrame:
    """Return the N cheapest and N priciest destinations per key, across all of its blocks."""
    rank_window = Window.partitionBy(*keys, "side").orderBy("sort_key", "dolocationid")
    return (
        _top_n_per_block(blocks, keys, model, places)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(*keys, "side", "place", "dolocationid", "trip_distance", "fare")
    )


def _top_n_per_block(
    blocks: DataFrame, keys: Sequence[str], model: Model, places: int
) -> DataFrame:
    """Score each block and keep its N cheapest and N priciest destinations, including ties."""
    fares = model.predict_each(dolocationid=F.col("ids"), trip_distance=F.col("miles"))
    cutoff_rank = F.least(F.size("ids"), F.lit(places))
    thresholds = {
        "cheap_bar": to_cents(F.element_at("ascending", cutoff_rank)),
        "pricey_bar": to_cents(F.element_at("ascending", -cutoff_rank)),
    }
    # Plain posexplode would make Spark score every block twice, once just for the non-empty check.
    exploded_fares = F.posexplode_outer("fares").alias("position", "unrounded")
    destination_cols = named(
        dolocationid="ids[position]", trip_distance="miles[position]"
    )
    exploded_sides = explode_rows(
        [
            {"side": "'cheapest'", "sort_key": "fare", "bar": "cheap_bar"},
            {"side": "'priciest'", "sort_key": "-fare", "bar": "-pricey_bar"},
        ]
    )
    return (
        blocks.withColumn("fares", fares)
        .withColumn("ascending", F.sort_array("fares"))
        .withColumns(thresholds)
        .select("*", exploded_fares)
        .withColumn("fare", to_cents(F.col("unrounded")))
        .filter("fare <= cheap_bar OR fare >= pricey_bar")
        .select(*keys, *destination_cols, "fare", exploded_sides)
        .filter("sort_key <= bar")
    )
