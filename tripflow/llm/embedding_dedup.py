"""Group near-duplicate embeddings by comparing them within random projection tree leaves.

The full edge list is never materialized. Each leaf's task counts edges per vector and emits only
enough edges to preserve connectivity. A pair that shares several leaves is counted only in the
first. Identical vectors are collapsed into one *point*. A cluster too dense to split produces an
oversized leaf: points within half the threshold angle of its centroid form a *clique* and are
linked without pairwise comparison. The remaining pairs are compared in tiles.
"""

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import Ragged
from tripflow.llm.components import connected_components, with_component
from tripflow.llm.projection_trees import ForestConfig, find_leaves, normalize_vectors
from tripflow.llm.tables import (
    Scratch,
    join_annotations,
    find_block_pairs,
    deduplicate_by_id,
    with_group_aggregates,
)


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Group rows into connected components by the cosine similarity of ``embedding``.

    Similarities are exact in double precision, so no pair below the threshold is linked. A pair is
    missed only if every tree separates it. If ``within`` is set, rows are compared only when they
    have the same non-null value in that column.

    Adds ``n_links`` (the number of other rows directly linked), ``component_id`` (the component's
    smallest ``vec_id``) and ``kept`` (whether the row has that id). Vectors that are null, empty or
    zero, or contain null or non-finite values, are never linked, nor are rows with a null id.
    Vectors of different dimensions are not compared. For duplicate ids, the most complete row is
    returned.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie in (0, 1]")
    vectors = deduplicate_by_id(vectors, "vec_id")
    blocking_key = F.lit(0) if within is None else F.col(within)
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = blocking_key.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    valid_vectors = vectors.filter(is_valid & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        F.xxhash64(blocking_key, vector).alias("point"),
        F.xxhash64(blocking_key, F.size(vector)).alias("root"),
        vector.alias("vector"),
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile.sort_by("point"), min_cosine)

    with Scratch(vectors.sparkSession, "embedding-dedup") as scratch:
        point_aggs = F.count("*").alias("copies"), F.first("vector").alias("vector")
        points = scratch.store(valid_vectors.groupBy("point", "root").agg(*point_aggs))
        leaves = find_leaves(points, forest, min_cosine, scratch, drop_loners=True)
        is_oversized = F.count("*") > forest.leaf_points
        leaves = scratch.note(
            with_group_aggregates(leaves, "leaf", is_oversized=is_oversized)
        )
        oversized_leaves = leaves.filter("is_oversized").join(points, "point")
        cliques = scratch.note(_assign_cliques(oversized_leaves, min_cosine, scratch))
        tiles = _in_tiles(points, leaves, cliques, forest.leaf_points, scratch)
        edge_schema = "point long, n_links long, partner long"
        tile_edges = tiles.groupBy("leaf", "pair").applyInArrow(find_edges, edge_schema)
        clique_edges = with_group_aggregates(
            cliques, "clique", size=F.sum("copies"), partner=F.min("point")
        )
        clique_edges = clique_edges.selectExpr(
            "point", "size - copies AS n_links", "partner"
        )
        edges = scratch.note(tile_edges.unionByName(clique_edges))

        components = connected_components(edges.select("point", "partner"), scratch)
        degrees = edges.select("point", "n_links").union(
            points.selectExpr("point", "copies - 1")
        )
        degrees = (
            degrees.groupBy("point")
            .agg(F.sum("n_links").alias("n_links"))
            .filter("n_links > 0")
        )
        linked = valid_vectors.join(
            scratch.note(with_component(degrees, "point", components)), "point"
        )
        linked = scratch.note(linked.select("vec_id", "n_links", "component"))
        annotations = scratch.keep(
            with_group_aggregates(linked, "component", first=F.min("vec_id")).drop(
                "component"
            )
        )

    def build_columns(annotation: Column) -> dict[str, Column]:
        component_id = F.coalesce(annotation["first"], F.col("vec_id").cast("long"))
        return {
            "n_links": F.coalesce(annotation["n_links"], F.lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
        }

    return join_annotations(vectors, F.col("vec_id"), annotations, build_columns)


def _assign_cliques(
    oversized_leaves: DataFrame, min_cosine: float, scratch: Scratch
) -> DataFrame:
    """Assign points to their first oversized leaf with a centroid within half the threshold angle.

    Returns ``point``, ``copies`` and ``clique`` (the id of that leaf).
    """

    @F.arrow_udf("array<double>")
    def l2_normalize(vectors: pa.Array) -> pa.Array:
        rows = Ragged.from_arrow(vectors)
        values = rows.values.astype(float)
        norms = np.hypot.reduceat(np.abs(values), rows.bounds[:-1])
        normalized = values / np.repeat(np.where(norms > 0, norms, 1), rows.sizes)
        return pa.ListArray.from_arrays(pa.array(rows.bounds, pa.int32()), normalized)

    members = scratch.store(
        oversized_leaves.withColumn("vector", l2_normalize("vector"))
    )
    coordinates = members.select("leaf", F.posexplode("vector"))
    sums = coordinates.groupBy("leaf", "pos").agg(F.sum("col").alias("x"))
    centroid = l2_normalize(F.sort_array(F.collect_list(F.struct("pos", "x")))["x"])
    centroids = scratch.store(sums.groupBy("leaf").agg(centroid.alias("centre")))
    cosine = F.expr(
        "aggregate(zip_with(vector, centre, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
    )
    clique_members = members.join(centroids, "leaf").filter(
        cosine > sqrt((1 + min_cosine) / 2) + 1e-9
    )
    return clique_members.groupBy("point", "copies").agg(F.min("leaf").alias("clique"))


def _in_tiles(
    points: DataFrame,
    leaves: DataFrame,
    cliques: DataFrame,
    block_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Replicate each point to every tile (``leaf`` and block ``pair``) it must be compared in.

    A regular leaf is a single block. An oversized leaf is partitioned into blocks by clique, and
    pairs of blocks from the same clique are skipped.
    """
    members = leaves.join(cliques.drop("copies"), "point", "left")
    subgroups = members.withColumn(
        "camp", F.when(F.col("is_oversized"), F.col("clique"))
    )
    subgroups = scratch.note(subgroups.withColumn("group", F.xxhash64("leaf", "camp")))
    block_id = F.xxhash64("group", F.pmod(F.xxhash64("point"), "parts"))
    with_block_counts = with_group_aggregates(
        subgroups, "group", parts=F.ceil(F.count("*") / block_size)
    )
    assignments = scratch.note(
        with_block_counts.select(
            "point", "leaf", "camp", "clique", block_id.alias("block")
        )
    )

    blocks = assignments.selectExpr(
        "leaf AS key", "block", "camp AS settled"
    ).distinct()
    pairs = find_block_pairs(blocks, scratch)
    assignments_agg = F.collect_list(F.struct("leaf", "block")).alias("seats")
    assigned_points = (
        assignments.groupBy("point", "clique")
        .agg(assignments_agg)
        .join(points.drop("root"), "point")
    )
    exploded = assigned_points.select(
        "*", F.col("seats.leaf").alias("leaves"), F.inline("seats")
    )
    return exploded.drop("seats").join(
        pairs.selectExpr("explode(pair) AS block", "pair"), "block"
    )


def _find_edges_in_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked point's edge count and component representative within this tile.

    Edges within a clique or already covered by an earlier leaf are excluded.
    """
    vectors = normalize_vectors(tile["vector"])
    points = tile["point"].to_numpy()
    adjacency = np.triu(vectors @ vectors.T >= min_cosine, 1)
    if len(tile["pair"][0]) == 2:
        adjacency &= np.not_equal.outer(*[tile["block"].to_numpy()] * 2)
    rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    tile = tile.take(rows)
    points = points[rows]
    adjacency = adjacency[np.ix_(rows, rows)]

    cliques = np.where(tile["clique"].is_null(), points, tile["clique"].fill_null(0))
    adjacency &= np.not_equal.outer(cliques, cliques)
    leaves = Ragged.from_arrow(tile["leaves"])
    is_earlier = leaves.values < tile["leaf"].to_numpy()[leaves.owners]
    leaf_ids, leaf_indices = np.unique(leaves.values[is_earlier], return_inverse=True)
    leaf_membership = np.zeros((len(rows), len(leaf_ids)), np.float32)
    leaf_membership[leaves.owners[is_earlier], leaf_indices] = 1
    adjacency &= leaf_membership @ leaf_membership.T == 0
    adjacency |= adjacency.T

    labels, prev_labels = np.arange(len(rows)), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(rows)
        )
        labels = labels[labels]
    n_links = adjacency @ tile["copies"].to_numpy()
    edges = pa.table({"point": points, "n_links": n_links, "partner": points[labels]})
    return edges.filter(n_links > 0)
