"""A forest of random-projection trees with spill (Liu et al., 2004; Dasgupta and Freund, 2008).

Each node is split along a random direction, and points within a margin of the threshold go to both
children. A dense cluster falls within the margin in every direction, so it is split off by angle
to its centroid instead, with enough overlap that no matching pair is lost.

A node that fits in one task is split down to its leaves in that task. For a larger node, a few
levels of splits are planned on a sample, all its points are routed through them in blocks, and the
resulting nodes are processed in the next pass. Each node's RNG is seeded with its ID, so any task
can continue building a tree.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import acos, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import Ragged, changes
from tripflow.llm.tables import Scratch

# The lowest-cost split is chosen from this many random projections, each tried at these quantiles.
N_PROJECTIONS = 4
SPLIT_QUANTILES = (0.3, 0.5, 0.7)
# Cost limits for lossy splits (which can miss pairs) and lossless splits, respectively.
# Cost is the fraction of a node's pairwise comparisons that remain after the split.
WORTH_A_RISK, WORTH_THE_WORK = 0.8, 0.99
# Split planning stops once a branch holds less than 1 / BRANCHES_PER_PASS of the sample.
BRANCHES_PER_PASS = 32

_SPLIT_SCHEMA = "struct<node: long, axis: array<double>, low: double, high: double>"
_SPLIT_ARROW_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "axis": pa.list_(pa.float64()),
        "low": pa.float64(),
        "high": pa.float64(),
    }
)


@dataclass(frozen=True)
class ForestConfig:
    """Forest hyperparameters. ``task_points`` is the approximate maximum of vectors per task.

    ``spill`` is the margin, as a multiple of the typical projected distance between two points at
    the similarity threshold. At 0.4, a split separates about 4% of such pairs.
    """

    trees: int = 8
    leaf_points: int = 512
    spill: float = 0.4
    task_points: int = 8_192
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.trees, self.leaf_points) < 1
            or self.spill < 0
            or self.task_points < 128
        ):
            raise ValueError(
                "a forest needs trees, leaves, 128 points a task and a spill from 0"
            )


class Split(NamedTuple):
    """A node split: projections <= ``high`` go left, > ``low`` go right. A leaf has no axis."""

    axis: list[float] | None = None
    low: float = 0.0
    high: float = 0.0


def normalize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a matrix of L2-normalized rows. Vectors must be finite, nonzero and equal-sized."""
    matrix = Ragged.from_arrow(vectors).values.astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_leaves(
    points: DataFrame,
    config: ForestConfig,
    min_cosine: float,
    scratch: Scratch,
    drop_loners: bool = False,
) -> DataFrame:
    """Return the (``point``, ``leaf``) assignments for rows of ``point``, ``root`` and ``vector``.

    Each root has its own trees, which try to keep pairs with similarity of at least ``min_cosine``
    in the same leaf. ``drop_loners`` drops a point from a leaf where it has no such neighbor, unless
    the leaf is oversized. This check is cheap in the task that built the leaf.
    """

    def choose_split(node: int, vectors: np.ndarray) -> Split:
        candidates = _candidate_splits(node, vectors, config.spill, min_cosine)
        return min(
            candidates, key=lambda candidate: candidate[0], default=(1, Split())
        )[1]

    def build_subtree(rows: pa.Table) -> pa.Table:
        def get_split(node: int, vectors: np.ndarray) -> Split:
            return (
                choose_split(node, vectors)
                if len(vectors) > config.leaf_points
                else Split()
            )

        assignments = _route_to_nodes(rows, get_split)
        if drop_loners:
            assignments = assignments.filter(
                _may_have_neighbor(assignments, min_cosine, config.leaf_points)
            )
        return pa.table({"point": assignments["point"], "leaf": assignments["node"]})

    def plan_splits(sample: pa.Table) -> pa.Table:
        splits = []

        def get_split(node: int, vectors: np.ndarray) -> Split | None:
            if splits and len(vectors) < max(
                len(sample) / BRANCHES_PER_PASS, BRANCHES_PER_PASS
            ):
                return None
            splits.append((node, *(split := choose_split(node, vectors))))
            return split

        _route_to_nodes(sample, get_split)
        plan = pa.array([splits], pa.list_(_SPLIT_ARROW_TYPE))
        return sample.select(["node", "parts"])[:1].append_column("plan", plan)

    def route_block(rows: pa.Table, plans: pa.Table) -> pa.Table:
        plan = {entry.pop("node"): Split(**entry) for entry in plans["plan"][0].as_py()}
        return _route_to_nodes(rows, lambda node, _: plan.get(node))

    root_ids = [
        F.xxhash64("root", F.lit(config.seed), F.lit(tree))
        for tree in range(config.trees)
    ]
    pending = points.select(
        "point", "vector", F.explode(F.array(*root_ids)).alias("node")
    )
    leaf_dfs = []
    while True:
        n_blocks = F.ceil(F.count("*") / config.task_points).alias("parts")
        large_nodes = scratch.store(
            pending.groupBy("node").agg(n_blocks).filter("parts > 1")
        )
        small_nodes = pending.join(large_nodes, "node", "anti").groupBy("node")
        leaf_dfs.append(
            small_nodes.applyInArrow(build_subtree, "point long, leaf long")
        )
        if large_nodes.isEmpty():
            return scratch.note(reduce(DataFrame.union, leaf_dfs))

        block_id = F.pmod(F.xxhash64("point", "node"), "parts")
        blocks = pending.join(large_nodes, "node").withColumn("part", block_id)
        samples = blocks.filter("part = 0").groupBy("node")
        plans = samples.applyInArrow(
            plan_splits, f"node long, parts long, plan array<{_SPLIT_SCHEMA}>"
        )
        plans = scratch.store(plans).withColumn(
            "part", F.expr("explode(sequence(0, parts - 1))")
        )
        cogrouped = blocks.groupBy("node", "part").cogroup(
            plans.groupBy("node", "part")
        )
        schema = f"point long, vector {dict(points.dtypes)['vector']}, node long, is_leaf boolean"
        routed = scratch.store(cogrouped.applyInArrow(route_block, schema))
        leaf_dfs.append(routed.filter("is_leaf").select("point", "node"))
        pending = routed.filter("NOT is_leaf").drop("is_leaf")


def _route_to_nodes(
    rows: pa.Table, get_split: Callable[[int, np.ndarray], Split | None]
) -> pa.Table:
    """Route a node's rows down the tree, returning each once per destination, with ``is_leaf``.

    ``get_split`` returns the split for a node and its vectors, or None to defer it to a later pass.
    """
    rows = rows.sort_by("point")
    vectors = normalize_vectors(rows["vector"])
    destinations = []
    stack = [(rows["node"][0].as_py(), np.arange(len(rows)))]
    while stack:
        node, row_indices = stack.pop()
        split = get_split(node, vectors[row_indices])
        if split is None or split.axis is None:
            destinations.append((row_indices, node, split is not None))
            continue
        projections = vectors[row_indices] @ split.axis
        children = _rng_for_node(node).integers(-(2**63), 2**63, size=2).tolist()
        stack += zip(
            children,
            (
                row_indices[projections <= split.high],
                row_indices[projections > split.low],
            ),
        )
    row_indices, nodes, is_leaf = zip(*destinations)
    sizes = [len(indices) for indices in row_indices]
    assignments = rows.select(["point", "vector"]).take(np.concatenate(row_indices))
    assignments = assignments.append_column("node", pa.array(np.repeat(nodes, sizes)))
    return assignments.append_column("is_leaf", pa.array(np.repeat(is_leaf, sizes)))


def _may_have_neighbor(
    assignments: pa.Table, min_cosine: float, max_leaf_size: int
) -> np.ndarray:
    """Flag rows whose leaf is oversized or contains a neighbor. Rows must be contiguous by leaf."""
    vectors = normalize_vectors(assignments["vector"])
    leaves = np.split(
        vectors, np.flatnonzero(changes(assignments["node"].to_numpy()))[1:]
    )
    masks = [
        (
            (leaf @ leaf.T > min_cosine - 1e-9).sum(axis=1) > 1
            if len(leaf) <= max_leaf_size
            else np.ones(len(leaf), bool)
        )
        for leaf in leaves
    ]
    return np.concatenate(masks)


def _candidate_splits(
    node: int, vectors: np.ndarray, spill: float, min_cosine: float
) -> Iterator[tuple[float, Split]]:
    """Yield viable (cost, split) pairs for a node. Cost is the fraction of comparisons remaining."""
    margin = spill * sqrt(2 - 2 * min_cosine)
    for axis in _rng_for_node(node).standard_normal((N_PROJECTIONS, vectors.shape[1])):
        projections = np.sort(vectors @ axis)
        thresholds = np.quantile(projections, SPLIT_QUANTILES)
        yield from _find_best_split(
            axis, projections, thresholds - margin, thresholds + margin, WORTH_A_RISK
        )

    vector_sum = vectors.sum(axis=0)
    if (norm := np.linalg.norm(vector_sum)) > 0:
        projections = np.sort(vectors @ vector_sum / norm)
        highs = projections[:: len(projections) // 200 + 1] - 1e-9
        lows = (
            np.cos(np.minimum(np.arccos(highs.clip(-1, 1)) + acos(min_cosine), np.pi))
            - 1e-9
        )
        yield from _find_best_split(
            vector_sum / norm, projections, lows, highs, WORTH_THE_WORK
        )


def _find_best_split(
    axis: np.ndarray, projections: np.ndarray, lows, highs, max_cost: float
):
    """Yield the cheapest (cost, split) if below ``max_cost``. Projections must be ascending."""
    n_left = np.searchsorted(projections, highs, side="right")
    n_right = len(projections) - np.searchsorted(projections, lows, side="right")
    costs = (n_left**2 + n_right**2) / len(projections) ** 2
    if costs[best := costs.argmin()] < max_cost:
        yield costs[best], Split(axis.tolist(), float(lows[best]), float(highs[best]))


def _rng_for_node(node: int) -> np.random.Generator:
    return np.random.default_rng(node % 2**64)
