"""Histogram-based gradient boosting for datasets too large to cache as one object per row.

Trips are stored in blocks of arrays, at about 12 bytes per trip. One Spark job per tree level
aggregates trip counts and residual sums by node, feature and bin. Only those histograms are
collected to the driver, which selects the splits. Residuals are quantized to fixed point, so their
sums are exact and a fit is independent of row order and partition count.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripflow.runtime import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRIPS_PER_TASK = 8_000_000
ARROW_BATCHES_PER_BLOCK = 16
# Each tree's residuals derive from the previous tree's. At this interval they are recomputed from
# the stored labels instead, which truncates the lineage without checkpointing to disk.
TREES_PER_LINEAGE = 25

_RESIDUAL_STEP = 2.0**-16
# Number of hash buckets for subsampling. Each tree samples a fraction of the buckets.
_LOTS = 1 << 16
# The bin indices of several features are packed into one code this wide and aggregated together.
_CODE_BITS = 10
_LEAVES_PER_MASK = 64

# The packed codes, bucket IDs and residuals of a batch of trips.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


class Node(NamedTuple):
    """A node in a tree's list. Bins up to ``last_left`` go to ``left``, others to ``left + 1``."""

    n_trips: float
    mean: float
    feature: int = -1
    last_left: int = -1
    left: int = -1
    error_removed: float = 0.0


class _PackedField(NamedTuple):
    """The bit field that holds a feature's bin index within a trip's packed codes."""

    code: int
    shift: int
    mask: int


class PackedTrips:
    """Binned trips, materialized for reuse across fits. ``borders`` are the upper bin edges."""

    def __init__(
        self,
        rows: DataFrame,
        n_rows: int,
        borders: Mapping[str, Sequence[float]],
        labels: Sequence[str],
    ):
        self._fields = _build_field_layout(borders.values())
        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = cores * math.ceil(n_rows / TRIPS_PER_TASK / cores)
        bucket = F.pmod(F.xxhash64(*borders, *labels), F.lit(_LOTS))
        # A single array column transfers to Python much faster than one column per value.
        trips_df = rows.select(
            F.array(*borders, *labels, bucket).cast("array<double>").alias("trip")
        )
        schema = ["codes binary", "lots binary"]
        schema += [
            f"{y}_values binary, {y}_total double, {y}_count bigint" for y in labels
        ]
        pack = partial(_pack_blocks, dict(borders), self._fields, list(labels))
        # Pack before repartitioning so that only the compact blocks are shuffled.
        self.blocks = materialize(
            trips_df.mapInArrow(pack, ", ".join(schema)).repartition(n_partitions)
        )
        mean_exprs = (
            f"try_divide(sum({y}_total), sum({y}_count)) AS {y}" for y in labels
        )
        self.label_means = self.blocks.selectExpr(*mean_exprs).first().asDict()

    def boost(
        self,
        label: str,
        weights: Sequence[float],
        depth: int,
        subsample: float,
        seed: int,
    ) -> Iterator[list[Node]]:
        """Yield one tree per weight, each fitted to the residuals of the ensemble so far."""
        labelled_rdd = self.blocks.select("codes", "lots", f"{label}_values").rdd.map(
            _unpack_block
        )
        trees, cached_rdds = [], []
        try:
            for tree_idx, weight in enumerate(weights):
                if tree_idx % TREES_PER_LINEAGE:
                    source_rdd, pending_trees = cached_rdds[-1], trees[-1:]
                else:
                    source_rdd, pending_trees = labelled_rdd, list(trees)
                residuals = source_rdd.mapPartitions(
                    partial(_update_residuals, self._fields, pending_trees)
                )
                cached_rdds.append(
                    residuals.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                sample_buckets = partial(
                    _sample_buckets, subsample, [seed % 2**64, tree_idx]
                )
                build_histograms = partial(
                    _build_histograms, residuals, self._fields, sample_buckets
                )
                (root_hist,) = build_histograms([Node(0.0, 0.0)], [0])
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                tree = _grow_tree(root_hist, build_histograms, depth)
                trees.append((tree, weight))
                yield tree
        finally:
            for residuals in cached_rdds:
                residuals.unpersist()


def _grow_tree(root_hist: np.ndarray, count: partial, depth: int) -> list[Node]:
    tree = [_make_leaf(*root_hist[:, 0].sum(axis=1))]
    level_hists = {0: root_hist}
    for remaining_depth in reversed(range(depth)):
        splits = []
        for node_idx, histogram in level_hists.items():
            if children := _split(tree, node_idx, histogram):
                splits.append(
                    (histogram, *sorted(children, key=lambda idx: tree[idx].n_trips))
                )
        if not splits or not remaining_depth:
            break
        # Histogram subtraction: aggregate the smaller child and derive its sibling from the parent.
        child_hists = count(tree, [smaller for _, smaller, _ in splits])
        level_hists = {}
        for (parent_hist, smaller, larger), child_hist in zip(splits, child_hists):
            level_hists[smaller], level_hists[larger] = (
                child_hist,
                parent_hist - child_hist,
            )
    return tree


def _make_leaf(n_trips: float, residual_sum: float) -> Node:
    return Node(
        float(n_trips),
        float(residual_sum / n_trips * _RESIDUAL_STEP) if n_trips else 0.0,
    )


def _split(tree: list[Node], number: int, histogram: np.ndarray) -> tuple[int, ...]:
    """Apply the split that most reduces squared error, if any, and return the child indices."""
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] / max(tree[number].n_trips, 1) * mean_diff**2
    feature, split_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
    if not (best_gain := float(gains[feature, split_bin]) * _RESIDUAL_STEP**2) > 0:
        return ()
    tree[number] = Node(*tree[number][:2], feature, split_bin, len(tree), best_gain)
    tree += [_make_leaf(*side[:, feature, split_bin]) for side in (left, right)]
    return len(tree) - 2, len(tree) - 1


def _build_histograms(
    residuals: RDD,
    fields: list[_PackedField],
    draw: partial,
    tree: list[Node],
    leaves: list[int],
) -> np.ndarray:
    """Return the count and residual sum of the sampled trips by leaf, feature and bin."""
    n_keys = len(leaves) << _CODE_BITS

    def aggregate_partition(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
        is_sampled = draw()
        by_code = np.zeros((fields[-1].code + 1, 2, n_keys))
        mask_groups = _build_leaf_masks(fields, tree, leaves)
        for codes, buckets, values in blocks:
            in_sample = is_sampled.take(buckets)
            for offset, masks in mask_groups.items():
                leaf_bits = _route_to_leaves(masks, codes)
                rows = np.flatnonzero(in_sample & (leaf_bits != 0))
                key_offsets = (
                    _bit_index(leaf_bits.take(rows)).astype(np.intp) + offset
                ) << _CODE_BITS
                sampled_residuals = values.take(rows).astype(float)
                for code, (counts, sums) in zip(codes, by_code):
                    keys = key_offsets + code.take(rows)
                    counts += np.bincount(keys, minlength=n_keys)
                    sums += np.bincount(keys, sampled_residuals, n_keys)
        by_bin = np.zeros(
            (len(leaves), 2, len(fields), max(field.mask for field in fields) + 1)
        )
        for feature, (code, shift, mask) in enumerate(fields):
            unpacked = by_code[code].reshape(2, len(leaves), -1, mask + 1, 1 << shift)
            by_bin[:, :, feature, : mask + 1] = unpacked.sum(axis=(2, 4)).swapaxes(0, 1)
        yield by_bin

    return residuals.mapPartitions(aggregate_partition).sum()


def _sample_buckets(share: float, seed: Sequence[int]) -> np.ndarray:
    return np.random.default_rng(seed).random(_LOTS) < share


def _build_leaf_masks(
    fields: list[_PackedField], tree: list[Node], leaves: list[int]
) -> dict[int, np.ndarray]:
    """Build a bitmask of the reachable leaves for every value of every packed code.

    Leaves are split into groups that fit one mask, keyed by their start offset in ``leaves``.
    """
    code_values = np.arange(1 << _CODE_BITS)
    reachable = np.ones((len(tree), fields[-1].code + 1, len(code_values)), bool)
    for node_idx, node in enumerate(tree):
        if node.feature >= 0:
            code, shift, mask = fields[node.feature]
            goes_right = ((code_values >> shift) & mask) > node.last_left
            children = reachable[node.left : node.left + 2]
            children[:] = reachable[node_idx]
            children[:, code] &= [~goes_right, goes_right]
    mask_groups = {}
    for offset in range(0, len(leaves), _LEAVES_PER_MASK):
        group = leaves[offset : offset + _LEAVES_PER_MASK]
        dtype = np.min_scalar_type(1 << (len(group) - 1))
        bits = (
            reachable[group].astype(dtype)
            << np.arange(len(group), dtype=dtype)[:, None, None]
        )
        mask_groups[offset] = bits.sum(axis=0, dtype=dtype)
    return mask_groups


def _route_to_leaves(masks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return each trip's leaf bit (0 if outside the group), in one lookup per code at any depth."""
    leaf_bits = np.full(codes.shape[1], np.bitwise_or.reduce(masks, axis=None))
    for mask_lookup, code in zip(masks, codes):
        if mask_lookup.min() < mask_lookup.max():
            # Codes are always in range; "wrap" only skips the bounds check.
            leaf_bits &= mask_lookup.take(code, mode="wrap")
    return leaf_bits


def _bit_index(leaf_bits: np.ndarray) -> np.ndarray:
    """Return the index of each mask's single set bit, or the mask's width if no bit is set."""
    return np.bitwise_count(leaf_bits - 1)


def _update_residuals(
    fields: list[_PackedField],
    trees: list[tuple[list[Node], float]],
    blocks: Iterable[Block],
) -> Iterator[Block]:
    updates = []
    for tree, weight in trees:
        leaves = [node_idx for node_idx, node in enumerate(tree) if node.feature < 0]
        outputs = _quantize_residuals(
            np.array([weight * tree[leaf].mean for leaf in leaves])
        )
        for offset, masks in _build_leaf_masks(fields, tree, leaves).items():
            # Trips whose leaf is in another group index into the zero padding.
            group_outputs = outputs[offset : offset + _LEAVES_PER_MASK]
            updates.append((masks, np.pad(group_outputs, (0, _LEAVES_PER_MASK))))
    for codes, buckets, residuals in blocks:
        for masks, outputs in updates:
            residuals = residuals - outputs.take(
                _bit_index(_route_to_leaves(masks, codes))
            )
        yield codes, buckets, residuals


def _quantize_residuals(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _RESIDUAL_STEP).astype(np.float32)


def _build_field_layout(borders: Iterable[Sequence[float]]) -> list[_PackedField]:
    fields, code, shift = [], 0, 0
    for edges in borders:
        n_bits = len(edges).bit_length()
        if shift + n_bits > _CODE_BITS:
            code, shift = code + 1, 0
        fields.append(_PackedField(code, shift, (1 << n_bits) - 1))
        shift += n_bits
    return fields


def _pack_blocks(
    borders: Mapping[str, Sequence[float]],
    fields: list[_PackedField],
    labels: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    column_names = [*borders, *labels, "lot"]
    while block_batches := list(islice(batches, ARROW_BATCHES_PER_BLOCK)):
        flat = pa.chunked_array(
            [batch["trip"].flatten() for batch in block_batches]
        ).to_numpy()
        columns = dict(zip(column_names, flat.reshape(-1, len(column_names)).T))
        buckets = columns["lot"].astype(np.uint16)
        codes = np.zeros((fields[-1].code + 1, len(buckets)), np.uint16)
        for (name, edges), (code, shift, _) in zip(borders.items(), fields):
            codes[code] |= (
                np.searchsorted(edges, columns[name]).astype(np.uint16) << shift
            )
        block = {"codes": codes.tobytes(), "lots": buckets.tobytes()}
        for label in labels:
            values = columns[label].copy()
            block[f"{label}_values"] = _quantize_residuals(values).tobytes()
            block[f"{label}_total"] = float(np.nansum(values))
            block[f"{label}_count"] = int(np.count_nonzero(~np.isnan(values)))
        yield pa.RecordBatch.from_pylist([block])


def _unpack_block(stored: Row) -> Block:
    """Deserialize a block, dropping trips with a missing label."""
    codes, buckets, values = map(
        np.frombuffer, stored, (np.uint16, np.uint16, np.float32)
    )
    has_label = ~np.isnan(values)
    return (
        codes.reshape(-1, len(buckets)).compress(has_label, axis=1),
        buckets[has_label],
        values[has_label],
    )
