"""Vectorized scoring of a tree ensemble on an Arrow batch.

Replaces tree traversal with bitmask intersection, following QuickScorer (Lucchese et al.,
SIGIR 2015). The model's thresholds divide each feature into intervals, and each interval has a mask
with one bit set per reachable leaf. The bitwise AND of a row's masks has exactly one bit set per
tree.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAVES_PER_WORD = 32
# Process rows in chunks small enough for the intermediate arrays to fit in the CPU cache.
MASK_BATCH_ROWS = 512
COMPARISON_BATCH_ROWS = 16_384


class LeafMasks:
    """Scorer for a weighted regression tree ensemble, built from a ``schemas.TREE_NODES`` table."""

    def __init__(self, nodes: pa.Table, n_features: int):
        trees: dict[int, dict[int, dict]] = {}
        for node in nodes.to_pylist():
            trees.setdefault(node["tree_no"], {})[node["node_no"]] = node

        unreachable_leaf = ([np.inf] * n_features, [-np.inf] * n_features, 0.0)
        leaves, self._last_words = [], []
        for tree_no in sorted(trees):
            leaves += _iter_leaf_bounds(trees[tree_no], n_features)
            leaves += [unreachable_leaf] * (-len(leaves) % LEAVES_PER_WORD)
            self._last_words.append(len(leaves) // LEAVES_PER_WORD - 1)
        lower_bounds, upper_bounds, values = map(np.array, zip(*leaves))

        self.n_trees = len(trees)
        self._thresholds, self._masks = [], []
        for lower, upper in zip(lower_bounds.T, upper_bounds.T):
            edges = np.unique(np.concatenate([lower, upper]))[1:]
            masks = [
                np.packbits((lower < edge) & (edge <= upper), bitorder="little")
                for edge in edges
            ]
            self._thresholds.append(edges[:-1, None])
            self._masks.append(np.array(masks).view("<u4"))
        # A large tree spans several words. Words with no bit set index into the zero padding.
        self._values = np.pad(
            values.reshape(-1, LEAVES_PER_WORD), ((0, 0), (0, 1))
        ).ravel()
        self._word_starts = np.arange(0, len(self._values), LEAVES_PER_WORD + 1)

    def score(self, features: Sequence[pa.Array], floor: float) -> pa.Array:
        """Score each row, clipping to at least ``floor``. A null or NaN feature gives null."""
        columns = dict(enumerate(map(_as_floats, features)))
        intervals = self._intervals(columns)
        outputs = np.empty(len(features[0]))
        for rows in _chunks(len(outputs), MASK_BATCH_ROWS):
            outputs[rows] = self._outputs(self._reachable(intervals, rows))
        has_missing = np.any([np.isnan(column) for column in columns.values()], axis=0)
        return pa.array(np.maximum(outputs, floor), mask=has_missing)

    def score_variants(self, features: Sequence[pa.Array], floor: float) -> pa.Array:
        """Return a list of scores per row, one for each element of its list-valued features.

        A row's lists must have equal length, and no feature may be null. The masks of the scalar
        features are intersected once per row, not once per variant.
        """
        list_cols = {
            idx: array
            for idx, array in enumerate(features)
            if pa.types.is_list(array.type)
        }
        scalar_cols = {
            idx: _as_floats(array)
            for idx, array in enumerate(features)
            if idx not in list_cols
        }
        scalar_masks = self._reachable(self._intervals(scalar_cols), slice(None))
        intervals = self._intervals(
            {idx: _as_floats(array.flatten()) for idx, array in list_cols.items()}
        )
        lengths = next(iter(list_cols.values())).value_lengths().to_numpy()
        parent_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        outputs = np.empty(len(parent_indices))
        for rows in _chunks(len(outputs), MASK_BATCH_ROWS):
            leaf_bits = self._reachable(intervals, rows)
            leaf_bits &= scalar_masks.take(parent_indices[rows], axis=0)
            outputs[rows] = self._outputs(leaf_bits)
        offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.maximum(outputs, floor, out=outputs)
        )

    def error_sums(self, features: Sequence[pa.Array], labels: pa.Array) -> np.ndarray:
        """Return the sums of squared and absolute errors after each tree, shaped (2, n_trees)."""
        intervals = self._intervals(dict(enumerate(map(_as_floats, features))))
        y_true = _as_floats(labels)
        sums = np.zeros((2, len(self._word_starts)))
        for rows in _chunks(len(y_true), MASK_BATCH_ROWS):
            errors = self._leaf_values(self._reachable(intervals, rows))
            errors[:, 0] -= y_true[rows]
            np.abs(errors.cumsum(axis=1, out=errors), out=errors)
            sums += [np.einsum("rt,rt->t", errors, errors), np.einsum("rt->t", errors)]
        return sums[:, self._last_words]

    def _intervals(self, columns: Mapping[int, np.ndarray]) -> dict[int, np.ndarray]:
        # With only a few dozen thresholds per feature, a linear scan is faster than binary search.
        intervals = {}
        for idx, column in columns.items():
            counts = np.empty(
                len(column), np.min_scalar_type(len(self._thresholds[idx]))
            )
            for rows in _chunks(len(column), COMPARISON_BATCH_ROWS):
                counts[rows] = (column[rows] > self._thresholds[idx]).sum(
                    axis=0, dtype=counts.dtype
                )
            intervals[idx] = counts
        return intervals

    def _reachable(
        self, intervals: Mapping[int, np.ndarray], rows: slice
    ) -> np.ndarray:
        masks = (
            self._masks[idx].take(column[rows], axis=0)
            for idx, column in intervals.items()
        )
        reachable = next(masks)
        for mask in masks:
            reachable &= mask
        return reachable

    def _leaf_values(self, leaf_bits: np.ndarray) -> np.ndarray:
        # For a word with a single set bit, popcount(word - 1) is the index of that bit.
        indices = np.bitwise_count(leaf_bits - np.uint32(1)) + self._word_starts
        # Indices are always in range; "wrap" only skips the bounds check.
        return self._values.take(indices, mode="wrap")

    def _outputs(self, leaf_bits: np.ndarray) -> np.ndarray:
        return np.einsum("rt->r", self._leaf_values(leaf_bits))


def _iter_leaf_bounds(
    tree: Mapping[int, dict], n_features: int
) -> Iterator[tuple[list, list, float]]:
    """Yield each leaf's feature bounds (``lower < feature <= upper``) and weighted value."""
    stack = [(tree[0], [-np.inf] * n_features, [np.inf] * n_features)]
    while stack:
        node, lower, upper = stack.pop()
        feature_idx = node["feature_no"]
        if feature_idx < 0:
            yield lower, upper, node["node_value"] * node["tree_weight"]
            continue
        left_upper, right_lower = list(upper), list(lower)
        left_upper[feature_idx] = min(upper[feature_idx], node["threshold"])
        right_lower[feature_idx] = max(lower[feature_idx], node["threshold"])
        stack.append((tree[node["left_node"]], lower, left_upper))
        stack.append((tree[node["right_node"]], right_lower, upper))


def _as_floats(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def _chunks(n_rows: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n_rows, size))
