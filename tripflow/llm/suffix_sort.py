"""Build the suffix array and LCP array of one shard using external-memory induced sorting.

This follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(2013). A suffix is *L-type* if it is larger than the next suffix and *S-type* if it is smaller. An
*LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS
suffixes, an ascending pass induces the order of the L-type suffixes and a descending pass induces
the order of the S-type suffixes. The LMS suffixes are sorted recursively, using a reduced text with
one symbol per LMS substring.

Each pass pops batches of (first symbol, position, LCP) tuples from a disk-backed priority queue and
pushes the tuples for the preceding positions. Large texts are memory-mapped at every recursion
level, so memory usage does not grow with the shard size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tripflow.llm.arrays import changes, sliding_uint64_view, stable_argsort
from tripflow.llm.spill import ExternalPriorityQueue, concat_with_spill, steps, zeros

PADDING = 8
MAX_DEPTH = 255

_UNKNOWN = -1
_WORKING_BYTES_PER_TUPLE = 128


class SuffixBatch(NamedTuple):
    """Consecutive suffixes and each one's longest common prefix (LCP) with the previous, in bytes."""

    positions: np.ndarray
    common: np.ndarray


@dataclass(frozen=True)
class _RecursionLevel:
    """The text at one recursion level, with the byte offsets of its symbols and of its end.

    At most one batch of positions has symbols that fall between two adjacent ``splitters``.
    """

    symbols: np.ndarray
    alphabet: int
    splitters: np.ndarray
    offsets: np.ndarray | None = None

    def byte_of(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.offsets is None else self.offsets[positions]


class SuffixSorter:
    """Sorts the suffixes of a text that has ``PADDING`` bytes of trailing padding.

    LCP values are capped at ``depth``. Each queue or array holds at most ``memory`` bytes in memory
    before spilling to disk, and only a few are in use at a time.
    """

    def __init__(self, padded_text: np.ndarray, depth: int, memory: int):
        if not 0 < depth <= MAX_DEPTH:
            raise ValueError(
                f"common prefixes are counted up to between 1 and {MAX_DEPTH} bytes"
            )
        self._text = padded_text[:-PADDING]
        self._eight_bytes = sliding_uint64_view(padded_text)
        self._depth, self._memory = depth, memory
        self._batch = max(memory // _WORKING_BYTES_PER_TUPLE, 2)
        self._index = np.int32 if len(padded_text) < 2**31 else np.int64

    def descending(self) -> Iterator[SuffixBatch]:
        """Yield all suffixes in batches, in descending lexicographic order."""
        return self._sort(_RecursionLevel(self._text, 256, np.arange(256)))

    def _sort(self, level: _RecursionLevel) -> Iterator[SuffixBatch]:
        if not len(level.symbols):
            return
        lms_positions = concat_with_spill(
            self._valleys(level.symbols), self._index, self._memory
        )
        reduced_suffixes = self._sort(self._reduce(level, lms_positions))
        seeds = self._turned(
            SuffixBatch(lms_positions[indices], lcp)
            for indices, lcp in reduced_suffixes
        )
        for suffixes, _ in self._induce(level, seeds, measured=True):
            yield suffixes

    def _valleys(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the LMS positions in batches, followed by the end-of-text position."""
        run_starts = np.empty(0, np.int64)
        is_s_type = np.empty(0, bool)
        for chunk in steps(len(symbols) - 1, self._batch):
            current = symbols[chunk]
            following = symbols[chunk.start + 1 : chunk.stop + 1]
            changed = np.flatnonzero(current != following)
            run_starts = np.concatenate([run_starts[-1:], changed + chunk.start + 1])
            is_s_type = np.concatenate([is_s_type[-1:], (following > current)[changed]])
            yield run_starts[np.flatnonzero(is_s_type[1:] > is_s_type[:-1])]
        yield np.array([len(symbols)])

    def _reduce(
        self, level: _RecursionLevel, lms_positions: np.ndarray
    ) -> _RecursionLevel:
        """Build the reduced text of LMS substring ranks, using one round of induced sorting."""
        n_lms = len(lms_positions) - 1
        names = zeros(n_lms, self._index, self._memory)
        lms_lookup = zeros(len(level.symbols) // 2 + 1, self._index, self._memory)
        for chunk in steps(n_lms, self._batch):
            lms_lookup[lms_positions[chunk] // 2] = np.arange(chunk.start, chunk.stop)
        unsorted = (lms_positions[chunk] for chunk in steps(n_lms, self._batch))
        seeds = (
            SuffixBatch(chunk[stable_argsort(level.symbols[chunk])], 0 * chunk)
            for chunk in unsorted
        )

        n_names = 0
        n_seen = 0
        splitters = []
        prev_index = n_lms - 1
        for (positions, _), is_induced in self._induce(level, seeds, measured=False):
            positions = positions[np.flatnonzero(is_induced & (positions > 0))]
            lms_rows = np.flatnonzero(
                level.symbols[positions - 1] > level.symbols[positions]
            )
            if len(lms_indices := lms_lookup[positions[lms_rows] // 2]):
                differs = _lms_substrings_differ(
                    level.symbols, lms_positions, np.append(prev_index, lms_indices)
                )
                names[lms_indices] = ranks = n_names + np.cumsum(differs)
                splitters.extend(ranks[-n_seen % self._batch :: self._batch])
                n_names = int(ranks[-1])
                n_seen = n_seen + len(ranks)
                prev_index = lms_indices[-1]
        for chunk in steps(n_lms, self._batch):
            names[chunk] = n_names - names[chunk]
        offsets = (
            level.byte_of(lms_positions[chunk])
            for chunk in steps(n_lms + 1, self._batch)
        )
        splitters = np.unique(n_names - np.array(splitters, np.int64))
        return _RecursionLevel(
            names,
            n_names,
            splitters,
            concat_with_spill(offsets, self._index, self._memory),
        )

    def _induce(
        self, level: _RecursionLevel, lms_batches: Iterable[SuffixBatch], measured: bool
    ):
        """Yield all suffixes in descending order, each batch with a mask of its S-type suffixes."""
        ascending = self._sweep(level, lms_batches, False, measured)
        selected = (
            (suffixes, np.flatnonzero(is_induced)) for suffixes, is_induced in ascending
        )
        l_type_batches = (
            SuffixBatch(positions[rows], lcp[rows])
            for (positions, lcp), rows in selected
        )
        return self._sweep(level, self._turned(l_type_batches), True, measured)

    def _turned(self, batches: Iterable[SuffixBatch]) -> Iterator[SuffixBatch]:
        """Yield the suffixes in reverse order, realigning their LCP values."""
        pairs = concat_with_spill(
            map(np.column_stack, batches), self._index, self._memory
        )
        pairs = pairs.reshape(-1, 2)[::-1]
        for chunk in steps(len(pairs), self._batch):
            boundary_lcp = pairs[chunk.start - 1, 1] if chunk.start else _UNKNOWN
            yield SuffixBatch(
                pairs[chunk, 0], np.append(boundary_lcp, pairs[chunk, 1][:-1])
            )

    def _sweep(
        self,
        level: _RecursionLevel,
        sorted_seeds: Iterable[SuffixBatch],
        descending: bool,
        measured: bool,
    ):
        """Yield seed and induced suffixes in order, each batch with a mask of the induced ones."""
        max_symbol = level.alphabet - 1

        def get_sort_keys(positions: np.ndarray) -> np.ndarray:
            symbols = level.symbols.take(positions).astype(self._index, copy=False)
            return max_symbol - symbols if descending else symbols

        seeds, queue = (
            ExternalPriorityQueue(3, self._index, self._memory) for _ in range(2)
        )
        for positions, lcp in sorted_seeds:
            seeds.push(
                np.array([get_sort_keys(positions), positions, lcp], self._index)
            )
        if not descending:
            last = np.array([len(level.symbols) - 1])
            queue.push(np.array([get_sort_keys(last), last, [_UNKNOWN]]))

        splitters = np.append(
            max_symbol - level.splitters[::-1] if descending else level.splitters,
            max_symbol + 1,
        )
        prev_suffix = None
        while (min_key := min(queue.least(), seeds.least())) <= max_symbol:
            splitter = splitters[np.searchsorted(splitters, min_key)]
            if splitter == min_key:
                # Within a first-symbol bucket, queued suffixes pop in order and precede the seeds.
                upper_bound = min_key + 1
                from_queue = queue.least() == min_key
                tuples = (queue if from_queue else seeds).pop(upper_bound, self._batch)
                is_induced = np.full(tuples.shape[1], from_queue)
                min_push_key = min_key if from_queue else upper_bound
            else:
                queued = queue.pop(splitter, self._batch)
                seeded = seeds.pop(splitter, self._batch)
                (tuples, is_induced), min_push_key = (
                    _induce_sort_range(queued, seeded, get_sort_keys, splitter),
                    splitter,
                )
            keys, positions, lcp = tuples
            if measured:
                prev_suffix = self._fill_in(level, tuples, is_induced, prev_suffix)

            preceding_keys = get_sort_keys(positions - 1)
            sources = np.flatnonzero((preceding_keys >= min_push_key) & (positions > 0))
            sources = sources[stable_argsort(preceding_keys[sources])]
            new_tuples = np.zeros((3, len(sources)), self._index)
            new_tuples[0], new_tuples[1] = (
                preceding_keys[sources],
                positions[sources] - 1,
            )
            if measured and len(sources):
                new_tuples[2] = self._induced_common(level, new_tuples, sources, lcp)
            queue.push(new_tuples)
            yield SuffixBatch(positions, lcp), is_induced

    def _induced_common(
        self, level: _RecursionLevel, new_tuples, sources: np.ndarray, lcp: np.ndarray
    ):
        """Compute LCPs within a bucket as the first symbol's byte length plus the successors' LCP."""
        keys, positions, _ = new_tuples
        symbol_lengths = level.byte_of(positions + 1) - level.byte_of(positions)
        same_key_rows = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        successor_lcp = _range_minima(
            lcp.astype(np.uint8), sources[same_key_rows - 1] + 1, sources[same_key_rows]
        )
        result = np.full(len(keys), _UNKNOWN, self._index)
        result[same_key_rows] = np.minimum(
            symbol_lengths[same_key_rows] + successor_lcp, self._depth
        )
        return result

    def _fill_in(
        self,
        level: _RecursionLevel,
        tuples: np.ndarray,
        is_induced: np.ndarray,
        prev_suffix,
    ):
        """Fill in LCPs for neighbours that were not induced together, and return the last suffix."""
        keys, positions, lcp = tuples
        is_unknown = changes(keys, is_induced) | (lcp == _UNKNOWN)
        if prev_suffix is not None and prev_suffix[:2] == (keys[0], is_induced[0]):
            is_unknown[0] = lcp[0] == _UNKNOWN
        rows = np.flatnonzero(is_unknown)
        neighbours = positions[rows - 1]
        if is_unknown[0]:
            neighbours[0] = (
                len(level.symbols) if prev_suffix is None else prev_suffix[2]
            )
        lcp[rows] = self._compare(
            level.byte_of(positions[rows]), level.byte_of(neighbours)
        )
        return keys[-1], is_induced[-1], positions[-1]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP for each pair of byte offsets by comparing the text directly."""
        max_lcp = np.minimum(len(self._text) - np.maximum(left, right), self._depth)
        lcp = np.zeros(len(left), np.int64)
        pairs = np.arange(len(left))
        offset = 0
        while len(pairs):
            diff_bits = (
                self._eight_bytes[left[pairs] + offset]
                ^ self._eight_bytes[right[pairs] + offset]
            )
            lcp[pairs] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            offset += 8
            pairs = pairs[np.flatnonzero((diff_bits == 0) & (max_lcp[pairs] > offset))]
        return np.minimum(lcp, max_lcp)


def _induce_sort_range(
    queued: np.ndarray, seeds: np.ndarray, get_sort_keys, upper_bound: int
):
    """Sort the tuples in a symbol range, including all tuples they induce within that range.

    For equal symbols, queued tuples come first and seeds last, both in their input order. Newly
    induced tuples go between them, ordered by the suffixes that induced them.
    """
    initial = np.hstack([queued, seeds])
    generations = [initial]
    successors = [np.arange(initial.shape[1])]
    is_seed = successors[0] >= queued.shape[1]
    total = initial.shape[1]
    min_keys = initial[0] + is_seed
    while (frontier := generations[-1]).size:
        preceding_keys = get_sort_keys(frontier[1] - 1)
        rows = np.flatnonzero(
            (preceding_keys >= min_keys)
            & (preceding_keys < upper_bound)
            & (frontier[1] > 0)
        )
        min_keys = preceding_keys[rows]
        generations.append(
            np.array(
                [min_keys, frontier[1, rows] - 1, np.full_like(min_keys, _UNKNOWN)]
            )
        )
        successors.append(total - frontier.shape[1] + rows)
        total += len(rows)

    tuples = np.hstack(generations)
    successor = np.concatenate(successors)
    kinds = np.concatenate([2 * is_seed, np.ones(total - len(is_seed), np.int64)])
    buckets = 3 * tuples[0].astype(np.int64) + kinds
    order = stable_argsort(buckets)

    # Break ties among the new tuples by pointer doubling along their successor chains.
    slots = np.flatnonzero(kinds[order] == 1)
    ranks = np.empty(total, np.int64)
    tied = order[slots]
    ranks[order] = np.arange(total)
    labels = buckets[tied]
    while len(tied):
        is_group_start = changes(labels)
        order[slots], ranks[tied] = tied, np.maximum.accumulate(
            np.where(is_group_start, slots, 0)
        )
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots, tied = slots[unresolved], tied[unresolved]
        labels = ranks[tied] * total + ranks[successor[tied]]
        successor[tied] = successor[successor[tied]]
        label_order = np.argsort(labels)
        tied = tied[label_order]
        labels = labels[label_order]
    return tuples.take(order, axis=1), kinds[order] < 2


def _lms_substrings_differ(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_indices: np.ndarray
) -> np.ndarray:
    """Return whether each LMS substring in ``lms_indices`` differs from the one listed before it."""
    starts = lms_positions[lms_indices]
    ends = lms_positions[lms_indices + 1]
    lengths = ends - starts
    is_last = ends == len(symbols)
    differs = (lengths[1:] != lengths[:-1]) | is_last[1:] | is_last[:-1]
    pairs, offset = np.flatnonzero(~differs), 0
    while len(pairs):
        mismatch = symbols.take(starts[pairs] + offset) != symbols.take(
            starts[1:][pairs] + offset
        )
        differs[pairs] = mismatch
        pairs = pairs[np.flatnonzero(~mismatch & (lengths[pairs] > offset))]
        offset += 1
    return differs


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over inclusive index ranges, using a sparse table."""
    powers = np.frexp((ends - starts + 1).astype(float))[1].astype(np.int64) - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << (power - 1)
        np.minimum(
            table[power - 1, :-half], table[power - 1, half:], out=table[power, :-half]
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << powers)),
    )
