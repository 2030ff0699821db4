"""Exact connected components of similar shingle sets, computed from candidate buckets.

A sketch or signature assigns *keys* to each set, and the sets that share a key form a *bucket*. Two
sets are connected if they share a bucket and their exact Jaccard similarity meets a threshold. A
bucket may hold a third of the corpus, so its pairs are never materialized. They are compared in
*tiles*, bounded groups of sets processed by a single task, and each tile emits only enough edges to
span its components.

1. Group the sets by *hub*, the most central set of their largest bucket. Large groups are split
   into tiles, with the hub replicated to each. This shuffles each set once and resolves nearly all.
2. For buckets that still span multiple tiles and components, prune the sets that have too many
   exclusive shingles to match. This rules out templated texts without comparing them.
3. Compare the remaining sets in tiles of two blocks each. Only sets that share a bucket with the
   other block are included, and block pairs known to be in the same component are skipped.

The first two steps are linear in the group size. Only a set outside the majority component that
remains after both is compared with every member of its buckets. No pair that could merge two
components is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import (
    Ragged,
    to_list_array,
    sizes_to_offsets,
    changes,
    concat_ranges,
    stable_argsort,
)
from tripflow.llm.components import connected_components, with_component
from tripflow.llm.tables import (
    Scratch,
    find_block_pairs,
    skew_join_key,
    with_group_aggregates,
)
from tripflow.llm.text import chunk_batches, text_shingles

# Target block size in shingles, and the fixed overhead added to each set's shingle count.
BLOCK_SHINGLES = 300_000
SET_OVERHEAD = 1_000
# Within a tile, a shingle is considered rare if it occurs in at most this many sets.
SELDOM = 8

# Given a task's sets, one set's index and its candidates, select the candidates to verify exactly.
CandidateFilter = Callable[[Ragged, int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity between shingle sets for two texts to match."""

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "a similarity needs a threshold in (0, 1] and shingles with words"
            )

    def holds(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return intersection_size / union_size >= self.threshold

    def least_shared(self, size: Column, min_other_size: Column) -> Column:
        """Return the minimum overlap needed to match a set of size ``min_other_size`` or more."""
        combined_size = size + F.greatest(min_other_size, size * self.threshold)
        return combined_size * self.threshold / (1 + self.threshold) - 1e-6


def find_shared_keys(keyed_sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the keys each set shares with another, given ``set_id``, ``size`` and ``keys``.

    The ``lists`` column holds a ``length`` and ``key`` struct per bucket, smallest bucket first.
    """
    entries = keyed_sets.select("set_id", "size", F.explode("keys").alias("key"))
    has_multiple_sets = (F.min("set_id") != F.max("set_id")).alias("varied")
    bucket_sizes = entries.groupBy("key").agg(
        F.count("*").alias("length"), has_multiple_sets
    )
    shared_entries = entries.join(
        scratch.note(bucket_sizes.filter("varied").drop("varied")), "key"
    )
    buckets = F.sort_array(F.collect_set(F.struct("length", "key")))
    return shared_entries.groupBy("set_id", "size").agg(buckets.alias("lists"))


def cluster_similar_sets(
    members: DataFrame,
    similarity: JaccardThreshold,
    scratch: Scratch,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return the ``connected_components`` of sets from ``find_shared_keys`` with ``text`` added."""
    centrality = F.aggregate(
        "lists.length", F.lit(0.0), lambda acc, length: acc + F.log(length)
    )
    members = scratch.store(
        members.select(
            "set_id",
            "size",
            F.col("lists.key").alias("keys"),
            centrality.alias("typical"),
            "text",
        )
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            yield _find_cross_component_edges(table, similarity, candidate_filter)

    def compute_components(tiles: DataFrame) -> DataFrame:
        rows = tiles.select(
            "tile", "side", "component", "typical", "set_id", "keys", "text"
        )
        # Sort deterministically so that a retried task returns the same edges.
        sorted_rows = rows.repartition("tile").sortWithinPartitions(
            "tile", F.desc("typical"), "set_id"
        )
        return connected_components(
            sorted_rows.mapInArrow(compare_tiles, "a long, b long"), scratch
        )

    hub_blocks = scratch.note(_assign_blocks(_assign_hubs(members), "hub", "set_id"))
    tile_assignments = hub_blocks.selectExpr(
        "explode(array(set_id, hub)) AS set_id", "block AS tile"
    ).distinct()
    singleton_columns = {"side": F.col("set_id"), "component": F.col("set_id")}
    hub_components = compute_components(
        scratch.note(tile_assignments)
        .join(members, "set_id")
        .withColumns(singleton_columns)
    )

    entries = scratch.note(
        _find_unresolved_entries(hub_blocks, members, hub_components, scratch)
    )
    unresolved_sets = scratch.note(
        entries.select("set_id", "size", "component").distinct()
    )
    if not (n_shingles := unresolved_sets.agg(F.sum("size")).first()[0]):
        return hub_components
    texts = unresolved_sets.join(members, "set_id").select(
        "set_id", "component", "text"
    )
    exclusive_counts = _count_exclusive_shingles(
        texts, n_shingles, similarity.shingle_words
    )
    component_groups = scratch.note(
        _assign_component_groups(
            scratch.note(
                _filter_by_overlap_bound(entries, exclusive_counts, similarity)
            )
        )
    )
    blocks = _assign_blocks(component_groups, "camp", "party")
    blocks = scratch.store(blocks.join(members.drop("size", "keys"), "set_id"))
    merged_components = compute_components(_in_tiles(blocks, scratch))
    return scratch.note(
        with_component(hub_components, "component", merged_components).unionByName(
            merged_components
        )
    )


def _assign_hubs(members: DataFrame) -> DataFrame:
    entries = members.select(
        "set_id", "size", "typical", F.explode("keys").alias("key")
    )
    most_central = F.max(F.struct("typical", "set_id"))
    bucket_entries = with_group_aggregates(
        entries, "key", "length > 1", length=F.count("*"), best=most_central
    )
    hub = F.max(F.struct("length", "best"))["best"]["set_id"]
    return bucket_entries.groupBy("set_id", "size").agg(hub.alias("hub"))


def _assign_blocks(sets: DataFrame, group: str, hash_column: str) -> DataFrame:
    """Add ``block`` by hash-partitioning each group on ``hash_column`` into bounded blocks."""
    n_blocks = F.ceil(F.sum(F.col("size") + SET_OVERHEAD) / BLOCK_SHINGLES)
    block = F.xxhash64(group, F.pmod(F.xxhash64(hash_column), "parts"))
    return (
        with_group_aggregates(sets, group, parts=n_blocks)
        .withColumn("block", block)
        .drop("parts")
    )


def _find_unresolved_entries(
    hub_blocks: DataFrame,
    members: DataFrame,
    hub_components: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return the entries of buckets that span multiple blocks and multiple components."""
    keyed_sets = with_component(hub_blocks, "set_id", hub_components).join(
        members.select("set_id", "keys"), "set_id"
    )
    entries = scratch.note(keyed_sets).withColumn("key", F.explode("keys"))
    is_unresolved = (F.min("block") != F.max("block")) & (
        F.min("component") != F.max("component")
    )
    unresolved_entries = with_group_aggregates(
        entries, "key", "is_open", is_open=is_unresolved, least_size=F.min("size")
    )
    return unresolved_entries.select("key", "least_size", "set_id", "size", "component")


def _filter_by_overlap_bound(
    entries: DataFrame, exclusive_counts: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Keep entries whose set has enough non-exclusive shingles to match another component."""
    max_overlap = F.col("size") - F.coalesce("n_private", F.lit(0))
    required_overlap = similarity.least_shared(F.col("size"), F.col("least_size"))
    entries_with_counts = entries.join(exclusive_counts, "set_id", "left")
    return entries_with_counts.filter(max_overlap >= required_overlap).drop(
        "n_private", "least_size"
    )


def _count_exclusive_shingles(
    sets: DataFrame, n_shingles: int, width: int
) -> DataFrame:
    """Return ``n_private`` per ``set_id``, a lower bound on its shingles in no other component.

    Only each shingle's min and max rows are shuffled, so common shingles do not cause skew.
    """
    n_shards = ceil(n_shingles / BLOCK_SHINGLES)

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingles = text_shingles(chunk["text"], width)
            id_columns = (
                chunk.select(["component", "set_id"]).take(shingles.owners).columns
            )
            postings = np.vstack(
                _min_max_per_shingle(
                    np.column_stack([shingles.values.view(np.int64), *id_columns])
                )
            )
            postings = postings[stable_argsort(postings[:, 0] % n_shards)]
            shards, sizes = np.unique(postings[:, 0] % n_shards, return_counts=True)
            yield pa.record_batch(
                {
                    "shard": shards,
                    "held": to_list_array(
                        postings.ravel(), sizes_to_offsets(3 * sizes)
                    ),
                }
            )

    def count_exclusive(shard: pa.Table) -> pa.Table:
        first, last = _min_max_per_shingle(
            Ragged.from_arrow(shard["held"]).values.reshape(-1, 3)
        )
        is_exclusive = first[:, 1] == last[:, 1]
        has_multiple_sets = first[:, 2] != last[:, 2]
        set_ids = np.concatenate(
            [first[is_exclusive, 2], last[is_exclusive & has_multiple_sets, 2]]
        )
        return pa.table(np.unique(set_ids, return_counts=True), ["set_id", "n"])

    sharded_postings = sets.mapInArrow(shard_shingles, "shard long, held array<long>")
    counts = sharded_postings.groupBy("shard").applyInArrow(
        count_exclusive, "set_id long, n long"
    )
    return counts.groupBy("set_id").agg(F.sum("n").alias("n_private"))


def _min_max_per_shingle(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max ``(shingle, component, set_id)`` row for each shingle."""
    held = held[np.lexsort(held.T[::-1])]
    is_group_start = changes(held[:, 0])
    return held[is_group_start], held[np.roll(is_group_start, -1)]


def _assign_component_groups(entries: DataFrame) -> DataFrame:
    """Return each set with the ``keys`` of its multi-component buckets and a group id, ``camp``.

    Sets are grouped by the majority component of their largest bucket. Members of that component
    form one group, with its id in ``settled``; non-members form another, with ``settled`` null.
    Within a group, ``party`` identifies a few sets that have the same largest bucket and should be
    colocated in one block.
    """
    component_counts = entries.groupBy("key", "component").count()
    majority_component = F.max(F.struct("count", "component"))["component"].alias(
        "majority"
    )
    is_unresolved = (F.count("*") > 1).alias("is_open")
    buckets = component_counts.groupBy("key").agg(
        F.sum("count").alias("length"), majority_component, is_unresolved
    )
    bucket_entries = entries.join(
        buckets.filter("is_open").withColumn("key", skew_join_key("key")), "key"
    )
    sets = bucket_entries.groupBy("set_id", "size", "component").agg(
        F.sort_array(F.collect_list("key")).alias("keys"),
        F.max(F.struct("length", "key", "majority")).alias("home"),
    )
    resolved_component = F.when(
        F.col("component") == F.col("home.majority"), F.col("component")
    )
    n_subgroups = F.ceil(
        4 * F.col("home.length") * (F.col("size") + SET_OVERHEAD) / BLOCK_SHINGLES
    )
    group_columns = {
        "settled": resolved_component,
        "camp": F.xxhash64("home.majority", resolved_component),
        "party": F.xxhash64("home.key", F.pmod(F.xxhash64("set_id"), n_subgroups)),
    }
    return sets.withColumns(group_columns).drop("home")


def _in_tiles(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """Replicate each set once per block that it still needs to be compared with."""
    block_keys = blocks.select(
        F.explode("keys").alias("key"), "block", "settled"
    ).distinct()
    tiles = find_block_pairs(block_keys, scratch).selectExpr(
        "explode(pair) AS block",
        "xxhash64(pair) AS tile",
        "size(pair) AS sides",
        "keys AS common",
    )
    side = F.when(F.col("sides") == 2, F.col("block")).otherwise(F.col("set_id"))
    tile_members = blocks.join(tiles, "block").filter("arrays_overlap(keys, common)")
    return tile_members.withColumn("side", side)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows sorted by tile into tables that each hold one or more complete tiles."""
    buffer = []
    for chunk in chunk_batches(batches):
        tiles = chunk["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start or (buffer and buffer[-1]["tile"][-1].as_py() != tiles[-1]):
            yield pa.Table.from_batches([*buffer, chunk.slice(0, last_tile_start)])
            buffer = []
        buffer.append(chunk.slice(last_tile_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_cross_component_edges(
    rows: pa.Table,
    similarity: JaccardThreshold,
    candidate_filter: CandidateFilter | None,
) -> pa.RecordBatch:
    """Find edges between components, comparing sets that share a tile and bucket but not a side."""
    sets = text_shingles(rows["text"], similarity.shingle_words)
    sizes, sides = sets.sizes, rows["side"].to_numpy()
    shingle_ids = Ragged(np.unique(sets.values, return_inverse=True)[1], sets.bounds)
    in_current_set = np.zeros(len(sets.values), np.int32)
    # A set's counts of rare and frequent shared shingles bound its overlap with any other set.
    frequencies = np.bincount(shingle_ids.values)[shingle_ids.values]
    frequency_masks = np.column_stack(
        [(frequencies > 1) & (frequencies <= SELDOM), frequencies > SELDOM]
    )
    shared_counts = np.add.reduceat(frequency_masks, sets.bounds[:-1], dtype=np.int64)
    components, labels = np.unique(rows["component"].to_numpy(), return_inverse=True)
    initial_labels = labels.copy()

    for row, candidates in _iter_candidates(rows):
        candidates = candidates[
            (labels[candidates] != labels[row]) & (sides[candidates] != sides[row])
        ]
        max_overlap = np.minimum(shared_counts[candidates], shared_counts[row]).sum(
            axis=1
        )
        candidates = candidates[
            similarity.holds(max_overlap, sizes[row] + sizes[candidates] - max_overlap)
        ]
        if candidate_filter is not None and len(candidates):
            candidates = candidates[candidate_filter(sets, row, candidates)]
        if not len(candidates):
            continue
        candidate_sizes = sizes[candidates]
        in_current_set[shingle_ids[row]] = 1
        matches = in_current_set[
            shingle_ids.values[concat_ranges(sets.bounds[candidates], candidate_sizes)]
        ]
        in_current_set[shingle_ids[row]] = 0
        overlap = np.add.reduceat(matches, np.cumsum(candidate_sizes) - candidate_sizes)
        merge_mask = np.zeros(len(components), bool)
        merge_mask[
            labels[
                candidates[
                    similarity.holds(overlap, sizes[row] + candidate_sizes - overlap)
                ]
            ]
        ] = True
        merge_mask[labels[row]] = True
        labels[merge_mask[labels]] = merge_mask.argmax()

    edges = np.unique(
        np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
    )
    return pa.record_batch({"a": components[edges[:, 0]], "b": components[edges[:, 1]]})


def _iter_candidates(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the later rows that share a bucket with it in the same tile."""
    keys = Ragged.from_arrow(rows["keys"])
    row_indices = keys.owners
    tiles = rows["tile"].to_numpy()[row_indices]
    order = np.lexsort((keys.values, tiles))
    bucket_starts = np.flatnonzero(changes(tiles[order], keys.values[order]))
    bucket_sizes = np.diff(bucket_starts, append=len(order))
    ranks = np.argsort(order)
    n_following = (
        np.repeat(bucket_starts + bucket_sizes, bucket_sizes)[ranks] - ranks - 1
    )
    postings = row_indices[order]
    for row in np.unique(row_indices[n_following > 0]).tolist():
        key_slice = slice(keys.bounds[row], keys.bounds[row + 1])
        yield row, np.flatnonzero(
            np.bincount(
                postings[concat_ranges(ranks[key_slice] + 1, n_following[key_slice])]
            )
        )
