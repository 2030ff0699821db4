"""Cluster near-duplicate documents using bottom-k sketches with a single hash function."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import Ragged, to_list_array, sizes_to_offsets, concat_ranges
from tripflow.llm.components import with_component
from tripflow.llm.set_links import (
    JaccardThreshold,
    cluster_similar_sets,
    find_shared_keys,
)
from tripflow.llm.tables import (
    Scratch,
    join_annotations,
    deduplicate_by_id,
    with_group_aggregates,
)
from tripflow.llm.text import chunk_batches, hash_sets, text_bytes, text_shingles

# Pairs estimated up to this many standard errors below the threshold are still verified.
STANDARD_ERRORS = 5

_SENTINEL_HASH = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class BottomK:
    """Bottom-k sketching (a set's ``k`` smallest hashes) for a given similarity threshold."""

    k: int
    threshold: float

    @property
    def least_estimate(self) -> float:
        std_error = sqrt(self.threshold * (1 - self.threshold) / self.k)
        return max(self.threshold - STANDARD_ERRORS * std_error, 1 / self.k)

    def sketches(self, sets: Ragged) -> pa.ListArray:
        sizes = np.minimum(sets.sizes, self.k)
        return to_list_array(
            sets.values[concat_ranges(sets.bounds[:-1], sizes)], sizes_to_offsets(sizes)
        )

    def estimates(
        self, sets: Ragged, query_idx: int, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Estimate each pair's Jaccard similarity as the shared fraction of its union sketch."""
        row_idx = np.append(candidate_idx, query_idx)
        value_idx = sets.bounds[row_idx, None] + np.arange(self.k)
        in_bounds = value_idx < sets.bounds[row_idx + 1, None]
        sketches = np.where(
            in_bounds, sets.values.take(value_idx, mode="clip"), _SENTINEL_HASH
        )
        merged = np.sort(np.hstack(np.broadcast_arrays(sketches[:-1], sketches[-1])))
        is_duplicate = np.zeros(merged.shape, bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_union = (np.cumsum(~is_duplicate, axis=1) <= self.k) & (
            merged != _SENTINEL_HASH
        )
        return (in_union & is_duplicate).sum(axis=1) / (in_union & ~is_duplicate).sum(
            axis=1
        )

    def screen(
        self, sets: Ragged, query_idx: int, candidate_idx: np.ndarray
    ) -> np.ndarray:
        return self.estimates(sets, query_idx, candidate_idx) >= self.least_estimate

    def lists_to_enter(self, size: Column, posting_lists: Column) -> Column:
        """Keep just enough of a set's shortest posting lists to find all pairs passing ``screen``.

        This is prefix filtering: if a pair must share m sketch values, the rarest of them cannot be
        among the m - 1 most frequent values of either set. It keeps documents out of the posting
        lists of boilerplate phrases.
        """
        fits_in_sketch = size <= self.threshold * self.k
        estimated_overlap = F.least(size, F.lit(self.k)) * self.least_estimate
        min_overlap = F.ceil(
            F.when(fits_in_sketch, size * self.threshold).otherwise(estimated_overlap)
            - 1e-9
        )
        return F.slice(
            posting_lists,
            1,
            F.greatest(F.size(posting_lists) - min_overlap + 1, F.lit(0)).cast("int"),
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    sketch_size: int = 64,
) -> DataFrame:
    """Group documents into connected components by the similarity of their word shingle sets.

    Words are split on ASCII whitespace with A-Z lowercased; a text shorter than the shingle size
    forms a single shingle. Candidate pairs come from an inverted index of sketch values, are
    filtered on their union sketch, and are verified on the full sets. With the defaults, about one
    in a million pairs exactly at the threshold is missed, and no pair below it is linked.

    Adds ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``) and ``kept`` (whether
    the row has that id). A text that is null or has no words forms a singleton group. Rows with a
    null id are skipped: ``kept`` is true and the other two columns are null. For duplicate ids, the
    most complete row is kept.
    """
    docs = deduplicate_by_id(docs)
    bottom_k = BottomK(sketch_size, similarity.threshold)

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            sets = text_shingles(chunk["text"], similarity.shingle_words)
            columns = {
                "set_id": hash_sets(sets),
                "size": sets.sizes,
                "keys": bottom_k.sketches(sets),
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes()).dropna()
    with Scratch(docs.sparkSession, "near-dedup") as scratch:
        schema = "doc_id long, set_id long, size long, keys array<long>"
        sketches = scratch.store(texts.mapInArrow(compute_sketches, schema))
        candidates = (
            find_shared_keys(sketches, scratch)
            .withColumn("lists", bottom_k.lists_to_enter(F.col("size"), F.col("lists")))
            .filter(F.size("lists") > 0)
            .join(
                sketches.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")),
                "set_id",
            )
        )
        candidate_texts = scratch.note(candidates).join(texts, "doc_id")
        components = cluster_similar_sets(
            candidate_texts, similarity, scratch, bottom_k.screen
        )
        labelled = with_component(sketches.drop("keys"), "set_id", components)
        groups = with_group_aggregates(labelled, "component", first=F.min("doc_id"))
        groups = scratch.keep(
            groups.selectExpr("doc_id", "size", "if(size = 0, doc_id, first) AS first")
        )

    def build_columns(annotation: Column) -> dict[str, Column]:
        is_canonical = annotation["first"].eqNullSafe(F.col("doc_id"))
        return {
            "n_shingles": annotation["size"],
            "component_id": annotation["first"],
            "kept": is_canonical,
        }

    return join_annotations(docs, F.col("doc_id"), groups, build_columns)
