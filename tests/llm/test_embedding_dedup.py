import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import INF, NAN
from tests.llm.corpus import (
    collect_by_id,
    collect_records,
    reference_components,
    with_conflicting_columns,
)
from tripflow.llm.embedding_dedup import group_similar_embeddings
from tripflow.llm.projection_trees import ForestConfig, find_leaves
from tripflow.llm.tables import Scratch

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def embeddings(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def collect_groups(spark, rows, **options) -> dict:
    grouped_df = group_similar_embeddings(
        embeddings(spark, rows), within="label", **options
    )
    return collect_by_id(grouped_df, "n_links", "component_id", "kept", key="vec_id")


def brute_force_groups(vectors: np.ndarray) -> dict:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    component_ids = reference_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return {
        i: (adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in component_ids
    }


def vectors_to_rows(vectors: np.ndarray) -> list[tuple]:
    return [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]


@pytest.mark.parametrize("task_points", [200, 10_000])
def test_matches_brute_force_on_pairs_duplicates_and_large_cluster(spark, task_points):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(500, 32))
    neighbors = base_vectors[:150] + rng.normal(0, 0.38, (150, 32))
    cluster = base_vectors[0] + rng.normal(size=(350, 32)) * rng.uniform(
        0.01, 0.3, (350, 1)
    )
    vectors = np.vstack(
        [base_vectors, neighbors, cluster, base_vectors[:30], cluster[:20]]
    )
    forest = ForestConfig(leaf_points=64, task_points=task_points)
    assert collect_groups(
        spark, vectors_to_rows(vectors), forest=forest
    ) == brute_force_groups(vectors)


def test_spill_improves_single_tree_recall_within_leaf_size_limit(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(1_500, 64))
    vectors = np.vstack(
        [base_vectors, base_vectors + rng.normal(0, 0.39, base_vectors.shape)]
    )
    points = embeddings(spark, vectors_to_rows(vectors)).selectExpr(
        "vec_id AS point", "label AS root", "embedding AS vector"
    )

    def compute_recall(spill: float) -> float:
        with Scratch(spark, "test") as scratch:
            leaves = find_leaves(points, ForestConfig(1, 100, spill), 0.93, scratch)
            assert leaves.groupBy("leaf").count().agg(F.max("count")).first()[0] <= 100
            pairs = leaves.groupBy(
                "leaf", (F.col("point") % 1_500).alias("pair")
            ).count()
            return pairs.filter("count = 2").select("pair").distinct().count() / 1_500

    assert compute_recall(0.0) < 0.6 < 0.75 < compute_recall(0.4)


def test_links_only_valid_vectors_with_same_label_and_dimension(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, INF]]
    rows = [
        (0, [1.0, 0.0], 1),
        (1, [1e300, 1e299], 1),
        (2, [1e-300, 0.0], 1),
        (3, [1.0, 0.0], 2),
    ]
    rows += [
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0, 0.0], 1),
        (7, [-1.0, 0.0], 1),
    ]
    rows += [(8 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    expected = {i: (2, 0, i == 0) if i < 3 else (0, i, True) for i in range(len(rows))}
    assert collect_groups(spark, rows) == expected


def test_duplicate_and_null_ids(spark):
    vectors = embeddings(
        spark, [(vec_id, [1.0, 2.0], None) for vec_id in (1, 1, None, 2)]
    )
    rows = collect_records(group_similar_embeddings(vectors))
    actual = sorted(
        ((row["vec_id"], row["n_links"], row["kept"]) for row in rows), key=str
    )
    assert actual == [(1, 1, True), (2, 1, False), (None, 0, True)]


def test_empty_input(spark):
    assert collect_groups(spark, []) == {}
