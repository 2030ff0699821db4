from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    TextGenerator,
    are_near_duplicates,
    collect_by_id,
    documents,
    collect_records,
    reference_shingles,
    reference_components,
)
from tripflow.llm import set_links
from tripflow.llm.near_dedup import BottomK, group_near_duplicates
from tripflow.llm.text import text_shingles


def brute_force_dedup(texts: dict) -> dict:
    """Return each document's shingle count, component ID and kept flag."""
    sets = {
        doc_id: set(map(hash, reference_shingles(text)))
        for doc_id, text in texts.items()
    }
    edges = (
        (a, b)
        for a, b in combinations(sets, 2)
        if are_near_duplicates(sets[a], sets[b])
    )
    roots = reference_components(sets, edges)
    return {
        doc_id: (len(sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sets
    }


def assert_matches_brute_force(spark, texts: dict) -> dict:
    actual_df = group_near_duplicates(documents(spark, texts.items()))
    expected = brute_force_dedup(texts)
    assert collect_by_id(actual_df, "n_shingles", "component_id", "kept") == expected
    return {doc_id: component for doc_id, (_, component, _) in expected.items()}


def test_handles_threshold_boundary_transitive_matches_and_extreme_text_lengths(spark):
    generator = TextGenerator()
    boundary, below, chain, long = (
        generator.words(count) for count in (404, 404, 400, 100_000)
    )
    texts = [
        " ".join(words)
        for words in (boundary, boundary[:304], below, below[:303], long, long[500:])
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords ",
        "two words more",
        "É",
        "é",
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    components = assert_matches_brute_force(spark, dict(enumerate(texts)))
    assert [components[i] for i in (1, 3, 5, 7, 9, 11, 14, 44)] == [
        0,
        3,
        4,
        7,
        9,
        10,
        14,
        15,
    ]


@pytest.mark.parametrize("block_shingles", [12_000, set_links.BLOCK_SHINGLES])
def test_large_group_with_outliers_is_exact_for_any_block_size(
    spark, monkeypatch, block_shingles
):
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", block_shingles)
    generator = TextGenerator(1)
    texts = [generator.text(120)]
    footer = generator.text(16)
    for _ in range(250):
        texts.append(
            generator.edited(
                generator.random.choice(texts[:40]), generator.random.randint(0, 5)
            )
        )
    texts += [f"{generator.text(i % 8)} {footer}" for i in range(100)]
    generator.random.shuffle(texts)
    assert (
        20
        < len(set(assert_matches_brute_force(spark, dict(enumerate(texts))).values()))
        < 200
    )


def test_near_duplicates_and_templated_texts_skip_blockwise_comparison(
    spark, monkeypatch
):
    original_in_tiles = set_links._in_tiles
    block_counts = []

    def spy_in_tiles(blocks, scratch):
        block_counts.append(blocks.count())
        return original_in_tiles(blocks, scratch)

    monkeypatch.setattr(set_links, "_in_tiles", spy_in_tiles)
    generator = TextGenerator(2)
    template = generator.text(100)
    texts = [
        f"{template} {generator.text(3 if i < 1_500 else 40)}" for i in range(3_000)
    ]
    actual = collect_by_id(
        group_near_duplicates(documents(spark, enumerate(texts))), "component_id"
    )
    assert actual == {i: 0 if i < 1_500 else i for i in range(3_000)}
    assert sum(block_counts) == 0


def test_union_sketch_estimates_similarity_and_is_exact_for_small_sets():
    words = TextGenerator().words(3_004)
    parts = [words[:2_004], words[:1_504], words[1_000:], words[:24], words[:14]]
    sets = text_shingles(pa.array([" ".join(part).encode() for part in parts]), 5)
    bottom_k = BottomK(256, 0.75)
    estimates = bottom_k.estimates(sets, 0, np.array([0, 1, 2]))
    assert estimates == pytest.approx([1, 3 / 4, 1 / 3], abs=0.09)
    assert bottom_k.estimates(sets, 3, np.array([4])).tolist() == [0.5]


def test_handles_duplicate_and_null_ids(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b")])
    rows = collect_records(group_near_duplicates(docs_df))
    actual = sorted(
        ((row["doc_id"], row["component_id"], row["kept"]) for row in rows), key=str
    )
    assert actual == [(1, 1, True), (2, 1, False), (None, None, True)]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, {})
