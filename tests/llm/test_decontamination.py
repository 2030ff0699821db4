import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    TextGenerator,
    collect_by_id,
    documents,
    collect_records,
    positions_to_spans,
)
from tripflow.llm import decontamination
from tripflow.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts: dict, items: list[tuple]) -> dict:
    """Return each document's word count, matched spans, matched item ids and contamination flag."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    results = {}
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = reference_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results[doc_id] = (
            len(words),
            positions_to_spans(hit_positions),
            sorted(matched_ids - {None}),
            bool(hit_positions),
        )
    return results


def assert_matches_brute_force(spark, texts: dict, items: list[tuple]) -> dict:
    result_df = find_contamination(
        documents(spark, texts.items()), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    expected = brute_force_contamination(texts, items)
    assert (
        collect_by_id(result_df, "n_words", "hits", "item_ids", "contaminated")
        == expected
    )
    return expected


def test_ignores_case_and_punctuation_and_matches_short_items_in_full(spark):
    generator = TextGenerator()
    question = generator.words(30)
    long_text = generator.text(150_000)
    items = [
        (1, " ".join(question)),
        (1, " ".join(question)),
        (10, " ".join(question[5:17])),
    ]
    items += [
        (2, "Two words"),
        (3, "one 2 three 4 five 6 seven"),
        (4, None),
        (5, "?!"),
        (None, "x_y"),
    ]
    texts = [
        None,
        "",
        " ".join(question[:9]),
        " ".join(question[20:]),
        "--\n".join(question),
    ]
    texts += [
        "TWO, words; two",
        "two wordsmiths",
        "One 2 three 4 five 6 seven",
        "one 2 three 4 five 6",
    ]
    texts += ["x y", f"{long_text} {' '.join(question[3:16])} {long_text}"]
    expected = assert_matches_brute_force(spark, dict(enumerate(texts)), items)
    assert [doc_id for doc_id, result in expected.items() if result[-1]] == [
        3,
        4,
        5,
        7,
        9,
        10,
    ]


@pytest.mark.parametrize("filter_bits", [64, decontamination.MAX_FILTER_BITS])
def test_finds_all_matches_with_shared_ngrams_and_saturated_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = TextGenerator().random
    items = [(i, " ".join(rng.choices("ab", k=rng.randint(7, 16)))) for i in range(25)]
    assert_matches_brute_force(
        spark, {i: " ".join(rng.choices("ab", k=i)) for i in range(70)}, items
    )


def test_flags_each_row_by_text_regardless_of_id(spark):
    rows = [
        (1, "the answer"),
        (1, "the answer"),
        (1, "other"),
        (None, "answer"),
        (None, "no"),
    ]
    result_df = find_contamination(
        documents(spark, rows), spark.createDataFrame([(7, "answer")], BENCHMARK_SCHEMA)
    )
    actual = [
        (row["doc_id"], row["text"], row["contaminated"])
        for row in collect_records(result_df)
    ]
    assert sorted(actual, key=str) == sorted(
        ((*row, "answer" in row[1]) for row in rows), key=str
    )


def test_empty_corpus_or_benchmark(spark):
    assert_matches_brute_force(spark, {}, [(1, "a question")])
    assert_matches_brute_force(spark, {1: "a question"}, [])
