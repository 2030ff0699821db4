import pytest

from tests.llm.corpus import (
    TextGenerator,
    collect_by_id,
    documents,
    collect_records,
    positions_to_spans,
)
from tripflow.llm import suffix_dedup
from tripflow.llm.suffix_dedup import remove_repeated_strings


def brute_force_dedup(texts: dict, min_length: int) -> dict:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data, removed = (texts[doc_id] or "").encode(), set()
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed.update(range(start, start + min_length))
            seen.add(data[start : start + min_length])
        results[doc_id] = positions_to_spans(removed), bytes(
            b for i, b in enumerate(data) if i not in removed
        )
    return results


def assert_matches_brute_force(
    spark, texts: dict, min_length: int = 100, **options
) -> None:
    cleaned_df = remove_repeated_strings(
        documents(spark, texts.items()), min_length, **options
    )
    assert collect_by_id(cleaned_df, "removed", "kept_bytes") == brute_force_dedup(
        texts, min_length
    )


def test_removes_only_repeated_substrings_from_copied_edited_and_periodic_texts(spark):
    generator = TextGenerator()
    text = generator.text(300)
    long_text = generator.text(200_000)
    ascii_run = text.encode("ascii", "ignore").decode()[::-1]
    texts = [
        text,
        text,
        None,
        "",
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "né " * 200,
        ascii_run[:300],
    ]
    texts += [
        ascii_run[:99] + "#",
        "#" + ascii_run[:100],
        ascii_run[100:160],
        ascii_run[160:220],
    ]
    texts += [generator.edited(text, n_edits) for n_edits in (1, 3, 10, 40)]
    texts += [long_text + text + long_text[:500], long_text[1_000:]]
    assert_matches_brute_force(spark, dict(zip(range(-5, 99), texts)))


def test_small_shards_and_memory_budget_do_not_affect_results(spark):
    generator = TextGenerator(1)
    texts = {i: "".join(generator.random.choices("ab", k=150)) for i in range(30)}
    assert_matches_brute_force(spark, texts, 12, shard_bytes=2_000, memory_bytes=4_096)


def test_splitting_skewed_anchors_preserves_exact_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_PIECES_PER_ANCHOR", 3)
    generator = TextGenerator(2)
    phrases = [generator.text(30)[:size] for size in (60, 85, 92, 130)]
    texts = {
        i: generator.text(20) + phrases[i % 4] + generator.text(20) for i in range(200)
    }
    assert_matches_brute_force(spark, texts)


def test_drops_partial_utf8_characters_from_cleaned_text(spark):
    shared = "0123456789"
    docs_df = documents(spark, [(1, f"{shared}é"), (2, f"x{shared}èy"), (3, None)])
    cleaned = collect_by_id(remove_repeated_strings(docs_df, 10), "text", "kept_bytes")
    assert cleaned[2] == ("xy", b"x\xa8y")
    assert cleaned[3] == (None, b"")


def test_handles_duplicate_and_null_ids(spark):
    text = TextGenerator().text(50)
    docs_df = documents(
        spark, [(1, text), (1, text), (1, "short"), (None, text), (2, text)]
    )
    actual = [
        (row["doc_id"], row["text"])
        for row in collect_records(remove_repeated_strings(docs_df))
    ]
    assert sorted(actual, key=str) == [(1, text), (2, ""), (None, text)]


def test_handles_empty_input(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []


def test_rejects_unsupported_match_length(spark):
    with pytest.raises(ValueError):
        remove_repeated_strings(documents(spark, []), 256)
