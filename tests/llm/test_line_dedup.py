from collections import Counter

import pytest

from tests.compare import get_executed_plan
from tests.llm.corpus import (
    TextGenerator,
    collect_by_id,
    documents,
    collect_records,
    positions_to_spans,
    reference_tokenize,
)
from tripflow.llm.line_dedup import remove_repeated_lines


def brute_force_dedup(
    texts: dict, min_run: int = 3, min_words: int = 6, min_copies: int = 10
) -> dict:
    """Return each document's text after line deduplication."""
    normalized_docs, runs = {}, {}
    for doc_id, text in texts.items():
        normalized = normalized_docs[doc_id] = tuple(
            filter(None, map(str.strip, (text or "").split("\n")))
        )
        windows = (
            (i, n)
            for n in range(1, min_run + 1)
            for i in range(len(normalized) - n + 1)
        )
        runs[doc_id] = [(start, normalized[start : start + n]) for start, n in windows]
    run_counts = Counter(run for doc_runs in runs.values() for _, run in doc_runs)
    seen_runs, seen_docs, results = set(), set(), {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        to_remove = (
            set(range(len(nonblank_indices)))
            if normalized_docs[doc_id] in seen_docs
            else set()
        )
        seen_docs.add(normalized_docs[doc_id])
        for start, run in runs[doc_id]:
            is_long = (
                len(run) == min_run
                or len(reference_tokenize(" ".join(run))) >= min_words
            )
            if run in seen_runs and (is_long or run_counts[run] >= min_copies):
                to_remove.update(range(start, start + len(run)))
            seen_runs.add(run)
        for span in reversed(positions_to_spans(to_remove)):
            del lines[
                nonblank_indices[span["start"]] : nonblank_indices[span["end"] - 1] + 1
            ]
        results[doc_id] = texts[doc_id] and "\n".join(lines)
    return results


@pytest.mark.parametrize("min_run, gram", [(3, 2), (6, 2), (1, 1)])
def test_duplicate_run_removal_matches_brute_force(spark, min_run, gram):
    rng = TextGenerator().random
    line_pool = ["menu", " menu\r", "Menu", "", "home", "é"]
    texts = {
        i: "\n".join(rng.choices(line_pool, k=rng.randint(0, 14))) for i in range(150)
    }
    texts |= {200: None, 201: "same\n" * 9}
    deduplicated_df = remove_repeated_lines(
        documents(spark, texts.items()), min_run, gram
    )
    assert collect_by_id(deduplicated_df, "text") == brute_force_dedup(texts, min_run)

    # All these lines are frequent enough to be removed, which would mask a long run missed by winnowing.
    deduplicated_df = remove_repeated_lines(
        documents(spark, texts.items()), min_run, gram, min_copies=9999
    )
    assert collect_by_id(deduplicated_df, "text") == brute_force_dedup(
        texts, min_run, min_copies=9999
    )


def run_line_dedup(spark, texts: list) -> list:
    text_by_id = collect_by_id(
        remove_repeated_lines(documents(spark, enumerate(texts))), "text"
    )
    return [text_by_id[doc_id] for doc_id in range(len(texts))]


def test_removes_short_duplicate_runs_that_reach_min_words(spark):
    generator = TextGenerator(1)
    line = generator.text(6)
    line_pair = f"{generator.text(3)}\n\n{generator.text(3)}"
    short_line = generator.text(5)
    first_doc = f"{line}\na\n{line_pair}\nb\n{short_line}"
    long_line = generator.text(150)
    texts = [
        first_doc,
        f"c\n{line}\nd",
        f"e\n{line_pair}\nf",
        line,
        f"{long_line}\ng\n{long_line}",
        f"h\n{short_line}",
    ]
    assert run_line_dedup(spark, texts) == [
        first_doc,
        "c\nd",
        "e\nf",
        "",
        f"{long_line}\ng",
        f"h\n{short_line}",
    ]


def test_removes_short_lines_that_reach_min_copies(spark):
    common = [f"page {i}\nmenu" for i in range(10)]
    rare = [f"note {i}\nyes" for i in range(9)]
    expected = [common[0], *(f"page {i}" for i in range(1, 10)), *rare]
    assert run_line_dedup(spark, common + rare) == expected


def test_empties_duplicate_documents_regardless_of_length(spark):
    texts = ["a\nb", " a\n\nb", "a", "a", "a\nb\nc"]
    assert run_line_dedup(spark, texts) == ["a\nb", "", "a", "", "a\nb\nc"]


def test_extends_match_to_both_ends_of_long_run(spark):
    lines = [f"line {i}" for i in range(60_000)]
    docs = documents(
        spark, [(1, "\n".join(lines)), (2, "\n".join(["top", *lines[7:-7], "end"]))]
    )
    actual = collect_by_id(
        remove_repeated_lines(docs, min_run=8), "text", "removed_lines"
    )
    assert actual[1] == ("\n".join(lines), [])
    assert actual[2] == ("top\nend", [{"start": 1, "end": 59_987}])


def test_duplicate_and_null_ids(spark):
    text = "a\nb\nc"
    docs = documents(spark, [(1, text), (1, text), (None, text), (2, text)])
    actual = [
        (row["doc_id"], row["text"])
        for row in collect_records(remove_repeated_lines(docs))
    ]
    assert sorted(actual, key=str) == [(1, text), (2, ""), (None, text)]


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_uses_one_shuffled_hash_join_regardless_of_broadcast_threshold(
    spark, settings, broadcast_up_to
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    plan = get_executed_plan(
        remove_repeated_lines(documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc")]))
    )
    assert plan.count("ShuffledHashJoin") == 1
    assert "Sort" not in plan and "Broadcast" not in plan


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
