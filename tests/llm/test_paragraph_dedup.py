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
from tripflow.llm.paragraph_dedup import Banding, remove_similar_paragraphs
from tripflow.llm.text import text_shingles


def run_paragraph_dedup(spark, texts: list, **options) -> list:
    text_by_id = collect_by_id(
        remove_similar_paragraphs(documents(spark, enumerate(texts)), **options), "text"
    )
    return [text_by_id[doc_id] for doc_id in range(len(texts))]


def test_tuned_banding_reaches_target_recall_at_threshold():
    banding = Banding.tuned(0.75, 0.99)
    generator = TextGenerator()
    assert banding == Banding(13, 4)
    assert Banding(12, 4).recall_at(0.75) < 0.99 <= banding.recall_at(0.75)

    def measure_collision_rate(prefix_length: int) -> float:
        word_lists = [generator.words(44) for _ in range(2_000)]
        sides = (
            [" ".join(words[:n]).encode() for words in word_lists]
            for n in (44, prefix_length)
        )
        full_keys, prefix_keys = (
            banding.keys(text_shingles(pa.array(side), 5)) for side in sides
        )
        return np.mean((full_keys == prefix_keys).any(axis=1))

    assert measure_collision_rate(34) > 0.985
    assert measure_collision_rate(14) == pytest.approx(
        banding.recall_at(0.25), abs=0.02
    )


def test_banding_alone_keeps_first_line_of_each_component(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 12_000)
    generator = TextGenerator(1)
    lines = [generator.text(90) for _ in range(5)]
    for _ in range(235):
        lines.append(
            generator.edited(
                generator.random.choice(lines), generator.random.randint(0, 4)
            )
        )
    generator.random.shuffle(lines)
    sets = [reference_shingles(line) for line in lines]
    edges = (
        pair
        for pair in combinations(range(240), 2)
        if are_near_duplicates(*(sets[i] for i in pair))
    )
    roots = reference_components(range(240), edges)
    deduped_lines = [line if roots[i] == i else "" for i, line in enumerate(lines)]

    texts, expected = (
        ["\n".join(source[i : i + 4]) for i in range(0, 240, 4)]
        for source in (lines, deduped_lines)
    )
    assert (
        run_paragraph_dedup(spark, texts, recall=0.999999, passage_words=None)
        == expected
    )


def test_removes_inline_duplicate_passage_and_preserves_surrounding_text(spark):
    generator = TextGenerator(2)
    passages = [generator.text(51) for _ in range(20)]
    contexts = [(generator.text(150), generator.text(150)) for _ in range(100)]
    texts = [
        f"{prefix} {passages[i % 20]} {suffix}"
        for i, (prefix, suffix) in enumerate(contexts)
    ]
    cleaned = run_paragraph_dedup(spark, texts)
    assert cleaned[:20] == texts[:20]
    for text, (prefix, suffix) in zip(cleaned[20:], contexts[20:]):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert text == f"{prefix}  {suffix}"


def test_removes_entire_duplicate_passage_when_fragments_appear_first(spark):
    generator = TextGenerator(6)
    passages = [generator.words(50) for _ in range(10)]
    fragments = [
        " ".join(part) for words in passages for part in (words[1:25], words[25:49])
    ]
    full_passages = [" ".join(words) for words in passages]
    earlier = [
        f"{generator.text(60)} {part} {generator.text(60)}"
        for part in fragments + full_passages
    ]
    fillers = [generator.text(60) for _ in full_passages]
    later = [
        f"{passage} {filler} {passage}"
        for passage, filler in zip(full_passages, fillers)
    ]
    cleaned = run_paragraph_dedup(spark, earlier + later)
    assert cleaned[:20] == earlier[:20]
    assert cleaned[30:] == [f" {filler} " for filler in fillers]


def test_removes_repeated_phrases_within_and_across_documents(spark):
    generator = TextGenerator(5)
    # Synthetic low-quality texts, each repeating a phrase of 1 to 13 words.
    periodic_texts = [
        " ".join((generator.words(period) * 200)[:200]) for period in range(1, 14)
    ]
    contexts = [(generator.text(60), generator.text(60)) for _ in range(26)]
    texts = [
        f"{prefix} {periodic_texts[i % 13]} {suffix}"
        for i, (prefix, suffix) in enumerate(contexts)
    ]
    for i, (text, (prefix, suffix)) in enumerate(
        zip(run_paragraph_dedup(spark, texts), contexts)
    ):
        phrase = periodic_texts[i].split()[: i + 1] if i < 13 else []
        assert text.startswith(" ".join([prefix, *phrase])) and text.endswith(suffix)
        assert len(text.split()) == 120 + len(phrase)


def test_keeps_short_lines_and_first_occurrence(spark):
    generator = TextGenerator(3)
    line = generator.text(200)
    short = generator.text(19)
    long = generator.text(100_000)
    uppercased = line.encode().upper().decode()
    texts = [
        None,
        "",
        short,
        short,
        f"{line}\n{line}",
        uppercased,
        long,
        generator.edited(long, 9),
    ]
    assert run_paragraph_dedup(spark, texts) == [
        None,
        "",
        short,
        short,
        f"{line}\n",
        "",
        long,
        "",
    ]


def test_keeps_original_intact_among_many_edited_copies(spark):
    generator = TextGenerator(4)
    original = "\n".join(generator.text(100) for _ in range(3))
    cleaned = run_paragraph_dedup(
        spark, [original, *(generator.edited(original, 4) for _ in range(150))]
    )
    assert cleaned[0] == original
    assert max(len(text.split()) for text in cleaned[1:]) < 120


def test_handles_duplicate_and_null_ids(spark):
    line = TextGenerator().text(30)
    docs_df = documents(spark, [(1, line), (1, line), (None, line), (2, line)])
    actual = [
        (row["doc_id"], row["text"])
        for row in collect_records(remove_similar_paragraphs(docs_df))
    ]
    assert sorted(actual, key=str) == [(1, line), (2, ""), (None, line)]


def test_handles_empty_input(spark):
    assert run_paragraph_dedup(spark, []) == []
