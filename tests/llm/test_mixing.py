import re
from collections import Counter

import pytest

from tests.compare import get_executed_plan
from tests.llm.corpus import documents, collect_records
from tripflow.llm.mixing import Curriculum, Schedule, mix_sources

CONSTANT_CURRICULUM = Curriculum([Schedule([weight, weight]) for weight in (5, 2, 1)])


def corpus(**documents_per_source: int) -> list[tuple]:
    """Build the given number of ten-word documents for each source."""
    sources = [
        name for name, count in documents_per_source.items() for _ in range(count)
    ]
    return [
        (i, "word\t" * 10, None if name == "none" else name)
        for i, name in enumerate(sources)
    ]


def count_sampled_words(rows: list[dict], group_by: str = "source") -> Counter:
    word_counts = Counter()
    for row in rows:
        word_counts[row[group_by]] += row["taken"]
    return word_counts


def test_redistributes_shortfall_until_no_source_exceeds_capacity(spark):
    # Weights in code point order: B 5, a 2, b 1, é 5, null 2. B is exhausted first, then a.
    rows = collect_records(
        mix_sources(
            documents(spark, corpus(a=5, b=50, B=1, none=20, é=24)), CONSTANT_CURRICULUM
        )
    )
    expected = {"B": 30, "a": 150, "b": 820 / 8, "é": 820 * 5 / 8, None: 820 * 2 / 8}
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(expected)
    assert count_sampled_words(rows) == pytest.approx(expected, abs=0.5)
    assert max(count_sampled_words(rows, "doc_id").values()) == 30


def test_source_proportions_follow_schedules_throughout_training(spark):
    curriculum = Curriculum([Schedule([2, 0])], {"rising": Schedule([0, 1, 2])})
    mixed_df = mix_sources(documents(spark, corpus(fading=300, rising=700)), curriculum)
    rows = collect_records(mixed_df)
    assert [row["position"] for row in rows] == sorted(row["position"] for row in rows)
    for progress in (0.1, 0.25, 0.5, 0.8):
        expected = {
            "rising": 5_000 * progress**2,
            "fading": 5_000 * (2 * progress - progress**2),
        }
        assert count_sampled_words(rows[: int(1_000 * progress)]) == pytest.approx(
            expected, abs=10
        )
    epochs = [row["epoch"] for row in rows if row["source"] == "fading"]
    assert epochs == [0] * 300 + [1] * 200
    plan = get_executed_plan(mixed_df)
    assert "rangepartitioning(position" in plan and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_texts_are_shuffled_once_for_queueing_and_once_for_sorting(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        mix_sources(documents(spark, corpus(a=9, b=9)), CONSTANT_CURRICULUM)
    )
    assert plan.count("Exchange hashpartitioning") == 2 and "SortMergeJoin" in plan


def test_source_is_not_sampled_while_its_weight_is_zero(spark):
    curriculum = Curriculum([Schedule([1, 0, 0, 1]), Schedule([0, 0])], budget=0.5)
    rows = collect_records(
        mix_sources(documents(spark, corpus(a=100, b=100)), curriculum)
    )
    assert count_sampled_words(rows) == {"a": 1_000}
    assert all(
        0 < row["position"] < 1 / 3 or 2 / 3 < row["position"] < 1 for row in rows
    )


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    def collect_order(partitions: int, seed: int) -> list:
        mixed_df = mix_sources(
            documents(spark, corpus(a=30, b=60), partitions), CONSTANT_CURRICULUM, seed
        )
        return mixed_df.select("doc_id", "epoch", "taken", "position").collect()

    assert collect_order(1, 0) == collect_order(7, 0) != collect_order(1, 1)


def test_edge_case_rows_get_unique_queue_positions(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
        (2, None),
        (3, " \n"),
        (4, "long " * 300_000),
    ]
    docs = documents(spark, rows)
    mixed_rows = collect_records(
        mix_sources(
            docs.withColumn("taken", docs.lang), CONSTANT_CURRICULUM, keep_unused=True
        )
    )
    assert sorted(row["taken"] for row in mixed_rows[:4]) == [1, 2, 2, 300_000]
    assert [(row["size"], row["position"]) for row in mixed_rows[4:]] == [(0, None)] * 2
    assert sorted(row["queue_place"] for row in mixed_rows) == [1, 2, 3, 4, 5, 6]


def test_empty_input(spark):
    assert mix_sources(documents(spark, []), CONSTANT_CURRICULUM).collect() == []


@pytest.mark.parametrize("weights", [[1], [1, -1]])
def test_schedule_rejects_too_few_or_negative_weights(weights):
    with pytest.raises(ValueError):
        Schedule(weights)
