import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import cycle
from math import log10

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    collect_records,
    reference_tokenize,
)
from tripflow.errors import TripflowError
from tripflow.llm import language_model
from tripflow.llm.hash_arrays import ShardedHashMap
from tripflow.llm.language_model import FALLBACK_DISCOUNTS, NgramModel, fit_ngram_model
from tripflow.llm.text import text_bytes


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney on dictionaries of word tuples."""

    def __init__(self, texts: list, order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = [0, *self.estimate(Counter(counts.values()))]
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(next_counts.values()),
                sum(self.off(context, n) for n in next_counts.values()),
            )
            for context, next_counts in self.following.items()
        }

    @staticmethod
    def estimate(n: Counter):
        if not (n[1] and n[2] and n[3] and n[4]):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        discounts = (
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        )
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def off(self, context: tuple, count: int) -> float:
        return self.discounts[len(context) + 1][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = ["start"] * (self.order - 1) + reference_tokenize(text) + ["end"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.chance(ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.following[context].get(ngram[-1], 0),
            self.totals[context],
        )
        return (
            count - self.off(context, count) + discount_mass * lower_order_prob
        ) / total

    def score(self, text: str | None) -> float:
        return sum(log10(self.chance(ngram)) for ngram in self.grams(text))


def generate_markov_texts(count: int, seed: int = 0) -> list[str]:
    """Generate synthetic texts in which each word depends on the previous word."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        word_ids = [0]
        for _ in range(rng.randint(1, 40)):
            word_ids.append((7 * word_ids[-1] + int(rng.paretovariate(0.8))) % 500)
        texts.append(" ".join(f"W{word_id}" for word_id in word_ids))
    return texts


@pytest.mark.parametrize(
    "order, shard_bytes", [(1, 1 << 20), (2, 9_000), (3, 9_000), (5, 1 << 20)]
)
def test_scores_match_reference_implementation(spark, order, shard_bytes):
    train_texts = [
        *generate_markov_texts(300),
        None,
        "",
        "again " * 1_000,
        "same row",
        "same row",
    ]
    texts = dict(
        enumerate(
            [
                *train_texts,
                *generate_markov_texts(40, 1),
                "unheard of",
                "w1 w8 " * 30_000,
            ]
        )
    )
    model = fit_ngram_model(
        documents(spark, enumerate(train_texts)), order, shard_bytes=shard_bytes
    )
    reference = ReferenceKneserNey(train_texts, order)
    expected = {doc_id: reference.score(text) for doc_id, text in texts.items()}
    assert collect_by_id(
        model.score(documents(spark, texts.items())), "score"
    ) == pytest.approx(expected)
    assert model.discounts(order).tolist() == pytest.approx(reference.discounts[order])


def test_scores_are_unchanged_when_model_exceeds_memory_map_limit(spark, monkeypatch):
    model = fit_ngram_model(
        documents(spark, enumerate(generate_markov_texts(300))), shard_bytes=9_000
    )
    docs = documents(
        spark,
        enumerate([*generate_markov_texts(200, 1), None, "", "same row", "same row"]),
    )
    columns = "n_tokens", "n_known", "base_score", "score", "perplexity"
    expected = collect_by_id(model.score(docs), *columns)
    monkeypatch.setattr(language_model, "_CHUNK_BYTES", 5_000)
    assert collect_by_id(model.score(docs, max_mapped_bytes=0), *columns) == expected


def count_keys_emitted_by_task(spark, texts: list[str]) -> Counter:
    """Count how many times a single task emits each word's key during partial aggregation."""
    text_df = documents(spark, enumerate(texts)).coalesce(1).select(text_bytes())
    partial_counts = language_model._compute_partial_counts(
        text_df, 1, ShardedHashMap("unused", 3, 1, True), None
    )
    return Counter(
        key
        for row in partial_counts.collect()
        for key in np.frombuffer(row["keys"], np.uint64)
    )


def test_task_emits_common_words_once_and_limits_retained_keys(spark, monkeypatch):
    texts = [f"the the of of rare{i}" for i in range(200)] * 2
    monkeypatch.setattr(language_model, "_CHUNK_BYTES", 200)
    assert Counter(count_keys_emitted_by_task(spark, texts).values()) == {1: 204}

    monkeypatch.setattr(language_model, "_CARRIED_KEYS", 3)
    counts = np.array([[1, 9, 10_000, 7, 1, 8, 2]], float)
    retained, emitted = language_model._split_retained_and_emitted(counts)
    assert (counts[0, retained].tolist(), counts[0, emitted].tolist()) == (
        [9, 8, 7],
        [2, 1, 1, 10_000],
    )


def test_model_is_independent_of_chunk_size(spark, monkeypatch):
    # Use more distinct words than a task retains across chunks, plus one too frequent to retain.
    high_cardinality_text = " ".join(
        f"n{i}" for i in range(language_model._CARRIED_KEYS + 100)
    )
    texts = [
        *generate_markov_texts(100),
        None,
        "",
        high_cardinality_text,
        "again " * 5_000,
        *generate_markov_texts(100),
        None,
        " ",
    ]
    docs = documents(spark, zip(cycle([1, 1, None]), texts)).coalesce(1)
    eval_texts = dict(
        enumerate([*generate_markov_texts(40, 1), None, "", "again again", "n7 n8 n9"])
    )
    single_chunk_model = fit_ngram_model(docs)
    monkeypatch.setattr(language_model, "_CHUNK_BYTES", 3_000)
    chunked_model = fit_ngram_model(docs)
    assert (
        replace(chunked_model, folder=single_chunk_model.folder) == single_chunk_model
    )
    reference = ReferenceKneserNey(texts, 3)
    scores = collect_by_id(
        chunked_model.score(documents(spark, eval_texts.items())), "score"
    )
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in eval_texts.items()}
    )


def test_next_token_probabilities_sum_to_one():
    reference = ReferenceKneserNey(generate_markov_texts(300), 3)
    tokens = [*reference.following[()], b"unknown"]
    for context in [("start", "start"), (b"w0", b"w1"), (b"unknown", b"w1")]:
        assert sum(
            reference.chance((*context, token)) for token in tokens
        ) == pytest.approx(1)


def test_saved_model_has_lower_perplexity_on_held_out_text_than_reversed_text(
    spark, tmp_path
):
    docs = documents(spark, enumerate(generate_markov_texts(300)))
    model_dir = str(tmp_path / "my modèle")
    assert fit_ngram_model(docs, folder=model_dir) == NgramModel.load(spark, model_dir)
    text = " ".join(generate_markov_texts(20, 1))
    held_out_docs = documents(spark, [(1, text), (2, " ".join(reversed(text.split())))])
    perplexities = collect_by_id(
        NgramModel.load(spark, model_dir).score(held_out_docs), "perplexity"
    )
    assert 5 * perplexities[1] < perplexities[2]
    with pytest.raises(TripflowError):
        fit_ngram_model(docs, folder=model_dir)


def test_counts_every_row_regardless_of_id_and_handles_empty_shards(spark):
    model = fit_ngram_model(
        documents(spark, [(1, "a B"), (1, "a B"), (None, None)]), shard_bytes=1
    )
    assert (model.train_tokens, model.vocabulary) == (7, 3)
    scored_rows = collect_records(
        model.score(documents(spark, [(None, "b\nz"), (None, "b\nz")]))
    )
    actual = [
        (row["n_tokens"], row["n_known"], row["base_score"]) for row in scored_rows
    ]
    assert actual == [(3, 2, pytest.approx(log10(3 / 11 * 1 / 11 * 4 / 11)))] * 2


def test_empty_training_or_scoring_input(spark):
    model = fit_ngram_model(documents(spark, []))
    assert collect_by_id(
        model.score(documents(spark, [(1, "a")])), "n_known", "score"
    ) == {1: (0, 0.0)}
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("exact", [True, False])
def test_hash_map_writes_are_idempotent_and_missing_keys_return_zeros(tmp_path, exact):
    rng = np.random.default_rng(0)
    hash_map = ShardedHashMap(tmp_path.as_uri(), 3, 2, exact)
    keys = np.unique(
        np.append(rng.integers(0, 2**64, 60_000, np.uint64), np.uint64([0, 2**64 - 1]))
    )
    counts = rng.integers(1, 40, (2, len(keys))) * (np.arange(len(keys)) % 3 != 2)
    for shard, indices in 2 * hash_map.by_shard(keys):
        nonzero_indices = indices[counts[0, indices] > 0]
        hash_map.write(shard, keys[nonzero_indices], counts[:, nonzero_indices])
    assert np.array_equal(hash_map.reader()(keys), counts.T)
