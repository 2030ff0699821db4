"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
Each text is left-padded with as many start tokens as the n-gram order requires.

Spark counts one order at a time, from highest to lowest, and each shard's task writes its n-grams
to a ``ShardedHashMap``. Lower orders need continuation counts: the number of *distinct*
higher-order n-grams that each n-gram appears in. Each occurrence of a higher-order n-gram with
count c contributes 1/c, so its occurrences sum to 1. This way only hashes are shuffled, not words.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.errors import TripflowError
from tripflow.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    sizes_to_offsets,
    changes,
    mix64,
    stable_argsort,
)
from tripflow.llm.hash_arrays import ShardedHashMap, read_file, write_file_atomic
from tripflow.llm.spill import steps
from tripflow.llm.tables import (
    Scratch,
    join_annotations,
    shuffles_released,
    get_num_tasks,
    temp_column_name,
)
from tripflow.llm.text import chunk_batches, split_words, text_bytes, chunk_texts
from tripflow.runtime import scratch_dir
from tripflow.schemas import to_ddl
from tripflow.sources.storage import as_uri, exists, size_in_bytes

# Indices into an n-gram's count vector. The highest order stores only the raw count, which is also
# its adjusted count. For lower orders, the adjusted count is the number of distinct preceding
# tokens. The remaining fields describe the n-gram as a context: the sum of its continuations'
# adjusted counts, and how many of those counts are 1, 2, and 3 or more.
SEEN, ADJUSTED, TOTAL, ONCE, TWICE, OFTEN = range(6)

# Used when an order's counts of counts are too sparse to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Largest model that fits in a machine's page cache alongside the executors.
MAX_MAPPED_BYTES = 16 << 30

_START, _END = mix64(np.array([1, 2], np.uint64))
_CHUNK_BYTES = 2 << 20
_CARRIED_KEYS = 1 << 17
# Counts are shuffled as float32, where a large sum would lose its fractional part.
_MAX_CARRIED_TOTAL = 1 << 12
# Quantization resolution for sorting fractional counts.
_SHARE_STEPS = 1 << 12
_MERGE_KEYS = 1 << 20
_SCORES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class NgramModel:
    """A persisted model. ``spectra`` holds a histogram of adjusted counts per order, from order 1.

    Each histogram has bins for counts 1 to 4 and 5 or more, followed by the sum of adjusted counts.
    """

    folder: str
    n_bytes: int
    shards: int
    train_tokens: int
    spectra: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a model that ``fit_ngram_model`` wrote to ``folder``."""
        folder = as_uri(spark, folder)
        return cls(
            **{**json.loads(read_file(f"{folder}/model.json")), "folder": folder}
        )

    @property
    def order(self) -> int:
        return len(self.spectra)

    @property
    def vocabulary(self) -> int:
        """The number of distinct training tokens, including the end token."""
        return sum(self.spectra[0][:5])

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for adjusted counts of 0, 1, 2, and 3 or more."""
        n = self.spectra[order - 1]
        if all(n[:4]):
            ratio = n[0] / (n[0] + 2 * n[1])
            estimates = [
                count - (count + 1) * ratio * n[count] / n[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])

    def score(
        self, docs: DataFrame, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> DataFrame:
        """Add ``score``, the log10 probability of each text, and per-token ``perplexity``.

        Also adds ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``, a baseline
        from a unigram model with add-one smoothing. All out-of-vocabulary words map to a single
        unknown token. Null text is treated as empty, so its only token is the end token. Document
        ids are ignored.

        If the model fits in ``max_mapped_bytes``, every worker memory-maps all of it and scores
        rows map-side. Otherwise, n-grams are shuffled to the tasks that memory-map their shards.
        Both strategies produce the same scores.
        """

        def build_columns(scores: Column) -> dict[str, Column]:
            perplexity = F.pow(F.lit(10), -scores["score"] / scores["n_tokens"])
            return {
                **{name: scores[name] for name in _SCORES},
                "perplexity": perplexity,
            }

        if self.n_bytes > max_mapped_bytes:
            join_key = F.md5(text_bytes())
            texts = docs.select(join_key.alias("key"), text_bytes()).dropDuplicates(
                ["key"]
            )
            return join_annotations(
                docs,
                join_key,
                _score_with_shuffle(texts, self._scorer()),
                build_columns,
            )
        scores_col = temp_column_name()
        scored = docs.withColumn(
            scores_col, _score_map_side(text_bytes(), self._scorer())
        )
        return scored.withColumns(build_columns(F.col(scores_col))).drop(scores_col)

    def _scorer(self) -> "_Scorer":
        orders = range(1, self.order + 1)
        singletons, doubletons, *higher_bins, total = self.spectra[0]
        return _Scorer(
            arrays=[
                _get_count_map(self.folder, self.shards, n, self.order) for n in orders
            ],
            discounts=[self.discounts(n) for n in orders],
            no_context=np.array(
                [[0, 0, total, singletons, doubletons, sum(higher_bins)]]
            ),
            outcomes=self.vocabulary + 1,
            train_tokens=self.train_tokens,
        )


@dataclass(frozen=True)
class _Scorer:
    """Model state for scoring tasks. ``outcomes`` is the vocabulary size plus the unknown token."""

    arrays: list[ShardedHashMap]
    discounts: list[np.ndarray]
    no_context: np.ndarray
    outcomes: int
    train_tokens: int

    def scores(self, texts: pa.Array, readers: Sequence[Callable]) -> pa.RecordBatch:
        """Compute the ``_SCORES`` columns, given one n-gram count lookup function per order."""
        tokens = _tokenize(texts)
        probs = 1 / self.outcomes
        context_counts = self.no_context
        for n, ngrams in enumerate(_iter_ngram_hashes(tokens, len(readers))):
            counts = readers[n](ngrams)
            probs = _interpolate(
                _get_adjusted_counts(counts), context_counts, self.discounts[n], probs
            )
            context_counts = np.roll(counts, 1, axis=0)
            if n == 0:
                unigram_counts = counts[:, SEEN].copy()
        baseline = np.log10((unigram_counts + 1) / (self.train_tokens + self.outcomes))
        columns = [
            np.ones_like(unigram_counts),
            np.minimum(unigram_counts, 1),
            baseline,
            np.log10(probs),
        ]
        for column in columns:
            column[tokens.bounds[:-1]] = 0
        totals = [np.add.reduceat(column, tokens.bounds[:-1]) for column in columns]
        return pa.record_batch(totals, list(_SCORES))


def fit_ngram_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 8 << 20,
) -> NgramModel:
    """Count all n-grams up to ``order`` and write the model to a new folder.

    The folder must be accessible to executors through an Arrow filesystem, and defaults to shared
    scratch storage. Each order gets one shard per ``shard_bytes`` of text. Rows are not
    deduplicated, and null text is treated as empty. With empty input, every token is unknown and
    has probability 1.
    """
    spark = docs.sparkSession
    if order < 1:
        raise ValueError("order must be at least 1")
    folder = folder or scratch_dir(spark, "ngrams")
    if exists(spark, folder):
        raise TripflowError(f"a model needs a new folder, and {folder} exists")
    texts = docs.select(text_bytes())
    num_shards = _estimate_num_splits(texts, shard_bytes)

    uri = as_uri(spark, folder)
    histograms = []
    higher_order_map = None
    for n in range(order, 0, -1):
        count_map = _get_count_map(uri, num_shards, n, order)
        with shuffles_released(spark):
            train_tokens, *histogram = _store(
                _compute_partial_counts(texts, n, count_map, higher_order_map),
                count_map,
            )
        histograms = [histogram, *histograms]
        higher_order_map = count_map
    model = NgramModel(
        uri, size_in_bytes(spark, folder), num_shards, train_tokens, histograms
    )
    write_file_atomic(f"{uri}/model.json", json.dumps(asdict(model)).encode())
    return model


def _get_count_map(folder: str, num_shards: int, n: int, order: int) -> ShardedHashMap:
    return ShardedHashMap(
        f"{folder}/order-{n}", num_shards, 1 if n == order else OFTEN + 1, exact=n == 1
    )


def _compute_partial_counts(
    texts: DataFrame,
    n: int,
    arrays: ShardedHashMap,
    higher_order_map: ShardedHashMap | None,
):
    """Pre-aggregate n-gram counts per chunk of text, packed into one row per shard.

    To avoid emitting frequent n-grams for every chunk, each task retains a bounded number of them
    across chunks and emits their combined counts.
    """

    def emit(
        keys: np.ndarray, counts: np.ndarray, selected_idx: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        if idx_by_shard := {
            shard: selected_idx[idx]
            for shard, idx in arrays.by_shard(keys[selected_idx])
        }:
            yield pa.record_batch(
                {
                    "shard": np.array(list(idx_by_shard), np.int32),
                    "keys": [keys[idx].tobytes() for idx in idx_by_shard.values()],
                    "counts": [
                        _compress_counts(np.float32(counts.take(idx, 1)))
                        for idx in idx_by_shard.values()
                    ],
                }
            )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = higher_order_map and higher_order_map.reader()
        keys = np.empty(0, np.uint64)
        counts = np.empty((arrays.width, 0))
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            ngrams, increments = _get_ngram_occurrences(chunk["text"], n, lookup)
            # Sums of this many increments are still exact in float32.
            for part in steps(len(ngrams), 1 << 22):
                keys, counts = _sum_counts_by_key(
                    [keys, ngrams[part]], [counts, increments[:, part]]
                )
                retained_idx, emitted_idx = _split_retained_and_emitted(counts)
                yield from emit(keys, counts, emitted_idx)
                keys = keys[retained_idx]
                counts = counts.take(retained_idx, 1)
            # Avoid holding two chunks' occurrences in memory at once.
            del ngrams, increments
        yield from emit(keys, counts, np.arange(len(keys)))

    return texts.mapInArrow(count_ngrams, "shard int, keys binary, counts binary")


def _get_ngram_occurrences(texts: pa.Array, n: int, lookup: Callable | None):
    """Return the n-gram ending at each token and its increments. ``lookup`` reads order n + 1."""
    tokens = _tokenize(texts)
    ngrams = list(_iter_ngram_hashes(tokens, n + bool(lookup)))
    return ngrams[n - 1], _compute_count_increments(
        tokens, lookup and lookup(ngrams[n])
    )


def _split_retained_and_emitted(counts: np.ndarray) -> list[np.ndarray]:
    """Return the indices of the n-grams most likely to recur, and the indices of the rest.

    Both are sorted by count, because runs of equal counts compress well.
    """
    totals = counts.sum(axis=0)
    below_limit = totals < _MAX_CARRIED_TOTAL
    rarity = np.where(
        below_limit, _MAX_CARRIED_TOTAL - counts[SEEN], _MAX_CARRIED_TOTAL + 1
    )
    # Break ties by fractional count: a low value means the n-gram also occurs in other texts.
    by_total = stable_argsort(totals * _SHARE_STEPS)
    sorted_idx = by_total[stable_argsort(rarity[by_total])]
    return np.split(sorted_idx, [min(np.count_nonzero(below_limit), _CARRIED_KEYS)])


def _store(partial_counts: DataFrame, arrays: ShardedHashMap) -> list[int]:
    """Aggregate and write each shard. Return the token count followed by the order's histogram."""

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = [np.empty(0, np.uint64)]
        counts = [np.empty((arrays.width, 0), np.float32)]
        num_buffered = 0
        for batch in batches:
            for row in batch.drop_null().to_pylist():
                keys.append(np.frombuffer(row["keys"], np.uint64))
                counts.append(
                    _decompress_counts(
                        row["counts"], np.float32, arrays.width, len(keys[-1])
                    )
                )
                if (num_buffered := num_buffered + len(keys[-1])) > _MERGE_KEYS:
                    merged = _sum_counts_by_key(keys, counts)
                    keys = [merged[0]]
                    counts = [merged[1]]
                    num_buffered = 0
        keys, counts = _sum_counts_by_key(keys, counts)
        counts = np.rint(counts, out=counts).astype(np.int64)
        arrays.write(key[0].as_py(), keys, counts)
        adjusted_counts = _get_adjusted_counts(counts.T)
        histogram = np.bincount(np.minimum(adjusted_counts, 5), minlength=6)[1:]
        yield pa.record_batch(
            {"figures": [[counts[SEEN].sum(), *histogram, adjusted_counts.sum()]]}
        )

    all_shards = partial_counts.sparkSession.range(arrays.shards).selectExpr(
        "int(id) AS shard"
    )
    rows = partial_counts.unionByName(all_shards, allowMissingColumns=True)
    partitioned = rows.repartitionById(
        get_num_tasks(rows.sparkSession, arrays.shards), "shard"
    )
    shard_stats = partitioned.groupBy("shard").applyInArrow(
        merge_shard, "figures array<long>"
    )
    return list(
        shard_stats.agg(*(F.sum(F.col("figures")[i]) for i in range(7))).first()
    )


def _score_map_side(text: Column, scorer: _Scorer) -> Column:
    @F.arrow_udf(to_ddl(_SCORES))
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        readers = [count_map.reader() for count_map in scorer.arrays]
        for texts in batches:
            chunk_scores = [
                scorer.scores(chunk, readers)
                for chunk in chunk_texts(texts, _CHUNK_BYTES)
            ]
            yield pa.concat_batches(chunk_scores).to_struct_array()

    return score_batches(text)


def _score_with_shuffle(texts: DataFrame, scorer: _Scorer) -> DataFrame:
    """Score texts by ``key``, with each task memory-mapping at most one shard at a time.

    Each block of texts requests its distinct n-grams once per shard, so frequent n-grams do not
    cause skew.
    """

    def build_requests(block: pa.Table) -> pa.Table:
        block_id, requests = block["block"][0].as_py(), []
        for n, ngrams in enumerate(
            _iter_ngram_hashes(_tokenize(block["text"]), len(scorer.arrays))
        ):
            keys = np.sort(ngrams)
            keys = keys[changes(keys)]
            requests += [
                {"block": block_id, "n": n, "shard": shard, "keys": keys[idx].tobytes()}
                for shard, idx in scorer.arrays[n].by_shard(keys)
            ]
        return pa.Table.from_pylist(requests)

    def fetch_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lookup = scorer.arrays[key[0].as_py()].reader()
        for batch in batches:
            results = (
                lookup(np.frombuffer(keys, np.uint64))
                for keys in batch["keys"].to_pylist()
            )
            yield batch.drop_columns("keys").append_column(
                "counts", [_compress_counts(counts.T) for counts in results]
            )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        compressed = {
            (row["n"], row["shard"]): row["counts"] for row in responses.to_pylist()
        }

        def lookup(n: int, ngrams: np.ndarray) -> np.ndarray:
            (keys, inverse), width = (
                np.unique(ngrams, return_inverse=True),
                scorer.arrays[n].width,
            )
            counts = np.empty((len(keys), width), np.int64)
            for shard, idx in scorer.arrays[n].by_shard(keys):
                counts[idx] = _decompress_counts(
                    compressed[n, shard], np.int64, width, len(idx)
                ).T
            return counts[inverse]

        readers = [partial(lookup, n) for n in range(len(scorer.arrays))]
        return pa.table(scorer.scores(block["text"], readers)).add_column(
            0, "key", block["key"]
        )

    with Scratch(texts.sparkSession, "ngram-scores") as scratch:
        texts = scratch.store(texts)
        block_expr = F.pmod(
            F.xxhash64("key"), F.lit(_estimate_num_splits(texts, _CHUNK_BYTES))
        )
        blocks = texts.withColumn("block", block_expr).groupBy("block")
        requests = blocks.applyInArrow(
            build_requests, "block long, n long, shard long, keys binary"
        )
        schema = "block long, n long, shard long, counts binary"
        responses = scratch.store(
            requests.groupBy("n", "shard").applyInArrow(fetch_counts, schema)
        )
        cogrouped = blocks.cogroup(responses.groupBy("block"))
        return scratch.keep(
            cogrouped.applyInArrow(score_block, f"key string, {to_ddl(_SCORES)}")
        )


def _estimate_num_splits(texts: DataFrame, size: int) -> int:
    """Return the number of ``size``-byte splits needed for the texts (at least one)."""
    return max(ceil((texts.agg(F.sum(F.length("text"))).first()[0] or 0) / size), 1)


def _compress_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts.tobytes(), "zstd", asbytes=True)


def _decompress_counts(compressed: bytes, dtype, width: int, length: int) -> np.ndarray:
    buffer = pa.decompress(
        compressed, width * length * np.dtype(dtype).itemsize, "zstd"
    )
    return np.frombuffer(buffer, dtype).reshape(width, length)


def _tokenize(texts: pa.Array) -> Ragged:
    """Return each text's word hashes, wrapped in start and end tokens."""
    words = split_words(texts).hashes
    offsets = sizes_to_offsets(words.sizes + 2)
    tokens = np.full(offsets[-1], _END)
    tokens[offsets[:-1]] = _START
    tokens[np.arange(len(words.values)) + 2 * words.owners + 1] = words.values
    return Ragged(tokens, offsets)


def _iter_ngram_hashes(tokens: Ragged, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``."""
    yield (ngrams := tokens.values)
    for _ in range(order - 1):
        ngrams = mix64(np.roll(ngrams, 1) * HASH_MULTIPLIER + tokens.values)
        ngrams[tokens.bounds[:-1]] = _START
        yield ngrams


def _compute_count_increments(
    tokens: Ragged, higher_order_counts: np.ndarray | None
) -> np.ndarray:
    """Compute each occurrence's count increments from the higher-order counts at its position."""
    increments = np.ones(
        (1 if higher_order_counts is None else OFTEN + 1, len(tokens.values)),
        np.float32,
    )
    increments[SEEN, tokens.bounds[:-1]] = 0
    if higher_order_counts is not None:
        increments[ADJUSTED] = increments[SEEN] / np.maximum(
            higher_order_counts[:, SEEN], 1
        )
        weight = np.roll(increments[ADJUSTED], -1)
        adjusted = np.roll(_get_adjusted_counts(higher_order_counts), -1)
        for row, amount in enumerate(
            [adjusted, adjusted == 1, adjusted == 2, adjusted > 2], TOTAL
        ):
            increments[row] = weight * amount
    return increments


def _sum_counts_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts, returning the sorted distinct keys and their summed counts."""
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.empty((len(counts[0]), len(unique_keys)))
    for row, parts in enumerate(zip(*counts)):
        sums[row] = np.bincount(inverse, np.concatenate(parts, dtype=float))
    return unique_keys, sums


def _get_adjusted_counts(counts: np.ndarray) -> np.ndarray:
    return counts[:, min(ADJUSTED, counts.shape[1] - 1)]


def _interpolate(
    adjusted_counts: np.ndarray,
    context_counts: np.ndarray,
    discounts: np.ndarray,
    lower_order_probs,
):
    """Discount the counts and redistribute the removed mass by the lower-order probabilities."""
    totals = context_counts[:, TOTAL]
    backoff_mass = sum(
        context_counts[:, ONCE + i] * discount
        for i, discount in enumerate(discounts[1:])
    )
    discounted = adjusted_counts - discounts.take(adjusted_counts, mode="clip")
    return np.where(
        totals > 0,
        (discounted + backoff_mass * lower_order_probs) / np.maximum(totals, 1),
        lower_order_probs,
    )
