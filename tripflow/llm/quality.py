"""Document quality classification with a factorization machine."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.arrays import Ragged, to_list_array, sizes_to_offsets, concat_ranges
from tripflow.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tripflow.llm.tables import deduplicate_by_id
from tripflow.llm.text import (
    Words,
    chunk_batches,
    shingle_sets,
    split_words,
    text_bytes,
    chunk_texts,
)

# Byte classes whose frequencies are used as features: uppercase letters, digits, commas and
# periods, other symbols, line feeds, and non-ASCII bytes.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b",.",
    b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~",
    b"\n",
    bytes(range(128, 256)),
)
NUM_TEXT_STATS = len(BYTE_CLASSES) + 6
MAX_Z_SCORE = 4

_PARAMETERS_SCHEMA = (
    "means array<double>, deviations array<double>, bias double, weights array<double>, "
    "factors array<double>"
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)], float
)


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts document features: text statistics, metadata and hashed words.

    ``metadata`` lists additional columns to use. Numeric values are bucketed on a log2 scale, other
    values are treated as categorical, and null is its own category.
    """

    metadata: Sequence[str] = ()
    word_buckets: int = 1 << 16
    metadata_buckets: int = 1 << 10

    @property
    def width(self) -> int:
        return NUM_TEXT_STATS + self.metadata_buckets + self.word_buckets

    def metadata_of(self, docs: DataFrame) -> Column:
        """Return an array column of each row's metadata feature indices."""
        buckets = []
        for name in self.metadata:
            value = F.col(name)
            if docs.select(name).dtypes[0][1] in (
                "smallint",
                "int",
                "bigint",
                "float",
                "double",
            ):
                value = F.rint(F.log2(F.abs(value.cast("double")) + 1))
            buckets.append(
                F.pmod(F.hash(F.lit(name), value), F.lit(self.metadata_buckets))
            )
        return F.array(*(bucket + NUM_TEXT_STATS for bucket in buckets)).cast(
            "array<int>"
        )

    def of(self, texts: pa.Array, metadata: pa.Array) -> SparseRows:
        """Build sparse rows of text statistics, then metadata, then L2-normalized word features."""
        words = split_words(texts)
        buckets = (words.hashes.values % np.uint64(self.word_buckets)).view(np.int64)
        flat_indices, counts = np.unique(
            words.hashes.owners * self.word_buckets + buckets, return_counts=True
        )
        row_indices, buckets = np.divmod(flat_indices, self.word_buckets)
        n_distinct = np.bincount(row_indices, minlength=len(texts))

        n_fixed = NUM_TEXT_STATS + len(self.metadata)
        offsets = sizes_to_offsets(n_fixed + n_distinct)
        indices = np.empty(offsets[-1], np.int32)
        values = np.ones(offsets[-1], np.float32)
        fixed_positions = offsets[:-1, None] + np.arange(n_fixed)
        indices[fixed_positions[:, :NUM_TEXT_STATS]] = np.arange(NUM_TEXT_STATS)
        values[fixed_positions[:, :NUM_TEXT_STATS]] = _compute_text_stats(
            texts, words, n_distinct
        )
        indices[fixed_positions[:, NUM_TEXT_STATS:].ravel()] = metadata.flatten()
        word_positions = concat_ranges(offsets[:-1] + n_fixed, n_distinct)
        indices[word_positions] = NUM_TEXT_STATS + self.metadata_buckets + buckets
        values[word_positions] = np.sqrt(counts / words.hashes.sizes[row_indices])
        return SparseRows(indices, values, offsets)


@dataclass(frozen=True)
class QualityModel:
    """A feature extractor and a one-row ``parameters`` table of weights and scaling statistics."""

    features: FeatureExtractor
    parameters: pa.Table

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model from a directory written by ``save``."""
        table = spark.read.parquet(path).toArrow()
        extractor = FeatureExtractor(**json.loads(table["features"][0].as_py()))
        return cls(extractor, table.drop_columns("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a one-row Parquet table."""
        table = self.parameters.append_column(
            "features", [[json.dumps(asdict(self.features))]]
        )
        spark.createDataFrame(table).write.parquet(path)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the whole document has label 1.

        Scoring needs no shuffle, is linear in text length, and ignores IDs. Null text is scored as
        an empty string. The model size depends only on the feature count and rank.
        """
        extractor = self.features
        bias = self.parameters["bias"][0].as_py()
        means, stds, weights, factors = (
            Ragged.from_arrow(self.parameters[name]).values
            for name in ("means", "deviations", "weights", "factors")
        )
        sc = docs.sparkSession.sparkContext
        broadcast_params = sc.broadcast(
            (bias, weights, factors.reshape(-1, extractor.width))
        )

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            model = FactorizationMachine(*broadcast_params.value)
            scores = []
            offset = 0
            for chunk in chunk_texts(texts):
                rows = extractor.of(chunk, metadata.slice(offset, len(chunk)))
                _standardize(rows, means, stds)
                scores.append(model.probabilities(rows))
                offset += len(chunk)
            return pa.array(np.concatenate(scores))

        return docs.withColumn(
            "score", predict_proba(text_bytes(), extractor.metadata_of(docs))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    extractor: FeatureExtractor = FeatureExtractor(),
    max_examples: int = 16_000,
    max_cells: int = 8_000_000,
    rank: int = 8,
    steps: int = 1_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to ``labels``, a table of ``doc_id`` and ``label``: 1 for good, 0 for bad.

    Training uses a hash-based sample of at most ``max_examples`` whole documents, truncated once it
    reaches ``max_cells`` feature values in total. These two limits bound the single training task,
    regardless of corpus size.

    Null labels and labels with no ID or matching document are ignored. Multiple labels for one ID
    are averaged and joined to its most complete row. With no training examples, the model scores
    every document 1.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("double"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_examples)
    )
    inputs = docs.select(
        "doc_id", text_bytes(), extractor.metadata_of(docs).alias("metadata")
    )
    examples = deduplicate_by_id(inputs).join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.withColumn("draw", F.xxhash64("text"))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            rows = extractor.of(chunk["text"], chunk["metadata"])
            yield pa.record_batch(
                {
                    "draw": chunk["draw"],
                    "label": chunk["label"],
                    "features": to_list_array(rows.features, rows.bounds),
                    "values": to_list_array(rows.values, rows.bounds),
                }
            )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if train_batches := _limit_examples(batches, max_cells):
            yield _fit_parameters(
                pa.Table.from_batches(train_batches), extractor.width, rank, steps, seed
            )

    schema = "draw long, label double, features array<int>, values array<float>"
    featurized = examples.mapInArrow(extract_features, schema).repartition(1)
    sorted_examples = featurized.sortWithinPartitions("draw", "label", "features")
    if len(
        parameters := sorted_examples.mapInArrow(
            fit_partition, _PARAMETERS_SCHEMA
        ).toArrow()
    ):
        return QualityModel(extractor, parameters)
    accept_all_model = FactorizationMachine(
        np.inf, np.zeros(extractor.width), np.zeros((1, extractor.width))
    )
    parameters = _to_parameter_batch(
        np.zeros(NUM_TEXT_STATS), np.ones(NUM_TEXT_STATS), accept_all_model
    )
    return QualityModel(extractor, pa.table(parameters))


def _fit_parameters(
    examples: pa.Table, n_features: int, rank: int, steps: int, seed: int
):
    indices, values = (
        Ragged.from_arrow(examples[name]) for name in ("features", "values")
    )
    rows = SparseRows(indices.values, values.values.copy(), indices.bounds)
    text_stats = rows.values[_text_stat_indices(rows)].astype(float)
    means = text_stats.mean(axis=0)
    stds = np.maximum(text_stats.std(axis=0), 0.01)
    _standardize(rows, means, stds)
    model = fit_factorization_machine(
        rows, examples["label"].to_numpy(), n_features, rank, steps, seed
    )
    return _to_parameter_batch(means, stds, model)


def _to_parameter_batch(
    means: np.ndarray, stds: np.ndarray, model: FactorizationMachine
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "means": [means],
            "deviations": [stds],
            "bias": [model.bias],
            "weights": [model.weights],
            "factors": [model.factors.ravel()],
        }
    )


def _compute_text_stats(
    texts: pa.Array, words: Words, n_distinct: np.ndarray
) -> np.ndarray:
    """Compute byte-class, short-word and repetition ratios, log mean word length and log word count."""
    hashes = words.hashes
    word_lengths = words.ends - words.starts
    row_indices, n_words = hashes.owners, hashes.sizes

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts))

    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in texts.to_pylist()
        ]
    )
    repeats_previous = np.zeros(len(row_indices))
    repeats_previous[1:] = (hashes.values[1:] == hashes.values[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    n_distinct_trigrams = shingle_sets(
        hashes.values, hashes.bounds[:-1], n_words, 3
    ).sizes
    word_counts = [
        sum_per_text(word_lengths <= 3),
        sum_per_text(repeats_previous),
        n_words - n_distinct,
        np.maximum(n_words - 2 - n_distinct_trigrams, 0),
    ]
    # Additive smoothing keeps the ratios stable for very short texts.
    return np.column_stack(
        [
            histograms @ _BYTE_CLASS_MATRIX / (histograms.sum(axis=1)[:, None] + 20),
            np.column_stack(word_counts) / (n_words[:, None] + 2),
            np.log((sum_per_text(word_lengths) + 10) / (n_words + 2)),
            np.log1p(n_words),
        ]
    )


def _text_stat_indices(rows: SparseRows) -> np.ndarray:
    return rows.bounds[:-1, None] + np.arange(NUM_TEXT_STATS)


def _standardize(rows: SparseRows, means: np.ndarray, stds: np.ndarray) -> None:
    """Convert text statistics in place to clipped z-scores, halved to match the other features.

    At a larger scale, their interaction terms would dominate for out-of-distribution texts.
    """
    stat_indices = _text_stat_indices(rows)
    z_scores = (rows.values[stat_indices] - means) / stds
    rows.values[stat_indices] = np.clip(z_scores, -MAX_Z_SCORE, MAX_Z_SCORE) / 2


def _limit_examples(
    batches: Iterator[pa.RecordBatch], budget: int
) -> list[pa.RecordBatch]:
    """Take examples in order until they total ``budget`` feature values. The last may exceed it."""
    selected = []
    for batch in batches:
        offsets = sizes_to_offsets(batch["features"].value_lengths().to_numpy())
        if budget > 0:
            selected.append(batch.slice(0, int(np.searchsorted(offsets[:-1], budget))))
        budget -= offsets[-1]
    return selected
