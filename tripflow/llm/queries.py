"""Queries that run each corpus operator with production settings on a data directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.decontamination import find_contamination
from tripflow.llm.embedding_dedup import group_similar_embeddings
from tripflow.llm.html_extraction import extract_main_text
from tripflow.llm.language_model import fit_ngram_model
from tripflow.llm.line_dedup import remove_repeated_lines
from tripflow.llm.mixing import Curriculum, Schedule, mix_sources
from tripflow.llm.near_dedup import group_near_duplicates
from tripflow.llm.paragraph_dedup import remove_similar_paragraphs
from tripflow.llm.quality import FeatureExtractor, QualityModel, fit_quality_model
from tripflow.llm.spans import total_span_length
from tripflow.llm.suffix_dedup import remove_repeated_strings
from tripflow.sources.tables import table_path

GOOD_SCORE = 0.7

# Mean weights of 5, 2 and 1. High weights decay over training, while low weights increase.
CURRICULUM = Curriculum(
    [Schedule([6, 5, 4]), Schedule([2, 2]), Schedule([0.5, 0.75, 2])]
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table in ``data_dir``, since operators pass extra columns through."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a model on the ``quality`` labels, holding out a quarter of the documents."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(4))
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"),
        labels.select("doc_id", F.col("quality").alias("label")),
        FeatureExtractor(metadata=["n_chars"]),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's removal counts and output hash."""
    cleaned = remove_repeated_strings(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        (F.length("kept_bytes") + total_span_length("removed")).alias("n_bytes"),
        total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    scored = train_quality_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(4).alias("held_out"), "score", predicted)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component, linking same-label vectors at cosine >= 0.93."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    grouped = group_similar_embeddings(vectors, within="label")
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines from each document, ignoring short coincidental matches."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        total_span_length("removed_lines").alias("n_removed_lines"),
        F.size("removed_lines").cast("long").alias("n_runs"),
        "text",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_span_length("hits").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 6/7 of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_ngram_model(docs.filter(~is_held_out(7)))
    return model.score(docs).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def similar_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier paragraphs and report the bytes removed per document."""
    cleaned = remove_similar_paragraphs(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        "text",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    grouped = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the curriculum."""
    mix = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), CURRICULUM, keep_unused=True
    )
    per_document = mix.groupBy(
        "doc_id", "size", "source_size", "target", "source", "queue_place"
    )
    totals = per_document.agg(
        F.coalesce(F.sum("taken"), F.lit(0)).alias("taken"),
        F.count("position").alias("n_readings"),
        F.min("position").alias("first_position"),
    )
    return totals.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "n_readings",
        "first_position",
    )
