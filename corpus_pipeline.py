"""From raw documents to a training mix: filter, deduplicate, decontaminate and order.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER NEW_FOLDER

The data folder holds the tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes
the full output of the previous one, and all but the last preserve their input columns, regardless
of their names. Every stage returns an empty result for empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.decontamination import find_contamination
from tripflow.llm.line_dedup import remove_repeated_lines
from tripflow.llm.mixing import mix_sources
from tripflow.llm.near_dedup import group_near_duplicates
from tripflow.llm.queries import (
    CURRICULUM,
    GOOD_SCORE,
    train_quality_model,
    read_corpus_table,
)
from tripflow.llm.tables import Scratch
from tripflow.runtime import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on ``sf_dir``. Null text is scored as empty."""
    model = train_quality_model(spark, sf_dir)
    return _apply_filter(docs, model.score, F.col("score") >= GOOD_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed when the text changes. Rows whose text was already null or blank are
    kept, as are rows with a null id. For duplicate ids, the most complete row is kept.
    """
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    should_keep = is_unchanged | F.col("text").rlike(r"\S")
    return _apply_filter(docs, remove_repeated_lines, should_keep, n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (smallest id), plus all rows with no words or no id."""
    return _apply_filter(docs, group_near_duplicates, F.col("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a text window with the benchmark. Null text never matches."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_filter(
        docs, lambda df: find_contamination(df, benchmark), ~F.col("contaminated")
    )


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, returning the ``mix_sources`` columns."""
    return mix_sources(docs, CURRICULUM)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", order_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the results between stages."""
    *initial_filters, last_filter, ordering_stage = (stage for _, stage in STAGES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark, "corpus-stages") as scratch:
        for stage in initial_filters:
            docs = scratch.store(stage(spark, docs, sf_dir))
        docs = Scratch(spark, "clean-corpus").store(last_filter(spark, docs, sf_dir))
    return ordering_stage(spark, docs, sf_dir)


def _apply_filter(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    predicate: Column,
    **updates: Column
) -> DataFrame:
    """Filter the operator's output and restore the input columns, with its text and ``updates``."""
    # Pack the input columns into a struct to avoid name collisions with the operator's output.
    input_struct = F.struct("*").withField("text", F.lit("")).alias("given")
    filtered_df = operator(
        docs.select("doc_id", "text", "n_chars", input_struct)
    ).filter(predicate)
    output_struct = F.col("given").withField("text", F.col("text"))
    for name, value in updates.items():
        output_struct = output_struct.withField(name, value)
    return filtered_df.select(output_struct.alias("given")).select("given.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with the input tables")
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
