"""Write tables as evenly sized files and report their physical layout."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.frames.lookups import materialize_lookup
from tripflow.runtime import materialize
from tripflow.sources.sinks import MAX_ROWS_PER_FILE, create_table
from tripflow.sources.storage import BYTES_PER_MB
from tripflow.sources.tables import read_parquet

# Leave headroom below the writer's limit so that an oversized file does not split off a tiny one.
TARGET_ROWS_PER_FILE = MAX_ROWS_PER_FILE * 4 // 5
# For tables too small for full-sized files, split an average partition into this many files so that
# large and small partitions still get similar file sizes.
FILES_PER_AVERAGE_PARTITION = 4


def write_balanced(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    max_rows_per_file: int = TARGET_ROWS_PER_FILE,
) -> None:
    """Write a new table as files of nearly equal size, regardless of partition skew.

    Each partition's file count scales with its row count, with one task per file. Rows are salted
    by position rather than by value, so hot keys and duplicate rows are also distributed evenly.
    This costs a counting pass and a shuffle.
    """
    partition_cols = list(partition_by)
    row_counts = materialize(df.groupBy(*partition_cols).count())
    if mean_rows := row_counts.agg(F.avg("count")).first()[0]:
        rows_per_file = min(
            max_rows_per_file, math.ceil(mean_rows / FILES_PER_AVERAGE_PARTITION)
        )
        if partition_cols:
            df = _repartition_by_output_file(
                df, partition_cols, row_counts, rows_per_file
            )
        else:
            df = df.repartition(math.ceil(mean_rows / rows_per_file))
    create_table(df, path, partition_cols)


def describe_layout(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Report the size and the file, input split and row counts of each table partition."""
    table = read_parquet(
        spark, path, dict.fromkeys(partition_by or ["unused"], "string")
    )
    row_metadata = table.select(
        *partition_by,
        "_metadata.file_path",
        "_metadata.file_size",
        F.spark_partition_id().alias("task"),
    )
    file_stats = row_metadata.groupBy(*partition_by, "file_path", "file_size").agg(
        F.count("*").alias("n_rows"), F.count_distinct("task").alias("n_splits")
    )
    partition_dirs = [F.concat(F.lit(f"{name}="), name) for name in partition_by]
    return file_stats.groupBy(
        F.concat_ws("/", *partition_dirs).alias("partition_name")
    ).agg(
        F.count("*").alias("n_files"),
        F.sum("n_splits").alias("n_splits"),
        F.sum("n_rows").alias("n_rows"),
        F.min("n_rows").alias("min_file_rows"),
        F.max("n_rows").alias("max_file_rows"),
        (F.sum("file_size") / BYTES_PER_MB).alias("size_mb"),
    )


def _repartition_by_output_file(
    df: DataFrame, partition_cols: list[str], row_counts: DataFrame, rows_per_file: int
) -> DataFrame:
    """Assign each table partition a range of file IDs and distribute its rows across them."""
    partition_key = F.struct(*partition_cols).alias("partition")
    n_files = F.ceil(F.col("count") / rows_per_file)
    # The unpartitioned window is safe here: its input has only one row per table partition.
    cumulative_files = F.sum(n_files).over(Window.orderBy(*partition_cols))
    file_ranges = row_counts.select(
        partition_key, n_files.alias("n_files"), cumulative_files.alias("end")
    )
    salt = F.xxhash64(F.monotonically_increasing_id()).alias("ticket")
    file_id = F.col("end") - 1 - F.pmod("ticket", F.col("n_files"))
    # Sort deterministically so that a retried task assigns every row to the same file.
    return (
        df.sortWithinPartitions(F.xxhash64(*df.columns), *df.columns)
        .select("*", partition_key, salt)
        .join(materialize_lookup(file_ranges), "partition")
        .select(*df.columns, file_id.cast("int").alias("file_no"))
        .repartitionById(row_counts.agg(F.sum(n_files)).first()[0], "file_no")
        .drop("file_no")
    )
