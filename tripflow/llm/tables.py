"""DataFrame helpers shared by the corpus operators: materialization, deduplication and joins."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.runtime import scratch_dir
from tripflow.sources.storage import join_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Stores intermediate tables in a new directory on shared storage, so they survive executor loss.

    As a context manager, it deletes the directory on exit. Use ``keep`` for results needed later.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._folder = scratch_dir(spark, label)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back as a table of known size."""
        path = join_path(self._folder, uuid.uuid4().hex)
        with shuffles_released(self._spark):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def note(self, df: DataFrame) -> DataFrame:
        """Like ``store``, but write at most one file per core, for results much smaller than the corpus.

        Shuffles are sized for the corpus, so each shuffle partition would otherwise write a tiny file.
        """
        n_cores = self._spark.sparkContext.defaultParallelism
        return self.store(df.repartitionById(n_cores, F.spark_partition_id()))

    def keep(self, df: DataFrame) -> DataFrame:
        """Like ``note``, but write to a separate directory that is not deleted on exit."""
        return Scratch(self._spark, self._label).note(df)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless the user has already configured it.

    Shuffle files otherwise remain until a later garbage collection, so a multi-step job would need
    enough disk space for all of its steps at once.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def get_num_tasks(spark: SparkSession, n_shards: int) -> int:
    """Return the shard count, capped at the larger of the shuffle partition and core counts."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(n_shards, max(n_partitions, spark.sparkContext.defaultParallelism))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep one row per id. All rows with a null id are kept.

    Rows that share an id are treated as copies of the same record, and the most complete one is
    kept: the row with the longest JSON representation, with ties broken lexicographically. Finding
    duplicates reads only the id column, and only the duplicate rows are shuffled.
    """
    ids = rows.select(F.col(key).alias("id")).dropna()
    duplicate_ids = (
        ids.groupBy("id").count().filter("count > 1").select(F.col("id").alias(key))
    )
    if duplicate_ids.isEmpty():
        return rows
    row_json = F.to_json(F.struct("*"))
    rank_col = temp_column_name()
    deduplicated_df = (
        rows.join(duplicate_ids, key, "semi")
        .withColumn(rank_col, F.struct(-F.length(row_json), row_json))
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return (
        rows.limit(0)
        .unionByName(rows.join(duplicate_ids, key, "anti"))
        .unionByName(deduplicated_df)
    )


def join_annotations(
    rows: DataFrame,
    key: Column,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join an annotations table and add columns derived from it, avoiding name collisions.

    ``key`` is matched against the first column of ``annotations_df``, which must be unique.
    ``build_columns`` receives the matching annotation as a struct, or null if there is no match.
    """
    temp_col = temp_column_name()
    annotation = F.col(temp_col)
    struct_df = annotations_df.select(F.struct("*").alias(temp_col))
    joined_df = rows.join(
        struct_df, key == annotation[annotations_df.columns[0]], "left"
    )
    return joined_df.withColumns(dict(build_columns(annotation))).drop(temp_col)


def with_group_aggregates(
    rows: DataFrame, key: str, having: str = "true", **totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy ``having``.

    Unlike a window function, this does not force a group into a single task: partial aggregation
    runs before the shuffle, and adaptive query execution splits skewed join keys. ``key`` must be
    an integer column.
    """
    aggregates_df = rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in totals.items())
    )
    return rows.join(
        aggregates_df.filter(having).withColumn(key, skew_join_key(key)), key
    )


def skew_join_key(key: str) -> Column:
    """Wrap an aggregate's integer key in a no-op so Spark can apply skew join optimization.

    The optimization requires an exchange on both sides of the join, and Spark omits the exchange
    when it knows the data is already partitioned by the key.
    """
    return F.col(key).bitwiseXOR(0)


def find_duplicates_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    return with_group_aggregates(
        rows, key, "occurrences > 1", occurrences=F.count("*")
    ).drop("occurrences")


def find_block_pairs(block_keys_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``pair`` of blocks to compare and their shared ``keys``, including self-pairs.

    ``block_keys_df`` has one row per ``key`` and ``block``. Blocks with the same non-null
    ``settled`` value do not need to be compared.
    """
    block_keys_df = scratch.note(
        with_group_aggregates(block_keys_df, "key", majority=F.mode("settled", True))
    )
    # Join from the minority side to avoid generating pairs among a key's many majority blocks.
    minority_df = block_keys_df.filter("(settled = majority) IS NOT TRUE")
    return (
        minority_df.selectExpr("key", "block AS visitor", "settled AS visitor_settled")
        .join(block_keys_df, "key")
        .filter("(settled = visitor_settled) IS NOT TRUE")
        .groupBy(F.expr("array_sort(array_distinct(array(block, visitor))) AS pair"))
        .agg(F.collect_set("key").alias("keys"))
    )
