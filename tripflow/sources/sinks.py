"""Parquet writers that create a table, overwrite a table or overwrite selected partitions.

Writes avoid shuffling and sorting. Trips arrive in monthly files, so each task writes to one or two
partitions and a large month is spread across many tasks.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.errors import TableInUseError
from tripflow.frames.typed import create_df_from_rows
from tripflow.sources.storage import join_path, exists

# Trips take 20 to 30 bytes each in Parquet, so this caps files at roughly 128 MB.
MAX_ROWS_PER_FILE = 5_000_000
# Enough for 24 hourly partitions. Beyond this limit, a task falls back to sorting its remaining rows.
OPEN_FILES_PER_TASK = 32

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Reference count of concurrent writes per session. The last write to finish unsets the config.
_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_writes_lock = Lock()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the user has configured them.

    By default, each task buffers all of its rows in memory to sort them by partition.
    """
    with _unsorted_writes_lock:
        owns_config = (
            spark in _unsorted_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_config:
            spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if owns_config:
            with _unsorted_writes_lock:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def is_streaming_sink(spark: SparkSession, path: str) -> bool:
    """Return whether the table is a streaming sink, whose readers see only files in its metadata log."""
    return exists(spark, join_path(path, "_spark_metadata"))


def create_table(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new table. Fail if the path exists, so a mistyped path cannot overwrite data."""
    _write(frame, path, partition_by, "errorifexists")


def overwrite_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the entire table."""
    _write(frame, path, partition_by, "overwrite", partitionOverwriteMode="static")


def replace_partitions(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str],
    partitions_to_truncate: Iterable[Sequence[str]] = (),
) -> None:
    """Overwrite the partitions present in ``frame``, leaving all other files untouched.

    ``partitions_to_truncate`` lists the values of partitions that should become empty, which a
    dynamic overwrite cannot infer from the DataFrame.
    """
    if not exists(frame.sparkSession, path):
        # Only a full write creates the _SUCCESS marker for a new table.
        create_table(frame, path, partition_by)
        return
    _write(frame, path, partition_by, "overwrite", partitionOverwriteMode="dynamic")
    for values in partitions_to_truncate:
        table = frame.sparkSession.read.schema(frame.schema).parquet(path)
        _truncate_partition(table, dict(zip(partition_by, values, strict=True)))


def _truncate_partition(table: DataFrame, partition: Mapping[str, str]) -> None:
    """Truncate a partition with an empty INSERT OVERWRITE, so Spark resolves its path for any values."""
    partition_df = table
    for name, value in partition.items():
        partition_df = partition_df.filter(F.col(name) == value)
    if not partition_df.isEmpty():
        spec = ", ".join(f"{name} = {{{name}}}" for name in partition)
        statement = (
            f"INSERT OVERWRITE {{table}} PARTITION ({spec}) SELECT * FROM {{nothing}}"
        )
        empty_df = create_df_from_rows(
            table.sparkSession, [], dict(table.drop(*partition).dtypes)
        )
        table.sparkSession.sql(statement, table=table, nothing=empty_df, **partition)


def _write(
    frame: DataFrame, path: str, partition_by: Sequence[str], mode: str, **options
) -> None:
    if is_streaming_sink(frame.sparkSession, path):
        raise TableInUseError(
            f"a stream keeps {path}; batch jobs can change only a copy of it"
        )
    writer = frame.write.mode(mode).options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, **options
    )
    with unsorted_writes(frame.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)
