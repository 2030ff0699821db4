"""Streaming sources that read Parquet files from landing directories with a fixed schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.cleaning import combine_fleets
from tripflow.schemas import FLEETS, QUOTE_REQUESTS, Schema, to_ddl

FILES_PER_BATCH = 1
# Process backlogs in batches large enough to keep a cluster busy.
BACKLOG_FILES_PER_BATCH = 10_000

_MONTH_IN_PATH = r"(?:_tripdata_|file_month=)([0-9]{4}-[0-9]{2})"


def read_trip_stream(
    spark: SparkSession,
    source_dirs: Mapping[str, str],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream raw trips from each fleet's directory, normalized to the common schema.

    If a file has no ``file_month`` column, the month is parsed from its path when possible.
    """
    path_month = F.regexp_extract("_metadata.file_path", _MONTH_IN_PATH, 1)
    month = F.coalesce("file_month", F.when(path_month != "", path_month))
    streams = {
        fleet: _read_parquet_stream(
            spark, source_dir, FLEETS[fleet].schema, files_per_batch
        )
        for fleet, source_dir in source_dirs.items()
    }
    return combine_fleets(
        {fleet: df.withColumn("file_month", month) for fleet, df in streams.items()}
    )


def read_request_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream quote requests from a directory."""
    return _read_parquet_stream(spark, source_dir, QUOTE_REQUESTS, files_per_batch)


def _read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    options = {
        "maxFilesPerTrigger": files_per_batch,
        # Input written by Spark arrives as a directory of part files.
        "recursiveFileLookup": True,
        # By default, a file is silently skipped if it is a week older than the newest one seen.
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(to_ddl(schema)).options(**options).parquet(source_dir)
    )
