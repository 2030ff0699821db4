"""Parquet table readers that use explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.frames.typed import create_df_from_rows
from tripflow.schemas import INPUT_TABLES, Schema, to_ddl
from tripflow.sources.storage import join_path, exists

# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_COUNT_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory. It may be a single file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from the data directory."""
    return read_parquet(spark, table_path(data_dir, name), INPUT_TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read exactly the schema's columns, including partition columns, in schema order.

    An explicit schema avoids a schema inference job, keeps partition values such as '2024-01' as
    strings, and allows empty tables to be read.
    """
    table = spark.read.schema(to_ddl(schema)).parquet(path)
    return table if table.columns == list(schema) else table.selectExpr(*schema)


def read_if_present(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table with ``read_parquet``, or return an empty DataFrame if the path does not exist."""
    if exists(spark, path):
        return read_parquet(spark, path, schema)
    return create_df_from_rows(spark, [], schema)


def count_rows_per_partition(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` for each partition, using Parquet footers instead of scanning rows.

    The count runs in a separate session so its config overrides do not affect other reads.
    """
    count_session = spark.newSession()
    partition_schema = dict.fromkeys(partition_by, "string")
    settings = spark.conf.getAll | _COUNT_FROM_FOOTERS
    for key, value in settings.items() - count_session.conf.getAll.items():
        count_session.conf.set(key, value)
    counts = (
        read_parquet(count_session, path, partition_schema)
        .groupBy(*partition_by)
        .count()
        .collect()
    )
    return create_df_from_rows(spark, counts, {**partition_schema, "n_rows": "bigint"})
