"""Helpers to create, validate and cast DataFrames using a declared schema."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripflow.errors import SchemaError
from tripflow.schemas import Schema, to_ddl


def create_df_from_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to bypass the Python workers."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def create_df_from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a DataFrame from records keyed by column name. See ``create_df_from_rows``."""
    return create_df_from_rows(
        spark, [[record[name] for name in schema] for record in records], schema
    )


def require_columns(df: DataFrame, required_cols: Iterable[str], source: str) -> None:
    """Raise ``SchemaError`` if a required column is missing, ignoring column case and order."""
    actual_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise SchemaError(f"{source} lacks the columns: {', '.join(missing_cols)}")


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast a DataFrame to the declared schema, matching column names case-insensitively.

    Missing columns are filled with nulls and extra columns are dropped. Values that the target type
    cannot represent, such as 1.5 for an integer, become null. Columns that already have the target
    type are not cast, which preserves predicate pushdown.
    """
    if df.dtypes == list(schema.items()):
        return df
    source_cols = {name.lower(): (name, dtype) for name, dtype in df.dtypes}

    def build_cast_sql(name: str, target_type: str) -> str:
        if name not in source_cols:
            return f"CAST(NULL AS {target_type})"
        expr, source_type = source_cols[name]
        if source_type == target_type:
            return expr
        if source_type in ("float", "double") and target_type in ("int", "bigint"):
            expr = f"if(rint({expr}) = {expr}, {expr}, NULL)"
        return f"try_cast({expr} AS {target_type})"

    return df.selectExpr(
        *(f"{build_cast_sql(*field)} AS {field[0]}" for field in schema.items())
    )
