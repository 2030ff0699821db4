"""Predefined queries over a data directory, each with the signature ``(spark, data_dir)``.

The data directory is read-only and holds each table in ``tripflow.schemas.INPUT_TABLES`` as
``NAME.parquet``. Queries that run a job give it a new scratch directory under
``spark.checkpoint.dir`` and return the output written there.

Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL queries for the tests.
"""
