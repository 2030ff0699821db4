"""Test that tasks write rows without buffering, so memory use does not grow with row count."""

import time
from contextlib import ExitStack
from pathlib import Path

import pytest

from tripflow.sources.sinks import (
    create_table,
    overwrite_table,
    replace_partitions,
    unsorted_writes,
)
from tripflow.streaming.sinks import Sink, finish

CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
N_ROWS = 100_000


def with_concurrent_write_check(ids_df, table_path: Path, n_parts: int = 2):
    """Return a single-task DataFrame that fails unless all output files open before input ends."""
    n_existing_files = len(list(table_path.rglob("part-*")))

    def wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(table_path.rglob("part-*"))) < n_existing_files + n_parts:
            if time.monotonic() > deadline:
                raise TimeoutError("the rows are being held back")
            time.sleep(0.05)

    df = ids_df.selectExpr("id", f"id % {n_parts} AS part").coalesce(1)
    return df.mapInArrow(wait_for_files, df.schema)


def test_overwrite_table_does_not_buffer_rows(spark, tmp_path):
    overwrite_table(
        with_concurrent_write_check(spark.range(N_ROWS), tmp_path),
        str(tmp_path),
        ["part"],
    )
    assert spark.read.parquet(str(tmp_path)).count() == N_ROWS


def test_respects_user_configured_writer_limit(spark):
    session = spark.newSession()
    session.conf.set(CONCURRENT_WRITERS_KEY, "0")
    with unsorted_writes(session):
        assert session.conf.get(CONCURRENT_WRITERS_KEY) == "0"
    assert session.conf.get(CONCURRENT_WRITERS_KEY, None) == "0"


def test_failed_write_restores_session_config(spark):
    session = spark.newSession()
    with pytest.raises(OSError), unsorted_writes(session):
        raise OSError("the disk is full")
    assert session.conf.get(CONCURRENT_WRITERS_KEY, None) is None


def test_replace_partitions_does_not_buffer_rows(spark, tmp_path):
    overwrite_table(
        spark.range(3).selectExpr("id", "id AS part"), str(tmp_path), ["part"]
    )
    replace_partitions(
        with_concurrent_write_check(spark.range(N_ROWS), tmp_path),
        str(tmp_path),
        ["part"],
    )
    assert spark.read.parquet(str(tmp_path)).count() == N_ROWS + 1


def test_create_table_does_not_buffer_rows(spark, tmp_path):
    table_path = tmp_path / "table"
    create_table(
        with_concurrent_write_check(spark.range(N_ROWS), table_path),
        str(table_path),
        ["part"],
    )
    assert spark.read.parquet(str(table_path)).count() == N_ROWS


def test_overlapping_writes_restore_config_only_after_last_exit(spark):
    session = spark.newSession()
    with ExitStack() as stack:
        with unsorted_writes(session):
            stack.enter_context(unsorted_writes(session))
        assert int(session.conf.get(CONCURRENT_WRITERS_KEY)) > 0
    assert session.conf.get(CONCURRENT_WRITERS_KEY, None) is None


def append_via_stream(spark, base_dir: Path, n_parts: int) -> int:
    """Append source rows, stream them to the target table, and return its total row count."""
    source_dir = str(base_dir / "hot")
    table_path = base_dir / "table"
    spark.range(N_ROWS).write.parquet(source_dir, mode="append")
    stream_df = with_concurrent_write_check(
        spark.readStream.schema("id bigint").parquet(source_dir), table_path, n_parts
    )
    finish(
        Sink(str(table_path), str(base_dir / "progress"), until_caught_up=True).append(
            stream_df, ["part"]
        )
    )
    return spark.read.parquet(str(table_path)).count()


def test_stream_does_not_buffer_rows(spark, tmp_path):
    assert append_via_stream(spark.newSession(), tmp_path, n_parts=2) == N_ROWS


def test_restarted_stream_does_not_buffer_rows_with_hourly_partitions(spark, tmp_path):
    row_counts = [
        append_via_stream(spark.newSession(), tmp_path, n_parts=24) for _ in range(2)
    ]
    assert row_counts == [N_ROWS, 2 * N_ROWS]
