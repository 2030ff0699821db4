"""Test crash recovery and read consistency for streaming sinks."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import get_parquet_mtimes, write_parquet_file
from tests.compare import collect_sorted_rows
from tripflow.errors import TableInUseError
from tripflow.sources import snapshots
from tripflow.sources.sinks import overwrite_table, replace_partitions
from tripflow.streaming.sinks import Sink, finish

COUNTS_SCHEMA = {"key": "bigint", "count": "bigint"}


def count(rows):
    return rows.groupBy("key").count()


def add_up(counts):
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


WRITE_METHODS = {
    "republish": lambda sink, rows: sink.republish(count(rows)),
    "upsert": lambda sink, rows: sink.upsert(count(rows), ["key"]),
    "accumulate": lambda sink, rows: sink.accumulate(
        rows, count, add_up, F.col("key") % 2
    ),
}


@pytest.fixture
def sink(tmp_path) -> Sink:
    return Sink(
        str(tmp_path / "table"), str(tmp_path / "checkpoint"), until_caught_up=True
    )


@pytest.fixture
def deliver(spark, tmp_path):
    def run_stream(write_method: str, sink: Sink, *keys: int):
        source_dir = tmp_path / "hot"
        if keys:
            write_parquet_file(
                source_dir / f"{len(get_parquet_mtimes(source_dir))}.parquet",
                [{"key": k} for k in keys],
                COUNTS_SCHEMA,
            )
        query = WRITE_METHODS[write_method](
            sink, spark.readStream.schema("key bigint").parquet(str(source_dir))
        )
        finish(query)
        return query

    return run_stream


@pytest.mark.parametrize("way", WRITE_METHODS)
def test_writes_are_atomic_and_restarts_are_idempotent(
    spark, sink, deliver, monkeypatch, way
):
    def read_target_rows() -> list[tuple]:
        return collect_sorted_rows(
            snapshots.SnapshotTable(spark, sink.target_dir).read(COUNTS_SCHEMA)
        )

    def fail_before_manifest_write(*_):
        raise OSError("power cut")

    def fail_after_manifest_write(*args):
        overwrite_table(*args)
        raise OSError("power cut")

    deliver(way, sink, 1, 2)
    old_rows = [(1, 1), (2, 1)]
    new_rows = [(1, 1), (2, 2), (3, 1)]
    scenarios = (fail_before_manifest_write, (2, 3), old_rows), (
        fail_after_manifest_write,
        (),
        new_rows,
    )
    for failing_write, keys, expected in scenarios:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(snapshots, "overwrite_table", failing_write)
            deliver(way, sink, *keys)
        assert read_target_rows() == expected

    deliver(way, sink)
    assert read_target_rows() == new_rows
    deliver(way, sink, 3)
    assert read_target_rows() == [(1, 1), (2, 2), (3, 2)]


def test_accumulate_is_stateless_and_requires_matching_checkpoint(
    sink, deliver, tmp_path
):
    assert deliver("accumulate", sink, 1).lastProgress.stateOperators == []
    with pytest.raises(TableInUseError):
        deliver("accumulate", replace(sink, checkpoint_dir=str(tmp_path / "new")))
    with pytest.raises(StreamingQueryException, match="not in step"):
        deliver("accumulate", replace(sink, target_dir=str(tmp_path / "empty")), 2)


def test_accumulate_reaggregates_only_for_existing_partitions(
    spark, sink, deliver, monkeypatch
):
    plans = []

    def spy_replace_partitions(rows, *args):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        replace_partitions(rows, *args)

    monkeypatch.setattr(snapshots, "replace_partitions", spy_replace_partitions)
    for keys in [(2, 2, 4), (1,), (1, 2)]:
        deliver("accumulate", sink, *keys)
    assert ["sum(" in plan for plan in plans] == [False, False, True]
    assert ["InMemoryRelation" in plan for plan in plans] == [False, True, True]
    target_df = snapshots.SnapshotTable(spark, sink.target_dir).read(COUNTS_SCHEMA)
    assert collect_sorted_rows(target_df) == [(1, 2), (2, 3), (4, 1)]


def test_replayed_first_batch_is_counted_once(spark, sink, deliver, monkeypatch):
    def fail_before_manifest_write(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power"
    ):
        patch.setattr(snapshots, "overwrite_table", fail_before_manifest_write)
        deliver("accumulate", sink, 1, 2, 2)
    deliver("accumulate", sink)
    assert collect_sorted_rows(
        snapshots.SnapshotTable(spark, sink.target_dir).read(COUNTS_SCHEMA)
    ) == [(1, 1), (2, 2)]
