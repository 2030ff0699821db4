from threading import Event

from pyspark.sql import functions as F

from tests.builders import columns, get_parquet_mtimes
from tests.compare import collect_sorted_rows
from tripflow.runtime import run_concurrently
from tripflow.sources.snapshots import TURNS, SnapshotTable

TABLE_SCHEMA = {"key": "string", "value": "bigint"}


def publish(table: SnapshotTable, **values: int) -> None:
    df = columns(table.spark, key=list(values), value=list(values.values()))
    table.publish(df.withColumn("part", F.col("key")), values)


def test_publish_replaces_only_changed_partitions_and_preserves_open_snapshot(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    assert (table.version(), collect_sorted_rows(table.read(TABLE_SCHEMA))) == (-1, [])
    publish(table, a=0, b=0)
    initial_snapshot_df = table.read(TABLE_SCHEMA)
    for value in range(1, TURNS):
        publish(table, b=value, c=value)
    assert collect_sorted_rows(initial_snapshot_df) == [("a", 0), ("b", 0)]
    assert collect_sorted_rows(table.read(TABLE_SCHEMA)) == [
        ("a", 0),
        ("b", TURNS - 1),
        ("c", TURNS - 1),
    ]


def test_concurrent_reads_are_consistent_and_file_count_is_bounded(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    writer_done = Event()
    read_completed = Event()
    publish(table, a=0, b=0)

    def write() -> None:
        try:
            for value in range(1, 2 * TURNS):
                publish(table, a=value, b=value)
                assert read_completed.wait(60)
                read_completed.clear()
        finally:
            writer_done.set()

    def read() -> list[int]:
        observed_values = []
        while not writer_done.is_set():
            (_, a), (_, b) = collect_sorted_rows(table.read(TABLE_SCHEMA))
            assert a == b
            observed_values.append(a)
            read_completed.set()
        return observed_values

    observed_values, _ = run_concurrently(spark, [read, write])
    assert observed_values == sorted(observed_values) and len(set(observed_values)) > 2
    assert len(get_parquet_mtimes(tmp_path)) == TURNS * 3
