"""Streaming sinks with four write modes: append, republish, upsert and accumulate.

In every mode, the table is readable at all times, and a query stopped at any point and restarted
from its checkpoint produces the same table as an uninterrupted run. Append writes plain Parquet.
The other modes update existing rows and write to a ``SnapshotTable``.
"""

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass
from threading import Lock, Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.errors import TableInUseError
from tripflow.sources.sinks import MAX_ROWS_PER_FILE, is_streaming_sink, unsorted_writes
from tripflow.sources.snapshots import SnapshotTable
from tripflow.sources.storage import as_uri, list_names

TRIGGER_SECONDS = 30

_WHOLE = "all"
_LOG_FILES_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_PLAIN_RENAMES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
# Serialize query startup so one query cannot inherit another's temporary config.
_stream_start_lock = Lock()


@dataclass(frozen=True)
class Sink:
    """The target table, checkpoint location and trigger settings of a streaming query.

    The query polls for new files every ``trigger_seconds`` until it is stopped. With
    ``until_caught_up``, it processes all available files and then terminates.
    """

    target_dir: str
    checkpoint_dir: str
    trigger_seconds: int = TRIGGER_SECONDS
    until_caught_up: bool = False

    def append(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append each micro-batch to the table."""
        spark = rows.sparkSession
        if list_names(spark, self.target_dir) and not is_streaming_sink(
            spark, self.target_dir
        ):
            raise TableInUseError(
                f"a stream would hide what a batch job put in {self.target_dir}"
            )
        writer = rows.writeStream.format("parquet").partitionBy(*partition_by)
        options = {"path": self.target_dir, "maxRecordsPerFile": MAX_ROWS_PER_FILE}
        # Each batch reads the writer config from the session, so it must stay set after startup.
        with ExitStack() as stack:
            stack.enter_context(unsorted_writes(spark))
            stream = self._start(
                spark, writer.options(**options), self._is_local(spark)
            )
            Thread(
                target=_release_on_termination,
                args=(stream, stack.pop_all()),
                daemon=True,
            ).start()
        return stream

    def republish(self, figures: DataFrame) -> StreamingQuery:
        """Overwrite the table with the complete result of a small aggregation after every batch."""
        return self._keep_whole(figures, "complete", lambda batch_df, _: batch_df)

    def upsert(self, figures: DataFrame, keys: Sequence[str]) -> StreamingQuery:
        """Upsert the changed rows of a low-cardinality aggregation after every batch."""

        def merge_updates(updates_df: DataFrame, table: SnapshotTable) -> DataFrame:
            existing_df = table.read(dict(updates_df.dtypes))
            return updates_df.unionByName(
                existing_df.join(updates_df, list(keys), "left_anti")
            )

        return self._keep_whole(figures, "update", merge_updates)

    def accumulate(
        self,
        rows: DataFrame,
        aggregate_batch: Callable[[DataFrame], DataFrame],
        merge_totals: Callable[[DataFrame], DataFrame],
        partition_expr: Column,
    ) -> StreamingQuery:
        """Maintain running totals for an unbounded key space in the table, without Spark state.

        ``aggregate_batch`` reduces a batch to one row per key, and ``merge_totals`` combines totals
        with the same key. Only existing partitions affected by a batch are read, merged and rewritten;
        new partitions are written directly. ``partition_expr`` must depend only on the key. The table
        version equals the last committed batch ID, which makes replays idempotent.
        """
        spark = rows.sparkSession
        table = SnapshotTable(spark, self.target_dir)

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            if (version := table.version()) == batch_id:
                return
            if version != batch_id - 1:
                raise TableInUseError(
                    f"{self.target_dir} is not in step with {self.checkpoint_dir}"
                )
            part_col = partition_expr.cast("string").alias("part")
            existing_parts = table.parts()
            # Finding the affected partitions takes an extra pass, which is skipped for an empty table.
            with _batch_in_session(
                spark, aggregate_batch(batch), cached=bool(existing_parts)
            ) as totals:
                parts_df = totals.select(part_col).distinct()
                batch_parts = (
                    {row.part for row in parts_df.collect()} if existing_parts else None
                )
                parts_to_merge = existing_parts.intersection(batch_parts or ())
                needs_merge = (
                    F.lit(True)
                    if parts_to_merge == batch_parts
                    else part_col.isin(parts_to_merge)
                )
                existing_df = table.read_parts(dict(totals.dtypes), parts_to_merge)
                merged_df = merge_totals(
                    existing_df.unionByName(totals.filter(needs_merge))
                )
                output_df = merged_df.unionByName(totals.filter(~needs_merge))
                table.publish(output_df.select("*", part_col), batch_parts)

        return self._start(spark, rows.writeStream.foreachBatch(merge_batch))

    def _keep_whole(
        self,
        figures: DataFrame,
        mode: str,
        merge: Callable[[DataFrame, SnapshotTable], DataFrame],
    ) -> StreamingQuery:
        """Rewrite the table per non-empty batch. Rows are totals, not deltas, so replays are idempotent."""
        spark = figures.sparkSession
        table = SnapshotTable(spark, self.target_dir)

        def publish_batch(batch: DataFrame, _: int) -> None:
            with _batch_in_session(spark, batch) as rows:
                if rows.count():
                    table.publish(
                        merge(rows, table).withColumn("part", F.lit(_WHOLE)), [_WHOLE]
                    )

        return self._start(
            spark, figures.writeStream.outputMode(mode).foreachBatch(publish_batch)
        )

    def _is_local(self, spark: SparkSession) -> bool:
        paths = self.target_dir, self.checkpoint_dir
        return all(as_uri(spark, path).startswith("file:") for path in paths)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, plain_renames: bool = False
    ) -> StreamingQuery:
        if list_names(spark, self.target_dir) and not list_names(
            spark, self.checkpoint_dir
        ):
            raise TableInUseError(
                f"{self.target_dir} was not written from {self.checkpoint_dir}"
            )
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        writer = writer.option("checkpointLocation", self.checkpoint_dir)
        with _stream_start_lock:
            if plain_renames and spark.conf.get(_LOG_FILES_SETTING, None) is None:
                return _start_with_plain_renames(spark, writer)
            return writer.start()


def _start_with_plain_renames(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start a query with the FileSystem-based checkpoint manager, for local or mounted directories.

    Each batch commits to four metadata logs by renaming files. Without Hadoop's native library, the
    default manager checks for symlinks before each rename, spawning a subprocess per check.
    """
    spark.conf.set(_LOG_FILES_SETTING, _PLAIN_RENAMES)
    try:
        stream = writer.start()
        # Sources open their metadata logs on the query thread, so wait for initialization.
        while stream.isActive and stream.status["message"].startswith("Initializing"):
            time.sleep(0.01)
        return stream
    finally:
        spark.conf.unset(_LOG_FILES_SETTING)


def _release_on_termination(stream: StreamingQuery, held: ExitStack) -> None:
    """Close ``held`` when the query terminates. Other callers awaiting it still receive any error."""
    with held, suppress(StreamingQueryException):
        stream.awaitTermination()


@contextmanager
def _batch_in_session(
    spark: SparkSession, batch: DataFrame, cached: bool = True
) -> Iterator[DataFrame]:
    """Yield the micro-batch bound to ``spark``, which can use AQE, unlike the streaming session.

    If ``cached`` is false, every action recomputes the batch.
    """
    view = f"batch_{uuid.uuid4().hex}"
    (batch.persist() if cached else batch).createGlobalTempView(view)
    try:
        yield spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
        batch.unpersist()


def finish(stream: StreamingQuery) -> None:
    """Await query termination and propagate any error. Stop the query if the wait is interrupted."""
    try:
        stream.awaitTermination()
    finally:
        stream.stop()
