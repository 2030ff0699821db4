"""Test micro-batch overhead, which is incurred for every file when each batch reads one file."""

import re
from pathlib import Path

import pytest

from tests.builders import trip, write_parquet_file
from tripflow.schemas import YELLOW_TRIPS
from tripflow.streaming import sinks
from tripflow.streaming.jobs import start_feature_stream

CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
CHECKPOINT_PACKAGE = "org.apache.spark.sql.execution.streaming.checkpointing"
PLAIN = "FileSystemBasedCheckpointFileManager"
DEFAULT = "FileContextBasedCheckpointFileManager"


def write_and_process_files(spark, base_dir: Path, *names: str):
    """Write and process a two-trip file for each name, then return the JVM streaming query."""
    (base_dir / "hot").mkdir(exist_ok=True)
    for name in names:
        write_parquet_file(
            base_dir / "hot" / f"{name}.parquet",
            [trip(), trip(fare=20.0)],
            YELLOW_TRIPS,
        )
    stream_dirs = (str(base_dir / name) for name in ("hot", "table", "progress"))
    sinks.finish(
        query := start_feature_stream(spark, *stream_dirs, until_caught_up=True)
    )
    return query._jsq.streamingQuery()


def get_file_manager_classes(jvm_query) -> set[str]:
    logs = jvm_query.offsetLog(), jvm_query.commitLog()
    return {log.fileManager().getClass().getSimpleName() for log in logs}


@pytest.fixture
def session(spark):
    return spark.newSession()


def test_batch_timestamp_is_added_after_shuffle(session, tmp_path):
    plan = (
        write_and_process_files(session, tmp_path, "a", "b")
        .lastExecution()
        .optimizedPlan()
        .toString()
    )
    after_shuffle, before_shuffle = plan.split("RebalancePartitions")
    assert "ingested_at" in after_shuffle and "ingested_at" not in before_shuffle
    assert "total_amount" not in re.search("Project .*", before_shuffle)[0]
    batch_counts_df = (
        session.read.parquet(str(tmp_path / "table")).groupBy("ingested_at").count()
    )
    assert [row["count"] for row in batch_counts_df.collect()] == [2, 2]


def test_local_checkpoints_use_filesystem_based_manager(session, tmp_path):
    assert get_file_manager_classes(
        write_and_process_files(session, tmp_path, "a")
    ) == {PLAIN}
    assert session.conf.get(CHECKPOINT_MANAGER_KEY, None) is None


def test_remote_checkpoints_use_default_manager(session, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "as_uri", lambda _, path: f"hdfs://{path}")
    assert get_file_manager_classes(
        write_and_process_files(session, tmp_path, "a")
    ) == {DEFAULT}


def test_respects_user_configured_manager_and_resumes_its_checkpoint(session, tmp_path):
    session.conf.set(CHECKPOINT_MANAGER_KEY, f"{CHECKPOINT_PACKAGE}.{DEFAULT}")
    assert get_file_manager_classes(
        write_and_process_files(session, tmp_path, "a")
    ) == {DEFAULT}
    assert session.conf.get(CHECKPOINT_MANAGER_KEY) == f"{CHECKPOINT_PACKAGE}.{DEFAULT}"
    session.conf.unset(CHECKPOINT_MANAGER_KEY)
    write_and_process_files(session, tmp_path, "b")
    assert session.read.parquet(str(tmp_path / "table")).count() == 4
