import threading
from functools import partial
from unittest.mock import Mock

import pytest

from tripflow.errors import TripflowError
from tripflow.runtime import run_concurrently, scratch_dir, shared_dir


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    """Return a mock SparkSession with a YARN master and the given config."""
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=conf, sparkContext=context)


def test_cluster_uses_configured_dir_for_checkpoints_and_scratch():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_dir = scratch_dir(session, "gold")
    second_dir = scratch_dir(session, "gold")
    assert (
        first_dir.startswith("hdfs:///shared/tripflow-gold-")
        and first_dir != second_dir
    )
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(TripflowError, match="spark.checkpoint.dir"):
        shared_dir(mock_cluster_session({}))


def test_actions_run_concurrently_and_results_preserve_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_at_barrier(name: str) -> str:
        barrier.wait()
        return name

    assert run_concurrently(
        spark, [partial(wait_at_barrier, "a"), partial(wait_at_barrier, "b")]
    ) == ["a", "b"]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
