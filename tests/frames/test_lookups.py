import pytest

from tests.compare import count_jobs, get_executed_plan
from tripflow.frames.lookups import MAX_BROADCAST_BYTES_KEY, materialize_lookup


@pytest.fixture(autouse=True)
def no_broadcast_by_estimate(settings):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_BROADCAST_BYTES_KEY: "5000"}
    )


@pytest.mark.parametrize(
    ("value", "is_broadcast"),
    [
        ("id", True),
        ("array(struct('short', id))", True),
        ("repeat('ü', 300)", False),
        ("sequence(1, 100)", False),
        ("array(struct(repeat('x', 600), id))", False),
    ],
)
def test_lookup_is_broadcast_only_within_byte_limit(spark, value, is_broadcast):
    lookup_df = materialize_lookup(
        spark.range(10).selectExpr("id", f"{value} AS value")
    )
    assert (
        "BroadcastHashJoin" in get_executed_plan(spark.range(20).join(lookup_df, "id"))
    ) == is_broadcast


def test_lookup_is_materialized_and_sized_in_one_job(spark):
    assert count_jobs(spark, lambda: materialize_lookup(spark.range(10))) == 1


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    df = df.selectExpr("key", "sha(string(id)) AS payload")
    joined_df = df.join(materialize_lookup(df.groupBy("key").count()), "key", "left")
    assert "skew=true" in get_executed_plan(joined_df)
