"""Check executed plans for the optimizations that keep queries fast on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import get_executed_plan
from tripflow.models.serving import TARGETS
from tripflow.operators.cleaning import to_silver
from tripflow.plans import inputs
from tripflow.plans.catalog import QUERIES
from tripflow.schemas import FLEETS
from tripflow.sources.tables import read_table
from tripflow.tracking.reports import latest_runs


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_pair_means_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_executed_plan(inputs.means(spark, sample_dir))
    assert [
        len(read_schema.split(","))
        for read_schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ] == [6, 6]
    for predicate in (
        "GreaterThanOrEqual(trip_distance,0.18)",
        "LessThanOrEqual(dolocationid,263)",
    ):
        assert plan.count(predicate) == 2
    assert count_shuffles(plan) == 1 and "partial_avg" in plan


def test_to_silver_does_not_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        to_silver(inputs.raw_trips(spark, sample_dir), inputs.zones(spark, sample_dir))
    )
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_latest_runs_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        latest_runs(read_table(spark, sample_dir, "tracking_runs"))
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_zone_pairs_are_generated_in_parallel(spark, sample_dir):
    partition_ids_df = QUERIES["destination_candidates"](spark, sample_dir).select(
        F.spark_partition_id()
    )
    assert (
        partition_ids_df.distinct().count()
        > min(spark.sparkContext.defaultParallelism, 100) / 2
    )


@pytest.mark.parametrize(
    ("name", "n_scored_tables"),
    [
        ("trip_quotes", 1),
        ("whatif_by_hour", 1),
        ("quote_vs_daily_average", 1),
        ("cheapest_hour_per_pair", 1),
        ("top_destinations_by_borough", 1),
        ("regression_metrics", len(FLEETS)),
        ("rule_change_revalidation", len(FLEETS)),
    ],
)
def test_scoring_uses_one_arrow_udf_pass_per_table(
    spark, odd_dir, name, n_scored_tables
):
    plan = get_executed_plan(QUERIES[name](spark, odd_dir))
    assert plan.count("ArrowEvalPython") == n_scored_tables
    assert plan.count("score_trees(") <= len(TARGETS) * n_scored_tables
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan)
