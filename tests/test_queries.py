"""Compare catalog queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

import re
from functools import partial
from importlib import import_module
from pathlib import Path

import pytest

from tests.builders import write_input_tables
from tests.compare import assert_tables_equal, run_sql
from tests.odd_tables import EDGE_CASE_TABLES
from tripflow.errors import ModelError
from tripflow.frames.lookups import MAX_BROADCAST_BYTES_KEY
from tripflow.plans.catalog import QUERIES
from tripflow.runtime import run_concurrently

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def check(spark, name: str, data_dir: str) -> None:
    try:
        assert_tables_equal(
            QUERIES[name](spark, data_dir), run_sql(data_dir, SQL_STATEMENTS[name])
        )
    except Exception as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, name, sample_dir, odd_dir, idle_dir):
    data_dirs = sample_dir, odd_dir, idle_dir
    run_concurrently(
        spark, [partial(check, spark, name, data_dir) for data_dir in data_dirs]
    )


@pytest.mark.parametrize(
    "name",
    [
        "borough_flows",
        "quote_backtest",
        "top_destinations_per_request",
        "shortest_route_distances",
        "model_version_leaderboard",
        "stream_trip_quotes",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, settings, name, odd_dir
):
    settings(
        {MAX_BROADCAST_BYTES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", ["raw_to_silver", "haversine_miles", "trip_quotes"])
def test_query_matches_reference_sql_with_ansi_disabled(spark, settings, name, odd_dir):
    settings({"spark.sql.ansi.enabled": "false"})
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "trip_quotes",
        "quote_ranges",
        "quote_page_data",
        "top_destinations_all_origins",
        "batch_predict_trips",
        "boosting_error_curve",
        "stream_trip_quotes",
        "stream_prediction_error_monitor",
    ],
)
def test_query_fails_without_production_model(spark, tmp_path, name):
    with pytest.raises(ModelError, match="no Production version of xgb_fare"):
        QUERIES[name](spark, write_input_tables(tmp_path))
    assert not spark.streams.active


@pytest.mark.parametrize(
    "name", ["raw_to_silver", "quote_page_data", "destination_candidates"]
)
def test_query_handles_empty_zone_lookup(spark, tmp_path, name):
    check(
        spark,
        name,
        write_input_tables(tmp_path, **{**EDGE_CASE_TABLES, "zone_lookup": []}),
    )


def test_documentation_lists_every_query():
    text = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert set(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) >= set(QUERIES)
