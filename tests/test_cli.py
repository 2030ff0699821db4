"""Test the CLI commands against a small shared lake built by ``run``."""

import shlex

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    get_parquet_mtimes,
    make_request,
    trip,
    write_parquet_file,
    zone,
)
from tests.compare import collect_sorted_rows
from tests.odd_tables import make_valid_trips
from tripflow.cli import main
from tripflow.cli.commands import REPORTS, VIEWS
from tripflow.plans.catalog import QUERIES
from tripflow.schemas import FLEETS, QUOTE_REQUESTS, ZONES
from tripflow.sources.bronze import monthly_file_name

N_TRIPS = 600


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a directory with three monthly files per fleet, stream inputs, requests and a lake."""
    home = tmp_path_factory.mktemp("home")
    for seed, fleet in enumerate(FLEETS.values()):
        records = [*make_valid_trips(N_TRIPS // 2, seed), trip(fare=0.0)]
        for month in ("2024-01", "2024-02", "2024-03"):
            path = home / "bronze" / monthly_file_name(fleet.name, month)
            write_parquet_file(
                path,
                [row for row in records if row["file_month"] == month],
                fleet.schema,
            )
        write_parquet_file(home / fleet.name / "today.parquet", records, fleet.schema)
    zones = [zone(zone_id, f"Zone {zone_id}") for zone_id in range(1, 9)]
    write_parquet_file(home / "bronze" / "zone_lookup.parquet", zones, ZONES)
    requests = [make_request(1, "Zone 1", "Zone 2"), make_request(2, "Nowhere")]
    write_parquet_file(home / "requests" / "today.parquet", requests, QUOTE_REQUESTS)
    command = f"run --bronze {home}/bronze --lake {home}/lake --trees 2 --depth 3"
    assert main(shlex.split(command), spark) == 0
    return home


@pytest.fixture
def status_of(spark, home, tmp_path):
    """Provide a CLI runner that expands uppercase option placeholders and returns the exit code."""
    options = {
        "BRONZE": f"--bronze={home}/bronze",
        "LAKE": f"--lake={home}/lake",
        "REQUESTS": f"--requests={home}/requests",
        "YELLOW": f"--yellow={home}/yellow",
        "GREEN": f"--green={home}/green",
        "TARGET": f"--target={tmp_path}/target",
        "CHECKPOINT": f"--checkpoint={tmp_path}/checkpoint",
    }
    return lambda command: main(
        [options.get(arg, arg) for arg in shlex.split(command)], spark
    )


@pytest.fixture
def result_of(status_of, tmp_path_factory):
    def run_command(command: str):
        output_path = tmp_path_factory.mktemp("result") / "table"
        assert status_of(f"{command} --output {output_path}") == 0
        return pq.read_table(output_path)

    return run_command


def test_rerun_skips_completed_stages(result_of, home):
    existing_logs = set(home.glob("lake/run_log/*/*"))
    inventory = result_of("run BRONZE LAKE --skip-existing")
    assert ("xgb_fare", N_TRIPS, 1) in collect_sorted_rows(
        inventory, *inventory.column_names[:3]
    )
    assert set(home.glob("lake/run_log/*/*")) == existing_logs


@pytest.mark.parametrize(
    ("line", "n_rows"),
    [
        ("check-bronze BRONZE", 7),
        ("changes BRONZE LAKE --datasets green:2024-01 yellow:2024-03", 2),
        ("rejects BRONZE TARGET --datasets green:2024-01", 1),
        ("balance LAKE TARGET", 6),
        ("check-serving BRONZE LAKE", 4),
        ("predict LAKE TARGET", N_TRIPS),
    ],
)
def test_command_output_has_expected_row_count(result_of, line, n_rows):
    assert result_of(line).num_rows == n_rows


@pytest.mark.parametrize("name", REPORTS)
def test_report_is_not_empty(result_of, name):
    assert result_of(f"report {name} LAKE").num_rows > 0


@pytest.mark.parametrize("view", VIEWS)
def test_quote_view_includes_only_valid_requests(result_of, view):
    quotes = result_of(f"quote BRONZE LAKE REQUESTS --view {view}")
    assert set(quotes["request_id"].to_pylist()) == {1}


@pytest.mark.parametrize("command", ["balance", "predict"])
def test_existing_target_is_not_overwritten(status_of, home, capsys, command):
    original_mtimes = get_parquet_mtimes(home / "lake")
    assert status_of(f"{command} LAKE --target {home}/lake/silver") == 1
    assert (
        "already exists" in capsys.readouterr().err
        and get_parquet_mtimes(home / "lake") == original_mtimes
    )


def test_builds_lake_stage_by_stage(result_of, tmp_path):
    lake_option = f"--lake={tmp_path}/lake"
    assert (
        collect_sorted_rows(
            result_of(f"check-serving BRONZE {lake_option}"), "is_ready"
        ).count((False,))
        == 3
    )
    assert (
        result_of(f"silver BRONZE {lake_option} --datasets yellow:2024-01").num_rows
        == 1
    )
    incremental_options = "--datasets yellow:2024-02 --keep-other-months"
    assert result_of(f"silver BRONZE {lake_option} {incremental_options}").num_rows == 2
    assert result_of(f"gold {lake_option}").num_rows == 3
    totals = result_of(
        f"refresh BRONZE {lake_option} --datasets green:2024-01 --totals"
    )
    n_trips = dict(collect_sorted_rows(totals, "table_name", "n_trips"))
    assert n_trips["silver"] == n_trips["features"] == n_trips["agg_hourly"]
    n_pairs = result_of(f"merge-pairs BRONZE {lake_option}").num_rows
    assert (
        result_of(f"merge-pairs BRONZE {lake_option} --datasets green:2024-02").num_rows
        == n_pairs
    )
    assert result_of(f"tune {lake_option} --depths 1 2 --trees 1").num_rows == 2
    assert result_of(f"grow {lake_option} --depth 1 --step 0.00001").num_rows == 3
    promoted = result_of(f"promote newest_unstaged {lake_option}")
    assert collect_sorted_rows(promoted, "model_version", "stage") == [
        (2, "Production")
    ]
    trained = result_of(f"train {lake_option} --trees 1 --depth 1")
    assert collect_sorted_rows(trained, "model_name", "model_version") == [
        ("xgb_duration", 3),
        ("xgb_fare", 1),
    ]


def test_ask_prints_quote_to_stdout(status_of, capsys):
    assert status_of("ask 'Zone 1' 'Zone 2' --day Sábado --hour 23 BRONZE LAKE") == 0
    assert "cheapest_ids" in capsys.readouterr().out


def test_query_runs_directly_on_monthly_files(result_of, home):
    counts = result_of(f"query trips_by_fleet_month --data {home}/bronze")
    assert sum(counts["n_trips"].to_pylist()) == N_TRIPS


@pytest.mark.parametrize(
    ("line", "n_rows"),
    [
        ("stream-trips features YELLOW", N_TRIPS // 2),
        ("stream-trips silver YELLOW GREEN BRONZE", N_TRIPS),
        ("stream-quotes BRONZE LAKE REQUESTS", 2),
    ],
)
def test_stream_processes_backlog(spark, status_of, tmp_path, line, n_rows):
    assert status_of(f"{line} TARGET CHECKPOINT --until-caught-up") == 0
    assert spark.read.parquet(f"{tmp_path}/target").count() == n_rows


def test_stream_table_reads_streaming_aggregation_output(
    status_of, result_of, tmp_path
):
    assert status_of(f"stream-table settled_rides --table {tmp_path}/target") == 1
    assert (
        status_of(
            "stream-trips settled_rides YELLOW TARGET CHECKPOINT --until-caught-up"
        )
        == 0
    )
    rides = result_of(f"stream-table settled_rides --table {tmp_path}/target")
    assert rides.num_rows == N_TRIPS // 2


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("ask Atlantis 'Zone 2' BRONZE LAKE", "not in the zone list"),
        ("predict LAKE TARGET --models a b", "no Production version of a, b"),
        ("stream-trips error_monitor YELLOW TARGET CHECKPOINT", "needs --lake"),
    ],
)
def test_expected_error_prints_message_and_exits_nonzero(
    status_of, capsys, line, complaint
):
    assert status_of(line) == 1
    assert complaint in capsys.readouterr().err


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(capsys.readouterr().out.splitlines()) >= set(QUERIES)
