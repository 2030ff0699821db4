from pathlib import Path

import pytest

from tests.builders import trip, write_parquet_file, zone
from tests.compare import assert_rows_equal
from tripflow.errors import MissingInputError, SchemaError
from tripflow.schemas import GREEN, YELLOW, ZONES
from tripflow.sources.bronze import BronzeFolder, monthly_file_name

SOURCE_FILE_SCHEMA = {
    name: dtype for name, dtype in YELLOW.schema.items() if name != "file_month"
}
ZONE_LOOKUP_CSV = (
    'LocationID,Borough,Zone,service_zone\n1,North,"Two\nlines",Town\n2,N/A,Market,\n'
)


def write_monthly_file(
    directory: Path, month: str, records: list[dict], schema=SOURCE_FILE_SCHEMA
) -> Path:
    return Path(
        write_parquet_file(
            directory / monthly_file_name("yellow", month), records, schema
        )
    )


def test_normalizes_schema_drift_across_files(spark, tmp_path):
    retyped_schema = {
        **SOURCE_FILE_SCHEMA,
        "vendorid": "bigint",
        "pulocationid": "int",
        "ratecodeid": "double",
    }
    del retyped_schema["airport_fee"]
    legacy_schema = {
        "REMARK": "string",
        **{name.upper(): dtype for name, dtype in reversed(retyped_schema.items())},
    }
    record = trip(vendorid=2, ratecodeid=99, airport_fee=1.75)
    write_monthly_file(
        tmp_path,
        "2019-01",
        [{name.upper(): value for name, value in record.items()}],
        legacy_schema,
    )
    write_monthly_file(tmp_path, "2024-02", [record])

    yellow_df = BronzeFolder(spark, str(tmp_path)).trips()["yellow"]
    assert yellow_df.dtypes == list(YELLOW.schema.items())
    assert_rows_equal(
        yellow_df.select(
            "file_month", "vendorid", "pulocationid", "ratecodeid", "airport_fee"
        ),
        [("2019-01", 2, 1, 99, None), ("2024-02", 2, 1, 99, 1.75)],
    )


def test_monthly_file_overrides_same_month_in_fleet_table(spark, tmp_path):
    existing_records = [
        trip(fare=1.0, month=month) for month in ("2024-01", "2024-02", "2024-03")
    ]
    write_parquet_file(
        tmp_path / "yellow_trips.parquet", existing_records, YELLOW.schema
    )
    write_parquet_file(tmp_path / "green_trips.parquet", existing_records, GREEN.schema)
    write_monthly_file(tmp_path, "2024-02", [trip(fare=2.0)])
    bronze = BronzeFolder(spark, str(tmp_path))

    all_months_df = bronze.trips()["yellow"].select("file_month", "fare_amount")
    assert_rows_equal(
        all_months_df, [("2024-01", 1.0), ("2024-02", 2.0), ("2024-03", 1.0)]
    )
    selected_trips = bronze.trips([("yellow", "2024-02"), ("yellow", "2024-03")])
    assert list(selected_trips) == ["yellow"]
    assert_rows_equal(
        selected_trips["yellow"].select("file_month"), [("2024-02",), ("2024-03",)]
    )


@pytest.mark.parametrize(
    ("dataset", "complaint"),
    [
        (("yellow", "2030-01"), "yellow_tripdata_2030-01"),
        (("blue", "2024-01"), "unknown fleets"),
    ],
)
def test_missing_dataset_raises(spark, tmp_path, dataset, complaint):
    write_monthly_file(tmp_path, "2024-01", [trip()])
    with pytest.raises(MissingInputError, match=complaint):
        BronzeFolder(spark, str(tmp_path)).trips([dataset])


def test_wrong_fleet_schema_raises_instead_of_dropping_rows(spark, tmp_path):
    write_monthly_file(tmp_path, "2024-01", [trip()], GREEN.schema)
    with pytest.raises(SchemaError, match="tpep_pickup_datetime"):
        BronzeFolder(spark, str(tmp_path)).trips()


def test_report_lists_row_counts_and_file_sizes(spark, tmp_path):
    populated_path = write_monthly_file(tmp_path, "2024-01", [trip()] * 3)
    empty_path = write_monthly_file(tmp_path, "2024-02", [])
    zone_lookup_path = tmp_path / "city_zone_lookup.csv"
    zone_lookup_path.write_text(ZONE_LOOKUP_CSV)
    (tmp_path / "notes.txt").write_text("not a dataset")
    expected = [
        (populated_path, "parquet", 3),
        (empty_path, "parquet", 0),
        (zone_lookup_path, "csv", 2),
    ]
    bronze = BronzeFolder(spark, str(tmp_path))
    assert_rows_equal(
        bronze.report(),
        [
            (path.name, file_format, n_rows, path.stat().st_size / 2**20)
            for path, file_format, n_rows in expected
        ],
    )
    assert_rows_equal(
        bronze.zones(), [(1, "North", "Two\nlines", "Town"), (2, "N/A", "Market", None)]
    )


def test_report_requires_trip_files_and_zone_lookup(spark, tmp_path):
    write_monthly_file(tmp_path / "only_trips", "2024-01", [trip()])
    write_parquet_file(
        tmp_path / "only_zones" / "zone_lookup.parquet", [zone(1, "Harbour")], ZONES
    )
    expected_errors = {
        "only_trips": "no zone list",
        "only_zones": "no trip files",
        "absent": "no trip",
    }
    for directory, message in expected_errors.items():
        with pytest.raises(MissingInputError, match=message):
            BronzeFolder(spark, str(tmp_path / directory)).report()
