import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import make_df, zone
from tests.compare import assert_rows_equal
from tripflow.schemas import ZONES
from tripflow.sources.zone_csv import read_zone_csv, write_zone_csv

HEADER = "locationid,borough,zone,service_zone\n"

# Synthetic strings that CSV parsers often mishandle.
EDGE_CASE_NAMES = [
    "a,b",
    '"quoted"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "  padded ",
    " ",
    "line\nbreak",
    "windows\r\nbreak",
    "return\r",
    "\ttab",
    "#comment",
    "null",
    "N/A",
    "Ünïcode 🚕",
    "\N{BYTE ORDER MARK}mark",
    None,
]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    zones = [
        zone(zone_id, name, name) for zone_id, name in enumerate([*EDGE_CASE_NAMES, ""])
    ]
    path = str(tmp_path / "zones.csv")
    write_zone_csv(make_df(spark, zones, ZONES), path)
    expected = [
        (zone_id, name, name, "Town")
        for zone_id, name in enumerate([*EDGE_CASE_NAMES, None])
    ]
    assert_rows_equal(read_zone_csv(spark, path), expected)


def test_placeholders_become_null_only_when_configured(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(HEADER + "264,Unknown,N/A,N/A\n")
    assert_rows_equal(read_zone_csv(spark, str(path)), [(264, "Unknown", "N/A", "N/A")])
    assert_rows_equal(
        read_zone_csv(spark, str(path), missing=["N/A"]), [(264, "Unknown", None, None)]
    )


@pytest.mark.parametrize(
    "content",
    ["locationid,zone,borough,service_zone\n1,a,b,c\n", HEADER + "one,a,b,c\n"],
)
def test_read_fails_on_swapped_columns_or_invalid_id(spark, tmp_path, content):
    path = tmp_path / "zones.csv"
    path.write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_zone_csv(spark, str(path)).collect()
