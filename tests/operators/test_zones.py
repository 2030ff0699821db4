from tests.builders import make_df, zone
from tests.compare import assert_rows_equal
from tripflow.operators.zones import index_by_name, list_boroughs
from tripflow.schemas import ZONES


def test_duplicate_name_resolves_to_max_id_and_borough_of_min_id(spark):
    zones = [
        zone(7, "Twin", "South"),
        zone(3, "Twin", None),
        zone(5, "twin"),
        zone(9, None),
    ]
    index_df = index_by_name(make_df(spark, zones, ZONES))
    assert_rows_equal(index_df, [("Twin", 7, None, 2), ("twin", 5, "North", 1)])


def test_list_boroughs_sorts_by_code_point_and_excludes_missing_values(spark):
    names = ["a", "🚕", "Ü", "Z", "ﬁ", "Z", "N/A", "n/a", "", None]
    zones_df = make_df(
        spark, [zone(zone_id, "Any", name) for zone_id, name in enumerate(names)], ZONES
    )
    expected_order = ["Z", "a", "n/a", "Ü", "ﬁ", "🚕"]
    assert_rows_equal(list_boroughs(zones_df), list(zip(expected_order, range(1, 7))))
