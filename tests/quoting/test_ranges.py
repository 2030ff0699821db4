import numpy as np
import pytest

from tests.compare import assert_tables_equal, run_sql
from tripflow.plans.quotes import quote_ranges
from tripflow.plans.quotes_sql import QUOTES_BY_KIND, TRIPS_AGAINST_QUOTES


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "idle_dir"])
def test_range_bounds_match_p10_and_p90_of_trips_in_same_segment(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    ranges = quote_ranges(spark, data_dir).toArrow()
    quotes = run_sql(data_dir, QUOTES_BY_KIND)
    expected_quotes = quotes.drop_columns("fleet_int")
    assert_tables_equal(ranges.select(expected_quotes.column_names), expected_quotes)

    trips_pdf = run_sql(data_dir, TRIPS_AGAINST_QUOTES).to_pandas()
    fleet_by_request = dict(
        zip(quotes["request_id"].to_pylist(), quotes["fleet_int"].to_pylist())
    )
    for row in ranges.to_pylist():
        is_same_fleet = trips_pdf.fleet_int == fleet_by_request[row["request_id"]]
        segment_pdf = trips_pdf[
            is_same_fleet & (trips_pdf.dist_estimated == row["dist_estimated"])
        ]
        assert row["n_trips"] == len(segment_pdf)
        for target, prediction in (
            ("fare", row["fare"]),
            ("duration", row["duration_min"]),
        ):
            ratios = np.sort(segment_pdf[f"{target}_ratio"])
            for bound, quantile in (
                (row[f"{target}_low"], 0.1),
                (row[f"{target}_high"], 0.9),
            ):
                if not len(ratios):
                    assert bound is None
                    continue
                ranks = (
                    np.flatnonzero(
                        np.isclose(ratios, bound / prediction, rtol=1e-9, atol=0)
                    )
                    + 1
                )
                assert (
                    np.abs(ranks - quantile * len(ratios)).min()
                    <= 0.001 * len(ratios) + 1
                )
