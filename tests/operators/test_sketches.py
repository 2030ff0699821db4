"""Test approximate queries against exact ranks and counts."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import run_sql
from tripflow.operators.sketches import MEASURES, PERCENTS, quantiles_per_file
from tripflow.plans import bronze, gold
from tripflow.plans.bronze_sql import UNION_FLEETS
from tripflow.plans.gold_sql import EXACT_DISTINCT_PAIRS, GOLD_FEATURES
from tripflow.schemas import FLEET_MONTH_KEY, ZONE_PAIR_KEY


@pytest.fixture(params=["larger sample", "odd", "idle"])
def data_dir(request, data_root, odd_dir, idle_dir) -> str:
    data_dirs = {
        "larger sample": str(data_root / "sf0.01"),
        "odd": odd_dir,
        "idle": idle_dir,
    }
    return data_dirs[request.param]


def assert_rank(
    values: pd.Series, estimate: float, quantile: float, tolerance: float
) -> None:
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    rank_tolerance = tolerance * len(values) + 1
    assert min_rank <= max_rank, f"{estimate} is not one of the values"
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


def assert_quantiles(quantiles_df, trips_pdf: pd.DataFrame) -> None:
    long_pdf = trips_pdf.melt(FLEET_MONTH_KEY, list(MEASURES), "measure")
    exact = dict(
        list(
            long_pdf[np.isfinite(long_pdf.value)]
            .groupby([*FLEET_MONTH_KEY, "measure"])
            .value
        )
    )
    actual = (
        quantiles_df.toArrow()
        .to_pandas()
        .sort_values("pct")
        .groupby([*FLEET_MONTH_KEY, "measure"])
    )
    assert actual.groups.keys() == exact.keys()
    for key, group in actual:
        assert tuple(group.pct) == PERCENTS and set(group.n_values) == {len(exact[key])}
        assert group.quantile_value.is_monotonic_increasing
        for row in group.itertuples():
            assert_rank(exact[key], row.quantile_value, row.pct / 100, tolerance=0.001)


def test_raw_file_quantiles_are_within_rank_tolerance(spark, data_dir):
    raw_pdf = run_sql(data_dir, UNION_FLEETS).to_pandas()
    assert_quantiles(bronze.approx_trip_quantiles(spark, data_dir), raw_pdf)


def test_two_stage_merge_preserves_accuracy_for_large_month(spark):
    month_df = spark.range(600_000, numPartitions=12).selectExpr(
        "'yellow' AS fleet",
        "'2024-01' AS month",
        "double(id) AS trip_distance",
        "exp(randn(1)) AS fare_amount",
        "if(id < 5, double(id), double('nan')) AS duration_min",
    )
    assert_quantiles(
        quantiles_per_file(month_df, tasks_per_merge=5), month_df.toArrow().to_pandas()
    )


def test_duration_percentiles_are_within_rank_tolerance(spark, data_dir):
    durations_by_pair = (
        run_sql(data_dir, GOLD_FEATURES).to_pandas().groupby(ZONE_PAIR_KEY).duration_min
    )
    exact = {pair: minutes for pair, minutes in durations_by_pair if len(minutes) >= 5}
    actual = gold.approx_pair_duration_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for row in actual:
        minutes = exact[row[:2]]
        assert (
            row.n_trips == len(minutes) and row.p50_duration_min <= row.p90_duration_min
        )
        assert_rank(minutes, row.p50_duration_min, 0.5, tolerance=0.01)
        assert_rank(minutes, row.p90_duration_min, 0.9, tolerance=0.01)


def test_approx_distinct_pairs_are_close_to_exact_counts(spark, data_dir):
    exact = run_sql(data_dir, EXACT_DISTINCT_PAIRS).to_pylist()
    actual = {
        row[:2]: row for row in gold.approx_distinct_pairs(spark, data_dir).collect()
    }
    assert len(actual) == len(exact)
    for expected in exact:
        estimate = actual[expected["fleet"], expected["period"]]
        assert estimate.n_trips == expected["n_trips"]
        assert estimate.approx_pairs == pytest.approx(
            expected["n_pairs"], rel=0.05, abs=3
        )
