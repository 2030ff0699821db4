from pyspark.sql import functions as F

from tests.builders import INF, NAN, columns
from tests.compare import collect_column
from tripflow.functions import numeric


def test_non_finite_values_become_null(spark):
    df = columns(spark, x=[-1.5, NAN, INF, -INF, None])
    assert collect_column(df, numeric.finite_or_null("x")) == [
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_clip_lower_returns_null_for_missing_values(spark):
    df = columns(spark, x=[2.99, 3.0, 40.0, NAN, None])
    assert collect_column(df, numeric.clip_lower(F.col("x"), 3.0)) == [
        3.0,
        3.0,
        40.0,
        None,
        None,
    ]


def test_division_by_zero_returns_zero(spark):
    df = columns(spark, x=[6.0, 6.0], y=[4.0, 0.0])
    assert collect_column(df, numeric.divide_or_zero(F.col("x"), F.col("y"))) == [
        1.5,
        0.0,
    ]


def test_to_cents_rounds_half_up(spark):
    df = columns(spark, x=[3.125, 3.124, 3.0, 19.999])
    assert collect_column(df, numeric.to_cents(F.col("x"))) == [3.13, 3.12, 3.0, 20.0]


def test_round_mean_ignores_summation_error_at_midpoint(spark):
    df = columns(spark, x=[2.345 - 1e-15, 2.345 + 1e-15, 2.3449])
    assert collect_column(df, numeric.round_mean(F.col("x"), 2)) == [2.35, 2.35, 2.34]


def test_percent_of_is_exact_for_midpoints_and_large_counts(spark):
    df = columns(spark, x=[23, 201, 0, 10**17], y=[160, 20_000, 0, 3 * 10**17])
    assert collect_column(df, numeric.percent_of(F.col("x"), F.col("y"))) == [
        14.38,
        1.01,
        0.0,
        33.33,
    ]


def test_difference_of_exactly_one_percent_is_not_neutral(spark):
    df = columns(
        spark, x=[100.99, 101.0, 99.0, 0.00005, 0.5], y=[100.0, 100.0, 100.0, 0.0, 0.0]
    )
    direction = numeric.compare_to_benchmark(F.col("x"), F.col("y"))
    assert collect_column(df, direction) == ["neutral", "up", "down", "neutral", "up"]


def test_classify_direction_depends_on_whether_lower_is_better(spark):
    df = columns(spark, x=["up", "down", "neutral"])
    assert collect_column(df, numeric.classify_direction(F.col("x"))) == [
        "bad",
        "good",
        None,
    ]
    assert collect_column(df, numeric.classify_direction(F.col("x"), False)) == [
        "good",
        "bad",
        None,
    ]
