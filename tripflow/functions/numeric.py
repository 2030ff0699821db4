"""Numeric helpers that handle invalid values safely, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is neutral if its relative difference from the benchmark is below this tolerance.
NEUTRAL_TOLERANCE = 0.01
# Lower bound on the benchmark's magnitude, so that the absolute tolerance is never zero.
MIN_BENCHMARK = 0.01


def is_finite(col_name: str) -> Column:
    """Return false for +/-infinity and NaN (which Spark orders above infinity); null for null."""
    return F.expr(f"abs({col_name}) < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(col_name), F.col(col_name))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return F.when(denominator == 0, 0.0).otherwise(numerator / denominator)


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip a value to a lower bound. Unlike ``greatest``, this returns null for null or NaN."""
    return F.when(value < lower_bound, lower_bound).when(~F.isnan(value), value)


def to_cents(dollars: Column) -> Column:
    """Round a positive amount half-up to two decimal places without decimal arithmetic."""
    return F.floor(dollars * 100 + 0.5) / 100.0


def round_mean(mean: Column, decimals: int) -> Column:
    """Round a mean half-up for display.

    Means of metered values often fall exactly on a rounding tie. Casting to decimal first removes
    floating-point noise that depends on summation order, keeping the result deterministic.
    """
    return F.round(mean.try_cast("decimal(18, 9)"), decimals).cast("double")


def percent_of(count: Column, total: Column) -> Column:
    """Return a count as a percentage of a total, rounded half-up to two places; 0 if total is 0."""
    percentage = F.try_divide(
        count.cast("decimal(19, 0)") * 100, total.cast("decimal(19, 0)")
    )
    return F.coalesce(F.round(percentage, 2).cast("double"), F.lit(0.0))


def compare_to_benchmark(
    value: Column, benchmark: Column, smallest_benchmark: float = MIN_BENCHMARK
) -> Column:
    """Return 'neutral' if the value is within 1% of the benchmark, otherwise 'up' or 'down'."""
    diff = value - benchmark
    tolerance = NEUTRAL_TOLERANCE * F.greatest(
        F.abs(benchmark), F.lit(smallest_benchmark)
    )
    return (
        F.when(F.abs(diff) < tolerance, "neutral")
        .when(diff > 0, "up")
        .when(diff < 0, "down")
    )


def classify_direction(direction: Column, lower_is_better: bool = True) -> Column:
    """Classify a direction as 'good' or 'bad'; null if it is neutral."""
    good, bad = ("down", "up") if lower_is_better else ("up", "down")
    return F.when(direction == good, "good").when(direction == bad, "bad")
