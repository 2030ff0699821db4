"""Approximate quantiles and distinct counts using mergeable sketches.

Each task builds sketches of its own partition, so only one small sketch per group and task is
shuffled, and no task has to hold all of a group's values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.frames.reshape import explode_rows, named
from tripflow.functions.numeric import finite_or_null
from tripflow.functions.trips import extract_date
from tripflow.operators.pairs import MIN_TRIPS
from tripflow.schemas import FLEET_MONTH_KEY, ZONE_PAIR_KEY

MEASURES = ("trip_distance", "fare_amount", "duration_min")
PERCENTS = (1, 25, 50, 75, 99)
TASKS_PER_MERGE = 500


def quantiles_per_file(
    trips: DataFrame,
    measures: Sequence[str] = MEASURES,
    percentiles: Sequence[int] = PERCENTS,
    sketch_size: int = 8192,
    tasks_per_merge: int = TASKS_PER_MERGE,
) -> DataFrame:
    """Estimate quantiles of each measure's finite values per fleet and month using KLL sketches.

    Each quantile is an observed value. Its rank is exact for up to ``sketch_size`` values; beyond
    that, the normalized rank error is within about 0.04% at the default size.

    Sketches are merged in two stages because a single month may be read by 100,000 tasks.
    """
    sketches = explode_rows(
        {
            "measure": f"'{name}'",
            "n_values": f"count({name})",
            "sketch": f"kll_sketch_agg_double({name}, {sketch_size:d})",
        }
        for name in measures
    )
    merge_exprs = named(
        n_values="sum(n_values)", sketch=f"kll_merge_agg_double(sketch, {sketch_size})"
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    quantile_structs = F.arrays_zip(
        F.lit(list(percentiles)).alias("pct"), quantiles.alias("quantile_value")
    )
    return (
        trips.select(
            *FLEET_MONTH_KEY, *(finite_or_null(name).alias(name) for name in measures)
        )
        .withColumn(
            "task_group", F.expr(f"spark_partition_id() div {tasks_per_merge:d}")
        )
        .groupBy(*FLEET_MONTH_KEY, "task_group")
        .agg(sketches)
        .filter("n_values > 0")
        .groupBy(*FLEET_MONTH_KEY, "measure")
        .agg(*merge_exprs)
        .select(*FLEET_MONTH_KEY, "measure", "n_values", F.inline(quantile_structs))
        .select(*FLEET_MONTH_KEY, "measure", "pct", "n_values", "quantile_value")
    )


def duration_percentiles_per_pair(
    trips: DataFrame, min_trips: int = MIN_TRIPS, accuracy: int = 400
) -> DataFrame:
    """Estimate the median and p90 duration per zone pair with at least ``min_trips`` trips."""
    pair_stats = trips.groupBy(*ZONE_PAIR_KEY).agg(
        F.count("*").alias("n_trips"),
        F.percentile_approx("duration_min", [0.5, 0.9], accuracy).alias("minutes"),
    )
    return pair_stats.filter(F.col("n_trips") >= min_trips).selectExpr(
        *ZONE_PAIR_KEY,
        "n_trips",
        "minutes[0] AS p50_duration_min",
        "minutes[1] AS p90_duration_min",
    )


def distinct_pairs_per_period(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Count trips and estimate distinct zone pairs per fleet by day, month and overall ('all').

    Daily sketches are built once, then unioned for the monthly and overall rollups. With 2**14
    HyperLogLog registers, the standard error is 0.8%.
    """
    daily_sketches = trips.groupBy(
        "fleet", extract_date("pickup_datetime").alias("day")
    ).agg(
        F.count("*").alias("n_trips"),
        F.hll_sketch_agg(F.xxhash64(*ZONE_PAIR_KEY), precision).alias("pairs"),
    )
    day = F.col("day").cast("string")
    periods = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("fleet", "period")
        .agg(
            F.sum("n_trips").alias("n_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("approx_pairs"),
        )
    )
