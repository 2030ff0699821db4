"""Data quality metrics per monthly file: rejection rates, rule failures and data profiling."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.frames.reshape import explode_rows, named
from tripflow.frames.typed import conform_to_schema, require_columns
from tripflow.functions.numeric import percent_of
from tripflow.functions.trips import extract_date
from tripflow.operators.cleaning import DEFAULT_RULES, CleaningRules
from tripflow.schemas import FLEET_MONTH_KEY, Fleet


def cleaning_yield(
    trips: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    by: Sequence[str] = tuple(FLEET_MONTH_KEY),
) -> DataFrame:
    """Compute raw count, clean count and percent removed per ``by`` group (per file by default).

    Runs in a single pass and supports streaming.
    """
    counts = trips.groupBy(*by).agg(
        F.count("*").alias("raw_count"),
        F.count_if(rules.is_clean()).alias("clean_count"),
    )
    return with_removed_pct(counts)


def with_removed_pct(counts: DataFrame) -> DataFrame:
    """Add ``removed_pct``, the percentage decrease from ``raw_count`` to ``clean_count``."""
    raw_count = F.col("raw_count")
    return counts.withColumn(
        "removed_pct", percent_of(raw_count - F.col("clean_count"), raw_count)
    )


def failures_by_rule(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count failing rows per file and cleaning rule.

    ``n_only`` counts rows that fail only that rule and would pass if it were disabled. Rows are
    pre-aggregated by a bitmask of failed rules, leaving at most 128 rows per file.
    """
    failures = rules.failures()
    rule_bits = {name: 1 << index for index, name in enumerate(failures)}
    flags = (
        F.when(failed, rule_bits[name]).otherwise(0)
        for name, failed in failures.items()
    )
    bitmask_counts = trips.groupBy(
        *FLEET_MONTH_KEY, reduce(operator.add, flags).alias("failed")
    ).count()
    exploded_rules = explode_rows(
        {"rule_name": f"'{name}'", "bit": str(bit)} for name, bit in rule_bits.items()
    )
    agg_exprs = named(
        n_raw="sum(count)",
        n_failed="sum(if(failed & bit != 0, count, 0))",
        n_only="sum(if(failed = bit, count, 0))",
    )
    return (
        bitmask_counts.select("*", exploded_rules)
        .groupBy(*FLEET_MONTH_KEY, "rule_name")
        .agg(*agg_exprs)
    )


def pickup_months_per_file(trips: DataFrame) -> DataFrame:
    """Count each file's trips by pickup month.

    ``months_late`` is positive for late-arriving trips and negative for future-dated trips caused
    by clock skew.
    """
    pickup_date = extract_date("pickup_datetime")
    counts = trips.groupBy(
        *FLEET_MONTH_KEY,
        F.year(pickup_date).alias("pickup_year"),
        F.month(pickup_date).alias("month_num"),
    ).agg(F.count("*").alias("n_trips"))
    file_month_index = F.substring("month", 1, 4).cast("int") * 12 + F.substring(
        "month", 6, 2
    ).cast("int")
    pickup_month_index = F.col("pickup_year") * 12 + F.col("month_num")
    file_total = F.sum("n_trips").over(Window.partitionBy(*FLEET_MONTH_KEY))
    return counts.select(
        *FLEET_MONTH_KEY,
        F.format_string("%04d-%02d", "pickup_year", "month_num").alias("pickup_month"),
        (file_month_index - pickup_month_index).alias("months_late"),
        "n_trips",
        (F.col("n_trips") / file_total).alias("file_share"),
    )


def profile_columns(raw_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Compute null count, NaN count and finite min/max per schema column and monthly file.

    Runs in a single pass. Raises if a column in the fleet's schema is missing.
    """
    require_columns(raw_df, fleet.schema, fleet.table)
    column_types = {
        name: dtype for name, dtype in fleet.schema.items() if name != "file_month"
    }
    return (
        conform_to_schema(raw_df, fleet.schema)
        .groupBy(*named(fleet=f"'{fleet.name}'", month="file_month"))
        .agg(
            explode_rows(
                _column_profile(name, dtype) for name, dtype in column_types.items()
            )
        )
    )


def _column_profile(col_name: str, dtype: str) -> dict[str, str]:
    if dtype == "double":
        nan_count_sql = f"count_if(isnan({col_name}))"
        value_sql = f"if(abs({col_name}) < double('inf'), {col_name}, NULL)"
    else:
        nan_count_sql = "0L"
        value_sql = col_name if dtype in ("int", "bigint") else "double(NULL)"
    return {
        "column_name": f"'{col_name}'",
        "n_rows": "count(*)",
        "n_null": f"count(*) - count({col_name})",
        "n_nan": nan_count_sql,
        "min_value": f"double(min({value_sql}))",
        "max_value": f"double(max({value_sql}))",
    }
