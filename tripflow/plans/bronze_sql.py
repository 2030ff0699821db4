"""Reference SQL for the queries in ``tripflow.plans.bronze``."""

from tripflow.plans.common_sql import IS_CLEAN, RAW_CTE, REMOVED_PCT, RULES
from tripflow.schemas import FLEETS

_FAILED_RULE_EXPRS = ", ".join(
    f"if({condition}, NULL, '{name}')" for name, condition in RULES.items()
)
_CHECKED_CTE = f"""{RAW_CTE}, checked AS (
    SELECT *, [name FOR name IN [{_FAILED_RULE_EXPRS}] IF name IS NOT NULL] AS failed FROM raw)"""


def _column_profile_sql(fleet: str, column: str, data_type: str) -> str:
    numeric_expr = (
        f"{column}::DOUBLE"
        if data_type in ("int", "bigint", "double")
        else "NULL::DOUBLE"
    )
    return f"""
    SELECT '{fleet}' AS fleet, file_month AS month, '{column}' AS column_name, count(*) AS n_rows,
           count(*) FILTER ({column} IS NULL) AS n_null,
           count(*) FILTER (isnan({numeric_expr})) AS n_nan,
           min({numeric_expr}) FILTER (isfinite({numeric_expr})) AS min_value,
           max({numeric_expr}) FILTER (isfinite({numeric_expr})) AS max_value
    FROM {fleet}_trips GROUP BY file_month"""


UNION_FLEETS = f"WITH {RAW_CTE} SELECT * FROM raw"

BRONZE_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(fleet.name, column, data_type)
    for fleet in FLEETS.values()
    for column, data_type in fleet.schema.items()
    if column != "file_month"
)

ETL_QUALITY_METRICS = f"""
WITH {RAW_CTE}, counts AS (
    SELECT fleet, month, count(*) AS raw_count, count(*) FILTER ({IS_CLEAN}) AS clean_count
    FROM raw GROUP BY fleet, month)
SELECT *, {REMOVED_PCT} AS removed_pct FROM counts
"""

REJECTIONS_BY_RULE = f"""
WITH {_CHECKED_CTE}
SELECT fleet, month, rule_name, count(*) AS n_raw,
       count(*) FILTER (list_contains(failed, rule_name)) AS n_failed,
       count(*) FILTER (failed = [rule_name]) AS n_only
FROM checked, unnest({list(RULES)}) AS rules(rule_name)
GROUP BY fleet, month, rule_name
"""

QUARANTINE_REJECTED_TRIPS = f"""
WITH {_CHECKED_CTE}
SELECT fleet, month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_distance,
       fare_amount, array_to_string(failed, ',') AS failed_rules
FROM checked WHERE len(failed) > 0
"""

_RECORD_KEY = """fleet, month, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
    trip_distance, abs(fare_amount)"""

RESENT_AND_REVERSED_TRIPS = f"""
WITH {RAW_CTE}, marked AS (
    SELECT *, min(fare_amount) OVER (PARTITION BY {_RECORD_KEY}) < 0 AS reversed,
           row_number() OVER (PARTITION BY {_RECORD_KEY}, fare_amount) > 1 AS resent
    FROM raw)
SELECT fleet, month, count(*) AS n_clean, count(*) FILTER (resent) AS n_resent,
       count(*) FILTER (reversed AND NOT resent) AS n_reversed, sum(fare_amount) AS fare_total,
       sum(if(resent OR reversed, fare_amount, 0)) AS overstated_fare
FROM marked WHERE {IS_CLEAN} GROUP BY fleet, month
"""
