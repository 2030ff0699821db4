"""SQL equivalents of the queries in ``tripflow.plans.silver``."""

from tripflow.plans.common_sql import (
    AFTER_REDELIVERY_CTE,
    CLEAN_CTE,
    IS_CLEAN,
    TRIPS_WITH_ZONES_CTE,
    REDELIVERED_SQL,
)

_TRIP_COLUMNS = (
    "fleet, month, pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount, "
    "duration_min"
)

RAW_TO_SILVER = f"""
WITH {TRIPS_WITH_ZONES_CTE}
SELECT fleet, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       puborough, doborough, puzone, dozone, trip_distance, fare_amount, total_amount,
       passenger_count,
       if(payment_type = floor(payment_type), try_cast(payment_type AS INT), NULL) AS payment_type,
       duration_min, month
FROM named
"""

LOAD_WITH_UNDELIVERED_MONTH = f"""
WITH {CLEAN_CTE}, delivered AS (
    SELECT DISTINCT fleet, month, true AS is_there FROM raw
), listed(load_no, fleet, month) AS (
    SELECT 1, fleet, month FROM delivered
    UNION ALL
    VALUES (2, 'yellow', '2024-01'), (2, 'green', '2042-01'),
           (3, 'yellow', '2024-01'), (3, 'green', '2024-01')
), loads AS (
    SELECT load_no, count(month) AS n_listed, count(month) - count(is_there) AS n_missing,
           n_listed > 0 AND n_missing = 0 AS succeeds
    FROM (VALUES (1), (2), (3)) AS turns(load_no)
    LEFT JOIN listed USING (load_no) LEFT JOIN delivered USING (fleet, month)
    GROUP BY load_no
), in_force AS (
    SELECT *, max(if(succeeds, load_no, NULL)) OVER (ORDER BY load_no) AS stored_by FROM loads
), contents AS (
    SELECT load_no AS stored_by, count(*) AS n_trips, sum(fare_amount) AS fares
    FROM listed JOIN clean USING (fleet, month) GROUP BY load_no
)
SELECT load_no, n_listed, n_missing, 'RUNNING' AS status_midway,
       if(succeeds, 'FINISHED', 'FAILED') AS status, load_no::BIGINT AS n_runs,
       coalesce(n_trips, 0) AS silver_rows, coalesce(fares, 0) AS fare_total
FROM in_force LEFT JOIN contents USING (stored_by)
"""

SILVER_PARTITION_SCAN = f"""
WITH {CLEAN_CTE} SELECT {_TRIP_COLUMNS} FROM clean WHERE fleet = 'yellow' AND month = '2024-01'
"""

SILVER_MONTH_RELOAD = f"WITH {AFTER_REDELIVERY_CTE} SELECT {_TRIP_COLUMNS} FROM clean"

TRIPS_BY_FLEET_MONTH = f"""
WITH {CLEAN_CTE} SELECT fleet, month, count(*) AS n_trips FROM clean GROUP BY fleet, month
"""

STRAY_MONTH_AUDIT = f"""
WITH {CLEAN_CTE}, counts AS (
    SELECT fleet, month, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS n_trips
    FROM clean GROUP BY ALL)
SELECT fleet, month, pickup_month,
       date_diff('month', (pickup_month || '-01')::DATE, (month || '-01')::DATE)::INT
           AS months_late,
       n_trips, n_trips / sum(n_trips) OVER (PARTITION BY fleet, month) AS file_share
FROM counts
"""

BOROUGH_FLOWS = f"""
WITH {TRIPS_WITH_ZONES_CTE}
SELECT fleet, month, puborough, doborough, count(*) AS n_trips, sum(fare_amount) AS fare_total,
       avg(trip_distance) AS avg_distance_miles, avg(duration_min) AS avg_duration_min
FROM named GROUP BY ALL
"""

_RIDE_KEY = "fleet, month, vendorid, pickup_datetime, dropoff_datetime"
_RECORD_KEY = f"{_RIDE_KEY}, pulocationid, dolocationid, trip_distance, fare_amount"
_CHANGE_QUERIES = {
    "n_before": "FROM earlier",
    "n_after": "FROM later",
    "n_unchanged": "FROM earlier INTERSECT ALL FROM later",
    "n_corrected": "FROM gone INTERSECT ALL FROM come",
    "n_withdrawn": "FROM gone EXCEPT ALL FROM come",
    "n_added": "FROM come EXCEPT ALL FROM gone",
}
_CHANGES_UNION_SQL = " UNION ALL ".join(
    f"SELECT fleet, month, '{name}' AS kind FROM ({query})"
    for name, query in _CHANGE_QUERIES.items()
)
_CHANGE_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER (kind = '{name}') AS {name}" for name in _CHANGE_QUERIES
)

REDELIVERY_CHANGES = f"""
WITH {CLEAN_CTE}, earlier AS (
    SELECT {_RECORD_KEY} FROM clean
    WHERE fleet = 'green' AND month IN (SELECT file_month FROM green_redelivery)
), later AS (SELECT {_RECORD_KEY} FROM ({REDELIVERED_SQL}) WHERE {IS_CLEAN}),
gone AS (SELECT {_RIDE_KEY} FROM (FROM earlier EXCEPT ALL FROM later)),
come AS (SELECT {_RIDE_KEY} FROM (FROM later EXCEPT ALL FROM earlier))
SELECT fleet, month, {_CHANGE_COUNT_EXPRS} FROM ({_CHANGES_UNION_SQL}) GROUP BY fleet, month
"""
