"""Reference SQL for the queries in ``tripflow.plans.gold``."""

from tripflow.plans.common_sql import (
    AFTER_REDELIVERY_CTE,
    CLEAN_CTE,
    FEATURES,
    MEANS_CTE,
)

_TOTALS = """
    count(*) AS n_trips, coalesce(sum(fare_amount), 0) AS fare_total,
    coalesce(sum(trip_distance), 0) AS miles_total, coalesce(sum(duration_min), 0) AS minutes_total
"""

_GOLD_TOTALS = f"""
SELECT 'features' AS table_name, count(*) AS n_rows, {_TOTALS} FROM clean
UNION ALL
SELECT 'dist_media', (SELECT count(*) FROM means), {_TOTALS}
FROM clean SEMI JOIN means USING (pulocationid, dolocationid)
UNION ALL
SELECT 'agg_hourly', count(DISTINCT (fleet, hour)), {_TOTALS} FROM clean
"""

SILVER_TO_GOLD = f"WITH {MEANS_CTE} {_GOLD_TOTALS}"

LAKEHOUSE_MONTHLY_REFRESH = " UNION ALL ".join(
    f"""
    SELECT '{phase}' AS phase, * FROM (
        WITH {ctes} {_GOLD_TOTALS} UNION ALL SELECT 'silver', count(*), {_TOTALS} FROM clean)"""
    for phase, ctes in (("before", MEANS_CTE), ("after", AFTER_REDELIVERY_CTE))
)

GOLD_FEATURES = (
    f"WITH {CLEAN_CTE} SELECT {FEATURES}, fare_amount, duration_min FROM clean"
)

GOLD_PAIR_MEANS = f"WITH {MEANS_CTE} SELECT * FROM means"

GOLD_HOURLY_KPIS = f"""
WITH {CLEAN_CTE}
SELECT fleet, hour, avg(fare_amount) AS avg_fare, avg(duration_min) AS avg_duration_min,
       avg(trip_distance) AS avg_distance_miles,
       avg(fare_amount / (trip_distance * 1.60934)) AS avg_usd_per_km, count(*) AS n_trips
FROM clean GROUP BY fleet, hour
"""

PAIR_MEANS_INCREMENTAL_MERGE = f"WITH {AFTER_REDELIVERY_CTE} SELECT * FROM means"

DESCRIBE_GOLD_FEATURES = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS n_values, avg({column}) AS mean_value,
           stddev_samp({column}) AS stddev_value, min({column}) AS min_value, max({column}) AS max_value
    FROM clean""" for column in ("fare_amount", "duration_min", "trip_distance"))

TOP_PAIRS = f"""
WITH {MEANS_CTE}
SELECT row_number() OVER (ORDER BY n_trips DESC, pulocationid, dolocationid)::INT AS place, *
FROM means QUALIFY place <= 10
"""

PER_KM_RATIOS = f"""
WITH {CLEAN_CTE}
SELECT fleet, pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount, duration_min,
       fare_amount / (trip_distance * 1.60934) AS usd_per_km,
       duration_min / (trip_distance * 1.60934) AS min_per_km
FROM clean
"""

WEEKDAY_HOUR_PROFILE = f"""
WITH {CLEAN_CTE}, hours AS (
    SELECT fleet, day_of_week, hour, count(*) AS n_trips,
           avg(fare_amount / (trip_distance * 1.60934)) AS avg_usd_per_km,
           avg(duration_min / (trip_distance * 1.60934)) AS avg_min_per_km
    FROM clean GROUP BY ALL
), with_day AS (
    SELECT *, avg(avg_min_per_km) OVER (PARTITION BY fleet, day_of_week) AS day_min_per_km
    FROM hours)
SELECT *, CASE WHEN abs(avg_min_per_km - day_min_per_km) < 0.01 * day_min_per_km THEN 'neutral'
               WHEN avg_min_per_km > day_min_per_km THEN 'up' ELSE 'down' END AS direction
FROM with_day
"""

# The exact counts that ``approx_distinct_pairs`` estimates.
EXACT_DISTINCT_PAIRS = f"""
WITH {CLEAN_CTE}, periods AS (
    SELECT *, unnest([strftime(pickup_datetime, '%Y-%m-%d'), strftime(pickup_datetime, '%Y-%m'),
                      'all']) AS period
    FROM clean)
SELECT fleet, period, count(*) AS n_trips, count(DISTINCT (pulocationid, dolocationid)) AS n_pairs
FROM periods GROUP BY fleet, period
"""
