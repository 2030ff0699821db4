"""Batch SQL equivalents of the final output of the queries in ``tripflow.plans.streams``."""

from tripflow.plans.bronze_sql import ETL_QUALITY_METRICS
from tripflow.plans.common_sql import (
    TRIPS_WITH_ZONES_CTE,
    QUOTE_ERRORS,
    SCENARIOS_CTE,
    YELLOW_ONLY_CTE,
    scored,
)
from tripflow.plans.gold_sql import GOLD_HOURLY_KPIS

# The columns of ``stream_hot_folder_to_gold``, excluding the processing timestamp.
STREAMED_FEATURES = f"""
WITH {YELLOW_ONLY_CTE}
SELECT fleet, pulocationid, dolocationid, trip_distance, fare_amount, duration_min, hour,
       day_of_week, month_num, is_weekend, fleet_int, pickup_datetime
FROM clean
"""

STREAM_BOTH_FLEETS_TO_SILVER = f"""
WITH {TRIPS_WITH_ZONES_CTE}
SELECT fleet, month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       puborough, doborough, puzone, dozone, trip_distance, fare_amount, duration_min
FROM named
"""

STREAM_HOURLY_KPIS = GOLD_HOURLY_KPIS

STREAM_QUALITY_COUNTS = f"""
SELECT * EXCLUDE (fleet) FROM ({ETL_QUALITY_METRICS}) WHERE fleet = 'yellow'
"""

STREAM_PAIR_MEANS_UPSERT = f"WITH {YELLOW_ONLY_CTE} SELECT * FROM means"

STREAM_ZONE_DEMAND_WINDOWS = f"""
WITH {YELLOW_ONLY_CTE}
SELECT pulocationid, date_trunc('hour', pickup_datetime) AS window_start,
       date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_trips, sum(fare_amount) AS fare_total
FROM clean GROUP BY ALL
"""

_RIDE_KEY = (
    "pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_distance"
)

STREAM_SETTLED_RIDES = f"""
WITH {YELLOW_ONLY_CTE}, rides AS (
    SELECT vendorid, {_RIDE_KEY}, fare_amount, count(*) AS n_records FROM clean GROUP BY ALL
), standing AS (
    SELECT vendorid, {_RIDE_KEY}, fare_amount FROM rides
    EXCEPT SELECT vendorid, {_RIDE_KEY}, -fare_amount FROM raw
)
SELECT rides.* FROM rides JOIN standing USING ({_RIDE_KEY}, fare_amount)
WHERE rides.vendorid IS NOT DISTINCT FROM standing.vendorid
"""

STREAM_PREDICTION_ERROR_MONITOR = f"""
WITH RECURSIVE {YELLOW_ONLY_CTE}, {scored("clean")}
SELECT pickup_datetime::DATE AS pickup_date, {QUOTE_ERRORS} FROM scored GROUP BY ALL
"""

STREAM_TRIP_QUOTES = f"""
WITH RECURSIVE {SCENARIOS_CTE}, {scored("scenarios")}
SELECT request_id, requested_at, predicted_fare IS NOT NULL AS answered, trip_distance,
       predicted_fare AS fare, predicted_duration_min AS duration_min
FROM quote_requests LEFT JOIN scored USING (request_id)
"""
