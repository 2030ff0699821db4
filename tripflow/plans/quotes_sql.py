"""SQL equivalents of the queries in ``tripflow.plans.quotes``."""

from tripflow.plans.common_sql import DAYS, FARE_MODEL, MEANS_CTE, SCENARIOS_CTE, scored
from tripflow.plans.geography_sql import CANDIDATES_CTE

_PRESET_DAY = "2 AS day_of_week, 1 AS month_num, 0 AS is_weekend, 1 AS fleet_int"

_BY_HOUR_CTE = f"""{SCENARIOS_CTE}, hours AS (
    SELECT scenarios.* REPLACE (h::INT AS hour), h = hour AS is_requested
    FROM scenarios, range(24) AS clock(h)
), {scored("hours")}"""


def _ranked_cte(partition_keys: str) -> str:
    """Build the ``ranked`` CTE: the five cheapest and five most expensive ``offers`` per key."""
    return f"""{scored("offers", FARE_MODEL)}, ranked AS (
    SELECT *, round(predicted_fare, 2) AS fare,
           row_number() OVER (PARTITION BY {partition_keys}, side
                              ORDER BY factor * round(predicted_fare, 2), dolocationid)::INT
               AS place
    FROM scored, (VALUES ('cheapest', 1), ('priciest', -1)) AS sides(side, factor)
    QUALIFY place <= 5)"""


SERVING_READINESS_CHECK = f"""
WITH {MEANS_CTE}, checks AS (
    SELECT 'table' AS kind, 'dist_media' AS item, count(*) AS n_found FROM means
    UNION ALL
    SELECT 'table', 'zone_lookup', count(*) FROM zone_lookup
    UNION ALL
    SELECT 'model', model_name, count(*) FILTER (stage = 'Production')
    FROM model_versions
    FULL JOIN (VALUES ('xgb_fare'), ('xgb_duration')) AS needed(model_name) USING (model_name)
    GROUP BY ALL)
SELECT *, n_found >= 1 AS is_ready FROM checks
"""

REQUEST_SCENARIOS = f"""
WITH {SCENARIOS_CTE}
SELECT request_id, pulocationid, dolocationid, trip_distance, dist_estimated, hour, day_of_week,
       month_num, is_weekend, fleet_int
FROM scenarios
"""

UNANSWERABLE_REQUESTS = f"""
WITH offered AS (SELECT list(zone) AS zones FROM zone_lookup), fields AS (
    SELECT request_id,
           unnest(['origin_zone', 'destination_zone', 'pickup_hour', 'day_name', 'month_num',
                   'fleet_name']) AS field_name,
           unnest([origin_zone, destination_zone, pickup_hour::VARCHAR, day_name,
                   month_num::VARCHAR, fleet_name]) IS NULL AS missing,
           unnest([list_contains(zones, origin_zone), list_contains(zones, destination_zone),
                   pickup_hour BETWEEN 0 AND 23, list_contains({DAYS}, day_name),
                   month_num BETWEEN 1 AND 12, fleet_name IN ('Yellow', 'Green')]) IS NOT TRUE
               AS unusable
    FROM quote_requests, offered
), counted AS (SELECT *, count_if(unusable) OVER (PARTITION BY request_id) AS n FROM fields)
SELECT field_name, count(request_id) AS n_requests, count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (unusable AND NOT missing) AS n_unknown,
       count(*) FILTER (unusable AND n = 1) AS n_only
FROM unnest(['origin_zone', 'destination_zone', 'pickup_hour', 'day_name', 'month_num',
             'fleet_name']) AS form(field_name)
LEFT JOIN counted USING (field_name)
GROUP BY field_name
"""

DEFAULT_DISTANCE_COVERAGE = f"""
WITH {SCENARIOS_CTE}
SELECT pulocationid, origin_zone AS zone, count(*) AS n_requests,
       count(*) FILTER (dist_estimated) AS n_estimated,
       avg(dist_estimated::INT) AS estimated_share,
       count(DISTINCT dolocationid) FILTER (dist_estimated) AS n_missing_pairs
FROM scenarios GROUP BY pulocationid, origin_zone
"""

TRIP_QUOTES = f"""
WITH RECURSIVE {SCENARIOS_CTE}, {scored("scenarios")}
SELECT request_id, pulocationid, dolocationid, origin_borough, destination_borough,
       ['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic']
           [month_num] AS month_label,
       trip_distance * 1.60934 AS dist_km, dist_estimated,
       predicted_fare AS fare, predicted_duration_min AS duration_min,
       fare / dist_km AS usd_per_km, dist_km / (duration_min / 60) AS speed_kmh
FROM scored
"""

# Inputs to ``quote_ranges``: the quotes, and the ratios whose approximate quantiles scale them.
QUOTES_BY_KIND = f"""
WITH RECURSIVE {SCENARIOS_CTE}, {scored("scenarios")}
SELECT request_id, fleet_int, dist_estimated, predicted_fare AS fare,
       predicted_duration_min AS duration_min
FROM scored
"""

TRIPS_AGAINST_QUOTES = f"""
WITH RECURSIVE {MEANS_CTE}, as_quoted AS (
    SELECT clean.* REPLACE (coalesce(dist_media_miles, 5) AS trip_distance),
           dist_media_miles IS NULL AS dist_estimated
    FROM clean LEFT JOIN means USING (pulocationid, dolocationid)
), {scored("as_quoted")}
SELECT fleet_int, dist_estimated, fare_amount / predicted_fare AS fare_ratio,
       duration_min / predicted_duration_min AS duration_ratio
FROM scored
"""

RETURN_TRIP_QUOTES = f"""
WITH RECURSIVE {SCENARIOS_CTE}, both_ways AS (
    SELECT *, false AS is_return FROM scenarios
    UNION ALL
    SELECT s.* REPLACE (s.dolocationid AS pulocationid, s.pulocationid AS dolocationid,
                        coalesce(dist_media_miles, 5) AS trip_distance,
                        dist_media_miles IS NULL AS dist_estimated), true
    FROM scenarios s
    LEFT JOIN means m ON m.pulocationid = s.dolocationid AND m.dolocationid = s.pulocationid
), {scored("both_ways")}
SELECT request_id, o.pulocationid, o.dolocationid, o.trip_distance, o.dist_estimated,
       o.predicted_fare AS fare, o.predicted_duration_min AS duration_min,
       r.trip_distance AS return_trip_distance, r.dist_estimated AS return_dist_estimated,
       r.predicted_fare AS return_fare, r.predicted_duration_min AS return_duration_min
FROM scored o JOIN scored r USING (request_id) WHERE r.is_return AND NOT o.is_return
"""

WHATIF_BY_HOUR = f"""
WITH RECURSIVE {_BY_HOUR_CTE}
SELECT request_id, hour, predicted_fare AS fare, predicted_duration_min AS duration_min,
       is_requested
FROM scored
"""

WHATIF_BY_WEEKDAY = f"""
WITH RECURSIVE {SCENARIOS_CTE}, days AS (
    SELECT scenarios.* REPLACE (d::INT AS day_of_week, (d IN (1, 7))::INT AS is_weekend),
           d = day_of_week AS is_requested
    FROM scenarios, range(1, 8) AS week(d)
), {scored("days")}
SELECT request_id, day_of_week,
       ['Dom', 'Lun', 'Mar', 'Mié', 'Jue', 'Vie', 'Sáb'][day_of_week] AS day_label, is_weekend,
       predicted_fare AS fare, predicted_duration_min AS duration_min, is_requested
FROM scored
"""

QUOTE_VS_DAILY_AVERAGE = f"""
WITH RECURSIVE {_BY_HOUR_CTE}, measures AS (
    SELECT request_id, is_requested, unnest(['fare', 'duration']) AS measure,
           unnest([predicted_fare, predicted_duration_min]) AS amount
    FROM scored
), days AS (
    SELECT request_id, measure, max(amount) FILTER (is_requested) AS predicted,
           avg(amount) AS daily_avg
    FROM measures GROUP BY request_id, measure
), gaps AS (
    SELECT *, if(abs(predicted - daily_avg) < 0.01 * greatest(abs(daily_avg), 0.01),
                 NULL, predicted - daily_avg) AS diff
    FROM days)
SELECT request_id, measure, predicted, daily_avg,
       CASE WHEN diff > 0 THEN 'up' WHEN diff < 0 THEN 'down' ELSE 'neutral' END AS direction,
       diff, 100 * diff / daily_avg AS pct,
       CASE WHEN diff > 0 THEN 'bad' WHEN diff < 0 THEN 'good' END AS verdict
FROM gaps
"""

CHEAPEST_HOUR_PER_PAIR = f"""
WITH RECURSIVE {MEANS_CTE}, hours AS (
    SELECT pulocationid, dolocationid, dist_media_miles AS trip_distance, h::INT AS hour,
           {_PRESET_DAY}
    FROM means, range(24) AS clock(h)
), {scored("hours", FARE_MODEL)}, shown AS (SELECT *, round(predicted_fare, 2) AS fare FROM scored)
SELECT pulocationid, dolocationid, avg(predicted_fare) AS avg_fare,
       first(hour ORDER BY fare, hour) AS cheapest_hour, min(fare) AS cheapest_fare,
       first(hour ORDER BY fare DESC, hour) AS priciest_hour, max(fare) AS priciest_fare
FROM shown GROUP BY pulocationid, dolocationid
"""

TOP_DESTINATIONS_PER_REQUEST = f"""
WITH RECURSIVE {SCENARIOS_CTE}, offers AS (
    SELECT request_id, s.pulocationid, z.locationid AS dolocationid, z.zone, z.borough,
           coalesce(dist_media_miles, 5) AS trip_distance,
           hour, day_of_week, month_num, is_weekend, fleet_int
    FROM scenarios s JOIN zone_lookup z ON z.locationid <> s.pulocationid
    LEFT JOIN means ON means.pulocationid = s.pulocationid AND means.dolocationid = z.locationid
    WHERE borough_filter IS NULL OR borough_filter IN ('All boroughs', z.borough)
), {_ranked_cte("request_id")}
SELECT request_id, side, place, dolocationid, zone, borough, trip_distance,
       round(trip_distance::DECIMAL(18, 9), 2)::DOUBLE AS dist_mi, fare
FROM ranked
"""

TOP_DESTINATIONS_ALL_ORIGINS = f"""
WITH RECURSIVE {CANDIDATES_CTE}, offers AS (SELECT *, 8 AS hour, {_PRESET_DAY} FROM candidates),
{_ranked_cte("pulocationid")}
SELECT pulocationid, side, place, dolocationid, substring(zone, 1, 28) AS zone_label, fare,
       printf('$%.2f', fare) AS fare_label,
       max(fare) OVER (PARTITION BY pulocationid, side) AS max_fare
FROM ranked
"""

TOP_DESTINATIONS_BY_BOROUGH = f"""
WITH RECURSIVE {CANDIDATES_CTE}, offers AS (
    SELECT *, 8 AS hour, {_PRESET_DAY} FROM candidates WHERE borough NOT IN ('', 'N/A')
), {_ranked_cte("pulocationid, borough")}
SELECT pulocationid, borough, side, place, dolocationid, fare FROM ranked
"""

QUOTE_PAGE_DATA = f"""
SELECT request_id, fare, duration_min, hourly_fares, hourly_durations, weekday_fares,
       coalesce(cheapest_ids, []) AS cheapest_ids, coalesce(priciest_ids, []) AS priciest_ids
FROM ({TRIP_QUOTES})
JOIN (SELECT request_id, list(fare ORDER BY hour) AS hourly_fares,
             list(duration_min ORDER BY hour) AS hourly_durations
      FROM ({WHATIF_BY_HOUR}) GROUP BY request_id) USING (request_id)
JOIN (SELECT request_id, list(fare ORDER BY day_of_week = 1, day_of_week) AS weekday_fares
      FROM ({WHATIF_BY_WEEKDAY}) GROUP BY request_id) USING (request_id)
LEFT JOIN (SELECT request_id,
                  list(dolocationid ORDER BY place) FILTER (side = 'cheapest') AS cheapest_ids,
                  list(dolocationid ORDER BY place) FILTER (side = 'priciest') AS priciest_ids
           FROM ({TOP_DESTINATIONS_PER_REQUEST}) GROUP BY request_id) USING (request_id)
"""
