"""Reference SQL for the queries in ``tripflow.plans.geography``."""

from tripflow.plans.common_sql import MEANS_CTE, ZONE_NAMES_CTE

_HAVERSINE_CTE = """terms AS (
    SELECT *, CASE WHEN isfinite(pickup_latitude) AND isfinite(pickup_longitude)
                    AND isfinite(dropoff_latitude) AND isfinite(dropoff_longitude)
              THEN least(1, greatest(0,
                   pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
                   + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                   * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2))) END AS term
    FROM gps_trips
), straight AS (SELECT *, 2 * 3958.8 * asin(sqrt(term)) AS straight_miles FROM terms)"""

CANDIDATES_CTE = f"""{MEANS_CTE}, candidates AS (
    SELECT o.locationid AS pulocationid, d.locationid AS dolocationid, d.zone, d.borough,
           coalesce(dist_media_miles, 5) AS trip_distance,
           coalesce(dist_media_miles, 5) * 1.60934 AS dist_km,
           dist_media_miles IS NULL AS dist_estimated
    FROM zone_lookup o JOIN zone_lookup d ON o.locationid <> d.locationid
    LEFT JOIN means ON means.pulocationid = o.locationid AND means.dolocationid = d.locationid)"""

BOROUGH_LIST = """
SELECT borough, row_number() OVER (ORDER BY borough)::INT AS place
FROM zone_lookup WHERE borough NOT IN ('', 'N/A') GROUP BY borough
"""

ZONE_NAME_INDEX = f"WITH {ZONE_NAMES_CTE} SELECT * FROM zone_names"

DESTINATION_CANDIDATES = f"WITH {CANDIDATES_CTE} SELECT * FROM candidates"

SHORTEST_ROUTE_DISTANCES = f"""
WITH RECURSIVE {MEANS_CTE}, routes(pulocationid, dolocationid, route_miles)
USING KEY (pulocationid, dolocationid) AS (
    SELECT pulocationid, dolocationid, dist_media_miles FROM means
    UNION ALL
    SELECT r.pulocationid, leg.dolocationid, min(r.route_miles + leg.dist_media_miles)
    FROM routes r
    JOIN means leg ON leg.pulocationid = r.dolocationid AND leg.dolocationid <> r.pulocationid
    LEFT JOIN recurring.routes known
        ON known.pulocationid = r.pulocationid AND known.dolocationid = leg.dolocationid
    WHERE known.route_miles IS NULL OR r.route_miles + leg.dist_media_miles < known.route_miles
    GROUP BY r.pulocationid, leg.dolocationid)
SELECT pulocationid, dolocationid, route_miles, dist_media_miles AS direct_miles
FROM routes LEFT JOIN means USING (pulocationid, dolocationid)
"""

FALLBACK_DISTANCE_BACKTEST = f"""
WITH {MEANS_CTE}, guesses AS (
    SELECT trip_distance, unnest(['default', 'way_back', 'chained']) AS method,
           unnest([5, back.dist_media_miles, route_miles]) AS guess
    FROM clean ANTI JOIN means USING (pulocationid, dolocationid)
    LEFT JOIN ({SHORTEST_ROUTE_DISTANCES}) USING (pulocationid, dolocationid)
    LEFT JOIN means back
        ON back.pulocationid = clean.dolocationid AND back.dolocationid = clean.pulocationid)
SELECT method, count(trip_distance) AS n_trips, count(guess) AS n_covered,
       avg(abs(guess - trip_distance)) AS mae_miles,
       avg(abs(5 - trip_distance)) FILTER (guess IS NOT NULL) AS default_mae_miles
FROM unnest(['default', 'way_back', 'chained']) AS methods(method)
LEFT JOIN guesses USING (method)
GROUP BY method
"""

HAVERSINE_MILES = (
    f"WITH {_HAVERSINE_CTE} SELECT gps_trip_id, straight_miles FROM straight"
)

DETOUR_RATIO_BY_HOUR = f"""
WITH {_HAVERSINE_CTE}
SELECT hour(pickup_datetime)::INT AS hour, count(*) AS n_trips,
       avg(trip_distance) AS avg_metered_miles, avg(straight_miles) AS avg_straight_miles,
       avg(trip_distance / straight_miles) AS avg_detour
FROM straight
WHERE pickup_datetime IS NOT NULL
  AND trip_distance BETWEEN 0.18 AND 100 AND straight_miles BETWEEN 0.18 AND 100
GROUP BY ALL
"""
