"""Common table expressions (CTEs) shared by the reference queries, in DuckDB's SQL dialect.

The SQL hardcodes its own constants and uses naive algorithms, such as traversing every tree node
by node, so that it is an independent check on the Spark code.
"""


def _select_fleet_sql(fleet: str, table: str, prefix: str) -> str:
    return f"""
    SELECT '{fleet}' AS fleet, file_month AS month, vendorid,
           {prefix}_pickup_datetime AS pickup_datetime,
           {prefix}_dropoff_datetime AS dropoff_datetime,
           pulocationid, dolocationid, trip_distance, fare_amount, total_amount,
           passenger_count::DOUBLE AS passenger_count, payment_type::DOUBLE AS payment_type,
           (floor(epoch({prefix}_dropoff_datetime)) - floor(epoch({prefix}_pickup_datetime))) / 60
               AS duration_min
    FROM {table}"""


_YELLOW_SQL = _select_fleet_sql("yellow", "yellow_trips", "tpep")
_GREEN_SQL = _select_fleet_sql("green", "green_trips", "lpep")
REDELIVERED_SQL = _select_fleet_sql("green", "green_redelivery", "lpep")

RULES = {
    "distance": "trip_distance BETWEEN 0.18 AND 100",
    "fare": "fare_amount BETWEEN 3 AND 600",
    "duration": "duration_min BETWEEN 1 AND 300",
    "pickup_zone": "pulocationid <= 263",
    "dropoff_zone": "dolocationid <= 263",
    "different_zones": "pulocationid <> dolocationid",
    "time_order": "pickup_datetime < dropoff_datetime",
}
IS_CLEAN = " AND ".join(RULES.values())

FEATURES = "pulocationid, dolocationid, trip_distance, hour, day_of_week, month_num, is_weekend, fleet_int"

DERIVED_FEATURES = """
    hour(pickup_datetime)::INT AS hour,
    (dayofweek(pickup_datetime) + 1)::INT AS day_of_week,
    month(pickup_datetime)::INT AS month_num,
    (dayofweek(pickup_datetime) IN (0, 6))::INT AS is_weekend,
    (fleet = 'yellow')::INT AS fleet_int"""

_CLEAN_CTE = f"clean AS (SELECT *, {DERIVED_FEATURES} FROM raw WHERE {IS_CLEAN})"

_MEANS_CTE = """means AS (
    SELECT pulocationid, dolocationid, avg(trip_distance) AS dist_media_miles,
           avg(fare_amount) AS fare_media, avg(duration_min) AS duration_media_min,
           count(*) AS n_trips
    FROM clean GROUP BY pulocationid, dolocationid HAVING count(*) >= 5)"""

# Each constant defines the CTE it is named after, plus its upstream CTEs.
RAW_CTE = f"raw AS ({_YELLOW_SQL} UNION ALL {_GREEN_SQL})"
CLEAN_CTE = f"{RAW_CTE}, {_CLEAN_CTE}"
MEANS_CTE = f"{CLEAN_CTE}, {_MEANS_CTE}"

# The same three CTEs for the yellow fleet only, and for both fleets after the redelivery.
YELLOW_ONLY_CTE = f"raw AS ({_YELLOW_SQL}), {_CLEAN_CTE}, {_MEANS_CTE}"
AFTER_REDELIVERY_CTE = f"""raw AS (
    {_YELLOW_SQL} UNION ALL {REDELIVERED_SQL} UNION ALL
    {_GREEN_SQL} WHERE file_month NOT IN (SELECT file_month FROM green_redelivery)
), {_CLEAN_CTE}, {_MEANS_CTE}"""

TRIPS_WITH_ZONES_CTE = f"""{CLEAN_CTE}, named AS (
    SELECT clean.*, pu.borough AS puborough, dz.borough AS doborough,
           pu.zone AS puzone, dz.zone AS dozone
    FROM clean
    LEFT JOIN zone_lookup pu ON pu.locationid = pulocationid
    LEFT JOIN zone_lookup dz ON dz.locationid = dolocationid)"""

ZONE_NAMES_CTE = """zone_names AS (
    SELECT zone, max(locationid) AS locationid, first(borough ORDER BY locationid) AS borough,
           count(*) AS n_zones
    FROM zone_lookup WHERE zone IS NOT NULL GROUP BY zone)"""

DAYS = "['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado']"

SCENARIOS_CTE = f"""{MEANS_CTE}, {ZONE_NAMES_CTE}, scenarios AS (
    SELECT request_id, o.locationid AS pulocationid, d.locationid AS dolocationid,
           coalesce(dist_media_miles, 5) AS trip_distance,
           dist_media_miles IS NULL AS dist_estimated,
           pickup_hour AS hour, list_position({DAYS}, day_name)::INT AS day_of_week, month_num,
           (day_name IN ('Sábado', 'Domingo'))::INT AS is_weekend,
           (fleet_name = 'Yellow')::INT AS fleet_int,
           origin_zone, o.borough AS origin_borough, d.borough AS destination_borough,
           borough_filter, fare_media
    FROM quote_requests
    JOIN zone_names o ON o.zone = origin_zone
    JOIN zone_names d ON d.zone = destination_zone
    LEFT JOIN means ON means.pulocationid = o.locationid AND means.dolocationid = d.locationid
    WHERE pickup_hour BETWEEN 0 AND 23 AND month_num BETWEEN 1 AND 12
      AND list_contains({DAYS}, day_name) AND fleet_name IN ('Yellow', 'Green'))"""

FARE_MODEL = "('xgb_fare')"
BOTH_MODELS = "('xgb_fare', 'xgb_duration')"

REMOVED_PCT = (
    "((20000 * (raw_count - clean_count) + raw_count) // (2 * raw_count)) / 100"
)


def production(model_names: str) -> str:
    """Build a query that selects the latest Production version of each given model."""
    return f"""
    SELECT model_name, max(model_version) AS model_version FROM model_versions
    WHERE stage = 'Production' AND model_name IN {model_names} GROUP BY model_name"""


def leaves(source: str, versions_sql: str) -> str:
    """Build CTEs for the distinct feature vectors in ``source`` and the leaf nodes they reach.

    The CTEs are named ``points`` and ``leaves``, respectively.
    """
    return f"""points AS MATERIALIZED (
    SELECT row_number() OVER () AS point, * FROM (SELECT DISTINCT {FEATURES} FROM {source})
), nodes AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY model_name, model_version, tree_no) AS tree, *
    FROM model_nodes JOIN ({versions_sql}) USING (model_name, model_version)
), walk(point, tree, node_no) AS (
    SELECT point, tree, node_no FROM points, nodes WHERE node_no = 0
    UNION ALL
    SELECT point, tree,
           if(CASE feature_no WHEN 0 THEN pulocationid WHEN 1 THEN dolocationid
                  WHEN 2 THEN trip_distance WHEN 3 THEN hour WHEN 4 THEN day_of_week
                  WHEN 5 THEN month_num WHEN 6 THEN is_weekend ELSE fleet_int END <= threshold,
              left_node, right_node)
    FROM walk JOIN nodes USING (tree, node_no) JOIN points USING (point)
    WHERE feature_no >= 0
), leaves AS (
    SELECT point, model_name, model_version, tree_no, node_value * tree_weight AS amount
    FROM walk JOIN nodes USING (tree, node_no) WHERE feature_no < 0)"""


def scored(source: str, model_names: str = BOTH_MODELS) -> str:
    """Build the ``scored`` CTE: ``source`` with Production predictions clipped to lower bounds."""
    return f"""{leaves(source, production(model_names))}, scored AS (
    SELECT {source}.*, predicted_fare, predicted_duration_min
    FROM {source} JOIN points USING ({FEATURES}) JOIN (
        SELECT point,
               greatest(sum(amount) FILTER (model_name = 'xgb_fare'), 3) AS predicted_fare,
               greatest(sum(amount) FILTER (model_name = 'xgb_duration'), 1)
                   AS predicted_duration_min
        FROM leaves GROUP BY point) USING (point))"""


QUOTE_ERRORS = """
    count(*) AS n_trips,
    avg(predicted_fare - fare_amount) AS fare_bias,
    avg(abs(predicted_fare - fare_amount)) AS fare_mae,
    avg(predicted_duration_min - duration_min) AS duration_bias,
    avg(abs(predicted_duration_min - duration_min)) AS duration_mae"""
