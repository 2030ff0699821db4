"""Reference SQL for the queries in ``tripflow.plans.evaluation``."""

from tripflow.plans.common_sql import (
    BOTH_MODELS,
    CLEAN_CTE,
    DERIVED_FEATURES,
    FARE_MODEL,
    FEATURES,
    MEANS_CTE,
    TRIPS_WITH_ZONES_CTE,
    QUOTE_ERRORS,
    RAW_CTE,
    leaves,
    production,
    scored,
)

_PRODUCTION_VERSIONS = production(BOTH_MODELS)
_SAVED_VERSIONS = f"""
    SELECT DISTINCT model_name, model_version, stage
    FROM model_versions JOIN model_nodes USING (model_name, model_version)
    WHERE model_name IN {BOTH_MODELS}"""
_LABEL = "if(model_name = 'xgb_fare', fare_amount, duration_min)"


def _errors_cte(versions_sql: str) -> str:
    """Build the ``errors`` CTE: unclipped prediction error per model version and clean trip."""
    return f"""{CLEAN_CTE}, {leaves("clean", versions_sql)}, errors AS (
    SELECT model_name, model_version, {_LABEL} AS truth, total - {_LABEL} AS miss
    FROM clean JOIN points USING ({FEATURES})
    JOIN (SELECT point, model_name, model_version, sum(amount) AS total FROM leaves GROUP BY ALL)
        USING (point))"""


BATCH_PREDICT_TRIPS = f"""
WITH RECURSIVE {CLEAN_CTE}, {scored("clean")}
SELECT {FEATURES}, fare_amount, duration_min, predicted_fare, predicted_duration_min FROM scored
"""

REGRESSION_METRICS = f"""
WITH RECURSIVE {_errors_cte(_PRODUCTION_VERSIONS)}
SELECT model_name, model_version, count(miss) AS n_trips,
       round(sqrt(avg(miss * miss)), 4) AS rmse, round(avg(abs(miss)), 4) AS mae,
       if(min(truth) < max(truth), round(1 - avg(miss * miss) / var_pop(truth), 4), NULL) AS r2
FROM ({_PRODUCTION_VERSIONS}) LEFT JOIN errors USING (model_name, model_version)
GROUP BY model_name, model_version
"""

PREDICTION_ERROR_BY_SEGMENT = f"""
WITH RECURSIVE {TRIPS_WITH_ZONES_CTE}, {scored("named")}, segments AS (
    SELECT *, unnest(['fleet', 'month', 'hour', 'borough']) AS dimension,
           unnest([fleet, month, printf('%02d', hour), puborough]) AS segment
    FROM scored)
SELECT dimension, segment, {QUOTE_ERRORS} FROM segments GROUP BY dimension, segment
"""

CANDIDATE_VS_PRODUCTION = f"""
WITH RECURSIVE {_errors_cte(_SAVED_VERSIONS)}, scores AS (
    SELECT model_name, model_version, stage, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
    FROM ({_SAVED_VERSIONS}) LEFT JOIN errors USING (model_name, model_version) GROUP BY ALL
), ratios AS (
    SELECT *, rmse / nullif(arg_max(rmse, model_version) FILTER (stage = 'Production')
                                OVER (PARTITION BY model_name), 0) AS rmse_ratio
    FROM scores)
SELECT *, coalesce(rmse_ratio < 1, false) AS beats_production FROM ratios
"""

BOOSTING_ERROR_CURVE = f"""
WITH RECURSIVE {CLEAN_CTE}, {leaves("clean", _PRODUCTION_VERSIONS)}, running AS (
    SELECT point, model_name, tree_no,
           sum(amount) OVER (PARTITION BY point, model_name ORDER BY tree_no) AS total
    FROM leaves
), errors AS (
    SELECT model_name, tree_no, total - {_LABEL} AS miss
    FROM clean JOIN points USING ({FEATURES}) JOIN running USING (point))
SELECT model_name, tree_no + 1 AS n_trees, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT DISTINCT model_name, tree_no FROM nodes) LEFT JOIN errors USING (model_name, tree_no)
GROUP BY model_name, tree_no
"""

QUOTE_BACKTEST = f"""
WITH RECURSIVE {MEANS_CTE}, twice AS (
    SELECT clean.* REPLACE (if(quoted, coalesce(dist_media_miles, 5), trip_distance)
                                AS trip_distance),
           dist_media_miles IS NULL AS dist_estimated, quoted
    FROM clean LEFT JOIN means USING (pulocationid, dolocationid),
         (VALUES (true), (false)) AS ways(quoted)
), {scored("twice", FARE_MODEL)}
SELECT fleet, dist_estimated, count(*) FILTER (quoted) AS n_trips,
       avg(abs(predicted_fare - fare_amount)) FILTER (NOT quoted) AS metered_mae,
       avg(abs(predicted_fare - fare_amount)) FILTER (quoted) AS quoted_mae
FROM scored GROUP BY fleet, dist_estimated
"""

RULE_CHANGE_REVALIDATION = f"""
WITH RECURSIVE {RAW_CTE}, checked AS (
    SELECT *, {DERIVED_FEATURES}, concat_ws('+',
               if(trip_distance BETWEEN 0.18 AND 100, NULL, 'distance'),
               if(fare_amount BETWEEN 3 AND 600, NULL, 'fare'),
               if(duration_min BETWEEN 1 AND 300, NULL, 'duration'),
               if(pulocationid <= 263 AND dolocationid <= 263, NULL, 'zone_cap'),
               if(pulocationid <> dolocationid, NULL, 'different_zones')) AS failed
    FROM raw
    WHERE duration_min IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND isfinite(trip_distance) AND isfinite(fare_amount)
), {scored("checked", FARE_MODEL)}
SELECT rule_name, count(failed) AS n_trips, avg(predicted_fare - fare_amount) AS fare_bias,
       avg(abs(predicted_fare - fare_amount)) AS fare_mae
FROM unnest(['distance', 'fare', 'duration', 'zone_cap', 'different_zones', 'none'])
    AS rules(rule_name)
LEFT JOIN scored ON rule_name = if(failed = '', 'none', failed)
GROUP BY rule_name
"""

PAIR_MEAN_BASELINE = f"""
WITH {CLEAN_CTE}, forecasts AS (
    SELECT months.month, pulocationid, dolocationid, avg(fare_amount) AS fare_forecast,
           avg(duration_min) AS duration_forecast
    FROM (SELECT DISTINCT month FROM clean) months JOIN clean ON clean.month < months.month
    GROUP BY ALL HAVING count(*) >= 5)
SELECT month, count(*) AS n_trips, count(fare_forecast) AS n_covered,
       avg(abs(fare_forecast - fare_amount)) AS fare_mae,
       avg(abs(duration_forecast - duration_min)) AS duration_mae
FROM clean LEFT JOIN forecasts USING (month, pulocationid, dolocationid)
GROUP BY month
"""

FEATURE_DRIFT_BY_MONTH = f"""
WITH {CLEAN_CTE}, binned AS (
    SELECT month,
           unnest(['pulocationid', 'dolocationid', 'hour', 'day_of_week', 'fleet_int',
                   'trip_distance', 'fare_amount', 'duration_min']) AS column_name,
           unnest([pulocationid, dolocationid, hour, day_of_week, fleet_int,
                   floor(2 * sqrt(trip_distance))::BIGINT, floor(2 * sqrt(fare_amount))::BIGINT,
                   floor(2 * sqrt(duration_min))::BIGINT]) AS bin
    FROM clean
), counts AS (
    SELECT months.month, column_name, count(*) FILTER (binned.month = months.month) AS own,
           count(*) FILTER (binned.month < months.month) AS earlier
    FROM (SELECT DISTINCT month FROM clean) months JOIN binned ON binned.month <= months.month
    GROUP BY months.month, column_name, bin
), totals AS (
    SELECT *, sum(own) OVER whole AS n_trips, sum(earlier) OVER whole AS n_earlier
    FROM counts WINDOW whole AS (PARTITION BY month, column_name))
SELECT month, column_name, n_trips::BIGINT AS n_trips, n_earlier::BIGINT AS n_earlier,
       sum(abs(own / n_trips - earlier / nullif(n_earlier, 0))) / 2 AS shifted_share
FROM totals GROUP BY ALL
"""
