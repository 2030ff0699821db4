"""SQL equivalents of the queries in ``tripflow.plans.tracking``."""

_FINAL_METRICS_CTE = """final AS (
    SELECT run_id, metric_key, metric_value FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_key
                               ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1)"""

_IS_LATEST = (
    "row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) = 1"
)


def _promotion_sql(predicate: str) -> str:
    return f"""
    WITH marked AS (
        SELECT *, max(model_version) FILTER ({predicate}) OVER (PARTITION BY model_name) AS chosen
        FROM model_versions)
    SELECT model_name, model_version, stage AS old_stage,
           CASE WHEN chosen IS NULL THEN stage
                WHEN model_version = chosen THEN 'Production'
                WHEN stage = 'Production' THEN 'Archived' ELSE stage END AS stage,
           run_id, created_at
    FROM marked"""


PROMOTE_LATEST_UNSTAGED = _promotion_sql("stage = 'None'")

PROMOTE_HIGHEST_VERSION = _promotion_sql("true")

LATEST_TRAINING_METRICS = f"""
WITH {_FINAL_METRICS_CTE}, parents AS (
    SELECT experiment, run_id AS parent_run_id FROM tracking_runs
    WHERE run_name = 'taxi_model_training' QUALIFY {_IS_LATEST}
), of_children AS (
    SELECT experiment, parent_run_id, metric_key, metric_value, run_id AS source_run_id
    FROM parents JOIN tracking_runs USING (experiment, parent_run_id) JOIN final USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY experiment, metric_key
                               ORDER BY start_time, run_id DESC) = 1)
SELECT * FROM of_children
UNION ALL
SELECT experiment, parent_run_id, 'total_rows', coalesce(metric_value, 0), parent_run_id
FROM parents LEFT JOIN final ON run_id = parent_run_id AND metric_key = 'total_rows'
WHERE experiment NOT IN (SELECT experiment FROM of_children WHERE metric_key = 'total_rows')
"""

TRAINING_SCORECARD = f"""
WITH merged AS ({LATEST_TRAINING_METRICS}), scores AS (
    SELECT experiment, parent_run_id, left(metric_key, -length(ending)) AS model_name,
           max(metric_value) FILTER (ending = '_rmse') AS rmse,
           max(metric_value) FILTER (ending = '_mae') AS mae,
           max(metric_value) FILTER (ending = '_r2') AS r2
    FROM merged JOIN unnest(['_rmse', '_mae', '_r2']) AS e(ending) ON ends_with(metric_key, ending)
    GROUP BY ALL)
SELECT scores.*, metric_value AS total_rows
FROM scores JOIN merged USING (experiment) WHERE metric_key = 'total_rows'
"""

LATEST_RUN_PER_EXPERIMENT = f"""
WITH {_FINAL_METRICS_CTE}, latest AS (SELECT * FROM tracking_runs QUALIFY {_IS_LATEST})
SELECT experiment, run_id, run_name, status, start_time, metric_key, metric_value
FROM latest LEFT JOIN final USING (run_id)
"""

ETL_QUALITY_HISTORY = f"""
WITH {_FINAL_METRICS_CTE}, loads AS (
    SELECT run_id, split_part(metric_key, '_', 1) AS fleet, split_part(metric_key, '_', 2) AS month,
           experiment, start_time,
           max(metric_value) FILTER (ends_with(metric_key, 'raw_count')) AS raw_count,
           max(metric_value) FILTER (ends_with(metric_key, 'clean_count')) AS clean_count,
           max(metric_value) FILTER (ends_with(metric_key, 'removed_pct')) AS removed_pct
    FROM tracking_runs JOIN final USING (run_id)
    WHERE run_name = 'raw_to_silver_batch' AND regexp_full_match(
        metric_key, '(yellow|green)_[0-9]{{4}}-[0-9]{{2}}_(raw_count|clean_count|removed_pct)')
    GROUP BY ALL)
SELECT *, row_number() OVER same_file AS load_no,
       lag(removed_pct) OVER same_file AS previous_removed_pct
FROM loads
WINDOW same_file AS (PARTITION BY experiment, fleet, month ORDER BY start_time, run_id)
"""

# Detect NaN with a string cast: DuckDB can optimize away isnan filters based on Parquet statistics.
_METRIC_SUBQUERIES = ", ".join(
    f"""(SELECT metric_value FROM final
         WHERE run_id = v.run_id AND metric_key = v.model_name || '_{metric}'
           AND metric_value::VARCHAR NOT ILIKE '%nan') AS {metric}"""
    for metric in ("rmse", "mae", "r2")
)

MODEL_VERSION_LEADERBOARD = f"""
WITH {_FINAL_METRICS_CTE}, board AS (
    SELECT model_name, model_version, stage, {_METRIC_SUBQUERIES},
           (SELECT param_value FROM run_params
            WHERE run_id = v.run_id AND param_key = 'gbt_maxIter') AS max_iter,
           (SELECT param_value FROM run_params
            WHERE run_id = v.run_id AND param_key = 'gbt_maxDepth') AS max_depth
    FROM model_versions v)
SELECT *, if(rmse IS NULL, NULL, row_number() OVER (
              PARTITION BY model_name ORDER BY rmse NULLS LAST, model_version DESC))::INT AS place
FROM board
"""
