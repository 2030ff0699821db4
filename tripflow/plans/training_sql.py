"""SQL equivalents of the queries in ``tripflow.plans.training``, where expressible in SQL."""

from tripflow.plans.common_sql import CLEAN_CTE, FEATURES, SCENARIOS_CTE

_Z_SCORES = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0,
           ({name} - avg({name}) OVER ()) / stddev_samp({name}) OVER ()) AS z_{name}"""
    for name in FEATURES.split(", ")
)

STANDARDIZE_FEATURES = f"WITH {CLEAN_CTE} SELECT {FEATURES}, {_Z_SCORES} FROM clean"

# The columns of ``retrain_and_quote`` that do not depend on the retrained model.
REQUEST_FARE_HISTORY = f"""
WITH {SCENARIOS_CTE} SELECT request_id, trip_distance, fare_media AS history_fare FROM scenarios
"""
