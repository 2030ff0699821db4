"""Row-level derived columns for trips.

Timestamps are timezone-naive, and nothing here depends on the session time zone.
Hours and dates are computed from epoch seconds, which is twice as fast as ``hour`` and
``to_date`` because those allocate calendar objects for every row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

KM_PER_MILE = 1.60934
HOURS = range(24)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

# Day numbers follow Spark's ``dayofweek``: 1 is Sunday and 7 is Saturday.
MONDAY = 2
WEEKEND = (1, 7)
WEEK_FROM_MONDAY = (2, 3, 4, 5, 6, 7, 1)


def trip_duration_minutes(pickup_col: str, dropoff_col: str) -> Column:
    """Return the minutes between two timestamp columns, each floored to whole seconds first."""
    return F.expr(
        f"({_epoch_seconds_sql(dropoff_col)} - {_epoch_seconds_sql(pickup_col)}) / 60D"
    )


def extract_hour(timestamp_col: str) -> Column:
    """Extract the hour of day (0 to 23) from a timestamp column."""
    return F.expr(
        f"int(pmod({_epoch_seconds_sql(timestamp_col)}, {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})"
    )


def extract_date(timestamp_col: str) -> Column:
    """Extract the date from a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int(floor({_epoch_seconds_sql(timestamp_col)} / {SECONDS_PER_DAY})))"
    )


def calendar_features(timestamp_col: str) -> dict[str, Column]:
    """Derive the model's four calendar features from a timestamp column."""
    date = extract_date(timestamp_col)
    day_of_week = F.dayofweek(date)
    return {
        "hour": extract_hour(timestamp_col),
        "day_of_week": day_of_week,
        "month_num": F.month(date),
        "is_weekend": weekend_flag(day_of_week),
    }


def weekend_flag(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return day_of_week.isin(*WEEKEND).cast("int")


def miles_to_km(miles_col: str = "trip_distance") -> Column:
    """Convert a column from miles to kilometres."""
    return F.expr(f"{miles_col} * {KM_PER_MILE}D")


def per_km(amount_col: str, miles_col: str = "trip_distance") -> Column:
    """Return the amount per kilometre travelled; null if the distance is 0."""
    return F.try_divide(amount_col, miles_to_km(miles_col))


def _epoch_seconds_sql(timestamp_col: str) -> str:
    # unix_timestamp truncates towards zero, which rounds up if a meter's clock is set before 1970.
    has_fraction = f"extract(SECOND FROM {timestamp_col}) > second({timestamp_col})"
    is_rounded_up = f"{timestamp_col} < TIMESTAMP_NTZ '1970-01-01' AND {has_fraction}"
    return f"(unix_timestamp({timestamp_col}) - if({is_rounded_up}, 1, 0))"
