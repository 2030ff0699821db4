"""Display labels for the estimator form and their mappings to and from model features."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.trips import WEEK_FROM_MONDAY
from tripflow.schemas import FLEETS

# The form is in Spanish. Days are listed from Monday, months from January.
DAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")
DAY_LABELS = ("Lun", "Mar", "Mié", "Jue", "Vie", "Sáb", "Dom")
MONTH_LABELS = (
    "Ene",
    "Feb",
    "Mar",
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Sep",
    "Oct",
    "Nov",
    "Dic",
)

# Borough filter value that matches every destination.
ALL_BOROUGHS = "All boroughs"
ZONE_LABEL_LENGTH = 28


def encode_day_of_week(day_name_col: str) -> Column:
    """Encode day names as ``day_of_week``; null unless the name matches exactly."""
    return _map_values(day_name_col, dict(zip(DAY_NAMES, WEEK_FROM_MONDAY)))


def encode_fleet(fleet_name_col: str) -> Column:
    """Encode fleet display names as ``fleet_int``; null for unknown names."""
    return _map_values(
        fleet_name_col, {fleet.display_name: fleet.code for fleet in FLEETS.values()}
    )


def day_label(day_of_week_col: str) -> Column:
    """Return the abbreviated day name."""
    return _map_values(day_of_week_col, dict(zip(WEEK_FROM_MONDAY, DAY_LABELS)))


def month_label(month_num_col: str) -> Column:
    """Return the abbreviated month name."""
    return _map_values(month_num_col, dict(enumerate(MONTH_LABELS, start=1)))


def zone_label(zone_col: str) -> Column:
    """Truncate a zone name to fit a chart axis."""
    return F.substring(zone_col, 1, ZONE_LABEL_LENGTH)


def fare_label(fare_col: str) -> Column:
    """Format a fare as currency, such as '$12.50'."""
    return F.format_string("$%.2f", fare_col)


def _map_values(col_name: str, mapping: Mapping) -> Column:
    cases = " ".join(f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items())
    return F.expr(f"CASE {col_name} {cases} END")
