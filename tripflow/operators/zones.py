"""Lookups between location IDs, zone names and boroughs.

Joins with the zone table use no hint. Spark estimates its size from the file and broadcasts it if
it is below ``spark.sql.autoBroadcastJoinThreshold``; otherwise it uses a shuffle join and splits
skewed partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Placeholder values that indicate a missing borough.
MISSING_BOROUGH_VALUES = ("", "N/A")


def with_zone_names(trips: DataFrame, zones: DataFrame, ends=("pu", "do")) -> DataFrame:
    """Add pickup (pu) and dropoff (do) borough and zone names; null for unmatched IDs."""
    for prefix in ends:
        zone_lookup = zones.selectExpr(
            f"locationid AS {prefix}locationid",
            f"borough AS {prefix}borough",
            f"zone AS {prefix}zone",
        )
        trips = trips.join(zone_lookup, f"{prefix}locationid", "left")
    return trips


def index_by_name(zones: DataFrame) -> DataFrame:
    """Deduplicate zones by name.

    A name shared by several zones maps to the highest location ID and the borough of the lowest.
    ``n_zones`` is greater than 1 for these ambiguous names.
    """
    named_zones = zones.filter(F.col("zone").isNotNull())
    return named_zones.groupBy("zone").agg(
        F.max("locationid").alias("locationid"),
        F.min_by("borough", "locationid").alias("borough"),
        F.count("*").alias("n_zones"),
    )


def is_borough(col_name: str) -> Column:
    """Return a predicate that excludes missing-borough placeholders in the given column."""
    return ~F.col(col_name).isin(*MISSING_BOROUGH_VALUES)


def list_boroughs(zones: DataFrame) -> DataFrame:
    """List distinct boroughs for the form's borough filter, numbered in code point order."""
    boroughs = zones.filter(is_borough("borough")).select("borough").distinct()
    return boroughs.withColumn("place", F.row_number().over(Window.orderBy("borough")))
