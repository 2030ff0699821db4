"""Read and write the zone lookup table as CSV (RFC 4180, UTF-8, with a header)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.schemas import ZONES, to_ddl

# Spark's defaults would trim zone names and treat backslashes as escape characters.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_zone_csv(zones: DataFrame, path: str) -> None:
    """Write the zone lookup table to a new CSV dataset."""
    zones.select(*ZONES).write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)


def read_zone_csv(
    spark: SparkSession, path: str, missing: Sequence[str] = ()
) -> DataFrame:
    """Read the zone lookup table, preserving strings verbatim.

    Empty fields and values in ``missing`` become null; by default, 'N/A' stays a string. A
    mismatched header or malformed record fails the read, so trips are not silently assigned to the
    wrong zones.
    """
    reader = spark.read.schema(to_ddl(ZONES)).options(**_CSV_OPTIONS)
    zones = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return zones.replace(["", *missing], None)
