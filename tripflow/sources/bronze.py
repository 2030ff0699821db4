"""Read raw data from the bronze landing directory."""

import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.errors import MissingInputError
from tripflow.frames.typed import (
    conform_to_schema,
    create_df_from_rows,
    require_columns,
)
from tripflow.runtime import run_concurrently
from tripflow.schemas import FLEETS, ZONE_PAIR_KEY, ZONES, Fleet
from tripflow.sources.storage import BYTES_PER_MB, join_path, list_names, size_in_bytes
from tripflow.sources.tables import read_parquet
from tripflow.sources.zone_csv import read_zone_csv

ZONE_CSV = "zone_lookup.csv"
ZONE_TABLE = "zone_lookup.parquet"

_MONTHLY_FILE_PATTERN = re.compile(
    rf"({'|'.join(FLEETS)})_tripdata_([0-9]{{4}}-[0-9]{{2}})\.parquet"
)

# A fleet's name and a month, such as ("green", "2024-01").
Dataset = tuple[str, str]


def monthly_file_name(fleet: str, month: str) -> str:
    """Return the source file name for a fleet and month."""
    return f"{fleet}_tripdata_{month}.parquet"


class BronzeFolder:
    """Reader for the raw trips and zone lookup in a bronze directory.

    A fleet's trips arrive as monthly files, ``FLEET_tripdata_YYYY-MM.parquet``, or as one table,
    ``FLEET_trips.parquet``, whose ``file_month`` column identifies each row's source file. If both
    contain a month, the monthly file takes precedence. Each input may be a file or a directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._names = list_names(spark, folder)
        matches = filter(None, map(_MONTHLY_FILE_PATTERN.fullmatch, self._names))
        self.monthly_files: list[Dataset] = [match.groups() for match in matches]
        # Publishers add their own prefix to the zone lookup's file name.
        prefixed_names = [name for name in self._names if name.endswith(f"_{ZONE_CSV}")]
        zone_files = (
            name
            for name in (ZONE_CSV, ZONE_TABLE, *prefixed_names)
            if name in self._names
        )
        self.zone_file: str | None = next(zone_files, None)

    def require_ready(self) -> None:
        """Raise ``MissingInputError`` if there are no trip files or no zone lookup."""
        if not self.monthly_files and not any(map(self._has_table, FLEETS.values())):
            raise MissingInputError(f"no trip files in {self.folder}")
        self._zone_path()

    def zones(self) -> DataFrame:
        """Read the zone lookup with its declared schema."""
        path = self._zone_path()
        if path.endswith(".csv"):
            return read_zone_csv(self.spark, path)
        return read_parquet(self.spark, path, ZONES)

    def trips(self, datasets: Sequence[Dataset] | None = None) -> dict[str, DataFrame]:
        """Read raw trips, keyed by fleet and conformed to each fleet's declared schema.

        Reads all datasets by default. Raises ``MissingInputError`` if a requested one is missing.
        """
        if datasets is None:
            fleets_with_files = {fleet for fleet, _ in self.monthly_files}
            months_by_fleet = {
                n: None
                for n, f in FLEETS.items()
                if n in fleets_with_files or self._has_table(f)
            }
        else:
            months_by_fleet = {
                fleet: {m for f, m in datasets if f == fleet} for fleet, _ in datasets
            }
        if not months_by_fleet:
            raise MissingInputError(f"no trip files to read in {self.folder}")
        if unknown_fleets := sorted(months_by_fleet.keys() - FLEETS.keys()):
            raise MissingInputError(f"unknown fleets: {', '.join(unknown_fleets)}")
        return {
            name: self._fleet_trips(FLEETS[name], months)
            for name, months in months_by_fleet.items()
        }

    def datasets(self) -> list[Dataset]:
        """List every (fleet, month) available in a monthly file or a fleet table."""
        table_datasets = (
            (f.name, month)
            for f in FLEETS.values()
            for month in self._months_in_table(f)
        )
        return sorted({*self.monthly_files, *table_datasets})

    def report(self) -> DataFrame:
        """Check that required inputs exist, then report each file's name, format, rows and size.

        Parquet records are counted without decoding any column.
        """
        self.require_ready()
        file_names = [
            name for name in self._names if name.endswith((".parquet", ".csv"))
        ]
        file_sizes = create_df_from_rows(
            self.spark,
            [
                (name, size_in_bytes(self.spark, join_path(self.folder, name)))
                for name in file_names
            ],
            {"file_name": "string", "n_bytes": "bigint"},
        )
        records = reduce(DataFrame.unionByName, map(self._records, file_names))
        row_counts = records.groupBy("file_name").count()
        return file_sizes.join(row_counts, "file_name", "left").select(
            "file_name",
            F.substring_index("file_name", ".", -1).alias("file_format"),
            F.coalesce("count", F.lit(0)).alias("n_rows"),
            (F.col("n_bytes") / BYTES_PER_MB).alias("size_mb"),
        )

    def _zone_path(self) -> str:
        if self.zone_file is None:
            raise MissingInputError(
                f"no zone list ({ZONE_CSV} or {ZONE_TABLE}) in {self.folder}"
            )
        return join_path(self.folder, self.zone_file)

    def _has_table(self, fleet: Fleet) -> bool:
        return f"{fleet.table}.parquet" in self._names

    def _months_in_table(
        self, fleet: Fleet, month_filter: list[str] | None = None
    ) -> set[str]:
        if not self._has_table(fleet):
            return set()
        month = F.col("file_month")
        trips = self._table(fleet).filter(
            month.isNotNull() if month_filter is None else month.isin(month_filter)
        )
        return {row.file_month for row in trips.select(month).distinct().collect()}

    def _fleet_trips(self, fleet: Fleet, months: set[str] | None) -> DataFrame:
        months_with_files = {
            month for name, month in self.monthly_files if name == fleet.name
        }
        file_months = sorted(
            months_with_files if months is None else months & months_with_files
        )
        # Read concurrently, since inferring each file's schema from its footer runs a small job.
        dfs = run_concurrently(
            self.spark,
            [partial(self._monthly_file, fleet, month) for month in file_months],
        )
        if months is None:
            if self._has_table(fleet):
                dfs.append(
                    self._table(fleet).filter(~F.col("file_month").isin(file_months))
                )
        elif table_months := sorted(months - months_with_files):
            if missing_months := sorted(
                set(table_months) - self._months_in_table(fleet, table_months)
            ):
                missing_files = ", ".join(
                    monthly_file_name(fleet.name, month) for month in missing_months
                )
                raise MissingInputError(f"not in {self.folder}: {missing_files}")
            dfs.append(
                self._table(fleet).filter(F.col("file_month").isin(table_months))
            )
        return reduce(DataFrame.unionByName, dfs)

    def _monthly_file(self, fleet: Fleet, month: str) -> DataFrame:
        trips = self._read_as(fleet, monthly_file_name(fleet.name, month))
        return trips.withColumn("file_month", F.lit(month))

    def _table(self, fleet: Fleet) -> DataFrame:
        return self._read_as(fleet, f"{fleet.table}.parquet", "file_month")

    def _read_as(
        self, fleet: Fleet, file_name: str, *extra_required_cols: str
    ) -> DataFrame:
        """Read a dataset with its inferred schema, then conform it to the fleet's schema.

        This handles schema drift: column types, order and spelling vary between releases.
        """
        raw_df = self.spark.read.parquet(join_path(self.folder, file_name))
        # If any of these columns were missing, cleaning would silently reject every row.
        required_cols = [
            fleet.pickup_column,
            fleet.dropoff_column,
            *ZONE_PAIR_KEY,
            "trip_distance",
            "fare_amount",
        ]
        require_columns(raw_df, [*required_cols, *extra_required_cols], file_name)
        return conform_to_schema(raw_df, fleet.schema)

    def _records(self, file_name: str) -> DataFrame:
        path = join_path(self.folder, file_name)
        if file_name.endswith(".csv"):
            records = self.spark.read.csv(path, header=True, multiLine=True, escape='"')
        else:
            records = self.spark.read.schema(StructType()).parquet(path)
        return records.select(F.lit(file_name).alias("file_name"))
