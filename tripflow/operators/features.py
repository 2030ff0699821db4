"""Feature engineering, train/test splitting and feature scaling for clean trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.frames.reshape import explode_rows
from tripflow.functions.trips import calendar_features, per_km
from tripflow.schemas import FEATURES, LABELS, ZONE_PAIR_KEY, YELLOW

TRAIN_FRACTION = 0.8
SEED = 42

_HASH_BUCKETS = 1 << 32


def with_features(trips: DataFrame) -> DataFrame:
    """Add the fleet indicator and calendar features derived from the pickup time."""
    fleet_int = F.expr(f"int(fleet = '{YELLOW.name}')")
    return trips.withColumns(
        {**calendar_features("pickup_datetime"), "fleet_int": fleet_int}
    )


def with_per_km_ratios(trips: DataFrame) -> DataFrame:
    """Add each trip's fare (USD) and duration (minutes) per kilometre."""
    return trips.withColumns(
        {"usd_per_km": per_km("fare_amount"), "min_per_km": per_km("duration_min")}
    )


def training_table(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the eight features, two labels and any extra columns in ``keep``.

    Rows with a null or NaN feature or label are dropped.
    """
    # Filter on source columns; filtering on derived features would make Spark compute them twice.
    complete_trips = trips.dropna(
        subset=["fleet", "pickup_datetime", *ZONE_PAIR_KEY, "trip_distance", *LABELS]
    )
    return with_features(complete_trips).selectExpr(*FEATURES, *LABELS, *keep)


def split_by_content(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` ('train' or 'test') based on a hash of all columns.

    The split is independent of row order and file layout. Duplicate rows are assigned to the same
    split, which prevents leakage between the training and test sets.
    """
    return _with_split(df, F.xxhash64(F.lit(seed), *sorted(df.columns)), train_fraction)


def split_for_training(
    parquet_df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` to a Parquet-backed DataFrame, assigning each row independently.

    The hash covers the row's values and its index within its file. Even heavily duplicated rows
    are therefore split by ``train_fraction``, and the result is deterministic regardless of how
    the scan is partitioned.
    """
    row_hash = F.xxhash64(
        F.lit(seed), *sorted(parquet_df.columns), F.col("_metadata.row_index")
    )
    return _with_split(parquet_df, row_hash, train_fraction)


def is_training_row() -> Column:
    """Return a predicate that matches rows in the training split."""
    return F.col("split_name") == "train"


def fit_scaler(df: DataFrame, columns: Sequence[str] = tuple(FEATURES)) -> DataFrame:
    """Return one row per ``feature`` with its ``mean`` and sample ``stddev`` (0 if constant)."""
    # Comparing min and max detects constants exactly; merged variance can have rounding error.
    return df.select(
        explode_rows(
            {
                "feature": f"'{name}'",
                "mean": f"avg({name})",
                "stddev": f"if(min({name}) < max({name}), stddev_samp({name}), 0)",
            }
            for name in columns
        )
    )


def apply_scaler(df: DataFrame, scaler_stats: DataFrame) -> DataFrame:
    """Add a standardized ``z_`` column per feature from ``fit_scaler`` (0 if constant)."""
    return df.withColumns(
        {
            f"z_{name}": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in scaler_stats.select(
                "feature", "mean", "stddev"
            ).collect()
        }
    )


def _with_split(df: DataFrame, row_hash: Column, train_fraction: float) -> DataFrame:
    normalized_hash = F.pmod(row_hash, F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    return df.withColumn(
        "split_name",
        F.when(normalized_hash < train_fraction, "train").otherwise("test"),
    )
