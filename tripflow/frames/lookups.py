"""Size estimation and broadcast hints for joining derived lookup tables to large tables."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tripflow.runtime import materialize

MAX_BROADCAST_BYTES_KEY = "spark.tripflow.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Fixed bytes per value in Spark's binary row format, excluding variable-length data.
_SLOT_BYTES = 8


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup and estimate its size in one pass, adding a broadcast hint if small.

    Spark has size statistics for stored tables such as the zone lookup, but estimates an aggregate
    of all trips to be about as large as its input. Without a hint, it would shuffle the large side
    of the join before learning the actual size.

    Tables larger than ``spark.tripflow.maxBroadcastBytes`` use a shuffle join instead.
    Materializing truncates the lineage to the upstream aggregate, so the lookup gets its own
    exchange, which adaptive query execution needs to split skewed partitions on the other side.
    """
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, estimate_total_bytes(df).alias("size"))
    )
    return apply_broadcast_hint(materialized_df, observation.get["size"])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small. Scans ``df``, so it should be cheap to read."""
    return apply_broadcast_hint(df, df.select(estimate_total_bytes(df)).first()[0])


def apply_broadcast_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size from ``estimate_total_bytes`` is within the threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(MAX_BROADCAST_BYTES))
    )
    return F.broadcast(df) if size_bytes <= max_bytes else df


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the DataFrame's in-memory size in bytes."""
    row_bytes_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return F.expr(f"coalesce(sum({row_bytes_sql}), 0)")


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StringType):
        payload_bytes_sql = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        payload_bytes_sql = " + ".join(
            _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_bytes_sql = _byte_size_sql("item", data_type.elementType)
        if element_bytes_sql.isdecimal():
            payload_bytes_sql = f"array_size({expr}) * {element_bytes_sql}L"
        else:
            payload_bytes_sql = (
                f"aggregate({expr}, 0L, (total, item) -> total + {element_bytes_sql})"
            )
    else:
        return str(_SLOT_BYTES)
    return f"{_SLOT_BYTES} + coalesce({payload_bytes_sql}, 0)"
