"""Measure data drift between new trips and the historical trips used for training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.frames.reshape import named
from tripflow.schemas import LABELS, ZONE_PAIR_KEY

# One bin per distinct value. Month is excluded because it is expected to change.
DISCRETE_COLUMNS = (*ZONE_PAIR_KEY, "hour", "day_of_week", "fleet_int")
# Binned on a square-root scale so that bins are wider in the sparse tail.
CONTINUOUS_COLUMNS = ("trip_distance", *LABELS)


def drift_by_month(df: DataFrame) -> DataFrame:
    """Compare each column's distribution per file month against all earlier months.

    ``shifted_share`` is the total variation distance: the fraction of the month's trips that would
    have to change bins for the distributions to match. It is null for the first month.

    ``df`` must be a training table with a ``month`` column. It is scanned once, and the window
    functions run only on the aggregated histograms.
    """
    bin_exprs = [
        *DISCRETE_COLUMNS,
        *(f"floor(2 * sqrt({name}))" for name in CONTINUOUS_COLUMNS),
    ]
    binned_df = df.selectExpr(
        "month", f"posexplode(array({', '.join(bin_exprs)})) AS (column_no, bin)"
    )
    histograms = binned_df.groupBy("month", "column_no", "bin").count()

    trip_count = F.sum("count")
    monthly_count = trip_count.over(Window.partitionBy("column_no", "month"))
    count_cols = {
        "n_trips": monthly_count,
        "n_earlier": trip_count.over(Window.partitionBy("column_no").orderBy("month"))
        - monthly_count,
        "so_far": trip_count.over(
            Window.partitionBy("column_no", "bin").orderBy("month")
        ),
    }
    # A month's empty bins contribute nothing to the overlap, so they need no rows.
    overlap_sql = "sum(least(count / n_trips, try_divide(so_far - count, n_earlier)))"
    column_name = F.get(
        F.lit([*DISCRETE_COLUMNS, *CONTINUOUS_COLUMNS]), "column_no"
    ).alias("column_name")
    return (
        histograms.withColumns(count_cols)
        .groupBy("month", column_name, "n_trips", "n_earlier")
        .agg(*named(shifted_share=f"if(n_earlier > 0, 1 - {overlap_sql}, NULL)"))
    )
