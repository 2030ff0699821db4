"""Reshaping helpers shared by the reports: unpivoting and ranking within groups."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.runtime import materialize


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Explode one row into several, each defined by a mapping of column name to SQL expression.

    This lets a report compute all its metrics in a single aggregation and then unpivot them.
    """
    fields = (
        ", ".join(f"{expr} AS {name}" for name, expr in row.items()) for row in rows
    )
    structs = ", ".join(f"struct({row})" for row in fields)
    return F.expr(f"inline(array({structs}))")


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for ``agg`` or ``select``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def first_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group in the given order.

    Spark keeps only the first row per group in each task before the shuffle, so skewed groups add
    no extra cost.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    number: str,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number per group without shuffling a whole group into one task.

    Equivalent to ``row_number``, plus a ``lag`` for each entry in ``previous`` (output column to
    source column). The sort key must be unique within a group.

    Rows are range-partitioned evenly and numbered within each chunk (one group's rows in one
    partition). A window over one summary row per chunk then provides each chunk's row offset and
    the lag values for its first row.
    """
    previous = previous or {}
    # Range bounds are sampled, so materialize to give both reads the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            "_piece", F.struct(*group, F.spark_partition_id().alias("_range"))
        )
    )
    chunk_window = Window.partitionBy("_piece").orderBy(*order)
    numbered_df = partitioned_df.withColumns(
        {
            number: F.row_number().over(chunk_window).cast("bigint"),
            "_is_last": F.lead(F.lit(False), 1, True).over(chunk_window),
            **{
                name: F.lag(source).over(chunk_window)
                for name, source in previous.items()
            },
        }
    )
    group_window = Window.partitionBy(*group).orderBy("_piece._range")
    offsets_df = numbered_df.filter("_is_last").select(
        "_piece",
        (F.sum(number).over(group_window) - F.col(number)).alias("_rows_before"),
        *(
            F.lag(source).over(group_window).alias(f"_{name}")
            for name, source in previous.items()
        ),
    )
    is_chunk_start = F.col(number) == 1
    return numbered_df.join(offsets_df, "_piece").select(
        *df.columns,
        (F.col("_rows_before") + F.col(number)).alias(number),
        *(
            F.when(is_chunk_start, F.col(f"_{n}")).otherwise(F.col(n)).alias(n)
            for n in previous
        ),
    )
