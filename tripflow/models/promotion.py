"""Promotion policies that select which version of each model is served.

Both policies return every version with its ``old_stage`` and its new ``stage``. The selected
version is promoted to Production, and any other Production version of that model is archived.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.frames.lookups import materialize_lookup

# Model version stages.
UNSTAGED = "None"
PRODUCTION = "Production"
ARCHIVED = "Archived"


def newest_unstaged(
    versions: DataFrame, model_names: Sequence[str] | None = None
) -> DataFrame:
    """Promote each model's highest unstaged version. Models without one are unchanged."""
    return _promote(versions, versions.filter(F.col("stage") == UNSTAGED), model_names)


def highest_version(
    versions: DataFrame, model_names: Sequence[str] | None = None
) -> DataFrame:
    """Promote each model's highest version, regardless of stage."""
    return _promote(versions, versions, model_names)


def _promote(
    versions: DataFrame, eligible_df: DataFrame, model_names: Sequence[str] | None
) -> DataFrame:
    if model_names is not None:
        eligible_df = eligible_df.filter(F.col("model_name").isin(list(model_names)))
    # Aggregate and join back, since a window would shuffle all of a model's versions to one task.
    latest_df = materialize_lookup(
        eligible_df.groupBy("model_name").agg(F.max("model_version").alias("chosen"))
    )
    new_stage = (
        F.when(F.col("model_version") == F.col("chosen"), PRODUCTION)
        .when(F.col("chosen").isNotNull() & (F.col("stage") == PRODUCTION), ARCHIVED)
        .otherwise(F.col("stage"))
    )
    return versions.join(latest_df, "model_name", "left").select(
        "model_name",
        "model_version",
        F.col("stage").alias("old_stage"),
        new_stage.alias("stage"),
        "run_id",
        "created_at",
    )
