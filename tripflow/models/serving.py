"""A stored model as column expressions.

A prediction is a column of the row it belongs to, so any number of models share one pass over the
data, need no join to line up, and work on streams as they do on batches.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType

from tripflow.models.leaf_masks import LeafMasks
from tripflow.schemas import FEATURES


@dataclass(frozen=True)
class Target:
    """What a model predicts, under which name it is registered, and the least it may quote."""

    model_name: str
    label: str
    floor: float


FARE = Target("xgb_fare", "fare_amount", 3.0)
DURATION = Target("xgb_duration", "duration_min", 1.0)
TARGETS = (FARE, DURATION)


class Model:
    """One version of a model. Features are read from the columns of their names unless replaced."""

    def __init__(self, target: Target, nodes: pa.Table, version: int | None = None):
        self.target = target
        self.version = version
        self.trees = LeafMasks(nodes, len(FEATURES))

    def output(self) -> Column:
        """The plain sum of the trees, which is what error measures of the model itself use."""
        return _apply_scoring_udf(self.trees.score, -math.inf, DoubleType(), {})

    def predict(self, **replaced: Column) -> Column:
        """The output raised to the target's floor; null for a row with a missing feature."""
        return _apply_scoring_udf(
            self.trees.score, self.target.floor, DoubleType(), replaced
        )

    def predict_each(self, **varied: Column) -> Column:
        """An array of predictions, one for each position of the given arrays of feature values.

        A what-if curve is thus scored within its row, and never has to be gathered by a shuffle.
        """
        curve = ArrayType(DoubleType(), containsNull=False)
        return _apply_scoring_udf(
            self.trees.score_variants, self.target.floor, curve, varied
        )


def _apply_scoring_udf(
    score, floor: float, result_type: DataType, replaced: dict[str, Column]
) -> Column:
    if unknown := sorted(replaced.keys() - set(FEATURES)):
        raise ValueError(f"not model features: {', '.join(unknown)}")

    def score_trees(*features: pa.Array) -> pa.Array:
        return score(features, floor)

    return F.arrow_udf(score_trees, result_type)(
        *(replaced.get(name, name) for name in FEATURES)
    )
