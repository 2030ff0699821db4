"""Convert fitted trees to a Spark ML model and export it as the node table used for serving."""

import json
import math
import time
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.frames.reshape import named
from tripflow.models.histograms import Node
from tripflow.runtime import run_concurrently, scratch_dir
from tripflow.schemas import TREE_NODES
from tripflow.sources.storage import join_path

_BISECTION_STEPS = 200
_SAVED_TREES_SCHEMA = "treeID int, metadata string, weights double"
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


def to_gbt_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: Sequence[Sequence[Node]],
    thresholds: Sequence[Sequence[float]],
) -> GBTRegressionModel:
    """Build a Spark ML model from trees fitted to residuals and each feature's upper bin edges.

    Spark ML only accepts trees from Python as a saved model. In its format, every tree after the
    first predicts twice the residual. Node variance is unknown and is not needed for prediction.
    """

    def build_metadata(class_name: str, params: dict[str, object]) -> str:
        model_info = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": estimator.uid,
        }
        build_info = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
        }
        sizes = {"numFeatures": len(thresholds), "numTrees": len(trees)}
        return json.dumps(
            {
                **model_info,
                **build_info,
                **sizes,
                "paramMap": params,
                "defaultParamMap": {},
            }
        )

    def serialize_node(node_no: int, node: Node, scale: int) -> tuple:
        prediction = scale * node.mean
        impurity_stats = [node.n_trips, node.n_trips * prediction, math.nan]
        common_fields = node_no, prediction, math.nan, impurity_stats, int(node.n_trips)
        if node.feature < 0:
            return *common_fields, -1.0, -1, -1, (-1, [], -1)
        gain = scale**2 * node.error_removed / node.n_trips
        split = node.feature, [float(thresholds[node.feature][node.last_left])], -1
        return *common_fields, gain, node.left, node.left + 1, split

    def write_table(
        name: str, file_format: str, schema: str, rows: list[tuple]
    ) -> None:
        df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
        df.write.save(join_path(model_path, name), file_format)

    node_rows = [
        (tree_no, serialize_node(node_no, node, 2 if tree_no else 1))
        for tree_no, tree in enumerate(trees)
        for node_no, node in enumerate(tree)
    ]
    tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
    step_size = estimator.getStepSize()
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    tree_rows = [(i, tree_metadata, step_size if i else 1.0) for i in range(len(trees))]
    model_path = scratch_dir(spark, "trees")
    tables = [
        (
            "metadata",
            "text",
            "value string",
            [(build_metadata("GBTRegressionModel", params),)],
        ),
        ("treesMetadata", "parquet", _SAVED_TREES_SCHEMA, tree_rows),
        ("data", "parquet", _SAVED_NODES_SCHEMA, node_rows),
    ]
    run_concurrently(spark, [partial(write_table, *table) for table in tables])
    return GBTRegressionModel.load(model_path)


def extract_regressor_nodes(
    spark: SparkSession, regressor: GBTRegressionModel
) -> DataFrame:
    """Return the regressor's nodes in its own feature space, with each split's squared error reduction."""
    # Spark ML exposes tree nodes to Python only through the Parquet table of a saved model.
    model_path = scratch_dir(spark, "trees")
    regressor.save(model_path)
    nodes_df = spark.read.parquet(join_path(model_path, "data")).select(
        "treeID", "nodeData.*"
    )
    node_cols = named(
        tree_no="treeID",
        node_no="id",
        feature_no="split.featureIndex",
        threshold="coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        left_node="leftChild",
        right_node="rightChild",
        node_value="prediction",
        error_removed="if(leftChild < 0, 0, gain * impurityStats[0])",
    )
    weight = F.get(F.lit(regressor.treeWeights), "treeID")
    return nodes_df.select(*node_cols, weight.alias("tree_weight"))


def export_nodes(spark: SparkSession, pipeline: PipelineModel) -> pa.Table:
    """Export the pipeline's trees as ``schemas.TREE_NODES``, with thresholds on unscaled features.

    Every row reaches the same leaves as in the pipeline. The table's size depends on the number
    and depth of the trees, not on the data size.
    """
    _, scaler, regressor = pipeline.stages
    nodes = extract_regressor_nodes(spark, regressor).select(*TREE_NODES).toArrow()
    feature_no = nodes["feature_no"].to_numpy()
    thresholds = nodes["threshold"].to_numpy().copy()
    is_split = feature_no >= 0
    means, stddevs = (
        vector.toArray()[feature_no[is_split]] for vector in (scaler.mean, scaler.std)
    )
    thresholds[is_split] = _unscale_thresholds(thresholds[is_split], means, stddevs)
    return _replace_column(nodes, "threshold", thresholds)


def to_ensemble_tree(nodes: pa.Table, tree_no: int, weight: float) -> pa.Table:
    """Assign a tree number and weight to a single-tree model's nodes for use in an ensemble."""
    numbered = _replace_column(nodes, "tree_no", np.full(len(nodes), tree_no, np.int32))
    return _replace_column(numbered, "tree_weight", np.full(len(nodes), weight))


def truncate_ensemble(nodes: pa.Table, n_trees: int, otherwise: float) -> pa.Table:
    """Keep the first ``n_trees`` trees. If none remain, return one leaf that predicts ``otherwise``."""
    if n_trees > 0:
        return nodes.filter(nodes["tree_no"].to_numpy() < n_trees)
    leaf = dict(
        tree_no=0, node_no=0, feature_no=-1, threshold=0.0, left_node=-1, right_node=-1
    )
    return pa.Table.from_pylist(
        [dict(leaf, node_value=otherwise, tree_weight=1.0)], nodes.schema
    )


def _replace_column(nodes: pa.Table, name: str, values: np.ndarray) -> pa.Table:
    return nodes.set_column(nodes.column_names.index(name), name, [values])


def _unscale_thresholds(
    thresholds: np.ndarray, mean: np.ndarray, stddev: np.ndarray
) -> np.ndarray:
    """For each threshold, find the largest raw value that does not exceed it after scaling.

    Inverting the formula is not enough: a split between ids 3 and 5 falls exactly on id 4, so
    rounding error would decide its branch. Instead, bisect using the scaler's own arithmetic until
    the bounds are adjacent floats.
    """
    estimate = thresholds * stddev + mean
    lower = estimate - stddev
    upper = estimate + stddev
    for _ in range(_BISECTION_STEPS):
        midpoint = (lower + upper) / 2
        goes_left = (midpoint - mean) * (1.0 / stddev) <= thresholds
        lower = np.where(goes_left, midpoint, lower)
        upper = np.where(goes_left, upper, midpoint)
    return lower
