"""Train gradient-boosted trees as Spark ML pipelines."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripflow.errors import MissingInputError
from tripflow.frames.reshape import named
from tripflow.frames.typed import create_df_from_rows
from tripflow.models.export import to_gbt_model, to_ensemble_tree, export_nodes
from tripflow.models.histograms import Node, PackedTrips
from tripflow.operators.features import SEED
from tripflow.runtime import materialize, run_concurrently
from tripflow.schemas import FEATURES, LABELS

# Maximum number of bins per feature.
MAX_BINS = 32
# Features with more than MAX_BINS distinct values.
BINNED_FEATURES = ("pulocationid", "dolocationid", "trip_distance")
# Trips with identical binned features are aggregated into at most this many rows.
BUCKETS_PER_CELL = 16
# Checkpoint interval for residuals. Each task's lineage includes all trees since the checkpoint.
TREES_PER_CHECKPOINT = 5
# Spark ML keeps several objects per row. Above this row count, trips are packed into arrays.
PACKING_THRESHOLD = 1_000_000

# Labels are quantized to this step size so that their sums are independent of summation order.
_LABEL_STEP = 2.0**-24
_TEMP_COLUMNS = ("unscaled", "features")


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. The loss is always squared error.

    Spark ML subsamples rows by their position in a partition, so reproducibility depends on
    ``partitions`` as well as the seed: the same settings give the same model on any cluster.
    ``partitions`` is also the number of tasks per pass. It is ignored for tables large enough to be
    packed, where the task count scales with table size and does not affect the model.
    """

    trees: int = 50
    depth: int = 5
    step: float = 0.1
    subsample: float = 0.8
    seed: int = SEED
    partitions: int = 8

    def spark_params(self) -> dict[str, float]:
        """Return the hyperparameters that Spark ML supports, keyed by its parameter names."""
        return {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "stepSize": self.step,
            "subsamplingRate": self.subsample,
            "seed": self.seed,
        }

    def residual_weights(self) -> list[float]:
        """Return each tree's weight when it is fitted to the residuals of the preceding trees."""
        # After the first, trees follow the gradient of the squared error: twice the residual.
        return [2 * self.step if tree_idx else 1.0 for tree_idx in range(self.trees)]


DEFAULT_BOOSTING = Boosting()


class TrainingSet:
    """Training data, scanned twice and materialized for reuse by fits with the same ``partitions``.

    A fit makes one pass per level of every tree, 250 by default, which is too expensive on raw
    trips. However, trees only use each feature's bin, and under squared error, rows in one *cell*
    (combination of bins) are equivalent to a single row with their mean label, weighted by their
    count. Features are therefore snapped to their bin centres, and each cell's trips are hashed
    into a few buckets and pre-aggregated. Every trip still contributes, and subsampling can still
    select a fraction of a dense cell.

    Cell cardinality is so high that ``merged`` keeps growing with the table. Above ``pack_above``
    trips, the bins are stored in ``packed`` instead, and the same trees are grown from histograms.
    The two paths differ in which trips are subsampled.

    Split thresholds fall midway between centres, on the bin edges. A fitted pipeline therefore
    needs no binning stage: it standardises the raw features using statistics from the raw rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        partitions: int = DEFAULT_BOOSTING.partitions,
        pack_above: int = PACKING_THRESHOLD,
    ):
        self._spark = rows.sparkSession
        self._partitions = partitions
        profiles = _profile_features(rows)
        self.n_rows = profiles[0].n_rows
        self._scaling = _scaling(self._spark, profiles)
        self.merged = self.packed = None
        if self.n_rows > pack_above:
            self._borders = {
                name: _borders(name, profile)
                for name, profile in zip(FEATURES, profiles)
            }
            self.packed = PackedTrips(rows, self.n_rows, self._borders, LABELS)
            self.label_means = self.packed.label_means
            return
        # Hash-partition, sort and materialize so that row positions are deterministic regardless of
        # file layout or executor loss.
        partitioned_df = _aggregate_binned_rows(rows, profiles).repartition(
            partitions, *FEATURES, "lot"
        )
        self.merged = materialize(partitioned_df.sortWithinPartitions(*FEATURES, "lot"))
        mean_exprs = (
            f"try_divide(sum({y} * {y}_weight), sum({y}_weight)) AS {y}" for y in LABELS
        )
        self.label_means = self.merged.selectExpr(*mean_exprs).first().asDict()

    def fit(self, label: str, boosting: Boosting = DEFAULT_BOOSTING) -> PipelineModel:
        """Fit a pipeline that predicts the label from the eight raw features.

        Trips with a missing label are excluded. Raises ``MissingInputError`` if none remain.
        """
        if self.packed:
            return self._pipeline_of(
                list(self._boost_packed(label, boosting)), boosting
            )
        return self._pipeline(
            _build_regressor(boosting).fit(self._examples(label, boosting))
        )

    def fit_all(self, fit_specs: Sequence[tuple[str, Boosting]]) -> list[PipelineModel]:
        """Run several fits concurrently, since each leaves the cluster idle between passes."""
        return run_concurrently(
            self._spark, [partial(self.fit, *spec) for spec in fit_specs]
        )

    def grow(
        self, label: str, boosting: Boosting
    ) -> Iterator[tuple[PipelineModel, float]]:
        """Yield the trees of ``fit`` one at a time with their weights, to allow early stopping.

        Spark ML cannot resume a fit, so each tree is fitted separately on the stored residuals.
        """
        weights = boosting.residual_weights()
        single_tree = replace(boosting, trees=1)
        if self.packed:
            for nodes, weight in zip(self._boost_packed(label, boosting), weights):
                yield self._pipeline_of([nodes], single_tree), weight
            return
        train_df = self._examples(label, boosting)
        for tree_idx, weight in enumerate(weights):
            tree = _build_regressor(
                replace(single_tree, seed=boosting.seed + tree_idx)
            ).fit(train_df)
            yield self._pipeline(tree), weight
            residual = F.col("label") - weight * F.col("prediction")
            train_df = (
                tree.transform(train_df)
                .withColumn("label", residual)
                .drop("prediction")
            )
            if (tree_idx + 1) % TREES_PER_CHECKPOINT == 0:
                train_df = materialize(train_df)

    def grow_in_steps(
        self, label: str, boosting: Boosting, step: int
    ) -> Iterator[pa.Table]:
        """Yield the node table of the whole ensemble after every ``step`` trees."""
        steps, trees = range(boosting.trees // step), []
        if self.packed:
            # An export takes a dozen Spark jobs regardless of the number of trees.
            tree_iter = self._boost_packed(label, boosting)
            for _ in steps:
                trees += islice(tree_iter, step)
                yield export_nodes(self._spark, self._pipeline_of(trees, boosting))
            return

        def export_tree(tree_idx: int, tree: tuple[PipelineModel, float]) -> pa.Table:
            return to_ensemble_tree(
                export_nodes(self._spark, tree[0]), tree_idx, weight=tree[1]
            )

        indexed_trees = enumerate(self.grow(label, boosting))
        for _ in steps:
            # Each tree is exported while the next one is being fitted.
            export_tasks = (
                partial(export_tree, *tree) for tree in islice(indexed_trees, step)
            )
            trees += run_concurrently(self._spark, export_tasks)
            yield pa.concat_tables(trees)

    def _examples(self, label: str, boosting: Boosting) -> DataFrame:
        if boosting.partitions != self._partitions:
            raise ValueError(
                f"these rows are laid out for fits in {self._partitions} partitions"
            )
        self._require(label)
        labelled_df = self._scaling.transform(self.merged).filter(f"{label}_weight > 0")
        return labelled_df.selectExpr(
            "features", f"{label} AS label", f"{label}_weight AS weight"
        )

    def _boost_packed(self, label: str, boosting: Boosting) -> Iterator[list[Node]]:
        self._require(label)
        weights = boosting.residual_weights()
        return self.packed.boost(
            label, weights, boosting.depth, boosting.subsample, boosting.seed
        )

    def _require(self, label: str) -> None:
        if self.label_means[label] is None:
            raise MissingInputError(f"there are no values of {label} to train on")

    def _pipeline_of(
        self, trees: Sequence[list[Node]], boosting: Boosting
    ) -> PipelineModel:
        scaler = self._scaling.stages[-1]
        thresholds = [
            [(edge - mean) * (1.0 / stddev) for edge in edges]
            for edges, mean, stddev in zip(
                self._borders.values(), scaler.mean, scaler.std
            )
        ]
        return self._pipeline(
            to_gbt_model(self._spark, _build_regressor(boosting), trees, thresholds)
        )

    def _pipeline(self, gbt_model: GBTRegressionModel) -> PipelineModel:
        return PipelineModel([*self._scaling.stages, gbt_model])


def with_prediction(
    rows: DataFrame, pipeline: PipelineModel, output_col: str
) -> DataFrame:
    """Add a fitted pipeline's unclipped prediction as ``output_col``."""
    return (
        pipeline.transform(rows)
        .drop(*_TEMP_COLUMNS)
        .withColumnRenamed("prediction", output_col)
    )


def split_by_latest_month(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by file month into (all earlier months, latest month)."""
    latest_month = F.lit(rows.agg(F.max("month")).first()[0])
    return rows.filter(F.col("month") < latest_month), rows.filter(
        F.col("month") == latest_month
    )


def _build_regressor(boosting: Boosting) -> GBTRegressor:
    return GBTRegressor(
        weightCol="weight",
        # Spark ML may add a bin for zero, and would then merge others to make room for it.
        maxBins=MAX_BINS + 1,
        checkpointInterval=TREES_PER_CHECKPOINT,
        **boosting.spark_params(),
    )


def _profile_features(rows: DataFrame) -> list[Row]:
    """Compute ``n_rows``, ``mean``, ``stddev`` and bin ``centres`` for each feature, in order.

    A single pass counts rows per feature value rounded to 0.01, so the quantiles are computed over
    about ten thousand counts regardless of table size. Each value is weighted by the square root of
    its count, so that a very frequent value does not use up the bins. Features with at most
    ``MAX_BINS`` distinct values also list them in ``few_values``.
    """
    exploded_df = rows.selectExpr(
        f"posexplode(array({', '.join(FEATURES)})) AS (feature, value)"
    )
    histogram_df = exploded_df.groupBy(
        "feature", F.expr("rint(100 * value) / 100 AS step")
    ).agg(*named(n="count(*)", middle="avg(value)", spread="var_pop(value)"))
    sum_squares = (
        "sum(n * (spread + middle * middle)) - pow(sum(n * middle), 2) / sum(n)"
    )
    stddev_expr = f"sqrt(greatest({sum_squares}, 0) / (sum(n) - 1))"
    quantiles = ", ".join(
        str((bin_idx + 0.5) / MAX_BINS) for bin_idx in range(MAX_BINS)
    )
    agg_exprs = named(
        n_rows="sum(n)",
        mean="sum(n * middle) / sum(n)",
        stddev=f"if(count(*) > 1 OR max(spread) > 0, {stddev_expr}, 0)",
        centres=f"percentile(step, array({quantiles}), ceil(sqrt(n)))",
        few_values=f"if(count(*) <= {MAX_BINS}, sort_array(collect_list(step)), NULL)",
    )
    if profiles := sorted(histogram_df.groupBy("feature").agg(*agg_exprs).collect()):
        return profiles
    raise MissingInputError("there are no rows to train on")


def _get_bin_centres(profile: Row) -> list[float]:
    # Offset the centres by a quarter of the 0.01 step so that no bin edge equals a real value.
    return sorted({round(centre, 2) + 0.0025 for centre in profile.centres})


def _borders(name: str, profile: Row) -> list[float]:
    """Return the upper edge of each of a feature's bins except the last."""
    is_binned = name in BINNED_FEATURES or profile.few_values is None
    centres = _get_bin_centres(profile) if is_binned else profile.few_values
    return [(lower + upper) / 2 for lower, upper in pairwise(centres)]


def _aggregate_binned_rows(rows: DataFrame, profiles: Sequence[Row]) -> DataFrame:
    bin_exprs = dict(zip(FEATURES, FEATURES))
    for name in BINNED_FEATURES:
        bin_exprs[name] = _nearest_centre_sql(
            name, _get_bin_centres(profiles[FEATURES.index(name)])
        )
    bucket_expr = (
        f"pmod(xxhash64({', '.join([*FEATURES, *LABELS])}), {BUCKETS_PER_CELL})"
    )
    means = {
        label: f"avg(rint({label} / {_LABEL_STEP}D)) * {_LABEL_STEP}D"
        for label in LABELS
    }
    weights = {f"{label}_weight": f"count({label})" for label in LABELS}
    grouped = rows.select(*named(**bin_exprs, lot=bucket_expr), *LABELS).groupBy(
        *FEATURES, "lot"
    )
    return grouped.agg(*named(**means, **weights))


def _nearest_centre_sql(column: str, centres: Sequence[float]) -> str:
    """Build a SQL expression that binary-searches the ascending centres for the nearest one."""
    if len(centres) == 1:
        return f"{centres[0]}D"
    lower = centres[: len(centres) // 2]
    upper = centres[len(centres) // 2 :]
    edge = (lower[-1] + upper[0]) / 2
    return f"if({column} <= {edge}D, {_nearest_centre_sql(column, lower)}, {_nearest_centre_sql(column, upper)})"


def _scaling(spark: SparkSession, profiles: Sequence[Row]) -> PipelineModel:
    """Fit the pipeline stages that standardise the features.

    A scaler model can only be created by fitting. Two synthetic rows with the full dataset's means
    and standard deviations produce the same scaler without another scan.
    """
    z_scores = -math.sqrt(0.5), math.sqrt(0.5)
    synthetic_rows = [
        [profile.mean + z * profile.stddev for profile in profiles] for z in z_scores
    ]
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="unscaled")
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    synthetic_df = create_df_from_rows(
        spark, synthetic_rows, dict.fromkeys(FEATURES, "double")
    )
    return Pipeline(stages=[assembler, scaler]).fit(synthetic_df)
