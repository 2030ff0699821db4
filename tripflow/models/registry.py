"""Model registry that stores versions, stages and trees as Parquet tables in one directory."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.errors import ModelError
from tripflow.frames.typed import create_df_from_rows
from tripflow.models.promotion import PRODUCTION, UNSTAGED
from tripflow.models.serving import Model, Target
from tripflow.runtime import run_concurrently
from tripflow.schemas import MODEL_NODES, MODEL_VERSIONS
from tripflow.sources.sinks import create_table, replace_partitions
from tripflow.sources.storage import join_path, is_write_complete, list_names
from tripflow.sources.tables import read_if_present, table_path
from tripflow.tracking.run_log import utc_now

# The whole model is serialized with every task. The default allows 500 full trees of depth 7.
MAX_NODES_CONFIG_KEY = "spark.tripflow.maxModelNodes"
MAX_NODES_PER_MODEL = 130_000

SNAPSHOT_SCHEMA = {
    "model_name": "string",
    "model_version": "bigint",
    "old_stage": "string",
    "stage": "string",
    "run_id": "string",
    "created_at": "timestamp_ntz",
}

_VERSION_KEY = ["model_name", "model_version"]

PromotionPolicy = Callable[[DataFrame, Sequence[str] | None], DataFrame]


@dataclass(frozen=True)
class NewVersion:
    """A fitted model to register, with the ID of its training run."""

    model_name: str
    run_id: str | None
    nodes: pa.Table
    pipeline: PipelineModel | None = None


class ModelRegistry:
    """A file-based model registry with the following directory layout:

    - ``model_versions.parquet``: the initial versions, if any;
    - ``snapshots/N``: all versions after the N-th change. The latest complete snapshot is current,
      so changes are atomic, and earlier snapshots are retained for auditing;
    - ``model_nodes.parquet``: the tree nodes used for inference;
    - ``pipelines/NAME/VERSION/N``: the Spark ML pipeline of a version that was trained here, from
      the N-th registration attempt.

    Supports any number of concurrent readers alongside a single writer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self) -> DataFrame:
        """Return all versions. ``old_stage`` is the stage before the latest promotion, if any."""
        snapshots = reversed(self._numbered("snapshots"))
        current = next(
            (path for path in snapshots if is_write_complete(self.spark, path)), None
        )
        path = current or table_path(self.folder, "model_versions")
        return read_if_present(self.spark, path, SNAPSHOT_SCHEMA)

    def nodes(self) -> DataFrame:
        """Return the tree nodes of all saved versions."""
        return read_if_present(
            self.spark, table_path(self.folder, "model_nodes"), MODEL_NODES
        )

    def load(self, *targets: Target, stage: str = PRODUCTION) -> list[Model]:
        """Load each target's latest version in ``stage``. Raises ``ModelError`` if one has none."""
        latest = self._versions_in(stage, [target.model_name for target in targets])
        return self.load_versions(
            [(target, latest[target.model_name]) for target in targets]
        )

    def load_versions(self, requested: Sequence[tuple[Target, int]]) -> list[Model]:
        """Load the requested versions in a single Spark job."""
        keys = [(target.model_name, version) for target, version in requested]
        predicates = (
            (F.col("model_name") == n) & (F.col("model_version") == v) for n, v in keys
        )
        # Reaching this limit means that a model is too large, and it is rejected below.
        row_limit = self._max_nodes() * len(requested) + 1
        node_table = (
            self.nodes()
            .filter(reduce(operator.or_, predicates))
            .limit(row_limit)
            .toArrow()
        )
        nodes_by_key = {
            (n, v): node_table.filter(
                (pc.field("model_name") == n) & (pc.field("model_version") == v)
            )
            for n, v in keys
        }
        for (name, _), nodes in nodes_by_key.items():
            self._require_servable_size(name, nodes)
        for (name, version), nodes in nodes_by_key.items():
            if nodes.num_rows == 0:
                raise ModelError(
                    f"version {version} of {name} has no trees in {self.folder}"
                )
        return [
            Model(target, nodes_by_key[key].drop_columns(_VERSION_KEY), version)
            for (target, version), key in zip(requested, keys)
        ]

    def load_pipeline(self, model_name: str, stage: str = PRODUCTION) -> PipelineModel:
        """Load the Spark ML pipeline, including scaling, of the latest version in ``stage``."""
        version = self._versions_in(stage, [model_name])[model_name]
        attempt_paths = self._numbered("pipelines", model_name, str(version))
        if not attempt_paths:
            raise ModelError(
                f"version {version} of {model_name} has no pipeline in {self.folder}"
            )
        return PipelineModel.load(attempt_paths[-1])

    def register(self, models: Sequence[NewVersion]) -> list[int]:
        """Register each model as its next version, unstaged, and return the version numbers.

        Versions are published only after their files are fully written. A retry after a failure
        reuses the same version numbers and supersedes any partial output. Models that are too large
        to serve are rejected.
        """
        for model in models:
            self._require_servable_size(model.model_name, model.nodes)
        versions_df = self.versions()
        latest = _get_latest_versions(
            versions_df, [model.model_name for model in models]
        )
        rows, save_tasks, node_dfs = [], [], []
        for model in models:
            name = model.model_name
            version = latest[name] = latest.get(name, 0) + 1
            rows.append((name, version, UNSTAGED, model.run_id, utc_now()))
            key_cols = {"model_name": F.lit(name), "model_version": F.lit(version)}
            node_dfs.append(
                self.spark.createDataFrame(model.nodes).withColumns(key_cols)
            )
            if model.pipeline is not None:
                path = self._next_numbered("pipelines", name, str(version))
                save_tasks.append(partial(model.pipeline.save, path))
        save_tasks.append(
            partial(self._store_nodes, reduce(DataFrame.unionByName, node_dfs))
        )
        run_concurrently(self.spark, save_tasks)
        new_versions_df = create_df_from_rows(self.spark, rows, MODEL_VERSIONS)
        self.publish(versions_df.unionByName(new_versions_df, allowMissingColumns=True))
        return [version for _, version, *_ in rows]

    def promote(
        self, policy: PromotionPolicy, model_names: Sequence[str] | None = None
    ) -> None:
        """Apply a policy from ``tripflow.models.promotion`` to all models or the named ones."""
        self.publish(policy(self.versions(), model_names))

    def publish(self, versions_df: DataFrame) -> None:
        """Write the given versions as the new current snapshot."""
        create_table(versions_df, self._next_numbered("snapshots"))

    def copy_to(self, folder: str) -> "ModelRegistry":
        """Copy this registry's versions and trees to a new registry in ``folder``."""
        destination = ModelRegistry(self.spark, folder)
        destination._store_nodes(self.nodes())
        destination.publish(self.versions())
        return destination

    def _max_nodes(self) -> int:
        return int(self.spark.conf.get(MAX_NODES_CONFIG_KEY, str(MAX_NODES_PER_MODEL)))

    def _require_servable_size(self, name: str, nodes: pa.Table) -> None:
        if nodes.num_rows > (max_nodes := self._max_nodes()):
            raise ModelError(
                f"{name} is too large to serve: {MAX_NODES_CONFIG_KEY} allows {max_nodes} nodes"
            )

    def _versions_in(self, stage: str, model_names: Sequence[str]) -> dict[str, int]:
        latest = _get_latest_versions(
            self.versions().filter(F.col("stage") == stage), model_names
        )
        if missing := [name for name in model_names if name not in latest]:
            raise ModelError(
                f"no {stage} version of {', '.join(missing)} in {self.folder}"
            )
        return latest

    def _store_nodes(self, nodes_df: DataFrame) -> None:
        path = table_path(self.folder, "model_nodes")
        replace_partitions(
            nodes_df.hint("rebalance", *_VERSION_KEY), path, _VERSION_KEY
        )

    def _numbered(self, *path_parts: str) -> list[str]:
        """List the paths of the numbered entries in a subdirectory, oldest first."""
        folder = join_path(self.folder, *path_parts)
        return [
            join_path(folder, name)
            for name in list_names(self.spark, folder)
            if name.isdecimal()
        ]

    def _next_numbered(self, *path_parts: str) -> str:
        existing_ids = (
            int(path.rpartition("/")[2]) for path in self._numbered(*path_parts)
        )
        return join_path(
            self.folder, *path_parts, f"{max(existing_ids, default=0) + 1:08d}"
        )


def _get_latest_versions(
    versions_df: DataFrame, model_names: Sequence[str]
) -> dict[str, int]:
    filtered_df = versions_df.filter(F.col("model_name").isin(list(model_names)))
    return dict(filtered_df.groupBy("model_name").agg(F.max("model_version")).collect())
