"""Record job runs in the Parquet tables read by ``tripflow.tracking.reports``."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.frames.reshape import first_per_group
from tripflow.frames.typed import create_df_from_rows
from tripflow.runtime import run_concurrently
from tripflow.schemas import INPUT_TABLES, RUN_METRICS, RUN_PARAMS, TRACKING_RUNS
from tripflow.sources.storage import join_path
from tripflow.sources.tables import read_if_present, table_path

# Experiment and run names that reports use to query the log.
ETL_EXPERIMENT = "trip_etl"
MODEL_EXPERIMENT = "trip_model"
SILVER_RUN = "raw_to_silver_batch"
GOLD_RUN = "silver_to_gold"
TRAINING_RUN = "taxi_model_training"

RUNNING = "RUNNING"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the run log and the registry."""
    return datetime.now(UTC).replace(tzinfo=None)


class Run:
    """The parameters and metrics of a run in progress."""

    def __init__(
        self, log: "RunLog", experiment: str, name: str, parent_run_id: str | None
    ):
        self.log = log
        self.run_id = uuid.uuid4().hex
        self.experiment = experiment
        self.name = name
        self.parent_run_id = parent_run_id
        self.start_time = utc_now()
        self.params: dict[str, str] = {}
        self.metrics: list[tuple] = []
        self.metric_tables: list[DataFrame] = []

    def log_params(self, params: Mapping[str, object]) -> None:
        """Log parameters as strings."""
        self.params.update({key: str(value) for key, value in params.items()})

    def log_metrics(self, metrics: Mapping[str, float | None], step: int = 0) -> None:
        """Log metrics, skipping any whose value is None."""
        for key, value in metrics.items():
            if value is not None:
                self.metrics.append((self.run_id, key, float(value), utc_now(), step))

    def log_metric_table(self, metrics: DataFrame) -> None:
        """Log a DataFrame of ``metric_key`` and ``metric_value`` without collecting it."""
        self.metric_tables.append(
            metrics.select(
                F.lit(self.run_id).alias("run_id"),
                "metric_key",
                F.col("metric_value").cast("double"),
                F.lit(utc_now().isoformat()).cast("timestamp_ntz").alias("logged_at"),
                F.lit(0).cast("bigint").alias("step"),
            )
        )

    def start_child(
        self, name: str, params: Mapping[str, object] | None = None
    ) -> AbstractContextManager["Run"]:
        """Start a child run with its own status and end time."""
        return self.log.start_run(self.experiment, name, params, self.run_id)


# Callback invoked once a run is visible in the log, e.g. so a scheduler can record its ID.
StartListener = Callable[[Run], None]


class RunLog:
    """An append-only log stored in a directory as ``tracking_runs``, ``run_metrics`` and ``run_params``.

    Each run appends one entry when it starts and one when it ends, and readers see the latest.
    Every entry has its own partition directories, so jobs can log concurrently. ``tracking_runs``
    is written last, so an entry appears there only after its metrics and parameters are stored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, on_start: StartListener | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._on_start = on_start

    @contextmanager
    def start_run(
        self,
        experiment: str,
        name: str,
        params: Mapping[str, object] | None = None,
        parent_run_id: str | None = None,
    ) -> Iterator[Run]:
        """Log a run as RUNNING on entry, and as FINISHED, FAILED or KILLED on exit.

        If the process crashes in between, the run stays RUNNING with only its initial parameters.
        """
        run = Run(self, experiment, name, parent_run_id)
        status = "KILLED"
        run.log_params(params or {})
        self._store(run, RUNNING)
        try:
            if self._on_start is not None:
                self._on_start(run)
            yield run
            status = "FINISHED"
        except Exception:
            status = "FAILED"
            raise
        finally:
            self._store(run, status)

    def runs(self) -> DataFrame:
        """Return the latest record for each run."""
        return self._latest("tracking_runs", "run_id")

    def metrics(self) -> DataFrame:
        """Return one row per logged metric value."""
        return read_if_present(
            self.spark, table_path(self.folder, "run_metrics"), RUN_METRICS
        )

    def params(self) -> DataFrame:
        """Return the latest record for each run and parameter."""
        return self._latest("run_params", "run_id", "param_key")

    def status_of(self, run_id: str) -> str:
        """Return the stored status of a run."""
        return self.runs().filter(F.col("run_id") == run_id).first().status

    def _latest(self, table: str, *keys: str) -> DataFrame:
        schema = {**INPUT_TABLES[table], "entry": "string"}
        entries = read_if_present(self.spark, table_path(self.folder, table), schema)
        return first_per_group(
            entries, keys, [F.col("entry").endswith("-opened")]
        ).drop("entry")

    def _store(self, run: Run, status: str) -> None:
        is_running = status == RUNNING
        entry, end_time = (
            (f"{run.run_id}-opened", None) if is_running else (run.run_id, utc_now())
        )

        def write_entry(table: str, df: DataFrame) -> None:
            df.coalesce(1).write.parquet(
                join_path(table_path(self.folder, table), f"entry={entry}")
            )

        pending_writes = []
        if run.params:
            params = [(run.run_id, *param) for param in run.params.items()]
            pending_writes.append(
                ("run_params", create_df_from_rows(self.spark, params, RUN_PARAMS))
            )
        if run.metrics or run.metric_tables:
            scalar_metrics = create_df_from_rows(self.spark, run.metrics, RUN_METRICS)
            pending_writes.append(
                (
                    "run_metrics",
                    reduce(DataFrame.unionByName, run.metric_tables, scalar_metrics),
                )
            )
        run_concurrently(
            self.spark, [partial(write_entry, *args) for args in pending_writes]
        )
        row = (
            run.run_id,
            run.experiment,
            run.name,
            run.parent_run_id,
            status,
            run.start_time,
            end_time,
        )
        write_entry(
            "tracking_runs", create_df_from_rows(self.spark, [row], TRACKING_RUNS)
        )
