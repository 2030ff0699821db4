"""Read-only reports on the job outputs stored in a lake."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.gold import compute_control_totals, read_gold
from tripflow.jobs.silver import read_silver
from tripflow.models.evaluation import compare_with_production
from tripflow.models.registry import ModelRegistry
from tripflow.operators.drift import drift_by_month
from tripflow.operators.features import training_table
from tripflow.operators.pairs import busiest_pairs
from tripflow.operators.quality import pickup_months_per_file
from tripflow.operators.summaries import count_by_fleet_month, describe_columns
from tripflow.schemas import FLEET_MONTH_KEY, LABELS
from tripflow.sources.lake import Lake
from tripflow.sources.layout import describe_layout
from tripflow.tracking import reports
from tripflow.tracking.run_log import RunLog


class LakeReports:
    """One method per report. Results are sorted for display, except for trip-level tables."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self._spark = spark
        self._lake = lake
        self._log = RunLog(spark, lake.log_dir)
        self._registry = ModelRegistry(spark, lake.registry_dir)

    def silver(self) -> DataFrame:
        """Return the silver table of clean trips."""
        return read_silver(self._spark, self._lake.silver_dir)

    def silver_counts(self) -> DataFrame:
        """Count clean trips by fleet and month."""
        return count_by_fleet_month(self.silver()).orderBy(*FLEET_MONTH_KEY)

    def silver_files(self) -> DataFrame:
        """Return the file count, scan task count, row count and size of each silver partition."""
        layout = describe_layout(self._spark, self._lake.silver_dir, FLEET_MONTH_KEY)
        return layout.orderBy("partition_name")

    def stray_months(self) -> DataFrame:
        """Report late-arriving and misdated trips in each silver partition."""
        return pickup_months_per_file(self.silver()).orderBy(
            *FLEET_MONTH_KEY, "pickup_month"
        )

    def features(self) -> DataFrame:
        """Return the training table."""
        return self._gold("features")

    def feature_summary(self) -> DataFrame:
        """Return summary statistics for fare, duration and distance."""
        return describe_columns(self.features(), [*LABELS, "trip_distance"])

    def drift(self) -> DataFrame:
        """Measure each month's feature and label drift relative to earlier months."""
        monthly_drift = drift_by_month(training_table(self.silver(), keep=["month"]))
        return monthly_drift.orderBy("column_name", "month")

    def top_pairs(self) -> DataFrame:
        """Return the ten busiest routes."""
        return busiest_pairs(self._gold("dist_media"))

    def hourly(self) -> DataFrame:
        """Return the mean fare, duration, distance and cost per kilometre by fleet and hour."""
        return self._gold("agg_hourly").orderBy("fleet", "hour")

    def gold_totals(self) -> DataFrame:
        """Return each gold table's control totals for trips, fares, miles and minutes."""
        return compute_control_totals(self._spark, self._lake.gold_dir)

    def latest_runs(self) -> DataFrame:
        """Return the status and metrics of each experiment's most recent run."""
        latest = reports.latest_run_metrics(self._log.runs(), self._log.metrics())
        return latest.orderBy("experiment", "metric_key")

    def load_history(self) -> DataFrame:
        """Return the cleaning statistics for each monthly file in every load."""
        history = reports.build_load_history(self._log.runs(), self._log.metrics())
        return history.orderBy("experiment", *FLEET_MONTH_KEY, "load_no")

    def scorecard(self) -> DataFrame:
        """Return the test metrics of the latest training run."""
        scores = reports.build_scorecard(self._log.runs(), self._log.metrics())
        return scores.orderBy("experiment", "model_name")

    def leaderboard(self) -> DataFrame:
        """List all model versions with their stage, logged test error and hyperparameters."""
        log_tables = self._log.metrics(), self._log.params()
        leaderboard = reports.build_leaderboard(self._registry.versions(), *log_tables)
        return leaderboard.orderBy("model_name", "model_version")

    def candidates(self) -> DataFrame:
        """Compare every saved version with the Production version on the current training table."""
        scores = compare_with_production(self.features(), self._registry)
        return scores.orderBy("model_name", "model_version")

    def _gold(self, name: str) -> DataFrame:
        return read_gold(self._spark, self._lake.gold_dir, name)
