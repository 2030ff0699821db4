"""Builders for small test tables. All data is synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripflow.models.serving import FARE, Model, Target
from tripflow.operators.cleaning import combine_fleets
from tripflow.schemas import (
    FEATURES,
    FLEETS,
    INPUT_TABLES,
    PAIR_MEANS,
    TREE_NODES,
    Schema,
    to_ddl,
)

NAN = float("nan")
INF = float("inf")
MONDAY_MORNING = datetime(2024, 1, 15, 8)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# A leaf value, or a split: (feature, threshold, left subtree for <=, right subtree for >).
Tree = float | tuple


def trip(
    pu=1,
    do=2,
    miles=2.0,
    fare=10.0,
    minutes=10,
    pickup=MONDAY_MORNING,
    month="2024-01",
    **overrides,
) -> dict:
    """Build a raw trip record for either fleet's schema. The defaults pass cleaning."""
    dropoff = None if None in (pickup, minutes) else pickup + timedelta(minutes=minutes)
    record = dict(
        pulocationid=pu, dolocationid=do, trip_distance=miles, fare_amount=fare
    )
    for fleet in FLEETS.values():
        record.update({fleet.pickup_column: pickup, fleet.dropoff_column: dropoff})
    return {**record, "file_month": month, **overrides}


def zone(locationid: int, name: str | None, borough: str | None = "North") -> dict:
    return {
        "locationid": locationid,
        "zone": name,
        "borough": borough,
        "service_zone": "Town",
    }


def make_request(
    request_id: int, origin="Harbour", destination="Market", **overrides
) -> dict:
    form = {
        "pickup_hour": 8,
        "day_name": "Lunes",
        "month_num": 1,
        "fleet_name": "Yellow",
    }
    route = {"origin_zone": origin, "destination_zone": destination}
    return {
        "request_id": request_id,
        "requested_at": MONDAY_MORNING,
        **route,
        **form,
        **overrides,
    }


def run(run_id: str, name: str | None, day=1, parent=None, experiment="site") -> dict:
    identifiers = {
        "run_id": run_id,
        "experiment": experiment,
        "run_name": name,
        "parent_run_id": parent,
    }
    return {**identifiers, "status": "FINISHED", "start_time": datetime(2023, 5, day)}


def make_metric(run_id: str, key: str, value: float, step=0, minute=0) -> dict:
    timing = {"logged_at": datetime(2023, 6, 1, 0, minute), "step": step}
    return {"run_id": run_id, "metric_key": key, "metric_value": value, **timing}


def version(
    model_name: str, model_version: int, stage: str, run_id: str | None = None
) -> dict:
    identifiers = {"model_name": model_name, "model_version": model_version}
    return {
        **identifiers,
        "stage": stage,
        "run_id": run_id,
        "created_at": MONDAY_MORNING,
    }


def make_tree_nodes(*trees: Tree, weight=1.0, **identifiers) -> list[dict]:
    """Flatten the trees into node rows, adding the ``identifiers`` columns to each row."""
    rows = []
    for tree_no, root in enumerate(trees):
        queue = [root]
        for node_no, tree in enumerate(queue):
            row = dict(
                feature_no=-1,
                threshold=0.0,
                left_node=-1,
                right_node=-1,
                node_value=tree,
            )
            if isinstance(tree, tuple):
                feature, threshold, *children = tree
                row.update(
                    feature_no=FEATURES.index(feature),
                    threshold=threshold,
                    node_value=0.0,
                )
                row.update(left_node=len(queue), right_node=len(queue) + 1)
                queue += children
            rows.append(
                dict(
                    row,
                    tree_no=tree_no,
                    node_no=node_no,
                    tree_weight=weight,
                    **identifiers,
                )
            )
    return rows


def make_step_tree(feature: str, outputs_by_value: Mapping[float, float]) -> Tree:
    """Build a tree that maps each listed feature value to its output."""
    (threshold, output), *remaining = sorted(outputs_by_value.items())
    return (
        (feature, threshold, output, make_step_tree(feature, dict(remaining)))
        if remaining
        else output
    )


def model(*trees: Tree, target: Target = FARE) -> Model:
    return Model(
        target, make_arrow_table(make_tree_nodes(*trees), TREE_NODES), version=1
    )


def make_arrow_table(rows: Iterable[Mapping], schema: Schema) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with null."""
    fields = [(name, _ARROW_TYPES[spark_type]) for name, spark_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema: Schema) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def columns(spark: SparkSession, **values: list) -> DataFrame:
    """Build a DataFrame from lists of column values, using Arrow type inference."""
    table = pa.table(values)
    spark_types = {arrow_type: name for name, arrow_type in _ARROW_TYPES.items()}
    schema_ddl = ", ".join(
        f"{field.name} {spark_types[field.type]}" for field in table.schema
    )
    return spark.createDataFrame(table, schema_ddl)


def trips(
    spark: SparkSession, yellow: Iterable[dict], green: Iterable[dict] = ()
) -> DataFrame:
    """Combine raw records from both fleets into a DataFrame with their common schema."""
    records = {"yellow": yellow, "green": green}
    return combine_fleets(
        {n: make_df(spark, rows, FLEETS[n].schema) for n, rows in records.items()}
    )


def make_known_routes(
    spark: SparkSession, miles: Mapping[tuple[int, int], float]
) -> DataFrame:
    """Build a DataFrame of zone pairs and mean distances for routes with trip history."""
    schema = dict(list(PAIR_MEANS.items())[:3])
    return make_df(
        spark,
        [dict(zip(schema, (*pair, mean))) for pair, mean in miles.items()],
        schema,
    )


def write_parquet_file(path: Path, rows: Iterable[Mapping], schema: Schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_input_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``folder``."""
    files = (path for path in folder.rglob("*.parquet") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}
