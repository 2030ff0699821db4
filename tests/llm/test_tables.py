from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from tests.compare import get_executed_plan
from tests.llm.corpus import documents, collect_records
from tripflow.llm.tables import Scratch, deduplicate_by_id, with_group_aggregates


def test_scratch_deletes_temp_tables_and_restores_session_config(spark):
    with Scratch(spark, "test") as scratch:
        original_conf = spark.conf.getAll
        temp_df = scratch.store(spark.range(5))
        retained_df = scratch.keep(temp_df)
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
    assert files and not any(file.exists() for file in files)
    assert retained_df.count() == 5
    assert spark.conf.getAll == original_conf


def test_deduplicate_by_id_keeps_most_complete_row_and_all_null_ids(spark):
    rows = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (1, None),
        (2, "x"),
        (2, "longer"),
        (None, "n"),
        (None, "n"),
    ]
    docs_df = documents(spark, rows).select(F.lit(0).alias("leading"), "*")
    deduped_df = deduplicate_by_id(docs_df)
    actual = sorted(
        ((row["doc_id"], row["text"]) for row in collect_records(deduped_df)), key=str
    )
    assert actual == [(1, "a"), (2, "longer"), (None, "n"), (None, "n")]
    assert deduped_df.columns == docs_df.columns


def test_group_aggregates_use_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    skewed_df = spark.range(90_000).selectExpr(
        "xxhash64(id) AS value", "if(id % 3 = 0, 0, id) AS key"
    )
    assert "skew=true" in get_executed_plan(
        with_group_aggregates(skewed_df, "key", n=F.count("*"))
    )
