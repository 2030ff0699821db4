import pytest

from tests.builders import (
    make_arrow_table,
    get_parquet_mtimes,
    write_input_tables,
    make_df,
    make_tree_nodes,
    version,
)
from tests.compare import assert_rows_equal, assert_tables_equal, collect_sorted_rows
from tripflow.errors import ModelError
from tripflow.models.promotion import highest_version, newest_unstaged
from tripflow.models.registry import MAX_NODES_CONFIG_KEY, ModelRegistry, NewVersion
from tripflow.models.serving import DURATION, FARE
from tripflow.schemas import MODEL_VERSIONS, TREE_NODES

STAGES_BY_MODEL = {
    "mixed": {1: "None", 2: "Production", 9: "None", 10: "Archived"},
    "doubled": {1: "Production", 2: "Production"},
}


def make_new_version(name: str, n_trees: int) -> NewVersion:
    return NewVersion(
        name, "run", make_arrow_table(make_tree_nodes(*[1.0] * n_trees), TREE_NODES)
    )


def changes(versions_df) -> list[tuple]:
    return collect_sorted_rows(
        versions_df.filter("stage != old_stage"), "model_name", "model_version", "stage"
    )


@pytest.fixture(scope="module")
def versions(spark):
    rows = [
        version(name, *entry)
        for name, stages in STAGES_BY_MODEL.items()
        for entry in stages.items()
    ]
    return make_df(spark, rows, MODEL_VERSIONS)


def test_promotes_newest_unstaged_version_and_leaves_other_models_unchanged(versions):
    expected = [("mixed", 2, "Archived"), ("mixed", 9, "Production")]
    assert changes(newest_unstaged(versions)) == expected


def test_highest_version_promotion_ignores_stage_and_is_idempotent(versions):
    promoted_df = highest_version(versions)
    expected = {
        ("doubled", 1, "Archived"),
        ("mixed", 2, "Archived"),
        ("mixed", 10, "Production"),
    }
    assert set(changes(promoted_df)) == expected
    assert changes(highest_version(promoted_df)) == []


def test_promotion_can_be_limited_to_selected_models(versions):
    assert changes(highest_version(versions, ["doubled"])) == [
        ("doubled", 1, "Archived")
    ]


def test_serves_highest_production_version(spark, odd_dir):
    assert [m.version for m in ModelRegistry(spark, odd_dir).load(FARE, DURATION)] == [
        10,
        3,
    ]


def test_new_version_is_served_only_after_promotion(spark, odd_dir, tmp_path):
    registry = ModelRegistry(spark, odd_dir).copy_to(str(tmp_path))
    assert registry.register(
        [make_new_version(FARE.model_name, 7), make_new_version("other", 1)]
    ) == [13, 1]
    assert registry.load(FARE)[0].version == 10

    registry.promote(newest_unstaged)
    (served_model,) = registry.load(FARE)
    assert (served_model.version, served_model.trees.n_trees) == (13, 7)
    assert ModelRegistry(spark, odd_dir).load(FARE)[0].version == 10


def test_failed_publish_leaves_registry_unchanged(spark, tmp_path, versions):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.publish(versions)
    original_versions = registry.versions().toArrow()
    original_mtimes = get_parquet_mtimes(tmp_path)
    failing_expr = "if(model_version = 10, raise_error('lost'), '') AS old_stage"
    with pytest.raises(Exception, match="lost"):
        registry.publish(
            registry.versions().drop("old_stage").selectExpr("*", failing_expr)
        )
    (tmp_path / "snapshots" / "00000007").mkdir()
    assert_tables_equal(registry.versions(), original_versions)

    registry.promote(highest_version, ["doubled"])
    assert_rows_equal(
        registry.versions().filter("stage != old_stage").select("stage"),
        [("Archived",)],
    )
    assert get_parquet_mtimes(tmp_path).items() >= original_mtimes.items()


def test_loading_unservable_model_raises_model_error(spark, tmp_path):
    version_rows = [
        version(FARE.model_name, 1, "Production"),
        version(DURATION.model_name, 1, "None"),
    ]
    registry = ModelRegistry(
        spark, write_input_tables(tmp_path, model_versions=version_rows)
    )
    with pytest.raises(ModelError, match="no Production version of xgb_duration"):
        registry.load(FARE, DURATION)
    with pytest.raises(ModelError, match="has no trees"):
        registry.load(FARE)
    with pytest.raises(ModelError, match="has no pipeline"):
        registry.load_pipeline(FARE.model_name)


def test_enforces_per_model_node_limit_on_register_and_load(spark, tmp_path, settings):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.register(
        [
            make_new_version(FARE.model_name, 11),
            make_new_version(DURATION.model_name, 1),
        ]
    )
    settings({MAX_NODES_CONFIG_KEY: "10"})
    for targets in ([FARE], [DURATION, FARE]):
        with pytest.raises(ModelError, match="xgb_fare is too large"):
            registry.load(*targets, stage="None")
    assert registry.load(DURATION, stage="None")[0].version == 1
    with pytest.raises(ModelError, match="xgb_duration is too large"):
        registry.register([make_new_version(DURATION.model_name, 11)])
    assert registry.register([make_new_version(DURATION.model_name, 10)]) == [2]
