import random
from itertools import pairwise

from tests.llm.corpus import reference_components
from tripflow.llm.components import connected_components
from tripflow.llm.tables import Scratch


def test_handles_long_chains_stars_self_loops_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 600))]
    edges += [(700, 700), (701, 702), (702, 701)]
    with Scratch(spark, "test") as scratch:
        result_df = connected_components(
            spark.createDataFrame(edges, "x long, y long"), scratch
        )
        expected = reference_components(
            {node for edge in edges for node in edge}, edges
        )
        assert sorted(result_df.collect()) == sorted(
            item for item in expected.items() if len({*item}) > 1
        )


def test_empty_input(spark):
    with Scratch(spark, "test") as scratch:
        assert connected_components(
            spark.range(0).selectExpr("id", "id"), scratch
        ).isEmpty()
