import random
from itertools import pairwise, product

from tests.builders import INF, make_known_routes, trip, trips
from tests.compare import assert_rows_equal
from tripflow.operators.routes import fallback_errors, shortest_routes


def floyd_warshall(edges: dict) -> list[tuple]:
    nodes = {node for edge in edges for node in edge}
    distances = dict(edges)
    for via, start, end in product(nodes, repeat=3):
        miles = distances.get((start, via), INF) + distances.get((via, end), INF)
        if start != end and miles < distances.get((start, end), INF):
            distances[start, end] = miles
    return [(*pair, miles, edges.get(pair)) for pair, miles in distances.items()]


def test_shortest_routes_match_floyd_warshall_on_random_graph(spark):
    rng = random.Random(6)
    edges = {
        tuple(rng.sample(range(-2, 30), 2)): rng.uniform(0.2, 20) for _ in range(70)
    }
    assert_rows_equal(
        shortest_routes(make_known_routes(spark, edges)), floyd_warshall(edges)
    )


def test_prefers_multi_hop_path_over_longer_direct_edge(spark):
    edges = {**dict.fromkeys(pairwise(range(60)), 0.25), (0, 59): 99.0, (70, 71): 1.0}
    expected = floyd_warshall(edges)
    assert (0, 59, 14.75, 99.0) in expected
    assert_rows_equal(shortest_routes(make_known_routes(spark, edges)), expected)


def test_each_fallback_is_evaluated_on_rare_route_trips_it_covers(spark):
    routes_df = shortest_routes(make_known_routes(spark, {(1, 2): 2.0, (2, 3): 7.0}))
    trips_df = trips(
        spark, [trip(1, 2), trip(2, 1, 2.5), trip(1, 3, 8.0), trip(8, 9, 3.0)]
    )
    assert_rows_equal(
        fallback_errors(trips_df, routes_df),
        [
            ("default", 3, 3, 2.5, 2.5),
            ("way_back", 3, 1, 0.5, 2.5),
            ("chained", 3, 1, 1.0, 3.0),
        ],
    )
