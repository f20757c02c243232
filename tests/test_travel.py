import numpy as np
import pytest

from eventide.operators import graphs
from eventide.plans import travel
from tests.oracle import assert_same

CASES = [
    (travel.cloned_plate_suspects, travel.CLONED_PLATE_SUSPECTS_SQL),
    (travel.area_trip_matrix, travel.AREA_TRIP_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def shortest(edges):
    """Lengths between all nodes, one node after the other allowed in between."""
    nodes = sorted({n for pair in edges for n in pair})
    far = np.full((len(nodes), len(nodes)), np.inf)
    for (a, b), d in edges.items():
        far[nodes.index(a), nodes.index(b)] = d
    for k in range(len(nodes)):
        far = np.minimum(far, far[:, [k]] + far[[k], :])
    np.fill_diagonal(far, np.inf)
    return {(nodes[i], nodes[j]): far[i, j] for i, j in zip(*np.nonzero(np.isfinite(far)))}


def check_routes(edges, rows):
    expected = shortest(edges)
    assert {(r[0], r[1]) for r in rows} == set(expected)
    for a, b, length, route in rows:
        assert (route[0], route[-1]) == (a, b) and len(set(route)) == len(route)
        assert abs(length - sum(edges[s] for s in zip(route, route[1:]))) < 1e-6 * (1 + length)
        assert abs(length - expected[a, b]) < 1e-6 * (1 + length)


@pytest.mark.parametrize("in_memory", [0, 100])
def test_shortest_paths(spark, in_memory):
    """Two parts without a way between them, a ring, an edge of length 0 and a detour that is shorter."""
    edges = {("a", "b"): 9.0, ("a", "c"): 1.0, ("c", "d"): 0.0, ("d", "b"): 2.0, ("b", "a"): 4.0, ("x", "y"): 3.0}
    df = spark.createDataFrame([(*pair, d) for pair, d in edges.items()], "s string, t string, d double")
    check_routes(edges, [tuple(r) for r in graphs.shortest_paths(df, "s", "t", "d", "route", in_memory).collect()])


def test_fastest_routes(spark, sf001):
    segments = travel.segment_travel_times(spark, sf001).collect()
    edges = {(r.from_monitor, r.to_monitor): r.avg_seconds for r in segments}
    check_routes(edges, [tuple(r) for r in travel.fastest_routes(spark, sf001).collect()])
