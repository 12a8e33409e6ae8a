"""Test sessionization, connected components and k-means against pure Python implementations."""

from datetime import datetime, timedelta
from random import Random

import pytest

from tallymill.operators.components import connected_components
from tallymill.operators.kmeans import kmeans
from tallymill.operators.sessions import merge_sessions
from tests.brute_force import reference_components, reference_kmeans, reference_sessions
from tests.support import assert_same_rows

SPANS_SCHEMA = "id string, first timestamp, last timestamp, n bigint"


def test_batch_and_incremental_session_merges_match_reference(frame):
    rng = Random(5)
    start = datetime(1969, 12, 31, 23, 30)
    events = [
        (rng.choice("aab"), start + timedelta(seconds=rng.randrange(0, 9000, 20)))
        for _ in range(200)
    ]
    spans = [(key, time, time, 1) for key, time in events]

    def sessionize(df):
        return merge_sessions(df, "id", "first", "last", "n", gap_seconds=60)

    expected = reference_sessions(events, timedelta(seconds=60))
    assert_same_rows(sessionize(frame(SPANS_SCHEMA, spans)), expected)
    initial_df = sessionize(frame(SPANS_SCHEMA, spans[:120]))
    assert_same_rows(
        sessionize(initial_df.union(frame(SPANS_SCHEMA, spans[120:]))), expected
    )


def test_connected_components_handles_chains_stars_and_self_loops(frame):
    nodes = list(range(150))
    Random(7).shuffle(nodes)
    chain = list(zip(nodes[:59], nodes[1:60], strict=True))
    star = [(leaf, nodes[60]) for leaf in nodes[61:120]]
    edges = [*chain, *star, *star, (nodes[130], nodes[130]), (nodes[131], nodes[132])]
    result = connected_components(
        frame("id int", zip(nodes)), frame("a int, b int", edges)
    )
    assert_same_rows(result, reference_components(nodes, edges))


@pytest.mark.parametrize("n_iterations", [0, 1, 10])
def test_kmeans_breaks_ties_by_index_and_keeps_empty_cluster_centroids(
    frame, n_iterations
):
    rng = Random(9)
    points = [(0.5, 0.5), (0.5, 0.5)] + [
        (rng.random(), rng.random()) for _ in range(40)
    ]
    centroids = [[1.0, 0.0], [0.0, 1.0], [50.0, 50.0]]
    result = kmeans(
        frame("x double, y double", points), ["x", "y"], centroids, n_iterations
    )
    assignments = reference_kmeans(points, centroids, n_iterations)
    assert_same_rows(
        result,
        [
            (*point, *assignment)
            for point, assignment in zip(points, assignments, strict=True)
        ],
    )
