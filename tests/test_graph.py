"""Tests for connected components and shortest paths against brute force, including graphs too large for one task."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fibrescout import storage
from fibrescout.operators import graph
from fibrescout.operators.graph import connected_components, nearest_origins
from fibrescout.operators.task_graphs import to_stars


def reference_components(edges) -> set[frozenset]:
    components = []
    for edge in map(frozenset, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return {component for component in components if len(component) > 1}


def reference_routes(memberships, origins) -> set[tuple]:
    """Return shortest paths as (member, hops, origin), relaxing all member pairs in each group until convergence."""
    best_routes = {origin: (0, origin) for origin in origins}
    edges = [
        (src, dst)
        for src, src_group in memberships
        for dst, dst_group in memberships
        if src_group == dst_group
    ]
    while True:
        previous_routes = dict(best_routes)
        for src, dst in edges:
            if src in best_routes:
                route = (best_routes[src][0] + 1, best_routes[src][1])
                best_routes[dst] = min(route, best_routes.get(dst, route))
        if best_routes == previous_routes:
            return {(member, *route) for member, route in best_routes.items()}


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1),
    st.integers(1, 40),
)
def test_to_stars_preserves_components_without_increasing_edge_count(edges, chunk_size):
    batches = pa.table(list(zip(*edges)), names=["node", "peer"]).to_batches(
        max_chunksize=3
    )
    star_edges = [
        tuple(row.values())
        for batch in to_stars(iter(batches), chunk_size)
        for row in batch.to_pylist()
    ]
    assert reference_components(star_edges) == reference_components(edges)
    assert len(star_edges) <= len(edges)


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_connected_components_on_chain_star_and_random_edges(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(400)] + [
        (1000, leaf) for leaf in range(1001, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ] + [(-1, -1), (1, 0)]
    rng.shuffle(edges)

    nodes_by_component = defaultdict(set)
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert len(dict(labels)) == len(labels)
    for node in {endpoint for edge in edges for endpoint in edge}:
        nodes_by_component[dict(labels).get(node, node)].add(node)
    assert {
        frozenset(nodes) for nodes in nodes_by_component.values() if len(nodes) > 1
    } == reference_components(edges)


def search(spark, memberships, origins) -> list[tuple]:
    rows = [
        (member, group, member if member in origins else None)
        for member, group in memberships
    ]
    return nearest_origins(
        spark.createDataFrame(rows, "member string, group bigint, origin string")
    ).collect()


def test_shortest_paths_traverse_chain_with_thousands_of_hops(spark):
    memberships = [
        (f"m{member:04}", member + offset)
        for member in range(3000)
        for offset in (0, 1)
    ]
    routes = search(spark, memberships, {"m0000", "m0010"})
    expected = [
        (f"m{i:04}", *min((i, "m0000"), (abs(i - 10), "m0010"))) for i in range(3000)
    ]
    assert sorted(routes) == expected


def test_shortest_paths_when_components_exceed_task_edge_limit(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 12)
    rng = random.Random(8)
    memberships = {(f"m{rng.randrange(70)}", rng.randrange(45)) for _ in range(110)}
    memberships |= {
        (f"tail{member}", 100 + member + offset)
        for member in range(4)
        for offset in (0, 1)
    }
    origins = {"tail0", *rng.sample(sorted({member for member, _ in memberships}), 4)}
    assert sorted(search(spark, memberships, origins)) == sorted(
        reference_routes(memberships, origins)
    )


def test_multi_chunk_chain_takes_one_pass_per_chunk_and_cleans_up_intermediate_tables(
    spark, monkeypatch
):
    materialized = []

    def materialize_spy(df, purpose):
        materialized.append((purpose, storage.materialize(df, purpose)))
        return materialized[-1][1]

    monkeypatch.setattr(graph, "EDGES_PER_TASK", 301)
    monkeypatch.setattr(graph, "materialize", materialize_spy)
    memberships = [
        (f"m{member:03}", member + offset) for member in range(600) for offset in (0, 1)
    ]
    assert sorted(search(spark, memberships, {"m000"})) == [
        (f"m{i:03}", i, "m000") for i in range(600)
    ]

    path_tables = [table for purpose, table in materialized if purpose == "paths"]
    assert len(path_tables) < 10
    assert sum("peer" in table.columns for table in path_tables) == 1
    assert (
        sum(storage.exists(spark, table.inputFiles()[0]) for table in path_tables) == 3
    )
