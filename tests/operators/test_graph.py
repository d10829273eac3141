"""Test the graph operators against breadth-first search on many small disjoint graphs."""

import itertools
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stagewright.operators.graph import (
    find_connected_components,
    find_cycle_components,
    find_nearest_goal,
    find_reachable_pairs,
)
from stagewright.operators.levels import label_hierarchy_levels
from stagewright.operators.rollup import compute_subtree_totals
from stagewright.sources.scratch import Workspace
from tests.support import assert_rows, collect_tuples

EDGE_SCHEMA = "node INT, next_node INT"


def _make_cyclic_edges():
    rng = random.Random(3)
    node_ids = iter(rng.sample(range(100_000), 2_000))
    edges = []
    for density in (0.5, 1.0, 1.3, 2.0) * 10:
        nodes = list(itertools.islice(node_ids, 14))
        edges += [
            (rng.choice(nodes), rng.choice(nodes)) for _ in range(int(14 * density))
        ]
    # Add two cycles connected by a path, plus a chain leading into the first cycle.
    path = list(itertools.islice(node_ids, 40))
    return edges + [
        *itertools.pairwise(path),
        (path[20], path[8]),
        (path[39], path[37]),
    ]


def _compute_shortest_distances(edges):
    """Return the shortest distance from each node to every reachable node, including itself."""
    adjacency = defaultdict(set)
    for node, next_node in edges:
        adjacency[node].add(next_node)
    result = {}
    for start in {node for edge in edges for node in edge}:
        distances, queue = {start: 0}, [start]
        for node in queue:
            for next_node in adjacency[node] - distances.keys():
                distances[next_node] = distances[node] + 1
                queue.append(next_node)
        result[start] = distances
    return result


CYCLIC_EDGES = _make_cyclic_edges()
SHORTEST_DISTANCES = _compute_shortest_distances(CYCLIC_EDGES)


@pytest.fixture
def passes(monkeypatch):
    """Record the DataFrame stored by each iteration of a graph operator."""
    stored_dfs = []
    original_store_counting = Workspace.store_counting

    def record_iteration(workspace, df, **conditions):
        stored_dfs.append(df)
        return original_store_counting(workspace, df, **conditions)

    monkeypatch.setattr(Workspace, "store_counting", record_iteration)
    return stored_dfs


def test_reachable_pairs_match_bfs(frame):
    expected = [
        (a, b, hops)
        for a, distances in SHORTEST_DISTANCES.items()
        for b, hops in distances.items()
        if a != b
    ]
    assert_rows(
        find_reachable_pairs(frame(EDGE_SCHEMA, *CYCLIC_EDGES, (None, 1), (1, None))),
        *expected,
    )


def test_nearest_goal_matches_bfs(frame):
    goals = {node for node in SHORTEST_DISTANCES if node % 7 == 0}
    reachable_goals = {
        a: [(hops, b) for b, hops in distances.items() if b in goals]
        for a, distances in SHORTEST_DISTANCES.items()
    }
    expected = [
        (node, *reversed(min(candidates)))
        for node, candidates in reachable_goals.items()
        if candidates
    ]
    goals_df = frame("node INT", *[(goal,) for goal in goals] * 2)
    assert_rows(
        find_nearest_goal(frame(EDGE_SCHEMA, *CYCLIC_EDGES), goals_df), *expected
    )


def test_cycle_components_match_bfs(frame):
    components = {
        a: [b for b in distances if a in SHORTEST_DISTANCES[b]]
        for a, distances in SHORTEST_DISTANCES.items()
    }
    expected = [
        (a, min(members))
        for a, members in components.items()
        if len(members) > 1 or (a, a) in CYCLIC_EDGES
    ]
    assert_rows(find_cycle_components(frame(EDGE_SCHEMA, *CYCLIC_EDGES)), *expected)


def test_connected_components_match_bfs(frame):
    undirected_distances = _compute_shortest_distances(
        CYCLIC_EDGES + [(b, a) for a, b in CYCLIC_EDGES]
    ) | {-1: {-1: 0}}
    nodes_df = frame("node INT", *[(node,) for node in undirected_distances])
    components = defaultdict(set)
    for node, component_id in collect_tuples(
        find_connected_components(nodes_df, frame(EDGE_SCHEMA, *CYCLIC_EDGES))
    ):
        components[component_id].add(node)
    assert set(map(frozenset, components.values())) == set(
        map(frozenset, undirected_distances.values())
    )


def test_long_chain_converges_in_few_iterations(frame, passes):
    chain_df = frame(EDGE_SCHEMA, *itertools.pairwise(range(500)))
    result_df = find_nearest_goal(chain_df, frame("node INT", (499,)))
    assert_rows(result_df, *[(node, 499, 499 - node) for node in range(500)])
    assert len(passes) <= 12


def test_long_cycle_converges_in_few_iterations(frame, passes):
    cycle_df = frame(EDGE_SCHEMA, *[(node, (node + 1) % 300) for node in range(300)])
    assert_rows(find_cycle_components(cycle_df), *[(node, 0) for node in range(300)])
    assert len(passes) <= 14


def test_two_parent_dag_converges_in_few_iterations(frame, passes):
    dag_edges = [
        (node, node // 2 * 2 + offset) for node in range(256) for offset in (2, 3)
    ]
    result_df = find_nearest_goal(
        frame(EDGE_SCHEMA, *dag_edges), frame("node INT", (256,))
    )
    assert_rows(result_df, *[(node, 256, 128 - node // 2) for node in range(257)])
    assert len(passes) <= 10


def test_subtree_totals_count_each_node_once(frame):
    amounts = [(node, node % 2, node) for node in SHORTEST_DISTANCES if node % 3]
    expected = defaultdict(int)
    for node, kind, amount in amounts:
        for ancestor in SHORTEST_DISTANCES[node]:
            expected[ancestor, kind] += amount
    amounts_df = frame("node INT, kind INT, amount BIGINT", *amounts)
    totals_df = compute_subtree_totals(
        amounts_df, frame(EDGE_SCHEMA, *CYCLIC_EDGES), ["kind"]
    )
    assert_rows(totals_df, *[(*key, amount) for key, amount in expected.items()])


@pytest.fixture
def sizes(monkeypatch):
    """Record the row count of each scratch table written during the test."""
    row_counts, original_store = [], Workspace.store

    def record_row_count(workspace, df):
        stored_df = original_store(workspace, df)
        row_counts.append(
            sum(pq.read_metadata(path).num_rows for path in stored_df.inputFiles())
        )
        return stored_df

    monkeypatch.setattr(Workspace, "store", record_row_count)
    return row_counts


def test_subtree_totals_avoid_transitive_closure_on_two_parent_dag(frame, sizes):
    depth = 100
    dag_edges = [(n, n - n % 2 + offset) for n in range(2 * depth) for offset in (2, 3)]
    # Add two multi-parent nodes, one a child of the other, whose paths do not reconverge at the
    # next multi-parent node.
    edges_df = frame(
        EDGE_SCHEMA, *dag_edges, (-1, 0), (-1, 51), (-2, -1), (-2, 1), (-2, 120)
    )
    nodes = range(-2, 2 * depth + 2)
    totals_df = compute_subtree_totals(
        frame("node INT, amount BIGINT", *[(n, 1) for n in nodes]), edges_df, []
    )
    deepest_node_totals = {-2: 1, -1: 2, 0: 3, 1: 2}
    assert_rows(
        totals_df, *[(n, deepest_node_totals.get(n, n - n % 2 + 3)) for n in nodes]
    )
    assert max(sizes) <= 5 * len(dag_edges)


def test_subtree_totals_avoid_transitive_closure_on_chain_into_cycle(spark, sizes):
    length = 500
    nodes_df = spark.range(2 * length).toDF("node")
    next_node_expr = f"IF(node < {2 * length - 1}, node + 1, {length})"
    edges_df = nodes_df.selectExpr("node", f"{next_node_expr} AS next_node")
    totals_df = compute_subtree_totals(
        nodes_df.selectExpr("node", "1 AS amount"), edges_df, []
    )
    assert_rows(
        totals_df,
        *[(n, n + 1 if n < length else 2 * length) for n in range(2 * length)],
    )
    assert max(sizes) <= 5 * 2 * length


def test_hierarchy_levels_traverse_only_unlabelled_rows(frame):
    rows = [("a", "b", "Base"), ("b", "c", None), ("b", "x", "Stop"), ("c", "d", None)]
    df = frame(
        "id STRING, up STRING, label STRING",
        *rows,
        ("d", None, None),
        ("x", None, None),
    )
    assert_rows(
        label_hierarchy_levels(df, "id", "up", "label", "Base", "L", top_level=2).drop(
            "up"
        ),
        *[
            ("a", "Base"),
            ("b", "L1"),
            ("b", "Stop"),
            ("c", "L2"),
            ("d", None),
            ("x", None),
        ],
    )
