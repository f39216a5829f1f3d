import random

import pytest

from tablecook.operators.graphs import (
    compute_load_levels,
    find_reachable_nodes,
    tree_depths,
)
from tablecook.workspace import Workspace
from tests.support import assert_rows_equal


@pytest.fixture
def passes(monkeypatch):
    """Record each intermediate DataFrame materialized by ``Workspace.keep``."""
    materialized_dfs = []
    original_keep = Workspace.keep

    def spy_keep(workspace, rows, **metrics):
        materialized_dfs.append(rows)
        return original_keep(workspace, rows, **metrics)

    monkeypatch.setattr(Workspace, "keep", spy_keep)
    return materialized_dfs


@pytest.fixture(params=["all nodes light", "some nodes heavy"])
def either_join(request):
    if request.param == "some nodes heavy":
        request.getfixturevalue("small_keys_are_heavy")


def generate_random_edges(seed, num_scopes=25, nodes_per_scope=12, edges_per_scope=15):
    """Generate edges that mostly point to lower node IDs, producing deep chains as well as cycles."""
    rng, edges = random.Random(seed), []
    for scope in range(num_scopes):
        for _ in range(edges_per_scope):
            pair = rng.sample(range(nodes_per_scope), 2)
            edges.append((scope, *sorted(pair, reverse=rng.random() < 0.93)))
    return edges


def test_tree_depths_match_naive_parent_traversal(frame, either_join):
    rng = random.Random(1)
    choices = [*range(22), None, None]
    rows = [
        (scope, rng.choice(choices), rng.choice(choices))
        for scope in range(20)
        for _ in range(40)
    ]
    nodes = {row[:2] for row in rows if row[1] is not None}
    parents = {
        key: min(
            (r[2] for r in rows if r[:2] == key and r[2] is not None), default=None
        )
        for key in nodes
    }

    def walk_to_root(scope, node):
        for depth in range(len(choices)):
            if (scope, node) not in parents:
                return "orphaned", None, None
            if parents[scope, node] is None:
                return "rooted", node, depth
            node = parents[scope, node]
        return "cyclic", None, None

    expected = [(*key, *walk_to_root(*key)) for key in nodes]
    assert {row[2] for row in expected} == {"rooted", "orphaned", "cyclic"}
    assert_rows_equal(
        tree_depths(frame("scope INT, id INT, up INT", rows), ["scope"], "id", "up"),
        expected,
    )


def test_long_parent_chain_converges_in_few_iterations(frame, passes):
    chain_df = frame(
        "id INT, up INT", [(0, None), *((node, node - 1) for node in range(1, 1000))]
    )
    assert_rows_equal(
        tree_depths(chain_df, [], "id", "up"),
        [(node, "rooted", 0, node) for node in range(1000)],
    )
    assert len(passes) <= 11


def test_load_levels_match_layered_topological_sort(frame, either_join):
    edges = generate_random_edges(2)
    nodes = [(scope, node) for scope in range(25) for node in range(12)]
    dependencies = {
        key: {(scope, dst) for scope, src, dst in edges if (scope, src) == key}
        for key in nodes
    }
    levels = {}
    for level in range(12):
        levels |= {
            key: level
            for key in nodes
            if key not in levels and dependencies[key] <= levels.keys()
        }
    assert len(levels) < len(nodes) and max(levels.values()) >= 5
    result_df = compute_load_levels(
        frame("scope INT, id INT", nodes),
        frame("scope INT, id INT, needs INT", edges),
        ["scope"],
        "id",
    )
    assert_rows_equal(
        result_df, [(*key, levels.get(key), key not in levels) for key in nodes]
    )


def test_long_dependency_chain_converges_in_few_iterations(frame, passes):
    nodes_df = frame("id INT", [(node,) for node in range(500)])
    edges_df = frame("id INT, needs INT", [(node, node - 1) for node in range(1, 500)])
    assert_rows_equal(
        compute_load_levels(nodes_df, edges_df, [], "id"),
        [(node, node, False) for node in range(500)],
    )
    assert len(passes) <= 11


def test_distances_match_breadth_first_search(frame):
    edges = generate_random_edges(3)
    start_nodes = [
        (scope, node, tag)
        for scope in range(25)
        for node, tag in [(11, "a"), (7, "a"), (11, "b"), (11, "b")]
    ]
    distances = dict.fromkeys(start_nodes, 0)
    for distance in range(1, 13):
        neighbors = {
            (scope, dst, tag)
            for scope, node, tag in distances
            for *key, dst in edges
            if key == [scope, node]
        }
        distances |= {
            neighbor: distance for neighbor in neighbors if neighbor not in distances
        }
    result_df = find_reachable_nodes(
        frame("scope INT, id INT, tag STRING", start_nodes),
        frame("scope INT, id INT, needs INT", edges),
        ["scope"],
        "id",
    )
    assert_rows_equal(
        result_df, [(*key, distance) for key, distance in distances.items()]
    )


def test_empty_graphs(frame):
    edges_df = frame("id INT, needs INT")
    assert_rows_equal(tree_depths(edges_df, [], "id", "needs"), [])
    assert_rows_equal(
        compute_load_levels(edges_df.select("id"), edges_df, [], "id"), []
    )
    assert_rows_equal(
        find_reachable_nodes(edges_df.select("id"), edges_df, [], "id"), []
    )
