from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from slopeledger.operators import graph
from tests.support.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def parents() -> dict:
    """Return a node-to-parent mapping.

    It contains a deep chain, a chain with a dangling parent reference, and cycles of length
    1, 2, 8 and 21. The remaining nodes are attached at random as descendants.
    """
    rng = Random(7)
    ids = iter(rng.sample(range(-100, 400), 200))
    parent_by_node = {}
    for length, end in [
        (40, None),
        (5, 999),
        (1, "ring"),
        (2, "ring"),
        (8, "ring"),
        (21, "ring"),
    ]:
        chain = [next(ids) for _ in range(length)]
        parent_by_node.update(pairwise([*chain, chain[0] if end == "ring" else end]))
    for node in ids:
        parent_by_node[node] = rng.choice(list(parent_by_node))
    return parent_by_node


def get_ancestor_chain(node: int, parents: dict) -> list[int]:
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


def test_find_roots_returns_root_and_depth_unless_path_reaches_a_cycle(spark, parents):
    def get_expected_row(node: int) -> tuple:
        *path, last = get_ancestor_chain(node, parents)
        return (
            (node, None, None) if parents[last] in parents else (node, last, len(path))
        )

    nodes_df = spark.createDataFrame(list(parents.items()), "node long, parent long")

    assert collect_sorted_rows(graph.find_roots(nodes_df)) == [
        get_expected_row(node) for node in sorted(parents)
    ]


def test_subtree_totals_count_each_node_once_even_in_a_cycle(spark, parents):
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(get_ancestor_chain(node, parents), node**2))
    rows = [(node, parent, node**2) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(rows, "node long, parent long, weight long")

    assert collect_sorted_rows(
        graph.compute_subtree_totals(nodes_df, ["weight"])
    ) == sorted(expected.items())


def test_long_chains_stars_and_cycles_each_form_one_component(spark):
    chain = list(range(300))
    star = list(range(1000, 1200))
    cycle = [-1, -2, -3]
    edges = [
        *pairwise(chain),
        *((leaf, star[50]) for leaf in star),
        *pairwise(cycle * 2),
    ]

    components_df = graph.connected_components(spark.createDataFrame(edges, ["a", "b"]))

    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [sorted(cycle), chain, star]
