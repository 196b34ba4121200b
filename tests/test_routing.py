"""Tests for routing binned events through trees, checked against a naive node-by-node traversal."""

from unittest import mock

import numpy as np
import pytest

from sigsift.trees.nodes import (
    NODE,
    Router,
    concat_trees,
    find_roots,
    build_routing_matrix,
)


def make_unbalanced_tree(rng, max_depth):
    nodes = np.zeros(2 ** (max_depth + 1), NODE)
    n_nodes = 1
    nodes["left"] = -1
    for field, n_choices in (("feature", 3), ("threshold", 6), ("missing_left", 2)):
        nodes[field] = rng.integers(n_choices, size=len(nodes))
    for node_idx, node in enumerate(nodes):
        if node_idx < n_nodes and node["depth"] < max_depth and rng.random() < 0.8:
            node["left"], nodes["depth"][n_nodes : n_nodes + 2] = (
                n_nodes,
                node["depth"] + 1,
            )
            n_nodes += 2
    return nodes[:n_nodes]


def traverse_to_leaf(nodes, node_idx, event):
    while (node := nodes[node_idx])["left"] >= 0:
        value = event[node["feature"]]
        node_idx = node["left"] + (
            value > node["threshold"] if value else not node["missing_left"]
        )
    return node_idx


@pytest.mark.parametrize("max_depth", [1, 4, 5, 8])
def test_first_five_levels_skip_per_event_lookups(max_depth):
    rng = np.random.default_rng(max_depth)
    nodes = concat_trees(
        [
            make_unbalanced_tree(rng, depth)
            for depth in (max_depth, 0, 1, max_depth, max_depth)
        ]
    )
    bins = rng.integers(7, size=(200, 3), dtype=np.uint8)
    with mock.patch.object(
        Router, "_descend", autospec=True, side_effect=Router._descend
    ) as descend_spy:
        ((_, leaves),) = Router(nodes, binned=True).leaves(build_routing_matrix(bins))
    assert leaves.tolist() == [
        [traverse_to_leaf(nodes, root, event) for event in bins]
        for root in find_roots(nodes)
    ]
    assert descend_spy.call_args.args[4] == max(0, nodes["depth"].max() - 5)
