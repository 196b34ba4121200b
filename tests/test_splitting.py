"""Tests for growing the remaining subtrees of deep trees, where most nodes have few events."""

from unittest import mock

import numpy as np
import pytest

from sigsift.trees import growth, splitting
from sigsift.trees.nodes import sort_breadth_first
from sigsift.trees.params import FitSpec, TreeParams, build_fit_rules, build_tree_rules
from sigsift.trees.training_table import Block


@pytest.mark.parametrize(
    ("n_bins", "changes"),
    [
        (64, {"min_leaf": 1}),
        (256, {"max_features": "all"}),
        (40, {"criterion": "entropy", "min_leaf": 2}),
    ],
)
def test_small_nodes_skip_empty_bins_without_changing_splits(
    monkeypatch, n_bins, changes
):
    rng = np.random.default_rng(0)
    ids = np.arange(3000)
    bins = rng.integers(n_bins, size=(len(ids), 9), dtype=np.uint8)
    bins[:, :3] *= rng.random((len(ids), 3)) < 0.6
    bins[:, 3], bins[:, 4], bins[:, 5], bins[:, 6] = (
        0,
        n_bins - 1,
        bins[:, 5] % 3,
        bins[:, 0],
    )
    events = Block(
        ids,
        (rng.random(len(ids)) < 0.3 + 0.3 * (bins[:, 0] == 0)).astype(np.int8),
        ids % 2,
        bins,
    )
    params = TreeParams.for_learner("random_forest", {"max_depth": -1, **changes})
    rules = build_tree_rules(
        build_fit_rules([FitSpec(params)], 9), np.zeros(3, int), np.arange(1, 4)
    )
    sample_counts = events.draws(rules)
    tree, row = sample_counts.nonzero()
    visits = splitting.Visits(
        row,
        tree,
        splitting.pack(
            events.label[row] * sample_counts[tree, row], 1.0 * sample_counts[tree, row]
        ),
    )

    def grow_trees():
        with mock.patch.object(
            splitting, "best_splits", side_effect=splitting.best_splits
        ) as best_splits_spy:
            nodes = growth.GrowthState(
                splitting.init_roots(rules), rules, n_bins, np.inf
            ).finish(np.arange(3), bins, visits)
        return sort_breadth_first(nodes), sum(
            call.args[0].size for call in best_splits_spy.call_args_list
        )

    actual, n_sparse_candidates = grow_trees()
    monkeypatch.setattr(growth, "_SPARSE_EVENTS_PER_BIN", 0)
    expected, n_dense_candidates = grow_trees()
    assert (
        np.array_equal(actual, expected)
        and n_sparse_candidates < 0.75 * n_dense_candidates
    )
