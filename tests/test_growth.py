"""Test data movement between tasks during tree and forest training."""

from unittest import mock

import numpy as np
import pytest
from pyspark import RDD

from sigsift.operators.roc import evaluate_scores
from sigsift.operators.scoring import score_with_model
from sigsift.trees import forest, growth
from sigsift.trees.fitting import fit_models
from sigsift.trees.forest import cross_validate_forests, grow_forest_top_levels
from sigsift.trees.nodes import Router
from sigsift.trees.params import FitSpec, TreeParams
from sigsift.trees.training_table import training_table
from tests.builders import make_dataframe

FEATURE_NAMES = ["a", "b", "c", "d"]
FOREST_PARAMS = TreeParams.for_learner(
    "random_forest", {"n_trees": 5, "max_depth": 6, "max_bins": 8}
)


@pytest.fixture(scope="module")
def events(spark):
    rng = np.random.default_rng(3)
    ids = np.arange(16_000)
    values = rng.normal(size=(len(FEATURE_NAMES), len(ids)))
    labels = (values.sum(axis=0) + rng.normal(size=len(ids)) > 0).astype(np.int32)
    return make_dataframe(
        spark,
        event_id=ids,
        is_signal=labels,
        fold=ids % 2,
        **dict(zip(FEATURE_NAMES, values)),
    )


@pytest.fixture(scope="module")
def table(events):
    with training_table(events, FEATURE_NAMES, FOREST_PARAMS) as binned_table:
        yield binned_table


def test_shallow_forest_on_large_input_shuffles_few_events(table, monkeypatch):
    (expected,) = fit_models(table, [FitSpec(FOREST_PARAMS)])
    monkeypatch.setattr(growth, "VISITS_WORTH_GATHERING", 1000)
    monkeypatch.setattr(growth, "MAX_CELLS", 1500)
    with mock.patch.object(
        growth, "grow_branches", side_effect=growth.grow_branches
    ) as grow_branches_spy:
        (actual,) = fit_models(table, [FitSpec(FOREST_PARAMS)])
    n_shuffled = sum(
        call.args[1].nodes["cover"][call.args[2]].sum()
        for call in grow_branches_spy.call_args_list
    )
    assert n_shuffled < table.n_events / 10 and np.array_equal(
        actual.nodes, expected.nodes
    )


def test_shuffled_records_store_bootstrap_counts_in_one_byte(table):
    (top_levels,) = grow_forest_top_levels(table, FitSpec(FOREST_PARAMS))
    node_groups = [np.flatnonzero(top_levels.nodes["open"])]
    assert {
        visits.amount.itemsize
        for _, _, visits in top_levels.visits(table.blocks.take(1), node_groups)
    } == {1}


def test_decision_tree_cross_validation_is_exact_without_checkpointing_votes(
    events, table
):
    candidates = [
        TreeParams.for_learner("decision_tree", {"max_depth": depth, "min_leaf": 1})
        for depth in (2, -1)
    ]
    with mock.patch.object(
        RDD, "checkpoint", side_effect=AssertionError("Votes were stored")
    ):
        candidate_aucs = cross_validate_forests(table, candidates, 2)
    for aucs, model in zip(
        candidate_aucs, fit_models(table, [FitSpec(params, 0) for params in candidates])
    ):
        expected = (
            evaluate_scores(score_with_model(events, model), ["fold"], edges=[])
            .select("fold", "auc")
            .collect()
        )
        assert aucs[:, 0] == pytest.approx(
            [auc for _, auc in sorted(expected)], abs=1e-12
        )


def test_shuffled_events_are_not_buffered_in_map_tasks(table, monkeypatch):
    monkeypatch.setattr(growth, "MAX_VISITS", 100)
    (top_levels,) = grow_forest_top_levels(table, FitSpec(FOREST_PARAMS))
    leaves = np.flatnonzero(top_levels.nodes["open"])
    with mock.patch.object(
        RDD, "groupByKey", side_effect=AssertionError("Senders pile up their events")
    ):
        branches = growth.grow_branches(table, top_levels, leaves)
    node_indices, received_counts = zip(
        *branches.map(
            lambda branch: (branch.index, np.bincount(branch.visits.node))
        ).collect()
    )
    assert sorted(np.concatenate(node_indices)) == list(leaves)
    assert np.array_equal(
        np.concatenate(received_counts),
        top_levels.nodes["cover"][np.concatenate(node_indices)],
    )


def test_histogram_pass_routes_only_in_bag_events(table):
    (top_levels,), (block,) = grow_forest_top_levels(
        table, FitSpec(FOREST_PARAMS)
    ), table.blocks.take(1)
    leaves = np.flatnonzero(top_levels.nodes["left"] < 0)
    bootstrap_counts = block.draws(top_levels.rules)
    with mock.patch.object(
        Router, "_descend", autospec=True, side_effect=Router._descend
    ) as descend_spy:
        ((_, histograms),) = top_levels.sum_up([block], [leaves])
    assert (
        sum(len(call.args[2]) for call in descend_spy.call_args_list)
        == np.count_nonzero(bootstrap_counts)
        < bootstrap_counts.size
    )
    assert histograms[:, :, 0].sum(axis=(0, 2)).tolist() == [
        (bootstrap_counts > 0).sum(),
        (bootstrap_counts * block.label).sum(),
        bootstrap_counts.sum(),
    ]


def test_votes_with_identical_keys_are_merged_without_sorting():
    keys = np.array([2, 5, 9])
    votes = np.arange(6.0).reshape(2, 3)
    with mock.patch.object(
        np, "unique", side_effect=AssertionError("The events were sorted again")
    ):
        ((merged_keys, totals),) = forest._merge(
            [(keys, votes)], [(keys.copy(), 2 * votes)]
        )
    assert merged_keys.tolist() == [2, 5, 9] and totals.tolist() == [
        [0, 3, 6],
        [9, 12, 15],
    ]
    merged_keys, totals = forest._merge_vote_totals([(np.array([2, 2, 9]), votes)])
    assert merged_keys.tolist() == [2, 9] and totals.tolist() == [[1, 2], [7, 5]]
