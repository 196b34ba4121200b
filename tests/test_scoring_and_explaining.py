"""Tests for scores, Shapley values and permutation importance of hand-built models, checked against brute force."""

from dataclasses import replace
from itertools import combinations
from math import comb
from unittest import mock

import numpy as np
import pytest
from sigsift.operators import scoring
from sigsift.operators.scoring import score_with_model
from sigsift.sources.models import load_model, read_model, save_model
from sigsift.trees import nodes
from tests.builders import (
    INF,
    NAN,
    make_model_tables,
    make_dataframe,
    goes_left,
    leaf_value,
    make_random_tree,
)

USED_FEATURES = ["fw_ratio", "cos_thrust", "delta_e", "dz"]


@pytest.fixture(scope="module")
def trees():
    rng = np.random.default_rng(2)
    return [
        *(make_random_tree(rng, USED_FEATURES, depth) for depth in (2, 4, 6)),
        (0.25, 9.0),
    ]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    choices = [-1.0, -0.5, 0.0, 0.5, 0.7, 1.0, 2.0, None, NAN, INF, -INF]
    return [
        {
            "event_id": event_id,
            **{name: choices[rng.integers(11)] for name in USED_FEATURES},
        }
        for event_id in range(60)
    ]


def rows_to_dataframe(spark, rows):
    return make_dataframe(
        spark, **{name: [row[name] for row in rows] for name in rows[0]}
    )


@pytest.mark.parametrize("learner", ["random_forest", "boosted_leafwise"])
def test_scores_match_tree_traversal_before_and_after_reload(
    spark, trees, rows, out, learner
):
    model = read_model(*make_model_tables(spark, learner, trees, -0.5), "model")
    leaf_sums = np.array([sum(leaf_value(tree, row) for tree in trees) for row in rows])
    expected = (
        1 / (1 + np.exp(0.5 - leaf_sums)) if model.boosted else leaf_sums / len(trees)
    )
    save_model(
        spark,
        read_model(*make_model_tables(spark, learner, trees[:1]), "model"),
        out,
        "name",
    )
    save_model(spark, model, out, "name")
    for candidate in (model, load_model(spark, out, "name")):
        scored = sorted(
            score_with_model(rows_to_dataframe(spark, rows), candidate)
            .select("event_id", "score", "prediction")
            .collect()
        )
        assert [row.score for row in scored] == pytest.approx(expected, abs=1e-15)
        assert [row.prediction for row in scored] == list(expected > 0.5)


def test_scoring_rejects_missing_feature_columns(spark, trees, rows):
    with pytest.raises(ValueError, match="lack these columns: dz"):
        score_with_model(
            rows_to_dataframe(spark, rows).drop("dz"),
            read_model(*make_model_tables(spark, "random_forest", trees), "model"),
        )


def test_read_model_rejects_incomplete_tree(spark, trees):
    saved_models, tree_nodes = make_model_tables(spark, "random_forest", trees)
    with pytest.raises(ValueError, match="whole trees"):
        read_model(saved_models, tree_nodes.filter("node_no <> 3"), "model")


def conditional_expectation(tree, row, known_features):
    """Return a tree's expected value conditioned on `known_features`, and its cover."""
    if len(tree) == 2:
        return tree
    (left, left_cover), (right, right_cover) = (
        conditional_expectation(child, row, known_features) for child in tree[3:]
    )
    cover = left_cover + right_cover
    if tree[0] in known_features:
        return left if goes_left(row[tree[0]], *tree[1:3]) else right, cover
    return (left * left_cover + right * right_cover) / cover, cover


def shapley_value(trees, row, feature):
    other_features = [name for name in USED_FEATURES if name != feature]
    return sum(
        (
            conditional_expectation(tree, row, {*subset, feature})[0]
            - conditional_expectation(tree, row, subset)[0]
        )
        / comb(len(other_features), size)
        / len(USED_FEATURES)
        for size in range(len(USED_FEATURES))
        for subset in combinations(other_features, size)
        for tree in trees
    )


@pytest.mark.parametrize(("n_thresholds", "binned"), [(254, True), (255, False)])
def test_scoring_uses_binning_for_few_thresholds_without_changing_scores(
    spark, n_thresholds, binned
):
    thresholds = [-INF, *map(float, range(n_thresholds - 2)), INF]
    stumps = [
        ("dz", threshold, missing_left, (0.0, 1.0), (1.0 + 2 * i + missing_left, 1.0))
        for i, threshold in enumerate(thresholds)
        for missing_left in (False, True)
    ]
    values = [
        None,
        NAN,
        INF,
        -INF,
        -1e308,
        1e308,
        -0.0,
        *(np.arange(2 * n_thresholds) / 2).tolist(),
    ]
    model = read_model(*make_model_tables(spark, "boosted_depthwise", stumps), "model")
    with mock.patch.object(scoring, "Router", side_effect=nodes.Router) as router_spy:
        scored_df = score_with_model(make_dataframe(spark, dz=values), model, raw=True)
    assert [row.score for row in scored_df.collect()] == [
        sum(leaf_value(t, {"dz": v}) for t in stumps) for v in values
    ]
    assert router_spy.call_args.kwargs.get("binned", False) == binned
