"""Test the learners against brute-force references and check that results do not depend on partitioning."""

import heapq
import os
import pickle
from dataclasses import replace
from itertools import count
from unittest import mock

import numpy as np
import pytest
from pyspark import RDD, SparkContext
from sigsift.operators.scoring import score_with_model
from sigsift.operators.splits import label_events
from sigsift.runtime import get_shuffle_partitions
from sigsift.schema import BOOSTED_LEARNERS
from sigsift.sources.models import LazyModelParts, load_model, save_model
from sigsift.trees import (
    binning,
    boosting,
    forest,
    gang,
    growth,
    nodes,
    passes,
    validation,
)
from sigsift.trees import training_table as tables
from sigsift.trees.binning import bin_edges
from sigsift.trees.boosting import fit_boosters
from sigsift.trees.fitting import fit_model, fit_models
from sigsift.trees.forest import cross_validate_forests
from sigsift.trees.params import (
    FitSpec,
    TreeParams,
    build_fit_rules,
    build_tree_rules,
    build_fit_rules,
    build_tree_rules,
)
from sigsift.trees.training_table import Block, training_table
from tests.builders import (
    NAN,
    SYNTHETIC_FEATURES,
    make_dataframe,
    make_synthetic_events,
)
from tests.comparing import pairwise_auc

FEATURE_NAMES = ["a", "b", "c", "d"]
settings = TreeParams.for_learner


@pytest.fixture(scope="module")
def data():
    """Return features and labels, with low cardinality so binning is lossless and with label-dependent missingness."""
    rng, n = np.random.default_rng(7), 900
    values = np.round(rng.normal(size=(n, 4)) * 4)
    label = (
        values[:, 0] + values[:, 1] * values[:, 2] / 4 + 3 * rng.normal(size=n) > 1
    ).astype(np.int32)
    values[rng.random(n) < 0.1 + 0.2 * label, 3] = NAN
    values[rng.random(n) < 0.1, 0] = NAN
    return values, label


@pytest.fixture(scope="module")
def events(spark, data):
    values, label = data
    ids = np.arange(len(label))
    return make_dataframe(
        spark,
        event_id=ids,
        is_signal=label,
        fold=ids % 3,
        **dict(zip(FEATURE_NAMES, values.T)),
    )


@pytest.fixture(scope="module")
def table(events):
    with training_table(
        events, FEATURE_NAMES, settings("decision_tree")
    ) as binned_table:
        yield binned_table


def scores(events, model, raw=False):
    return np.array(
        [
            row.score
            for row in sorted(
                score_with_model(events, model, raw)
                .select("event_id", "score")
                .collect()
            )
        ]
    )


def soft_threshold(total, params):
    return np.sign(total) * max(abs(total) - params.l1, 0)


def leaf_value(response, weight, params, mask):
    return (
        params.learning_rate
        * soft_threshold(response[mask].sum(), params)
        / (weight[mask].sum() + params.l2)
    )


def brute_force_best_split(values, response, weight, params, mask):
    """Try every split of the masked rows and return the best gain with its left and right child masks."""

    def node_score(node_mask):
        if params.boosted or params.criterion == "gini":
            return soft_threshold(response[node_mask].sum(), params) ** 2 / (
                weight[node_mask].sum() + params.l2
            )
        class_counts = response[node_mask].sum(), (1 - response[node_mask]).sum()
        return sum(
            size * np.log2(size / node_mask.sum()) for size in class_counts if size
        )

    def iter_candidate_splits():
        for column in values.T:
            for threshold in [-np.inf, *np.unique(column[mask & ~np.isnan(column)])]:
                for goes_left in (~(column > threshold), column <= threshold):
                    child_masks = mask & goes_left, mask & ~goes_left
                    if all(
                        m.sum() >= params.min_leaf
                        and weight[m].sum() >= params.min_child_weight
                        for m in child_masks
                    ):
                        yield sum(map(node_score, child_masks)) - node_score(
                            mask
                        ), child_masks

    return max(
        iter_candidate_splits(), key=lambda candidate: candidate[0], default=(0, None)
    )


def brute_force_leaf_values(values, response, weight, params):
    """Grow a tree best-first using exhaustive split search and return each event's leaf value."""
    leaf_values = np.zeros(len(values))
    split_heap = []
    tiebreaker = count()

    def add_leaf(mask, depth):
        leaf_values[mask] = leaf_value(response, weight, params, mask)
        if depth != params.max_depth and mask.sum() >= params.min_split:
            gain, child_masks = brute_force_best_split(
                values, response, weight, params, mask
            )
            if gain > max(params.min_gain, 1e-6):
                heapq.heappush(
                    split_heap, (-gain, next(tiebreaker), child_masks, depth + 1)
                )

    add_leaf(np.ones(len(values), bool), 0)
    n_leaves = 1
    while split_heap and n_leaves != params.max_leaves:
        _, _, child_masks, depth = heapq.heappop(split_heap)
        n_leaves += 1
        for child_mask in child_masks:
            add_leaf(child_mask, depth)
    return leaf_values


EXECUTION_PATHS = ["collected", "shuffled", "gathered", "merged in groups"]


def force_execution_path(monkeypatch, execution_path):
    """Patch size thresholds to force one strategy for aggregating histograms and shuffling events."""
    if execution_path in ("shuffled", "merged in groups"):
        monkeypatch.setattr(growth, "MAX_COLLECTED_CELLS", 0)
    if execution_path in ("gathered", "merged in groups"):
        monkeypatch.setattr(growth, "LEVELS_WORTH_GATHERING", 1)
    if execution_path == "merged in groups":
        monkeypatch.setattr(tables, "FAN_IN", 1)
        monkeypatch.setattr(growth, "MAX_PACKED_EVENTS", 300)
        monkeypatch.setattr(growth, "MAX_CELLS", 200)


@pytest.fixture(params=EXECUTION_PATHS)
def any_route(request, monkeypatch):
    force_execution_path(monkeypatch, request.param)


BOOSTING_EXECUTION_PATHS = [
    "gang",
    "gang, as for a large table",
    "jobs",
    "jobs, as for a large table",
]


def force_boosting_execution_path(monkeypatch, execution_path):
    """Force barrier or job-based boosting. The large-table variants use unpacked histograms and more passes per level."""
    if execution_path.startswith("jobs"):
        monkeypatch.setattr(gang, "MAX_TASKS", 0)
    else:
        monkeypatch.setattr(boosting, "AsJobs", None)
    if execution_path.endswith("large table"):
        monkeypatch.setattr(tables, "FAN_IN", 1)
        monkeypatch.setattr(passes, "MAX_PACKED_EVENTS", 300)
        monkeypatch.setattr(passes, "MAX_COLLECTED_CELLS", 300)
        monkeypatch.setattr(
            passes, "MAX_CELLS", 200 if execution_path.startswith("gang") else 1000
        )
        monkeypatch.setattr(boosting, "VISITS_PER_STRETCH", 500)
        monkeypatch.setattr(validation, "EVENTS_PER_RANGE", 200)


def spy_on_job_passes():
    return mock.patch.object(
        passes.AsJobs,
        "best_splits",
        autospec=True,
        side_effect=passes.AsJobs.best_splits,
    )


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_decision_tree_matches_brute_force(events, table, data, any_route, criterion):
    params = settings(
        "decision_tree",
        {"criterion": criterion, "max_depth": 4, "min_leaf": 40, "min_split": 120},
    )
    values, label = data
    (model,) = fit_models(table, [FitSpec(params)])
    expected = brute_force_leaf_values(values, label, np.ones(len(label)), params)
    assert scores(events, model) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("route", BOOSTING_EXECUTION_PATHS)
def test_boosters_match_brute_force(events, table, data, monkeypatch, route):
    force_boosting_execution_path(monkeypatch, route)
    common = {
        "n_trees": 3,
        "patience": None,
        "row_share": 1,
        "column_share": 1,
        "learning_rate": 0.5,
    }
    regularization = {"l1": 2, "l2": 3, "min_gain": 2, "min_child_weight": 9.1}
    booster_params = [
        settings("boosted_depthwise", {**common, **regularization, "max_depth": 3}),
        settings(
            "boosted_leafwise",
            {**common, "max_depth": -1, "max_leaves": 7, "min_leaf": 40},
        ),
    ]
    values, label = data
    for params, model in zip(
        booster_params,
        fit_models(table, [FitSpec(params) for params in booster_params]),
    ):
        margin = np.full(len(label), model.base_margin)
        for _ in range(params.n_trees):
            prob = 1 / (1 + np.exp(-margin))
            margin += brute_force_leaf_values(
                values, label - prob, prob * (1 - prob), params
            )
        assert scores(events, model, raw=True) == pytest.approx(margin, abs=1e-4)


@pytest.mark.parametrize("learner", BOOSTED_LEARNERS)
def test_default_booster_matches_brute_force_gain_at_every_node(table, data, learner):
    """Compare node by node on each tree's sampled rows and columns, because tied splits are equally valid."""
    params, (values, label) = settings(learner, {"n_trees": 4}), data
    (model,) = fit_models(table, [FitSpec(params)])
    margin = np.full(900, model.base_margin)
    full_block = Block(np.arange(900), label, np.zeros(900), None)
    rules = build_tree_rules(
        build_fit_rules([FitSpec(params)], 4), np.zeros(4, int), np.arange(1, 5)
    )
    for tree, sample_mask in enumerate(full_block.draws(rules)):
        prob = 1 / (1 + np.exp(-margin))
        objective_args = label - prob, prob * (1 - prob), params
        below_leaf_limit = (
            (model.nodes["tree"] == tree) & (model.nodes["left"] < 0)
        ).sum() != params.max_leaves
        queue = [(model.nodes[tree], np.ones(900, bool))]
        for node, mask in queue:
            gain, _ = brute_force_best_split(
                values[:, rules["allowed"][tree]], *objective_args, mask & sample_mask
            )
            if node["left"] < 0:
                assert (
                    gain <= max(params.min_gain, 1e-6)
                    or node["depth"] == params.max_depth
                    or not below_leaf_limit
                )
                assert node["value"] == pytest.approx(
                    leaf_value(*objective_args, mask & sample_mask), abs=1e-5
                )
                margin[mask] += node["value"]
            else:
                assert node["gain"] == pytest.approx(gain, rel=1e-4, abs=1e-4)
                column = values[:, node["feature"]]
                left = np.where(
                    np.isnan(column), node["missing_left"], column <= node["threshold"]
                )
                queue += [
                    (model.nodes[node["left"]], mask & left),
                    (model.nodes[node["left"] + 1], mask & ~left),
                ]


@pytest.mark.parametrize(
    ("route", "partition_events"),
    list(zip(BOOSTING_EXECUTION_PATHS, [300, 450, 130, 200])),
)
def test_boosters_are_independent_of_execution_path_and_partitioning(
    events, table, monkeypatch, route, partition_events
):
    overrides = {"n_trees": 3, "row_share": 0.8, "max_depth": 5}
    fit_groups = [
        [FitSpec(settings(learner, overrides), fold) for fold in (0, 1)]
        for learner in BOOSTED_LEARNERS[1:]
    ]
    expected = fit_boosters(table, fit_groups)
    force_boosting_execution_path(monkeypatch, route)
    monkeypatch.setattr(boosting, "MAX_FITS_PER_RUN", 2)
    monkeypatch.setattr(validation, "EVENTS_PER_RANGE", 200)
    monkeypatch.setattr(tables, "MAX_PARTITION_EVENTS", partition_events)
    with training_table(
        events.repartition(3), FEATURE_NAMES, fit_groups[0][0].params
    ) as repartitioned_table:
        actual = fit_boosters(repartitioned_table, fit_groups)
    for expected_fit, actual_fit in zip(
        sum(expected, []), sum(actual, []), strict=True
    ):
        assert expected_fit.aucs == actual_fit.aucs != {} and np.array_equal(
            expected_fit.nodes, actual_fit.nodes
        )


def test_batched_boosters_share_spark_jobs(table, monkeypatch):
    params = settings("boosted_stochastic", {"n_trees": 2, "max_depth": 2})
    fit_groups = [[FitSpec(params, fold) for fold in range(3)] for _ in range(12)]
    ((standalone,),) = fit_boosters(table, [fit_groups[-1][-1:]])
    force_boosting_execution_path(monkeypatch, "jobs")
    with mock.patch.object(
        table.blocks,
        "collect",
        side_effect=AssertionError("The events left their partitions"),
    ):
        with spy_on_job_passes() as pass_spy:
            batched = fit_boosters(table, fit_groups)
    assert pass_spy.call_count == 4
    assert batched[-1][-1].aucs == standalone.aucs != {} and np.array_equal(
        batched[-1][-1].nodes, standalone.nodes
    )


def test_barrier_mode_runs_all_rounds_in_one_job_with_events_partitioned(spark, table):
    sc = spark.sparkContext
    params = settings("boosted_depthwise", {"max_depth": 6})
    sc.setJobGroup("counted", "one team")
    try:
        (results,) = fit_boosters(table, [[FitSpec(params, fold) for fold in range(3)]])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(results[0].aucs) == results[0].n_rounds + params.patience
    assert len(sc.statusTracker().getJobIdsForGroup("counted")) == 1
    assert (
        table.by_partition().map(lambda block: len(block.key)).max()
        < 0.6 * table.n_events
    )


def test_job_mode_shuffles_only_histograms_and_broadcasts_only_active_trees(
    table, monkeypatch
):
    force_boosting_execution_path(monkeypatch, "jobs")
    params = settings("boosted_stochastic", {"n_trees": 3, "max_depth": 6})
    shapes = []

    def record_shapes_and_merge(partial_histograms, *args):
        shapes.extend(partial_histograms.map(lambda item: item[1].shape).collect())
        return tables.merge_by_key(partial_histograms, *args)

    monkeypatch.setattr(passes, "MAX_COLLECTED_CELLS", 0)
    monkeypatch.setattr(passes, "merge_by_key", record_shapes_and_merge)
    with mock.patch.object(
        SparkContext, "broadcast", autospec=True, side_effect=SparkContext.broadcast
    ) as broadcast_spy:
        ((result,),) = fit_boosters(table, [[FitSpec(params)]])
    assert {(width, n_bins) for width, _, n_bins in shapes} == {
        (2, table.n_bins)
    } and len(shapes) == 4 * 18
    assert (
        max(len(pickle.dumps(call.args[1])) for call in broadcast_spy.call_args_list)
        < result.nodes.nbytes / 3
    )


def test_job_mode_caches_only_gradients_and_preserves_partitioning(table, monkeypatch):
    force_boosting_execution_path(monkeypatch, "jobs")
    original_add, cached_bytes = passes.AsJobs.add, []

    def measure_and_add(runner, *args):
        cached_bytes.append(
            sum(
                rdd.map(lambda value: len(pickle.dumps(value))).sum()
                for rdd in runner._cached
            )
        )
        return original_add(runner, *args)

    monkeypatch.setattr(passes.AsJobs, "add", measure_and_add)
    fit_boosters(
        table,
        [
            [
                FitSpec(
                    settings("boosted_depthwise", {"n_trees": 3, "max_depth": 2}), fold
                )
                for fold in range(3)
            ]
        ],
    )
    assert len(cached_bytes) == 3 and max(cached_bytes) < 19 * 3 * table.n_events
    pinned_keys, original_keys = (
        rdd.map(lambda block: sorted(block.key)).collect()
        for rdd in (table.pinned, table.by_partition())
    )
    assert pinned_keys == original_keys


@pytest.mark.parametrize(
    "failing_attempts", [{1}, {1, 2}], ids=["retried", "finished by jobs"]
)
def test_booster_recovers_from_barrier_task_failures(
    events, table, monkeypatch, failing_attempts
):
    fit = FitSpec(settings("boosted_depthwise", {"n_trees": 6, "max_depth": 2}), 0)
    run_rounds = boosting._stretch
    ((expected,),) = fit_boosters(table, [[fit]])

    def run_rounds_or_crash(fit_group, layout, start, n_rounds, path, worker, block):
        if worker.rank and int(path.rpartition(".")[2]) in failing_attempts:
            run_rounds(fit_group, layout, start, 1, path, worker, block)
            os._exit(1)
        return run_rounds(fit_group, layout, start, n_rounds, path, worker, block)

    monkeypatch.setattr(boosting, "VISITS_PER_STRETCH", 900)
    monkeypatch.setattr(boosting, "_stretch", run_rounds_or_crash)
    with training_table(events, FEATURE_NAMES, fit.params) as fresh_table:
        with spy_on_job_passes() as pass_spy:
            ((actual,),) = fit_boosters(fresh_table, [[fit]])
    assert pass_spy.call_count == 2 * 4 * (len(failing_attempts) == gang.MAX_FAILURES)
    assert actual.aucs == expected.aucs and np.array_equal(actual.nodes, expected.nodes)


def test_warm_started_booster_matches_full_fit(table):
    fits = [
        FitSpec(settings("boosted_stochastic", {"n_trees": 6, "max_depth": 3}), fold)
        for fold in range(3)
    ]
    (full_results,) = fit_boosters(table, [fits])
    warm_start_fits = [
        replace(
            result.fit, first_trees=nodes.filter_trees(result.nodes, np.arange(6) < n)
        )
        for result, n in zip(full_results, (5, 1, 3))
    ]
    for expected, actual in zip(full_results, *fit_boosters(table, [warm_start_fits])):
        assert actual.aucs == expected.aucs and np.array_equal(
            actual.nodes, expected.nodes
        )


def test_leaf_values_are_exact_newton_steps(table, data, monkeypatch):
    monkeypatch.setattr(boosting, "VISITS_PER_STRETCH", 900)
    params = settings(
        "boosted_stochastic",
        {"n_trees": 9, "max_depth": 4, "row_share": 1, "shrinkage": 0.3},
    )
    (model,) = fit_models(table, [FitSpec(params)])
    values, label = data
    margin = np.full(len(label), model.base_margin)
    assert (model.n_trees, model.nodes["depth"].max()) == (9, 4)
    for leaf in np.vstack(
        [
            leaves
            for _, leaves in nodes.Router(model.nodes).leaves(
                nodes.build_routing_matrix(values)
            )
        ]
    ):
        prob = 1 / (1 + np.exp(-margin))
        step = (
            0.3
            * np.bincount(leaf, label - prob)[leaf]
            / (np.bincount(leaf, prob * (1 - prob))[leaf] + 1)
        )
        assert model.nodes["value"][leaf] == pytest.approx(step, abs=1e-4)
        assert (model.nodes["cover"][leaf] == np.bincount(leaf)[leaf]).all()
        margin += step


def test_early_stopping_keeps_round_with_best_validation_auc(events, table, data):
    fit = FitSpec(
        settings("boosted_depthwise", {"learning_rate": 0.8, "patience": 4}), held_out=0
    )
    ((result,),) = fit_boosters(table, [[fit]])
    auc_curve = [result.aucs[round_no] for round_no in range(1, result.n_rounds + 5)]
    assert np.argmax(auc_curve) + 1 == result.n_rounds and len(result.aucs) < 60
    (model,) = fit_models(table, [fit])
    assert model.n_trees == result.n_rounds
    assert pairwise_auc(data[1][::3], scores(events, model)[::3]) == pytest.approx(
        result.auc, abs=1e-12
    )


def test_rows_and_columns_are_sampled_per_tree(table):
    params = settings(
        "boosted_stochastic",
        {"n_trees": 6, "max_depth": 3, "row_share": 0.5, "column_share": 0.5},
    )
    booster, forest_model = fit_models(
        table, [FitSpec(params), FitSpec(settings("random_forest", {"n_trees": 6}))]
    )
    for model, sample_fraction in ((booster, 0.5), (forest_model, 1 - np.exp(-1))):
        covers = model.nodes["cover"][nodes.find_roots(model.nodes)]
        assert (
            covers / 900 == pytest.approx([sample_fraction] * 6, abs=0.06)
            and len(set(covers)) > 1
        )
    splits = booster.nodes[booster.nodes["left"] >= 0]
    feature_subsets = {
        frozenset(splits["feature"][splits["tree"] == tree]) for tree in range(6)
    }
    assert max(map(len, feature_subsets)) == 2 and len(feature_subsets) > 1


def test_forest_is_independent_of_partitioning(events, table, monkeypatch, setting):
    params = settings("random_forest", {"n_trees": 12, "max_depth": -1, "min_leaf": 2})
    expected = scores(events, fit_models(table, [FitSpec(params)])[0])
    monkeypatch.setattr(tables, "MAX_PARTITION_EVENTS", 200)
    monkeypatch.setattr(growth, "MAX_COLLECTED_CELLS", 0)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    assert (
        scores(events, fit_model(events.repartition(3), params, FEATURE_NAMES))
        == expected
    ).all()


def test_cross_validation_with_shared_trees_matches_separate_fits(
    events, table, data, monkeypatch
):
    candidates = [
        settings(
            "random_forest",
            {"n_trees": n_trees, "max_depth": max_depth, "min_split": min_split},
        )
        for n_trees, max_depth, min_split in [(2, -1, 2), (5, 2, 2), (4, 5, 90)]
    ]
    separate_scores = [
        scores(events, model)
        for model in fit_models(table, [FitSpec(params, 1) for params in candidates])
    ]
    monkeypatch.setattr(nodes, "MAX_NODES", 100)
    monkeypatch.setattr(forest, "MAX_PACKED_EVENTS", 899)
    monkeypatch.setattr(validation, "EVENTS_PER_RANGE", 200)
    held_out = np.arange(900) % 3 == 1
    for aucs, model_scores in zip(
        cross_validate_forests(table, candidates, 3), separate_scores
    ):
        expected = [
            pairwise_auc(data[1][mask], model_scores[mask])
            for mask in (held_out, ~held_out)
        ]
        assert aucs[:, 1] == pytest.approx(expected, abs=1e-12)


def test_cross_validation_checkpoint_count_does_not_grow_with_event_count(
    spark, monkeypatch
):
    monkeypatch.setattr(nodes, "MAX_NODES", 200)
    candidates = [
        settings("random_forest", {"n_trees": 6, "max_depth": -1, "min_leaf": 1})
    ]
    checkpoint_counts = []
    for n_events in (300, 6000):
        events_df = label_events(
            make_synthetic_events(spark, n_events), SYNTHETIC_FEATURES
        ).selectExpr("*", "event_id % 2 AS fold")
        with training_table(
            events_df, SYNTHETIC_FEATURES, candidates[0]
        ) as binned_table:
            with mock.patch.object(
                RDD, "checkpoint", autospec=True, side_effect=RDD.checkpoint
            ) as checkpoint_spy:
                assert cross_validate_forests(binned_table, candidates, 2).min() > 0.8
            checkpoint_counts.append(checkpoint_spy.call_count)
    assert checkpoint_counts == [2, 2]


def test_forest_too_large_to_broadcast_is_stored_and_scored_in_parts(
    spark, events, table, monkeypatch, out
):
    fit = FitSpec(settings("random_forest", {"n_trees": 10, "max_depth": 3}))
    expected = scores(events, fit_models(table, [fit])[0])
    monkeypatch.setattr(nodes, "MAX_NODES", 100)
    (model,) = fit_models(table, [fit])
    assert isinstance(model.parts, LazyModelParts) and len(list(model.parts)) > 1
    save_model(spark, model, out, "large")
    assert scores(events, load_model(spark, out, "large")) == pytest.approx(
        expected, abs=1e-12
    )


def test_tree_too_large_to_broadcast_is_written_by_executors_and_scored_in_parts(
    events, table, monkeypatch
):
    fit = FitSpec(settings("decision_tree", {"max_depth": 8, "min_leaf": 2}))
    (in_memory_model,) = fit_models(table, [fit])
    monkeypatch.setattr(nodes, "MAX_NODES", 100)
    (model,) = fit_models(table, [fit])
    assert (
        model.parts.stored.select("node_no").distinct().count()
        == len(in_memory_model.nodes)
        > 100
    )
    assert (scores(events, model) == scores(events, in_memory_model)).all()


def test_cache_eviction_does_not_change_model(spark, events, monkeypatch):
    params = settings("boosted_stochastic", {"n_trees": 7, "max_depth": 2})
    expected = fit_model(events, params, FEATURE_NAMES)
    original_best_splits = passes.AsJobs.best_splits

    def best_splits_after_eviction(runner, levels):
        for cached_rdd in (runner._table.blocks, runner._table.pinned, *runner._cached):
            cached_rdd.unpersist(blocking=True)
        return original_best_splits(runner, levels)

    force_boosting_execution_path(monkeypatch, "jobs")
    monkeypatch.setattr(passes, "ROUNDS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(passes.AsJobs, "best_splits", best_splits_after_eviction)
    assert (fit_model(events, params, FEATURE_NAMES).nodes == expected.nodes).all()


def test_bin_edges_use_all_values_and_are_independent_of_partitioning(spark):
    rng, n = np.random.default_rng(0), 30_000
    columns = {
        "narrow": 5.279 + 1e-6 * rng.normal(size=n),
        "wide": rng.standard_cauchy(n),
        "few": 1e6 + rng.integers(20, size=n),
        "mostly_zero": -rng.random(n) * (rng.random(n) < 0.02),
        "absent": np.full(n, NAN),
    }
    df = make_dataframe(spark, **columns)
    bin_counts = dict.fromkeys(columns, 30)
    edges = dict(zip(columns, bin_edges(df, bin_counts)))
    assert all(
        map(np.array_equal, edges.values(), bin_edges(df.repartition(7), bin_counts))
    )
    for name in ("narrow", "wide"):
        assert np.bincount(edges[name].searchsorted(columns[name])) == pytest.approx(
            [1000] * 30, abs=260
        )
    assert list(edges["few"]) == list(1e6 + np.arange(19)) and len(edges["absent"]) == 0
    assert (
        len(edges["mostly_zero"]) > 25
        and edges["mostly_zero"][-1] == np.unique(columns["mostly_zero"])[-2]
    )


def test_bins_are_balanced_at_any_magnitude(spark):
    samples = np.random.default_rng(0).random(200_000)
    columns = {
        "likelihood": np.exp(-700 * samples),
        "vast": -np.exp(700 * samples),
        "last_digits": 1 + 1e-12 * samples,
    }
    for values, edges in zip(
        columns.values(),
        bin_edges(make_dataframe(spark, **columns), dict.fromkeys(columns, 63)),
    ):
        assert np.bincount(edges.searchsorted(values)) == pytest.approx(
            [200_000 / 63] * 63, rel=0.26
        )


@pytest.mark.parametrize("learner", ["decision_tree", "random_forest"])
def test_trees_find_split_threshold_at_tiny_likelihood_values(spark, learner):
    samples = np.random.default_rng(1).random(20_000)
    label = (samples > 0.7).astype(np.int32)
    labeled_df = make_dataframe(
        spark,
        event_id=np.arange(len(samples)),
        is_signal=label,
        likelihood=np.exp(-700 * samples),
    )
    model = fit_model(labeled_df, settings(learner, {"max_depth": 1}), ["likelihood"])
    assert ((scores(labeled_df, model) > 0.5) == label).mean() > 1 - 1 / 63


def test_binning_shuffle_size_does_not_grow_with_input_partitions(spark):
    shuffle_partitions = get_shuffle_partitions(spark)
    single_partition_df, many_partitions_df = (
        spark.range(0, 20_000, 1, n).selectExpr("sqrt(id) AS x")
        for n in (1, 50 * shuffle_partitions)
    )
    with mock.patch.object(
        binning, "map_batches", side_effect=binning.map_batches
    ) as map_batches_spy:
        assert np.array_equal(
            bin_edges(many_partitions_df, {"x": 30}),
            bin_edges(single_partition_df, {"x": 30}),
        )
    assert (
        max(
            call.args[0].rdd.getNumPartitions()
            for call in map_batches_spy.call_args_list
        )
        == 4 * shuffle_partitions
    )


def test_tree_splits_on_rare_binary_feature(spark):
    labeled_df = spark.range(2_000_000).selectExpr(
        "id AS event_id", "int(id % 20000 = 7) AS is_signal"
    )
    model = fit_model(
        labeled_df.selectExpr("*", "is_signal AS flag"),
        settings("decision_tree"),
        ["flag"],
    )
    assert model.nodes["cover"].tolist() == [2_000_000, 1_999_900, 100]


def test_bin_counts_can_be_set_per_feature(spark):
    params = settings(
        "boosted_stochastic", {"n_trees": 3, "feature_bins": {"strong": 2}}
    )
    tree_nodes = fit_model(
        label_events(make_synthetic_events(spark), SYNTHETIC_FEATURES),
        params,
        ["strong", "noise"],
    ).nodes
    splits = tree_nodes[
        (tree_nodes["left"] >= 0) & (np.abs(tree_nodes["threshold"]) < 1e300)
    ]
    assert [
        len(set(splits["threshold"][splits["feature"] == feature])) > 1
        for feature in (0, 1)
    ] == [False, True]


@pytest.mark.parametrize("learner", ["random_forest", "boosted_leafwise"])
@pytest.mark.parametrize("rows", [0, 1, 30])
def test_single_class_or_empty_input_gives_constant_model(events, learner, rows):
    background_df = events.filter(f"is_signal = 0 AND event_id < {2 * rows}").drop(
        "fold"
    )
    result = scores(
        events,
        fit_model(background_df, settings(learner, {"n_trees": 2}), FEATURE_NAMES),
    )
    assert np.ptp(result) == 0 and 0 <= result[0] <= 0.5


@pytest.mark.parametrize(
    ("learner", "overrides", "message"),
    [
        ("random_forest", {"l2": 1}, "does not take: l2"),
        ("boosted_leafwise", {"depth": 3}, "does not take: depth"),
        ("decision_tree", {"max_depth": 0}, "max_depth=0"),
        ("perceptron", {}, "Unknown learner"),
    ],
)
def test_rejects_unsupported_parameters(learner, overrides, message):
    with pytest.raises(ValueError, match=message):
        settings(learner, overrides)


def test_longest_running_trials_are_scheduled_first(table, monkeypatch):
    learning_rates = [0.9, 0.2, 0.5]
    fit_groups = [
        [
            FitSpec(
                settings("boosted_leafwise", {"learning_rate": rate, "patience": 2}), 0
            )
        ]
        for rate in learning_rates
    ]
    monkeypatch.setattr(tables, "MAX_LANES", 1)
    completion_order = []
    results = fit_boosters(
        table, fit_groups, on_done=lambda index, _: completion_order.append(index)
    )
    assert (
        completion_order == [1, 2, 0]
        and [result.fit.params.learning_rate for (result,) in results] == learning_rates
    )


def test_row_sampling_is_computed_once_for_all_folds_of_a_trial(table):
    (block,), fits = table.blocks.take(1), [
        FitSpec(settings("boosted_stochastic"), fold) for fold in range(3)
    ]
    rules = build_tree_rules(build_fit_rules(fits, len(FEATURE_NAMES)), np.arange(3), 1)
    with mock.patch.object(
        tables, "uniform", side_effect=tables.uniform
    ) as uniform_spy:
        batched_samples = block.draws(rules)
    assert uniform_spy.call_args.args[0].size == 1
    assert np.array_equal(
        batched_samples,
        np.vstack([block.draws(fold_rules) for fold_rules in np.split(rules, 3)]),
    )
