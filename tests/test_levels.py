"""Test the per-partition steps of a boosting round against naive histogram and routing implementations."""

import tracemalloc
from unittest import mock

import numpy as np
import pytest

from sigsift.trees import levels, splitting
from sigsift.trees.levels import Gradients, Residuals, BoostingRound, scan
from sigsift.trees.nodes import Router, build_routing_matrix
from sigsift.trees.params import FitSpec, TreeParams, build_fit_rules, build_tree_rules
from sigsift.trees.passes import BarrierPassRunner, Layout
from sigsift.trees.training_table import Block, _merge_blocks


@pytest.mark.parametrize(
    ("n_events", "n_features", "n_bins", "max_depth"),
    [(150_000, 5, 256, 3), (20_000, 6, 20, 8), (9000, 1, 64, 2)],
)
def test_paired_feature_histograms_of_large_nodes_match_bincount(
    n_events, n_features, n_bins, max_depth
):
    rng = np.random.default_rng(0)
    ids = np.arange(n_events)
    bins = rng.integers(n_bins, size=(n_events, n_features), dtype=np.uint8)
    events = Block(
        ids,
        (bins.mean(axis=1) > n_bins * rng.random(n_events)).astype(np.int8),
        ids % 5,
        bins,
    )
    params = TreeParams.for_learner("boosted_depthwise", {"max_depth": max_depth})
    rules = build_tree_rules(
        build_fit_rules([FitSpec(params, 0), FitSpec(params, 1)], n_features),
        np.arange(2),
        1,
    )
    gradients = Gradients.of(events, rng.normal(size=(2, n_events)), rules)
    residuals = Residuals(events, gradients)
    trees = BoostingRound(rules)
    packed = n_events <= splitting.MAX_PACKED_EVENTS
    parent_histograms = None
    with mock.patch.object(
        levels, "_paired_sums", side_effect=levels._paired_sums
    ) as paired_sums_spy:
        while trees.growing:
            level = trees.next_level(room=400)
            histograms = residuals.histograms(level, n_bins, packed)
            actual = splitting.unpack(histograms) if packed else histograms
            leaf_ids = np.vstack(
                [
                    leaves
                    for _, leaves in Router(trees.nodes, binned=True).leaves(
                        build_routing_matrix(bins)
                    )
                ]
            )
            for slot, node in enumerate(level.summed):
                tree_ids, rows = ((leaf_ids == node) & gradients.drawn).nonzero()
                weights = (
                    None,
                    gradients.slopes[tree_ids, rows].real,
                    gradients.slopes[tree_ids, rows].imag,
                )
                expected = [
                    [np.bincount(bins[rows, feature], w, n_bins) for w in weights]
                    for feature in level.features[slot]
                ]
                assert np.array_equal(actual[:, :, slot], expected)
            splits, parent_histograms = scan(
                level, slice(None), histograms, parent_histograms
            )
            trees.split(splits)
    assert (
        sum(len(call.args[1]) for call in paired_sums_spy.call_args_list)
        >= gradients.drawn.sum()
    )


def _make_boosting_round(n_events, n_features, n_bins, **overrides):
    """Return the residuals and boosting round for a single fit on random events, with the first fifth held out."""
    rng = np.random.default_rng(1)
    ids = np.arange(n_events)
    bins = rng.integers(n_bins, size=(n_events, n_features), dtype=np.uint8)
    label = (bins.mean(axis=1) > n_bins * rng.random(n_events)).astype(np.int8)
    events = Block(ids, label, 5 * ids // n_events, bins)
    params = TreeParams.for_learner("boosted_depthwise", overrides)
    rules = build_tree_rules(
        build_fit_rules([FitSpec(params, 0)], n_features), np.arange(1), 1
    )
    return Residuals(
        events, Gradients.of(events, np.zeros((1, n_events)), rules)
    ), BoostingRound(rules)


def test_scan_returns_c_contiguous_histograms():
    (residuals, trees), parent_histograms = _make_boosting_round(2000, 4, 8), None
    while trees.growing:
        level = trees.next_level(room=400)
        splits, parent_histograms = scan(
            level,
            slice(None),
            residuals.histograms(level, 8, packed=False),
            parent_histograms,
        )
        trees.split(splits)
        assert parent_histograms.flags.c_contiguous


def test_small_nodes_of_large_table_use_packed_histograms_with_same_splits():
    residuals, trees = _make_boosting_round(400_000, 4, 8, max_depth=5)
    layout = Layout(8, False, 400, np.zeros(0))
    dtypes = []
    parent_histograms = None
    expected_histograms = None
    while trees.growing:
        level = trees.next_level(layout.room)
        histograms = layout.histograms(residuals, level)
        splits, parent_histograms = layout.scan(
            level, slice(None), histograms, parent_histograms
        )
        expected_splits, expected_histograms = scan(
            level,
            slice(None),
            residuals.histograms(level, 8, packed=False),
            expected_histograms,
        )
        assert np.array_equal(splits, expected_splits) and np.array_equal(
            parent_histograms, expected_histograms
        )
        dtypes.append(histograms.dtype)
        trees.split(splits)
    assert dtypes[:2] == [float, float] and dtypes[-2:] == [complex, complex]


def test_features_with_unsampled_neighbours_are_paired_with_each_other():
    rng = np.random.default_rng(2)
    columns = rng.integers(8, size=(12, 500), dtype=np.uint8)
    sampled_features = np.array([0, 2, 3, 5, 6, 9, 10])
    pair_codes = levels.PairCodeCache(columns, 8)
    rows = np.arange(0, 500, 5)
    weights = rng.integers(9, size=100)
    histograms = levels._paired_sums(
        pair_codes, rows, weights.astype(complex), sampled_features, 8
    )
    assert np.array_equal(
        histograms,
        [np.bincount(column[rows], weights, 8) for column in columns[sampled_features]],
    )
    assert len(pair_codes) == 4
    pair_codes.keep_neighbours()
    assert list(pair_codes) == [(2, 3)]


def test_partition_is_sorted_by_fold_so_root_histogram_avoids_row_gather():
    class NoTakeArray(np.ndarray):
        take = None

    ids = np.arange(1000)
    bins = np.random.default_rng(3).integers(8, size=(1000, 2), dtype=np.uint8)
    (events,) = _merge_blocks(
        2,
        [
            Block(block_ids, block_ids % 2, block_ids % 5, bins[block_ids])
            for block_ids in np.split(ids, 4)
        ],
    )
    assert np.array_equal(events.key, sorted(ids, key=lambda key: key % 5))
    assert all(
        map(
            np.array_equal,
            events[1:],
            (events.key % 2, events.key % 5, bins[events.key]),
        )
    )
    pair_codes = {
        (0, 1): levels.PairCodeCache(events.bins.T, 8)[0, 1].view(NoTakeArray)
    }
    rows = np.flatnonzero((events.fold != 0) & (events.key % 41 > 0))
    histograms = levels._paired_sums(
        pair_codes, rows, rows.astype(complex), np.arange(2), 8
    )
    assert np.array_equal(
        histograms, [np.bincount(column[rows], rows, 8) for column in events.bins.T]
    )


def test_pair_codes_for_feature_subset_are_cached_across_rounds():
    events = _make_boosting_round(2000, 8, 8)[0].events
    fit = FitSpec(
        TreeParams.for_learner("boosted_depthwise", {"column_share": 1.0}),
        columns=(0, 2, 5, 7),
    )
    single_worker = mock.Mock(rank=0, size=1, exchange=list)
    runner = BarrierPassRunner(
        single_worker, Layout(8, True, 400, np.zeros(0)), events, np.zeros((1, 2000))
    )
    original_missing = levels.PairCodeCache.__missing__
    with mock.patch.object(
        levels.PairCodeCache, "__missing__", autospec=True, side_effect=original_missing
    ) as cache_miss_spy:
        for round_no in (1, 2, 3):
            trees = BoostingRound(
                build_tree_rules(build_fit_rules([fit], 8), np.arange(1), round_no)
            )
            runner.begin({0: trees.rules})
            runner.best_splits({0: trees.next_level(room=400)})
    assert [call.args[1] for call in cache_miss_spy.call_args_list] == [(0, 2), (5, 7)]


def test_peak_memory_of_round_grows_sublinearly_with_partition_size(monkeypatch):
    def profile_round(n_events):
        (residuals, trees), parent_histograms = (
            _make_boosting_round(n_events, 2, 8),
            None,
        )
        residuals.histograms(
            BoostingRound(trees.rules).next_level(room=400), 8, packed=False
        )
        tracemalloc.start()
        try:
            while trees.growing:
                level = trees.next_level(room=400)
                splits, parent_histograms = scan(
                    level,
                    slice(None),
                    residuals.histograms(level, 8, packed=False),
                    parent_histograms,
                )
                trees.split(splits)
            return (
                residuals.add(trees.finish()).margins,
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    (margins, small_peak), (_, large_peak) = profile_round(500_000), profile_round(
        2_000_000
    )
    assert large_peak < 1.5 * small_peak
    monkeypatch.setattr(levels, "_EVENTS_PER_SWEEP", 1_000_000)
    assert np.array_equal(margins, profile_round(500_000)[0])


def test_fit_group_histograms_are_independent_of_chunk_size(monkeypatch):
    events = _make_boosting_round(5000, 5, 8)[0].events
    params = TreeParams.for_learner("boosted_depthwise")
    rules = build_tree_rules(
        build_fit_rules([FitSpec(params, fold) for fold in range(3)], 5),
        np.arange(3),
        1,
    )
    residuals = Residuals(events, Gradients.of(events, np.zeros((3, 5000)), rules))
    trees = BoostingRound(rules)
    parent_histograms = None
    while trees.growing:
        level = trees.next_level(room=400)
        expected = residuals.histograms(level, 8, packed=True)
        with monkeypatch.context() as patched:
            patched.setattr(levels, "_EVENTS_PER_SWEEP", 1300)
            assert np.array_equal(residuals.histograms(level, 8, packed=True), expected)
        splits, parent_histograms = scan(
            level, slice(None), expected, parent_histograms
        )
        trees.split(splits)
