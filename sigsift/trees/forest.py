"""Decision trees and random forests: independent trees, grown in batches that share passes over the data.

Cross-validation never assembles a full tree. Only the top levels are kept on the driver; the task that grows a subtree
also scores the events routed to it and emits their votes to be summed per event. For a single tree the vote is already
the final score, so only the class counts of each distinct score are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise, product

import numpy as np
from pyspark import RDD

from sigsift.functions.arrays import mixed
from sigsift.runtime import map_concurrently
from sigsift.trees import nodes as node_tables
from sigsift.trees.growth import (
    LEVELS_WORTH_GATHERING,
    Subtrees,
    GrowthState,
    grow_branches,
    grow_top_levels,
)
from sigsift.trees.nodes import Router, build_routing_matrix, splits_by_level
from sigsift.trees.params import (
    UNLIMITED,
    FitSpec,
    TreeParams,
    build_fit_rules,
    limit,
    build_tree_rules,
)
from sigsift.trees.splitting import MAX_PACKED_EVENTS
from sigsift.trees.training_table import TrainingTable
from sigsift.trees.validation import auc_from_pair_counts, compute_block_aucs

# Maximum trees per batch. Each batch shuffles the events once per tree and checkpoints its votes.
TREES_PER_WAVE = 500

# Event keys and, per event, each candidate's vote sum, then its category (2 * is_train + label) summed over the merged
# partial aggregates, then the number of those aggregates.
# Single-tree counts use the same layout: distinct scores, with the background and signal event counts of each.
VoteTotals = tuple[np.ndarray, np.ndarray]


def _grow_tree_batches(
    table: TrainingTable, rules: np.ndarray
) -> Iterator[GrowthState]:
    """Grow the top levels of the trees in batches small enough to fit in one node table."""
    max_nodes_by_events = 2 ** (LEVELS_WORTH_GATHERING + 1) * math.ceil(
        table.n_events / MAX_PACKED_EVENTS
    )
    nodes_per_tree = max(
        1, min(max_nodes_by_events, 2 ** min(int(rules["max_depth"].max()) + 1, 60))
    )
    batch_size = min(TREES_PER_WAVE, max(1, node_tables.MAX_NODES // nodes_per_tree))
    batches = np.array_split(rules, math.ceil(len(rules) / batch_size))
    return (grow_top_levels(table, batch) for batch in batches)


def count_distinct_trees(params: TreeParams) -> int:
    """Return the number of trees to grow. Without random sampling all trees are identical, so one is enough."""
    is_randomized = (
        params.bootstrap
        or params.max_features != "all"
        or params.row_share < 1
        or params.column_share < 1
    )
    return params.n_trees if is_randomized else 1


def grow_forest_top_levels(table: TrainingTable, fit: FitSpec) -> Iterator[GrowthState]:
    """Grow the top levels of a decision tree or forest, one batch of trees at a time."""
    tree_indices = np.arange(count_distinct_trees(fit.params))
    return _grow_tree_batches(
        table,
        build_tree_rules(
            build_fit_rules([fit], len(table.features)),
            np.zeros_like(tree_indices),
            tree_indices + 1,
        ),
    )


def _pruned_leaf_values(
    nodes: np.ndarray, node_values: np.ndarray, max_depth: int, min_split: int
) -> np.ndarray:
    """Return what each leaf would predict if its tree were pruned to ``max_depth`` and ``min_split``."""
    node_values = node_values.copy()
    is_terminal = (nodes["depth"] >= max_depth) | (nodes["cover"] < min_split)
    for parents, left in splits_by_level(nodes):
        is_pruned = is_terminal[parents]
        node_values[left[is_pruned]] = node_values[left[is_pruned] + 1] = node_values[
            parents[is_pruned]
        ]
    return node_values


def _merge_vote_totals(partials: Sequence[VoteTotals]) -> VoteTotals:
    keys = partials[0][0]
    # Fast path: complete trees all vote on the same events, so their keys are already aligned.
    if (
        all(np.array_equal(keys, other_keys) for other_keys, _ in partials[1:])
        and (keys[:-1] < keys[1:]).all()
    ):
        return keys, reduce(
            np.add, (votes.astype(float, copy=False) for _, votes in partials)
        )
    keys, key_idx = np.unique(
        np.concatenate([keys for keys, _ in partials]), return_inverse=True
    )
    return keys, np.stack(
        [
            np.bincount(key_idx, weights)
            for weights in np.hstack([votes for _, votes in partials])
        ]
    )


def _merge(first: list[VoteTotals], second: list[VoteTotals]) -> list[VoteTotals]:
    """Combine partial aggregates, buffering small ones to amortize the cost of merging them into a large one."""
    first += second
    return (
        first
        if len(first) * len(second[0][0]) < len(first[0][0])
        else [_merge_vote_totals(first)]
    )


@dataclass(frozen=True)
class _VoteAggregator:
    """Aggregates the votes of one batch of trees for a group of candidates.

    ``sizes`` has one ``(max_depth, min_split, n_trees)`` row per candidate.
    """

    crowns: GrowthState
    sizes: np.ndarray
    n_buckets: int = 1

    def votes(self, table: TrainingTable) -> RDD:
        """Return partial vote totals keyed by event hash bucket and fold."""
        return self._from_leaves(table, self._ballots)

    def tallies(self, table: TrainingTable) -> RDD:
        """For single trees, return background and signal counts per score, keyed by (candidate, is_train, fold)."""
        return self._from_leaves(table, self._tallies)

    def _from_leaves(
        self, table: TrainingTable, func: Callable[[Subtrees], Iterator]
    ) -> RDD:
        """Flat-map ``func`` over the closed leaves of the top levels and the subtrees grown from the open leaves."""
        nodes = self.crowns.nodes
        closed_leaves = np.flatnonzero((nodes["left"] < 0) & ~nodes["open"])
        open_leaves = np.flatnonzero(nodes["open"])

        def route_to_closed_leaves(blocks):
            for _, block, visits in self.crowns.visits(
                blocks, [closed_leaves], everyone=True
            ):
                yield Subtrees(closed_leaves, nodes.take(closed_leaves), block, visits)

        rdds = (
            [table.blocks.mapPartitions(route_to_closed_leaves)]
            if len(closed_leaves)
            else []
        )
        rdds += (
            [grow_branches(table, self.crowns, open_leaves, everyone=True)]
            if len(open_leaves)
            else []
        )
        return table.blocks.context.union([rdd.flatMap(func) for rdd in rdds])

    def _worth(self, index: np.ndarray, nodes: np.ndarray) -> list[np.ndarray]:
        """Return the leaf values of the given subtrees for each candidate."""
        tree_no = self.crowns.rules["tree_no"][nodes["tree"]]
        values = {}
        for limits in set(map(tuple, self.sizes[:, :2])):
            root_values = _pruned_leaf_values(
                self.crowns.nodes, self.crowns.nodes["value"], *limits
            )[index]
            values[limits] = _pruned_leaf_values(
                nodes, np.append(root_values, nodes["value"][len(index) :]), *limits
            )
        return [
            values[max_depth, min_split] * (tree_no <= n_trees)
            for max_depth, min_split, n_trees in self.sizes
        ]

    def _tallies(
        self, subtrees: Subtrees
    ) -> Iterator[tuple[tuple[int, int, int], list[VoteTotals]]]:
        index, nodes, events, (row, root, _) = subtrees
        leaf = Router(nodes, binned=True).descend(
            build_routing_matrix(events.bins), row, root
        )
        fold = self.crowns.rules["held_out"][nodes["tree"]]
        leaf_values = self._worth(index, nodes)
        category = 2 * (events.fold[row] != fold[leaf]) + events.label[row]
        counts = np.bincount(4 * leaf + category, minlength=4 * len(nodes)).reshape(
            -1, 2, 2
        )
        for held_out, is_train in product(np.unique(fold).tolist(), (0, 1)):
            if (
                reached_leaves := np.flatnonzero(
                    (fold == held_out) & counts[:, is_train].any(axis=1)
                )
            ).size:
                for candidate, values in enumerate(leaf_values):
                    yield (candidate, is_train, held_out), [
                        _merge_vote_totals(
                            [
                                (
                                    values[reached_leaves],
                                    counts[reached_leaves, is_train].T,
                                )
                            ]
                        )
                    ]

    def _ballots(
        self, subtrees: Subtrees
    ) -> Iterator[tuple[tuple[int, int], list[VoteTotals]]]:
        index, nodes, events, (row, root, _) = subtrees
        leaf = Router(nodes, binned=True).descend(
            build_routing_matrix(events.bins), row, root
        )
        fold = self.crowns.rules["held_out"][nodes["tree"]]
        leaf_values = self._worth(index, nodes)
        for held_out in np.unique(fold[leaf]).tolist():
            fold_mask = fold[leaf] == held_out
            keys, first_idx, key_idx = np.unique(
                events.key[row[fold_mask]], return_index=True, return_inverse=True
            )
            bucket = (mixed(keys, 0) % self.n_buckets).astype(
                np.min_scalar_type(self.n_buckets)
            )
            order = bucket.argsort(kind="stable")
            inverse_order = np.empty(len(keys), np.intp)
            inverse_order[order] = np.arange(len(keys))
            keys, event_rows, key_idx = (
                keys[order],
                row[fold_mask][first_idx[order]],
                inverse_order[key_idx],
            )
            # Sort by event so that each candidate's votes are summed in one sequential pass.
            event_order = key_idx.argsort()
            key_idx, reached_leaves = key_idx[event_order], leaf[fold_mask][event_order]
            category = (
                2 * (events.fold[event_rows] != held_out) + events.label[event_rows]
            )
            votes = np.stack(
                [
                    *(
                        np.bincount(key_idx, values.take(reached_leaves))
                        for values in leaf_values
                    ),
                    category,
                    np.ones(len(keys)),
                ]
            )
            for bucket_id, (start, end) in enumerate(
                pairwise([0, *np.bincount(bucket).cumsum()])
            ):
                if start < end:
                    yield (bucket_id, held_out), [
                        (keys[start:end].copy(), votes[:, start:end].copy())
                    ]


def _auc_from_counts(tallies: Sequence[VoteTotals]) -> float:
    background, signal = _merge_vote_totals(tallies)[1]
    return auc_from_pair_counts(
        np.column_stack([background, signal, background * signal / 2])
    )


def _cross_validate_group(
    table: TrainingTable, candidates: Sequence[TreeParams], n_folds: int
) -> np.ndarray:
    sizes = np.array(
        [
            (limit(params.max_depth), params.min_split, count_distinct_trees(params))
            for params in candidates
        ]
    )
    max_depths, min_splits, n_trees = sizes.T
    fold, tree_idx = np.divmod(np.arange(n_folds * n_trees.max()), n_trees.max())
    fold_rules = build_fit_rules(
        [FitSpec(candidates[0], held_out) for held_out in range(n_folds)],
        len(table.features),
    )
    rules = build_tree_rules(fold_rules, fold, tree_idx + 1)
    uses_tree = tree_idx[:, None] < n_trees
    rules["max_depth"] = np.where(uses_tree, max_depths, 0).max(axis=1)
    rules["min_split"] = np.where(uses_tree, min_splits, np.inf).min(axis=1)

    aucs = np.full((len(candidates), 2, n_folds), np.nan)
    if n_trees.max() == 1:
        for top_levels in _grow_tree_batches(table, rules):
            score_counts = (
                _VoteAggregator(top_levels, sizes)
                .tallies(table)
                .reduceByKey(_merge, table.partitions)
            )
            for key, auc in score_counts.mapValues(_auc_from_counts).collect():
                aucs[key] = auc
            score_counts.cleanShuffleDependencies()
        return aucs

    def compute_scores(item):
        (_, held_out), partials = item
        *totals, category_sum, count = _merge_vote_totals(partials)[1]
        is_train, label = np.divmod(category_sum // count, 2)
        for candidate, total in enumerate(totals):
            for subset in (0, 1):
                yield (candidate, subset, held_out), total[
                    is_train == subset
                ] / n_trees[candidate], label[is_train == subset]

    n_buckets, totals = max(1, math.ceil(table.n_events / MAX_PACKED_EVENTS)), None
    for top_levels in _grow_tree_batches(table, rules):
        votes = _VoteAggregator(top_levels, sizes, n_buckets).votes(table)
        totals = (votes.union(totals) if totals else votes).reduceByKey(
            _merge, max(n_folds, n_buckets)
        )
        totals.checkpoint()
        totals.count()
        votes.cleanShuffleDependencies()
    for key, auc in compute_block_aucs(totals, compute_scores, table.n_events).items():
        aucs[key] = auc
    return aucs


def cross_validate_forests(
    table: TrainingTable,
    candidates: Sequence[TreeParams],
    n_folds: int,
    on_done: Callable[[dict[int, np.ndarray]], None] | None = None,
) -> np.ndarray:
    """Return AUCs of shape ``(n_candidates, 2, n_folds)``, where the middle axis is (held-out, training).

    A shallower tree is a truncation of a deeper one, and a smaller forest is a prefix of a larger one. Candidates that
    differ only in ``max_depth``, ``min_split`` and ``n_trees`` are therefore evaluated on the same trees, with exactly
    the scores that separate fits would give. ``on_done`` is called with the AUCs of each such group, keyed by candidate
    index, as soon as they are available and possibly from another thread.
    """
    groups = defaultdict(list)
    for i, params in enumerate(candidates):
        groups[replace(params, max_depth=UNLIMITED, min_split=2, n_trees=1)].append(i)
    aucs = np.empty((len(candidates), 2, n_folds))

    def evaluate_group(indices):
        aucs[indices] = _cross_validate_group(
            table, [candidates[i] for i in indices], n_folds
        )
        if on_done:
            on_done(dict(zip(indices, aucs[indices])))

    map_concurrently(table.spark, evaluate_group, groups.values(), table.lanes)
    return aucs
