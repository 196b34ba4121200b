"""Gradient boosting with logistic loss. Each tree is fitted to the residuals of all earlier trees in the same fit.

Training makes one pass over the partitioned events per tree level, regardless of table size. If the cluster can run
all partitions concurrently, a single barrier stage executes the passes of many rounds. Otherwise, or after repeated
barrier stage failures, each pass runs as a Spark job shared by many folds and trials.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sigsift.runtime import map_concurrently, stored
from sigsift.sources.models import LazyModelParts, nodes_to_rows
from sigsift.trees import nodes as node_tables
from sigsift.trees.gang import BarrierCommunicator
from sigsift.trees.levels import BoostingRound
from sigsift.trees.nodes import (
    Router,
    sort_breadth_first,
    concat_trees,
    filter_trees,
    find_roots,
    build_routing_matrix,
)
from sigsift.trees.params import (
    NO_FOLD,
    FitSpec,
    TreeParams,
    build_fit_rules,
    limit,
    build_tree_rules,
)
from sigsift.trees.passes import AsJobs, BarrierPassRunner, Layout, InitialMarginFn
from sigsift.trees.training_table import Block, TrainingTable, bins_to_thresholds
from sigsift.trees.validation import mean_and_std

# Number of fits that share jobs: enough to amortize job startup, but capped because each holds 17 bytes per event.
MAX_FITS_PER_RUN = 128
MAX_PARTITION_MARGINS = 8_000_000
# Approximate event-tree traversals per partition in one barrier stage. This bounds the work lost if the stage fails.
VISITS_PER_STRETCH = 100_000_000
# Estimated cumulative learning rate at which the held-out AUC plateaus. Only affects the scheduling order of groups.
_STEPS_TO_STALL = 30


@dataclass(frozen=True)
class BoosterResult:
    """A fitted booster. ``aucs`` maps boosting rounds to held-out AUC; ``n_rounds`` is the best or last round.

    The trees are in ``nodes``, with bin indices as thresholds, or in ``stored`` if too large for one node table.
    """

    fit: FitSpec
    base_margin: float
    n_rounds: int
    aucs: dict[int, float]
    nodes: np.ndarray | None = None
    stored: LazyModelParts | None = None

    @property
    def auc(self) -> float:
        return self.aucs.get(self.n_rounds, np.nan)


class _FitGroup:
    """Fits with identical hyperparameters that train in lockstep and stop early based on their mean held-out AUC."""

    def __init__(self, fits: Sequence[FitSpec], n_features: int, keep_models: bool):
        self._params = fits[0].params
        self._rules = build_fit_rules(fits, n_features)
        self._keep_models = keep_models
        self._given = np.array([len(find_roots(fit.first_trees)) for fit in fits])
        if any(fit.params != self._params for fit in fits):
            raise ValueError("The fits of a team share their settings")
        if self._given.max() >= (1 if self._params.patience else self._params.n_trees):
            raise ValueError(
                "Only a fit of fixed length can be given first trees, and not all of them"
            )
        self.aucs, self.round_no = [{} for _ in fits], int(self._given.min())
        self.n_rounds = self._params.n_trees
        self._best_auc = -np.inf
        self._stopped = False
        self._grown = []
        self._size = 0
        self._max_size = node_tables.MAX_NODES // 4

    @property
    def done(self) -> bool:
        return self._stopped or self.round_no == self._params.n_trees

    @property
    def full(self) -> bool:
        return self._size > self._max_size

    def next_round(self) -> BoostingRound:
        self.round_no += 1
        rules = build_tree_rules(
            self._rules, np.flatnonzero(self._given < self.round_no), self.round_no
        )
        rules["validated"] = (rules["held_out"] != NO_FOLD) & (
            self._params.patience is not None or self.done
        )
        return BoostingRound(rules)

    def review(self, completed_round: BoostingRound, aucs: Mapping[int, float]) -> None:
        """Record a completed round's trees and per-fit AUCs, and update the early stopping state."""
        if self._keep_models:
            self._grown.append((completed_round.nodes, completed_round.rules["fit"]))
            self._size += len(completed_round.nodes)
        for fit_idx, auc in aucs.items():
            self.aucs[fit_idx][self.round_no] = auc
        if (
            self._params.patience
            and (auc := mean_and_std(aucs.values())[0]) is not None
        ):
            if auc > self._best_auc:
                self.n_rounds, self._best_auc = self.round_no, auc
            self._stopped = self.round_no - self.n_rounds >= self._params.patience

    def hand_over(self) -> list[np.ndarray]:
        """Return the trees grown for each fit since the last call, and clear the buffer."""
        nodes = concat_trees([nodes for nodes, _ in self._grown])
        fit_by_tree = np.concatenate(
            [[], *(fit_indices for _, fit_indices in self._grown)]
        )
        self._grown, self._size = [], 0
        return [
            filter_trees(nodes, fit_by_tree == fit_idx)
            for fit_idx in range(len(self._rules))
        ]


def _run_boosting_rounds(
    groups: Sequence[_FitGroup], runner: AsJobs | BarrierPassRunner, n_rounds: int
) -> None:
    """Run up to ``n_rounds`` boosting rounds, returning early if a group finishes or its tree buffer is full."""
    for _ in range(n_rounds):
        rounds = {
            group_id: group.next_round()
            for group_id, group in enumerate(groups)
            if not group.done
        }
        runner.begin({group_id: round_.rules for group_id, round_ in rounds.items()})
        while growing := [
            group_id for group_id, round_ in rounds.items() if round_.growing
        ]:
            levels = {
                group_id: rounds[group_id].next_level(
                    runner.layout.room // len(growing)
                )
                for group_id in growing
            }
            for group_id, splits in runner.best_splits(levels).items():
                rounds[group_id].split(splits)
        validated = {
            group_id: round_.rules["fit"][round_.rules["validated"]].tolist()
            for group_id, round_ in rounds.items()
        }
        aucs = runner.add(
            {group_id: round_.finish() for group_id, round_ in rounds.items()},
            any(validated.values()),
        )
        for group_id, round_ in rounds.items():
            groups[group_id].review(
                round_,
                {fit_idx: aucs[group_id, fit_idx] for fit_idx in validated[group_id]},
            )
        if any(groups[group_id].done for group_id in rounds) or any(
            group.full for group in groups
        ):
            return


def _compute_initial_margins(
    base_margins: Sequence[float], first_trees: Broadcast, at: int, events: Block
) -> np.ndarray:
    margins = np.repeat(base_margins, len(events.key)).reshape(len(base_margins), -1)
    for fit_margins, nodes in zip(margins, first_trees.value):
        for _, leaves in (
            Router(nodes, binned=True).leaves(build_routing_matrix(events.bins))
            if len(nodes)
            else ()
        ):
            for leaf_values in nodes["value"][leaves]:
                fit_margins += leaf_values
    return margins


def _load_saved_margins(path: str, at: int, events: Block) -> np.ndarray:
    return np.load(f"{path}.{at}.npy")


def _stretch(
    team: _FitGroup,
    layout: Layout,
    start: InitialMarginFn,
    n_rounds: int,
    path: str,
    gang: BarrierCommunicator,
    events: Block,
) -> _FitGroup:
    """Run a batch of boosting rounds in one barrier task. Checkpoint its margins under ``path`` if rounds remain."""
    margins = start(gang.rank, events)
    _run_boosting_rounds(
        [team], BarrierPassRunner(gang, layout, events, margins), n_rounds
    )
    if not team.done:
        np.save(f"{path}.{gang.rank}.npy", margins)
    return team


class _SpillableTreeBuffer:
    """Buffers the trees of one fit, spilling them to the shared directory before they exceed the node table limit."""

    def __init__(self, table: TrainingTable, fit: FitSpec):
        self._table = table
        self._fit = fit
        self._held = fit.first_trees
        self._stored, self._n_stored = [], 0

    def add(self, nodes: np.ndarray) -> None:
        self._held = concat_trees([self._held, nodes])
        if len(self._held) > node_tables.MAX_NODES // 2:
            self._store()

    def _store(self) -> None:
        nodes = bins_to_thresholds(
            self._table.thresholds(), sort_breadth_first(self._held)
        )
        rows = nodes_to_rows(
            nodes,
            node_tables.exclusive_cumsum_by_tree(nodes["tree"]),
            self._table.features,
            self._n_stored,
        )
        self._stored.append(stored(self._table.spark.createDataFrame(rows)))
        self._held, self._n_stored = nodes[:0], self._n_stored + len(find_roots(nodes))

    def first(self, n_trees: int) -> dict:
        """Return the first ``n_trees`` trees as the ``nodes`` or ``stored`` keyword argument of ``BoosterResult``."""
        if not self._stored:
            return {
                "nodes": sort_breadth_first(
                    filter_trees(
                        self._held, np.arange(len(find_roots(self._held))) < n_trees
                    )
                )
            }
        if len(self._held):
            self._store()
        nodes_df = reduce(DataFrame.union, self._stored).filter(
            col("tree_no") <= n_trees
        )
        return {"stored": LazyModelParts(nodes_df, self._table.features_of(self._fit))}


class _FitGroupState:
    """Driver-side state of a fit group between batches of rounds: its margin source and the trees collected so far."""

    def __init__(
        self,
        table: TrainingTable,
        fits: Sequence[FitSpec],
        keep_models: bool,
        on_done: Callable | None,
    ):
        self._on_done, self.results = on_done, None
        self._fits = fits
        self._base_margins = [table.log_odds(fit.held_out) for fit in fits]
        self._shelves = [
            _SpillableTreeBuffer(table, fit) for fit in fits if keep_models
        ]
        self.team = _FitGroup(fits, len(table.features), keep_models)
        first_trees = table.blocks.context.broadcast([fit.first_trees for fit in fits])
        self.start = partial(_compute_initial_margins, self._base_margins, first_trees)

    def shelve(self) -> None:
        for buffer, nodes in zip(self._shelves, self.team.hand_over()):
            buffer.add(nodes)
        if self.team.done and self.results is None:
            self.results = self._results()
            if self._on_done:
                self._on_done(self.results)

    def _results(self) -> list[BoosterResult]:
        n_rounds = self.team.n_rounds
        tree_kwargs = [buffer.first(n_rounds) for buffer in self._shelves] or [
            {}
        ] * len(self._fits)
        per_fit = zip(self._fits, self._base_margins, self.team.aucs, tree_kwargs)
        return [
            BoosterResult(fit, base_margin, n_rounds, aucs, **kwargs)
            for fit, base_margin, aucs, kwargs in per_fit
        ]


def _estimate_num_passes(params: TreeParams) -> float:
    n_rounds = (
        params.patience + _STEPS_TO_STALL / params.learning_rate
        if params.patience
        else params.n_trees
    )
    return min(n_rounds, params.n_trees) * min(
        limit(params.max_depth), math.log2(limit(params.max_leaves))
    )


def _train_in_barrier_stages(
    table: TrainingTable, folder: str, number: int, progress: _FitGroupState
) -> None:
    """Train a fit group, one barrier stage per batch of rounds, until it is done or barrier mode is unavailable."""
    n_rounds = math.ceil(
        VISITS_PER_STRETCH
        * table.partitions
        / max(1, table.n_events * len(progress.team.aucs))
    )
    attempt = 0
    while not progress.team.done and table.gangs.possible:
        path = f"{folder}/{number}.{attempt}"
        attempt = attempt + 1
        task_fn = partial(
            _stretch, progress.team, Layout.of(table), progress.start, n_rounds, path
        )
        if group := table.gangs.run(table.by_partition(), task_fn):
            progress.team, progress.start = group, partial(_load_saved_margins, path)
            progress.shelve()


def _train_in_shared_jobs(table: TrainingTable, run: Sequence[_FitGroupState]) -> None:
    """Train several fit groups to completion in shared Spark jobs."""
    with closing(
        AsJobs(table, {group_id: state.start for group_id, state in enumerate(run)})
    ) as runner:
        while not all(state.team.done for state in run):
            _run_boosting_rounds(
                [state.team for state in run],
                runner,
                max(state.team.n_rounds for state in run),
            )
            for state in run:
                state.shelve()


def fit_boosters(
    table: TrainingTable,
    groups: Sequence[Sequence[FitSpec]],
    keep_models: bool = True,
    on_done: Callable[[int, list[BoosterResult]], None] | None = None,
) -> list[list[BoosterResult]]:
    """Fit boosters. Fits in a group, such as the folds of one trial, share hyperparameters and stop early together.

    Returns results nested like ``groups``. Trees are included only if ``keep_models`` is set. ``on_done`` is called
    with a group's index and results as soon as it finishes, possibly from another thread.
    """
    states = [
        _FitGroupState(table, fits, keep_models, on_done and partial(on_done, i))
        for i, fits in enumerate(groups)
    ]
    with ExitStack() as stack:
        if states and table.gangs.possible:
            train_group = partial(
                _train_in_barrier_stages,
                table,
                stack.enter_context(table.gangs.scratch()),
            )
            # Schedule the longest groups first, so that none ends up as a straggler using only a few cores.
            longest_first = sorted(
                range(len(groups)),
                key=lambda i: -_estimate_num_passes(groups[i][0].params),
            )
            map_concurrently(
                table.spark,
                lambda i: train_group(i, states[i]),
                longest_first,
                table.lanes,
            )
        pending = [state for state in states if not state.team.done]
        fits_per_run = min(
            MAX_FITS_PER_RUN,
            MAX_PARTITION_MARGINS * table.partitions / max(1, table.n_events),
        )
        n_runs = min(
            len(pending),
            math.ceil(sum(len(state.team.aucs) for state in pending) / fits_per_run),
        )
        map_concurrently(
            table.spark,
            partial(_train_in_shared_jobs, table),
            (pending[i::n_runs] for i in range(n_runs)),
            table.lanes,
        )
    return [state.results for state in states]
