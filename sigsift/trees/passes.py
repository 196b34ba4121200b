"""Run boosting passes over the partitioned events, as Spark jobs or in a barrier stage, with bit-identical results.

In both modes, margins and residuals stay local to their partitions, histograms stay with the tasks that scan them,
and a pass receives only the splits of the trees being grown. Arguments and results are keyed by team ID, where a team
is a group of boosters trained together.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel

from sigsift.trees.gang import BarrierCommunicator
from sigsift.trees.growth import MAX_CELLS, MAX_COLLECTED_CELLS
from sigsift.trees.levels import (
    Gradients,
    LeafLookup,
    LevelPlan,
    PairCodeCache,
    Residuals,
    merge_slice_splits,
    scan,
)
from sigsift.trees.splitting import MAX_PACKED_EVENTS, unpack
from sigsift.trees.training_table import (
    Block,
    TrainingTable,
    merge_by_key,
    settle_worker,
)
from sigsift.trees.validation import (
    compute_block_aucs,
    compute_barrier_aucs,
    range_levels,
)

ROUNDS_PER_CHECKPOINT = 20

# Maps a partition index and its events to a team's initial margins, with shape (fits, events).
InitialMarginFn = Callable[[int, Block], np.ndarray]


@dataclass(frozen=True)
class Layout:
    """Settings derived from a table's size: histogram format, maximum columns per pass and score ranges."""

    n_bins: int
    packed: bool
    room: int
    range_levels: np.ndarray

    @classmethod
    def of(cls, table: TrainingTable) -> "Layout":
        packed = table.n_events <= MAX_PACKED_EVENTS
        levels = range_levels(table.n_events, 1 if packed else table.partitions)
        return cls(table.n_bins, packed, MAX_CELLS // table.n_bins, levels)

    def histograms(self, residuals: Residuals, level: LevelPlan) -> np.ndarray:
        """Compute a partition's histograms for a level. Levels of small nodes are packed regardless of table size."""
        return residuals.histograms(
            level, self.n_bins, self.packed or level.most_events <= MAX_PACKED_EVENTS
        )

    def scan(
        self,
        level: LevelPlan,
        part: slice,
        sums: np.ndarray,
        previous: np.ndarray | None,
    ) -> tuple[np.ndarray, ...]:
        """Scan one slice of the merged ``histograms``, unpacking it if needed to keep larger siblings' sums exact."""
        return scan(
            level,
            part,
            unpack(sums) if sums.dtype == complex and not self.packed else sums,
            previous,
        )


def _compute_initial_margins(
    starts: Mapping[int, InitialMarginFn], team: int, at: int, events: Block
) -> np.ndarray:
    return starts[team](at, events)


def _update_margins(
    leaves: Broadcast, team: int, at: int, events: Block, gradients: Mapping
) -> np.ndarray:
    return Residuals(events, gradients[team]).add(leaves.value[team]).margins


def _get_held_out_scores(residuals_by_team: Mapping[int, Residuals]) -> list[tuple]:
    return [
        ((team, fit), *scores)
        for team, residuals in residuals_by_team.items()
        for fit, *scores in residuals.held_out()
    ]


class AsJobs:
    """Run each pass as a Spark job that merges histograms. Works on any cluster and for any number of partitions.

    The events are cached once. Each round caches only its ``Gradients``, co-partitioned with the events. These are
    checkpointed every few rounds, so losing an executor recomputes only the rounds since the last checkpoint.
    """

    def __init__(self, table: TrainingTable, starts: Mapping[int, InitialMarginFn]):
        self.layout = Layout.of(table)
        self._table = table
        self._rounds = 0
        self._n_slices = math.ceil(table.partitions / len(starts))
        self._reducers = min(table.partitions, len(starts) * len(table.features))
        self._gradients = None
        self._margins = partial(_compute_initial_margins, starts)
        # The previous pass's splits and sums, keyed by (team, slice): a driver-side dict while small, then an RDD.
        self._scanned = {}
        self._cached = []
        self._sent = []

    def _cache(self, values: RDD) -> RDD:
        self._cached.append(values.persist(StorageLevel.MEMORY_AND_DISK))
        return values

    def _release(self, *retained_rdds: RDD) -> None:
        for rdd in self._cached:
            if rdd not in retained_rdds:
                rdd.unpersist()
        self._cached = list(retained_rdds)

    def _broadcast(self, values_by_team: Mapping):
        self._sent.append(self._table.blocks.context.broadcast(values_by_team))
        return self._sent[-1]

    def _beside_events(self, func: Callable) -> RDD:
        """Apply ``func`` to each partition's index, its events and, once a round has begun, its gradients.

        Events and gradients share a partitioner, so their union combines matching partitions without a shuffle.
        """
        input_rdd = (
            self._table.pinned
            if self._gradients is None
            else self._table.pinned.union(self._gradients)
        )
        return input_rdd.mapPartitionsWithIndex(
            lambda at, items: func(at, *items), preservesPartitioning=True
        )

    def begin(self, rules: Mapping[int, np.ndarray]) -> None:
        while self._sent:
            self._sent.pop().unpersist()
        rules_bc = self._broadcast(rules)
        margin_fn = self._margins

        def compute_gradients(at, events, *prev_gradients):
            settle_worker()
            teams = rules_bc.value.items()
            yield {
                team: Gradients.of(
                    events, margin_fn(team, at, events, *prev_gradients), team_rules
                )
                for team, team_rules in teams
            }

        self._gradients = self._cache(self._beside_events(compute_gradients))
        self._rounds += 1
        if self._rounds % ROUNDS_PER_CHECKPOINT == 0:
            self._gradients.checkpoint()

    def best_splits(self, levels: Mapping[int, LevelPlan]) -> dict[int, np.ndarray]:
        levels_bc = self._broadcast(levels)
        n_slices = self._n_slices
        layout = self.layout

        def compute_histograms(_, events, gradients):
            settle_worker()
            for team, level in levels_bc.value.items():
                sums = layout.histograms(Residuals(events, gradients[team]), level)
                yield [
                    ((team, slice_idx), sums[part])
                    for slice_idx, part in enumerate(level.slices(n_slices))
                ]

        def scan_slice(item):
            (team, slice_idx), (sums, previous) = item
            level = levels_bc.value[team]
            return (team, slice_idx), layout.scan(
                level, level.slices(n_slices)[slice_idx], sums, previous and previous[1]
            )

        partial_sums = self._beside_events(compute_histograms).flatMap(iter)
        n_cells = (
            sum(level.features.size for level in levels.values())
            * layout.n_bins
            * self._table.partitions
        )
        if isinstance(self._scanned, dict) and n_cells <= MAX_COLLECTED_CELLS:
            sums = partial_sums.reduceByKeyLocally(add).items()
            self._scanned = dict(
                scan_slice((key, (slice_sums, self._scanned.get(key))))
                for key, slice_sums in sums
            )
            slice_splits = sorted(
                (key, splits.tobytes()) for key, (splits, _) in self._scanned.items()
            )
            self._release(self._gradients)
        else:
            if isinstance(self._scanned, dict):
                self._scanned = partial_sums.context.parallelize(
                    list(self._scanned.items()), 1
                )
            joined_rdd = merge_by_key(partial_sums, add, self._reducers).leftOuterJoin(
                self._scanned.partitionBy(self._reducers), self._reducers
            )
            self._scanned = self._cache(
                joined_rdd.map(scan_slice, preservesPartitioning=True)
            )
            slice_splits = sorted(
                self._scanned.mapValues(lambda result: result[0].tobytes()).collect()
            )
            self._release(self._gradients, self._scanned)
        return {
            team: merge_slice_splits(
                [
                    splits
                    for (slice_team, _), splits in slice_splits
                    if slice_team == team
                ]
            )
            for team in levels
        }

    def add(
        self, leaves: Mapping[int, LeafLookup], validate: bool
    ) -> Mapping[tuple[int, int], float]:
        """Finish the round and return the AUCs of the fits it validates, keyed by (team, fit)."""
        self._release(self._gradients)
        if isinstance(self._scanned, RDD):
            self._scanned.cleanShuffleDependencies()
        leaves_bc = self._broadcast(leaves)
        self._scanned, self._margins = {}, partial(_update_margins, leaves_bc)

        def score_held_out(_, events, gradients):
            yield _get_held_out_scores(
                {
                    team: Residuals(events, gradients[team]).add(lookup)
                    for team, lookup in leaves_bc.value.items()
                }
            )

        return (
            compute_block_aucs(
                self._cache(self._beside_events(score_held_out)),
                iter,
                self._table.n_events,
            )
            if validate
            else {}
        )

    def close(self) -> None:
        self._release()


class BarrierPassRunner:
    """Run one task's part of a team's passes, inside a barrier stage that spans all partitions.

    Each task scans one histogram slice, and updates its ``margins`` in place with the trees of every round.
    """

    def __init__(
        self,
        comm: BarrierCommunicator,
        layout: Layout,
        events: Block,
        margins: np.ndarray,
    ):
        settle_worker()
        self.layout = layout
        self._gang = comm
        self._events = events
        self._margins = margins
        self._codes = PairCodeCache(events.bins.T, layout.n_bins)
        self._residuals = self._earlier = self._allowed = None

    def begin(self, rules: Mapping[int, np.ndarray]) -> None:
        (team_rules,) = rules.values()
        if not np.array_equal(team_rules["allowed"], self._allowed):
            self._codes.keep_neighbours()
        # Free the previous round's gradients before allocating new ones.
        self._residuals, self._allowed = None, team_rules["allowed"]
        self._residuals = Residuals(
            self._events,
            Gradients.of(self._events, self._margins, team_rules),
            self._codes,
        )

    def best_splits(self, levels: Mapping[int, LevelPlan]) -> dict[int, np.ndarray]:
        ((team, level),), comm, split_bytes = levels.items(), self._gang, b""
        slices = level.slices(comm.size)
        sums = self.layout.histograms(self._residuals, level)
        received = comm.exchange(
            [sums[part] for part in slices] + [b""] * (comm.size - len(slices))
        )
        if comm.rank < len(slices):
            total = reduce(
                add, (np.frombuffer(payload, sums.dtype) for payload in received)
            ).reshape(-1, *sums.shape[1:])
            splits, self._earlier = self.layout.scan(
                level, slices[comm.rank], total, self._earlier
            )
            split_bytes = splits.tobytes()
        return {team: merge_slice_splits(comm.exchange([split_bytes] * comm.size))}

    def add(
        self, leaves: Mapping[int, LeafLookup], validate: bool
    ) -> Mapping[tuple[int, int], float]:
        """Finish the round and return the AUCs of the fits it validates, keyed by (team, fit)."""
        residuals = {
            team: self._residuals.add(lookup) for team, lookup in leaves.items()
        }
        return (
            compute_barrier_aucs(
                self._gang, _get_held_out_scores(residuals), self.layout.range_levels
            )
            if validate
            else {}
        )
