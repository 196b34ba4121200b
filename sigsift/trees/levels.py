"""Level-wise tree growth for one boosting round of a group of fits.

``BoostingRound`` holds the partially grown trees and builds the next ``LevelPlan``. On each partition, ``Residuals``
routes the events down one level and builds histograms. These are merged across partitions by feature slice, and
``scan`` finds the best splits in each slice and retains the sums for histogram subtraction at the next level: only the
smaller sibling is aggregated, and the larger is derived from the parent. Events are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched, pairwise, product
from operator import iadd
from typing import NamedTuple

import numpy as np

from sigsift.functions.arrays import logistic
from sigsift.trees import splitting
from sigsift.trees.splitting import GRID, MAX_PACKED_EVENTS, SPLIT
from sigsift.trees.training_table import Block

_CELLS_PER_STEP = 1 << 14
_VISITS_PER_STEP = 1 << 15
# Each pass processes events in chunks of this size, so that scratch arrays do not grow with the partition.
_EVENTS_PER_SWEEP = 1 << 18
_EVENTS_WORTH_PAIRING = 256
_SLOTS_WORTH_MASKS = 8
# If a node holds at least this fraction of a row range, zero-filling the other rows is cheaper than indexing its own.
_SHARE_WORTH_A_RUN = 0.85
# Routing cost model: per event, a full-column comparison costs 1/24 of a split lookup. Each split also has a fixed
# overhead, expressed in events.
_MASKS_PER_LOOKUP = 24
_EVENTS_PER_MASK = 16_000
_ONE_EVENT = splitting.pack(np.zeros(1), np.zeros(1))


class RoutingTable(NamedTuple):
    """The splits made after a given number of ``passes``, indexed by node. A leaf points to itself.

    Subtracting ``shift`` from a bin wraps missing values around to the highest bin, which routes them right.
    """

    passes: int
    left: np.ndarray
    feature: np.ndarray
    shift: np.ndarray
    limit: np.ndarray


class LevelPlan(NamedTuple):
    """The plan for one pass over a group of fits: build histograms for each node in ``summed`` over its ``features``.

    ``scanned`` holds indices into ``summed``. Its trailing entries represent the siblings of those nodes, and
    ``parents`` holds their parents' indices among the nodes scanned in the previous pass. ``most_events`` is an upper
    bound on the event count of any summed node across all partitions.
    """

    rule: np.void
    routes: RoutingTable
    summed: np.ndarray
    features: np.ndarray
    scanned: np.ndarray
    parents: np.ndarray
    most_events: float

    def slices(self, n_slices: int) -> list[slice]:
        """Split the candidate features into at most ``n_slices`` slices of near-equal length."""
        width = self.features.shape[1]
        n_slices = min(n_slices, width)
        return [
            slice(width * i // n_slices, width * (i + 1) // n_slices)
            for i in range(n_slices)
        ]


class LeafLookup(NamedTuple):
    """The routing table of finished trees and the value that each node adds to its events' margins."""

    routes: RoutingTable
    values: np.ndarray


def _tree_features(rules: np.ndarray) -> np.ndarray | None:
    """Return each tree's candidate features, or None if they are resampled for every split."""
    if rules["per_split"][0] == rules["per_tree"][0]:
        return rules["allowed"].nonzero()[1].reshape(len(rules), -1)
    return None


class BoostingRound:
    """The trees grown by a group of fits in one boosting round."""

    def __init__(self, rules: np.ndarray):
        self.rules = rules
        self.nodes = splitting.init_roots(rules)
        self._features = _tree_features(rules)
        self._scanned = np.zeros(0, np.intp)
        self._passes = 0

    @property
    def growing(self) -> bool:
        return self.nodes["open"].any()

    def _routes(self) -> RoutingTable:
        nodes = self.nodes
        is_leaf = nodes["left"] < 0
        shift = ~nodes["missing_left"]
        left = np.where(is_leaf, np.arange(len(nodes), dtype=np.int32), nodes["left"])
        limit = np.where(is_leaf, 255, nodes["threshold"] - shift).astype(np.uint8)
        return RoutingTable(
            self._passes, left, nodes["feature"].copy(), shift.view(np.uint8), limit
        )

    def next_level(self, room: int) -> LevelPlan:
        """Plan a pass of about ``room`` histogram columns at most. Leaves that do not fit are left for a later pass."""
        room = max(1, room // int(self.rules["per_split"][0]))
        is_open = self.nodes["open"]
        cover = self.nodes["cover"]
        left = self.nodes["left"][self._scanned]
        right_is_smaller = cover[left + 1] < cover[left]
        smaller = left + right_is_smaller
        larger = left + ~right_is_smaller
        parents = ((left >= 0) & is_open[larger]).nonzero()[0][
            : 0 if self._features is None else room
        ]
        smaller = smaller[parents]
        larger = larger[parents]
        unpaired = is_open.copy()
        unpaired[smaller] = unpaired[larger] = False

        summed = np.concatenate([smaller, *unpaired.nonzero()])[:room]
        (open_slots,) = is_open[summed].nonzero()
        self._scanned = np.concatenate([summed[open_slots], larger])
        if self._features is None:
            features = splitting.candidate_features(self.nodes.take(summed), self.rules)
        else:
            features = self._features.take(self.nodes["tree"][summed], axis=0)
        scanned = np.concatenate([open_slots, np.arange(len(parents))])
        # A root's event count is unknown until its pass has run.
        max_events = (
            cover[summed].max() if self.nodes["depth"][summed].all() else np.inf
        )
        return LevelPlan(
            self.rules[0],
            self._routes(),
            summed,
            features,
            scanned,
            parents,
            max_events,
        )

    def split(self, splits: np.ndarray) -> None:
        """Apply the splits found by the planned pass."""
        self.nodes = splitting.apply_splits(
            self.nodes, self._scanned, splits, self.rules
        )
        splitting.close_leaves_over_budget(self.nodes, self.rules)
        self._passes += 1

    def finish(self) -> LeafLookup:
        routes = self._routes()
        self.nodes, values = splitting.prune_to_leaf_budget(self.nodes, self.rules)
        return LeafLookup(routes, values)


def _build_packed_histograms(
    bins: np.ndarray, slot: np.ndarray, packed: np.ndarray, n_slots: int, n_bins: int
) -> np.ndarray:
    """Aggregate visits into histograms of shape (features, slots, bins), given ``bins`` of shape (features, visits)."""
    sums = np.zeros((len(bins), n_slots, n_bins), complex)
    step = min(len(bins), _CELLS_PER_STEP // (len(slot) + 1) + 1)
    offsets = slot * n_bins + np.arange(0, step * sums[0].size, sums[0].size)[:, None]
    repeated = packed[None].repeat(step, axis=0).ravel()
    for start in range(0, len(bins), step):
        cells = bins[start : start + step].astype(np.intp)
        cells += offsets[: len(cells)]
        np.add.at(sums[start:].ravel(), cells.ravel(), repeated[: cells.size])
    return sums


def _pair_features(wanted: Sequence[int]) -> list[tuple[int, int]]:
    """Group features into pairs, preferring adjacent ones. A leftover feature is paired with itself."""
    present = set(wanted)
    ordered = sorted(wanted, key=lambda feature: feature ^ 1 not in present)
    return [(pair[0], pair[-1]) for pair in batched(ordered, 2)]


class PairCodeCache(dict):
    """Lazily computed cache that maps a feature pair to one joint bin code per event."""

    def __init__(self, columns: np.ndarray, n_bins: int):
        super().__init__()
        self._columns, self._n_bins = columns, n_bins

    def __missing__(self, pair: tuple[int, int]) -> np.ndarray:
        codes = self[pair] = self._columns[pair[1]] * np.uint16(self._n_bins)
        codes += self._columns[pair[0]]
        return codes

    def keep_neighbours(self) -> None:
        """Evict all but the adjacent pairs, since the others are specific to one feature sample."""
        for pair in [pair for pair in self if pair[0] ^ pair[1] != 1]:
            del self[pair]


def _paired_sums(
    codes: PairCodeCache,
    row: np.ndarray,
    packed: np.ndarray,
    wanted: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Build one node's histograms, of shape (``wanted`` features, bins). ``row`` must be in ascending order.

    Each feature pair shares a joint histogram whose marginals are the per-feature ones, which halves the additions.
    """
    span = slice(row[0], row[-1] + 1)
    if is_dense := len(row) >= _SHARE_WORTH_A_RUN * (span.stop - span.start):
        node_values = packed
        packed = np.zeros(span.stop - span.start, complex)
        packed[row - span.start] = node_values
    pairs = _pair_features(wanted.tolist())
    ones = np.ones(n_bins, complex)
    joint = np.empty((n_bins, n_bins), complex)
    sums = np.empty((wanted.max() + 1, n_bins), complex)
    cells = np.empty(len(packed), np.intp)
    flat = joint.reshape(-1)
    for first, second in pairs:
        cells[:] = (
            codes[first, second][span]
            if is_dense
            else codes[first, second].take(row, mode="wrap")
        )
        joint.fill(0)
        np.add.at(flat, cells, packed)
        sums[first], sums[second] = ones @ joint, joint @ ones
    return sums.take(wanted, axis=0)


def _separate_large_slots(
    visits: np.ndarray, slot: np.ndarray, n_slots: int, min_visits: int
) -> tuple[dict, np.ndarray]:
    """Return the visits of each slot with at least ``min_visits``, and the remaining visits. Both preserve order."""
    if n_slots <= _SLOTS_WORTH_MASKS:
        groups = (
            [visits.compress(slot == i) for i in range(n_slots)]
            if n_slots > 1
            else [visits]
        )
    else:
        groups = np.split(
            visits.take(slot.argsort(kind="stable")), np.bincount(slot).cumsum()[:-1]
        )
    remaining = np.concatenate(
        [visits[:0], *(group for group in groups if len(group) < min_visits)]
    )
    return {
        i: group for i, group in enumerate(groups) if len(group) >= min_visits
    }, np.sort(remaining)


class Gradients(NamedTuple):
    """A partition's state for a group of fits during one round, taking 17 bytes per fit and event.

    ``margins`` has shape (fits, events); ``slopes`` and ``drawn`` have shape (trees, events). ``slopes`` stores the
    logistic loss residuals as real parts and the Hessians as imaginary parts. Both are quantized to ``GRID``, so
    single precision is exact.
    """

    rules: np.ndarray
    margins: np.ndarray
    slopes: np.ndarray
    drawn: np.ndarray

    @classmethod
    def of(cls, events: Block, margins: np.ndarray, rules: np.ndarray) -> "Gradients":
        shape = (len(rules), len(events.key))
        step = _CELLS_PER_STEP // (len(rules) or 1) + 1
        slopes = np.empty(shape, np.complex64)
        sampled = np.empty(shape, bool)
        for start in range(0, len(events.key), step):
            rows = slice(start, start + step)
            batch = Block(*(column[rows] for column in events))
            probability = logistic(margins[rules["fit"], rows])
            slopes.real[:, rows] = (
                np.rint((batch.label - probability) * (1 / GRID)) * GRID
            )
            slopes.imag[:, rows] = (
                np.floor(probability * (1 - probability) * (1 / GRID) + 1) * GRID
            )
            sampled[:, rows] = batch.draws(rules)
        return cls(rules, margins, slopes, sampled)


class Residuals:
    """Routes a partition's events down the trees of one round, starting at the roots, and aggregates their gradients.

    Pass ``codes`` to reuse the events' ``PairCodeCache`` across rounds.
    """

    def __init__(
        self, events: Block, gradients: Gradients, codes: PairCodeCache | None = None
    ):
        self.events, (self._rules, self.margins, self._slopes, self._drawn) = (
            events,
            gradients,
        )
        self._features = _tree_features(self._rules)
        self._passes = 0
        self._codes = codes
        self._columns, self._tree = np.ascontiguousarray(events.bins.T), np.arange(
            len(self._rules)
        )
        roots = self._tree.astype(np.min_scalar_type(len(self._rules)))
        self._node = roots.repeat(len(events.key)).reshape(self._slopes.shape)

    def _sweeps(self) -> list[slice]:
        n_events = len(self.events.key)
        n_chunks = n_events // _EVENTS_PER_SWEEP + 1
        return [
            slice(n_events * i // n_chunks, n_events * (i + 1) // n_chunks)
            for i in range(n_chunks)
        ]

    def _follow(self, routes: RoutingTable) -> None:
        """Route the events down to the current leaves."""
        steps, self._passes, n_nodes = (
            routes.passes - self._passes,
            routes.passes,
            len(routes.left),
        )
        (new_splits,) = (
            (routes.left >= len(self._tree)) & (routes.left != np.arange(n_nodes))
        ).nonzero()
        if not new_splits.size:
            return
        self._tree, children = np.resize(self._tree, n_nodes), routes.left[new_splits]
        for _ in range(steps):
            self._tree[children] = self._tree[children + 1] = self._tree[new_splits]
        self._node = self._node.astype(np.min_scalar_type(n_nodes), copy=False)
        if (
            len(new_splits) * (len(self.events.key) + _EVENTS_PER_MASK)
            <= _MASKS_PER_LOOKUP * steps * self._node.size
        ):
            self._follow_by_split(routes, new_splits)
        else:
            self._follow_by_event(routes, steps)

    def _follow_by_split(self, routes: RoutingTable, splits: np.ndarray) -> None:
        """Route events with one full-column comparison per split, parents first. Suited to a small number of splits."""
        for split in splits.tolist():
            node = self._node[self._tree[split]]
            bins = self._columns[routes.feature[split]]
            delta = (
                (bins - routes.shift[split] > routes.limit[split])
                .view(np.uint8)
                .astype(node.dtype, copy=False)
            )
            delta += int(routes.left[split]) - split
            delta *= (node == split).view(np.uint8)
            node += delta

    def _follow_by_event(self, routes: RoutingTable, steps: int) -> None:
        """Route events with per-event split lookups, in batches that fit in the CPU cache."""
        n_events = len(self.events.key)
        batch_size = _VISITS_PER_STEP // (len(self._rules) + 2) + 1
        left = routes.left.astype(np.intp)
        column_offset = routes.feature.astype(np.intp) * n_events
        for start in range(0, n_events, batch_size):
            node = self._node[:, start : start + batch_size].astype(np.intp)
            rows = np.arange(start, start + node.shape[1])
            for _ in range(steps):
                cell = column_offset.take(node, mode="wrap")
                cell += rows
                value = self._columns.take(cell, mode="wrap") - routes.shift.take(
                    node, mode="wrap"
                )
                goes_right = value > routes.limit.take(node, mode="wrap")
                node = left.take(node, mode="wrap")
                node += goes_right
            self._node[:, start : start + batch_size] = node

    def histograms(self, level: LevelPlan, n_bins: int, packed: bool) -> np.ndarray:
        """Build histograms of shape (features, summed nodes, bins). ``packed`` sums are exact only for few events."""
        self._follow(level.routes)
        return reduce(
            iadd,
            (self._sum_up(chunk, level, n_bins, packed) for chunk in self._sweeps()),
        )

    def _sum_up(
        self, chunk: slice, level: LevelPlan, n_bins: int, packed: bool
    ) -> np.ndarray:
        n_slots = len(level.summed)
        n_events = len(self.events.key)
        node_to_slot = np.full(
            len(level.routes.left), n_slots, np.min_scalar_type(n_slots)
        )
        node_to_slot[level.summed] = np.arange(n_slots)
        slots = node_to_slot.take(self._node[:, chunk], mode="wrap")
        visits = chunk_visits = np.flatnonzero(
            (slots < n_slots) & self._drawn[:, chunk]
        )
        if n_skipped := n_events - slots.shape[1]:
            visits = chunk_visits + (
                chunk.start + chunk_visits // slots.shape[1] * n_skipped
                if len(slots) > 1
                else chunk.start
            )
        large_slots = {}
        # A joint histogram pays off once a node has half as many events as the histogram has cells.
        if self._features is not None and n_events >= (
            min_visits := max(_EVENTS_WORTH_PAIRING, n_bins**2 // 2)
        ):
            large_slots, visits = _separate_large_slots(
                visits, slots.take(chunk_visits), n_slots, min_visits
            )
        if large_slots and self._codes is None:
            self._codes = PairCodeCache(self._columns, n_bins)

        def pack_gradients(batch):
            # The addition also allocates a new array, which matters: np.add.at is 20x slower on an unpickled one.
            return self._slopes.take(batch) + _ONE_EVENT

        def sum_small_slots(batch):
            slot = node_to_slot.take(self._node.take(batch)).astype(np.intp)
            return _build_packed_histograms(
                self._candidate_bins(batch, level.features, slot),
                slot,
                pack_gradients(batch),
                n_slots,
                n_bins,
            )

        def sum_large_slot(slot, batch):
            rows = batch - batch[0] // n_events * n_events
            return _paired_sums(
                self._codes, rows, pack_gradients(batch), level.features[slot], n_bins
            )

        def aggregate(sum_fn, visit_indices):
            if packed:
                return sum_fn(visit_indices)
            batches = np.array_split(
                visit_indices, len(visit_indices) // MAX_PACKED_EVENTS + 1
            )
            return reduce(iadd, (splitting.unpack(sum_fn(batch)) for batch in batches))

        sums = aggregate(sum_small_slots, visits)
        for slot, slot_visits in large_slots.items():
            sums[..., slot, :] = aggregate(partial(sum_large_slot, slot), slot_visits)
        return sums

    def _candidate_bins(
        self, visits: np.ndarray, features: np.ndarray, slot: np.ndarray
    ) -> np.ndarray:
        """Return each visit's bins for its node's candidate features, with shape (features, visits)."""
        columns = self._columns
        n_events = len(self.events.key)
        if self._features is None:
            return columns[features[slot].T, visits % max(1, n_events)]

        def select_tree_bins(row, tree_features):
            if len(row) * len(columns) < _CELLS_PER_STEP:
                return columns.take(tree_features[:, None] * n_events + row)
            selected = np.empty((len(tree_features), len(row)), np.uint8)
            for feature, bins in zip(tree_features.tolist(), selected):
                columns[feature].take(row, out=bins, mode="wrap")
            return selected

        offsets = np.arange(len(self._rules) + 1) * n_events
        rows = (
            visits[start:end] - offset
            for offset, (start, end) in zip(
                offsets, pairwise(visits.searchsorted(offsets))
            )
        )
        return np.concatenate(list(map(select_tree_bins, rows, self._features)), axis=1)

    def add(self, leaves: LeafLookup) -> "Residuals":
        """Finish the round by adding its leaf values to the margins."""
        self._follow(leaves.routes)
        for (fit, node), chunk in product(
            zip(self._rules["fit"].tolist(), self._node), self._sweeps()
        ):
            self.margins[fit, chunk] += leaves.values.take(node[chunk], mode="wrap")
        return self

    def held_out(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each fit validated in this round, with the margins and labels of its held-out events."""
        for rule in self._rules[self._rules["validated"]]:
            (rows,) = (self.events.fold == rule["held_out"]).nonzero()
            yield int(rule["fit"]), self.margins[rule["fit"]].take(
                rows
            ), self.events.label.take(rows)


def scan(
    level: LevelPlan,
    feature_slice: slice,
    sums: np.ndarray,
    previous_sums: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature slice's best splits from its merged histograms, and the next level's ``previous_sums``."""
    by_node = sums.swapaxes(0, -2)
    # A node-major layout avoids further copies, both when scanning the sums and when reusing them as parents.
    left = by_node.cumsum(axis=-1, out=np.empty(by_node.shape, sums.dtype)).take(
        level.scanned, axis=0
    )
    if len(level.parents):
        siblings = left[-len(level.parents) :]
        np.subtract(previous_sums.take(level.parents, axis=0), siblings, out=siblings)
    return (
        splitting.best_splits(
            left, level.features[level.scanned, feature_slice], level.rule
        ),
        left,
    )


def merge_slice_splits(slice_splits: Sequence[bytes]) -> np.ndarray:
    """Return each node's best split across all feature slices. Ties go to the first slice."""
    splits = np.frombuffer(b"".join(slice_splits), SPLIT)
    n_nodes = len(slice_splits[0]) // SPLIT.itemsize
    return splits.take(
        splits["merit"].reshape(-1, n_nodes).argmax(axis=0) * n_nodes
        + np.arange(n_nodes)
    )
