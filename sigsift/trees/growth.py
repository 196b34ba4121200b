"""Distributed training of many independent trees in shared passes over the events (Panda et al. 2009, PLANET).

The top levels are grown one level per pass: each partition routes its events to their leaves and builds histograms,
which are merged to select the splits. Only the smaller of two siblings is aggregated. Once the open leaves are small,
one shuffle groups the events by leaf and a task trains each subtree locally, so deep trees do not need a pass per
level. Both strategies select the same splits. The shuffle moves an event once per tree, so for shallow trees on a
large table, a leaf is trained locally only if its events take less space than its histograms would.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from sigsift.trees import nodes as node_tables
from sigsift.trees import splitting
from sigsift.trees.nodes import (
    Router,
    filter_trees,
    check_node_limit,
    build_routing_matrix,
    concat_nodes,
)
from sigsift.trees.splitting import (
    MAX_PACKED_EVENTS,
    ParentHistograms,
    ScanResult,
    Visits,
)
from sigsift.trees.training_table import (
    Block,
    TrainingTable,
    merge_by_key,
    settle_worker,
)

# Per-task memory limits: visits (event-node pairs) and histogram cells (24 bytes each).
MAX_VISITS = 1 << 18
MAX_CELLS = 1 << 22
# Histograms with at most this many cells across all partitions are merged on the driver to avoid a shuffle.
MAX_COLLECTED_CELLS = 1 << 19
# Shuffling events for local training costs about as much as three histogram passes.
LEVELS_WORTH_GATHERING = 4
# With at most this many visits per partition, shuffling all of them is cheaper than running more histogram jobs.
VISITS_WORTH_GATHERING = 2_000_000

_CELLS_PER_SCAN = 30_000
# With at most this many events per bin, dropping a node's empty bins is cheaper than scanning them.
_SPARSE_EVENTS_PER_BIN = 0.75
# Packs the event count above the sample count. Both are integers, so their sums stay exact over a whole partition.
_EVENT_UNIT = 1 << 26


class Subtrees(NamedTuple):
    """Fully grown subtrees and their events. Their roots are the leaves at ``index`` and come first in ``nodes``."""

    index: np.ndarray
    nodes: np.ndarray
    events: Block
    visits: Visits


def _concat_visits(parts: Iterable[Visits]) -> Visits:
    return Visits(*map(np.concatenate, zip(*parts)))


def _batch_visits(parts: Iterable[Visits]) -> Iterator[Visits]:
    """Coalesce visits into batches, flushing each once it reaches ``MAX_VISITS``."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part.row)
        if size >= MAX_VISITS:
            yield _concat_visits(buffer)
            buffer, size = [], 0
    if buffer:
        yield _concat_visits(buffer)


def _group_by_load(index: np.ndarray, load: np.ndarray) -> list[np.ndarray]:
    """Split node indices into contiguous groups, each with a total load of about 1."""
    return np.split(
        index, np.flatnonzero(np.diff(np.floor(np.cumsum(load) - load / 2))) + 1
    )


@dataclass(frozen=True)
class GrowthState:
    """Partially grown trees and the state needed to extend them. A work unit is a group of leaves handled by one task.

    A leaf is trained locally only if it has at most ``events_per_split`` events per possible split in its subtree.
    """

    nodes: np.ndarray
    rules: np.ndarray
    n_bins: int
    events_per_split: float

    def _arrivals(
        self, blocks: Iterable[Block], index: np.ndarray, everyone: bool
    ) -> Iterator[tuple[Block, Iterator]]:
        """Pair each block with its visits to the leaves at ``index``, batched by tree and weighted by sample count."""
        settle_worker()
        router = Router(self.nodes, binned=True)
        slot = np.full(len(self.nodes), -1)
        slot[index] = np.arange(len(index))

        def route_block(block):
            matrix = build_routing_matrix(block.bins)
            for trees in router.slices(len(block.key)):
                sample_counts = block.draws(self.rules[trees])
                selected = (sample_counts > 0) | everyone
                row, leaves = router.chosen_leaves(matrix, trees, selected)
                visits = Visits(
                    row,
                    slot.take(leaves, mode="wrap"),
                    sample_counts.compress(selected.ravel()),
                )
                yield (
                    visits
                    if (is_target := visits.node >= 0).all()
                    else visits.take(np.flatnonzero(is_target))
                )

        return ((block, route_block(block)) for block in blocks)

    def visits(
        self, blocks: Iterable[Block], units: list[np.ndarray], everyone: bool = False
    ) -> Iterator[tuple[int, Block, Visits]]:
        """Yield the visits of sampled events by work unit. ``everyone`` also includes unsampled ones, with weight 0."""
        bounds = np.cumsum([0, *map(len, units)])
        for block, block_visits in self._arrivals(
            blocks, np.concatenate(units), everyone
        ):
            for visits in _batch_visits(block_visits):
                yield from (
                    (unit, block, group)
                    for unit, group in enumerate(visits.by_node(bounds))
                    if group.row.size
                )

    def sum_up(
        self, blocks: Iterable[Block], units: list[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a partition's histograms (three sums per bin) by work unit, in the smallest integer dtype that fits."""
        index = np.concatenate(units)
        features = splitting.candidate_features(
            self.nodes.take(index), self.rules
        ).T.copy()
        # Shape: (candidate features, leaves, labels, bins).
        sums = np.zeros((len(features), len(index), 2, self.n_bins), np.int64)
        for block, block_visits in self._arrivals(blocks, index, everyone=False):
            for row, node, sample_counts in block_visits:
                packed = sample_counts.astype(np.int64) + _EVENT_UNIT
                row_offset = row * block.bins.shape[1]
                cell_offset = (2 * node + block.label.take(row)) * self.n_bins
                for histogram, feature in zip(sums, features):
                    cell = feature.take(node, mode="wrap")
                    cell += row_offset
                    cell[:] = block.bins.take(cell, mode="wrap")
                    cell += cell_offset
                    np.add.at(histogram.reshape(-1), cell, packed)
        for unit, histogram in enumerate(
            np.split(sums.swapaxes(0, 1), np.cumsum([*map(len, units)])[:-1])
        ):
            total = histogram[:, :, 0] + histogram[:, :, 1]
            signal = histogram[:, :, 1]
            counts = np.stack(
                [
                    total // _EVENT_UNIT,
                    signal & (_EVENT_UNIT - 1),
                    total & (_EVENT_UNIT - 1),
                ],
                axis=1,
            )
            yield unit, counts.astype(np.min_scalar_type(counts.max()), order="C")

    def is_small(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the leaves that are cheaper to train locally than with further histogram passes."""
        levels = np.minimum(splitting.remaining_depth(nodes, self.rules), 60)
        max_events = np.minimum(MAX_PACKED_EVENTS, self.events_per_split * 2.0**levels)
        return (
            (levels >= LEVELS_WORTH_GATHERING)
            & (nodes["depth"] > 0)
            & (nodes["cover"] <= max_events)
        )

    def finish(self, index: np.ndarray, bins: np.ndarray, visits: Visits) -> np.ndarray:
        """Grow the leaves at ``index`` locally from all their visits. Return them followed by their descendants."""
        nodes, parents = self.nodes.take(index), {}
        while nodes["open"].any():
            result = splitting.concat_scans(
                self._scan_level(nodes, bins, visits, parents)
            )
            nodes = splitting.apply_splits(
                nodes, result.index, result.splits, self.rules
            )
            parents = splitting.find_open_sibling_parents(nodes, result)

            left, feature, threshold, missing_left = (
                nodes[name].take(visits.node)
                for name in ("left", "feature", "threshold", "missing_left")
            )
            value = bins.take(visits.row * bins.shape[1] + feature)
            child = left.astype(np.intp) + (
                (value > threshold) | ((value == 0) & ~missing_left)
            )
            visits = visits._replace(node=child).take(
                np.flatnonzero((left >= 0) & nodes["open"].take(child))
            )
        return nodes

    def _scan_level(
        self,
        nodes: np.ndarray,
        bins: np.ndarray,
        visits: Visits,
        parents: ParentHistograms,
    ) -> Iterator[ScanResult]:
        to_aggregate = nodes["open"].copy()
        to_aggregate[[larger for larger, _ in parents.values()]] = False
        is_sparse = (
            to_aggregate
            & (nodes["depth"] > 0)
            & (nodes["cover"] <= _SPARSE_EVENTS_PER_BIN * self.n_bins)
        )
        is_sparse[list(parents)] = False
        dense = np.flatnonzero(to_aggregate & ~is_sparse)
        sparse = np.flatnonzero(is_sparse)
        # Sort sparse nodes by size, since every node in a batch scans as many thresholds as the largest one.
        index = np.append(dense, sparse[nodes["cover"][sparse].argsort(kind="stable")])
        slot = np.empty(len(nodes), int)
        slot[index] = np.arange(len(index))
        visits = (
            visits.take(np.flatnonzero(to_aggregate.take(visits.node)))
            if parents
            else visits
        )
        visits = visits._replace(node=slot.take(visits.node))
        features = splitting.candidate_features(nodes.take(index), self.rules)
        step = max(1, _CELLS_PER_SCAN // (features.shape[1] * self.n_bins))
        bounds = np.array(
            [
                *range(0, len(dense), step),
                *range(len(dense), len(index), 3 * step),
                len(index),
            ]
        )
        for (start, end), batch in zip(pairwise(bounds), visits.by_node(bounds)):
            sums = splitting.histograms(bins, batch, features[start:end], self.n_bins)
            if start < len(dense):
                yield splitting.scan(
                    nodes, index[start:end], sums.cumsum(axis=-1), self.rules, parents
                )
            else:
                yield ScanResult(
                    index[start:end],
                    splitting.find_sparse_splits(
                        sums, features[start:end], self.rules[0]
                    ),
                    {},
                )

    def units(self, index: np.ndarray, load: np.ndarray) -> list[np.ndarray]:
        """Group leaves into work units, each with a total load of about 1."""
        leaf_rules = self.rules.take(self.nodes["tree"][index])
        order = np.lexsort((leaf_rules["tree_no"], leaf_rules["fit"]))
        return [
            group for group in _group_by_load(index[order], load[order]) if len(group)
        ]

    def most_descendants(self, index: np.ndarray) -> np.ndarray:
        leaves = self.nodes.take(index)
        depth_bound = 2.0 ** np.minimum(
            splitting.remaining_depth(leaves, self.rules), 60
        )
        return 2 * np.minimum(
            depth_bound, leaves["cover"] // self.rules["min_leaf"][leaves["tree"]]
        ).astype(np.int64)


def _add_as_float(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.add(first, second, dtype=float)


def _scan_units(
    table: TrainingTable,
    growth: GrowthState,
    units: list[np.ndarray],
    parents: ParentHistograms,
    n_cells: int,
) -> ScanResult:
    partial_sums = table.blocks.mapPartitions(
        lambda partition: growth.sum_up(partition, units)
    )

    def scan_unit(unit, sums):
        result = splitting.scan(
            growth.nodes,
            units[unit],
            sums.cumsum(axis=-1, dtype=float),
            growth.rules,
            parents,
        )
        children = growth.nodes.take(result.index)
        children["depth"], children["cover"] = (
            children["depth"] + 1,
            result.splits["total"][:, splitting.COUNT],
        )
        needed = result.histograms.keys() - set(result.index[growth.is_small(children)])
        return result._replace(
            histograms={node: result.histograms[node] for node in needed}
        )

    if n_cells * table.partitions <= MAX_COLLECTED_CELLS:
        scans = {
            unit: scan_unit(unit, sums)
            for unit, sums in partial_sums.reduceByKeyLocally(_add_as_float).items()
        }
    else:
        scans_rdd = merge_by_key(
            partial_sums, _add_as_float, min(len(units), table.cores)
        ).map(lambda kv: (kv[0], scan_unit(*kv)))
        scans = scans_rdd.collectAsMap()
        scans_rdd.cleanShuffleDependencies()
    return splitting.concat_scans(scans[unit] for unit in range(len(units)))


def _run_scan_job(
    table: TrainingTable,
    growth: GrowthState,
    index: np.ndarray,
    parents: ParentHistograms,
) -> ScanResult:
    """Run one job to find splits for as many leaves as ``MAX_CELLS`` allows. Only their trees are sent to executors."""
    tree = growth.nodes["tree"]
    cells = growth.rules["per_split"][tree[index]].astype(int) * growth.n_bins
    within_limit = np.cumsum(cells) - cells < MAX_CELLS
    index, cells = index[within_limit], cells[within_limit]
    tree_mask = np.bincount(tree[index], minlength=len(growth.rules)) > 0
    job_state = replace(
        growth,
        nodes=filter_trees(growth.nodes, tree_mask),
        rules=growth.rules[tree_mask],
    )
    to_global = np.flatnonzero(tree_mask[tree])
    to_job = np.cumsum(tree_mask[tree]) - 1
    job_parents = {
        to_job[node]: (to_job[parents[node][0]], parents[node][1])
        for node in index.tolist()
        if node in parents
    }
    result = _scan_units(
        table,
        job_state,
        job_state.units(to_job[index], cells / _CELLS_PER_SCAN),
        job_parents,
        cells.sum(),
    )
    return ScanResult(
        to_global[result.index],
        result.splits,
        {to_global[node]: sums for node, sums in result.histograms.items()},
    )


def _events_per_split(table: TrainingTable, rules: np.ndarray) -> float:
    """Return the number of events that take as much space as one split's histograms.

    Returns infinity (no limit) if there are few visits or the trees could exceed the node limit.
    """
    has_few_visits = (
        len(rules) * table.n_events <= VISITS_WORTH_GATHERING * table.partitions
    )
    if (
        has_few_visits
        or (2 * 2.0 ** np.minimum(rules["max_depth"], 60)).sum() > node_tables.MAX_NODES
    ):
        return np.inf
    return (
        int(rules["per_split"][0])
        * table.n_bins
        * table.partitions
        / len(table.features)
    )


def grow_top_levels(table: TrainingTable, rules: np.ndarray) -> GrowthState:
    """Grow trees with distributed histogram passes until every open leaf is small enough to train locally."""
    growth, parents = (
        GrowthState(
            splitting.init_roots(rules),
            rules,
            table.n_bins,
            _events_per_split(table, rules),
        ),
        {},
    )
    while (to_aggregate := growth.nodes["open"] & ~growth.is_small(growth.nodes)).any():
        reusable = [
            (smaller, entry)
            for smaller, entry in parents.items()
            if to_aggregate[smaller]
        ]
        parents = dict(reusable[: MAX_CELLS // (len(table.features) * table.n_bins)])
        to_aggregate[[larger for larger, _ in parents.values()]] = False
        result = _run_scan_job(table, growth, np.flatnonzero(to_aggregate), parents)
        growth = replace(
            growth,
            nodes=splitting.apply_splits(
                growth.nodes, result.index, result.splits, rules
            ),
        )
        parents |= splitting.find_open_sibling_parents(growth.nodes, result)
    return growth


def _pack_for_shuffle(block: Block, visits: Visits) -> tuple[Block, Visits]:
    """Pack visits with their events for the shuffle, deduplicating events that visit several leaves."""
    is_referenced = np.zeros(len(block.key), bool)
    is_referenced[visits.row] = True
    row = (
        (np.cumsum(is_referenced) - 1)
        .astype(np.min_scalar_type(len(is_referenced)))
        .take(visits.row)
    )
    node = visits.node.astype(np.min_scalar_type(visits.node.max()))
    return Block(*(column[is_referenced] for column in block)), visits._replace(
        row=row, node=node
    )


def grow_branches(
    table: TrainingTable, growth: GrowthState, index: np.ndarray, everyone: bool = False
) -> RDD:
    """Shuffle the events of the small leaves at ``index`` and grow their ``Subtrees``, which stay on the executors."""
    cover = growth.nodes["cover"][index]
    units = growth.units(index, cover / min(MAX_VISITS, cover.sum() / table.cores))

    def pack_partition(partition):
        return (
            (unit, _pack_for_shuffle(block, visits))
            for unit, block, visits in growth.visits(partition, units, everyone)
        )

    def grow_unit(unit, payloads):
        events, visit_chunks = zip(*payloads)
        offsets = np.cumsum([0, *(len(block.key) for block in events)])
        visits = _concat_visits(
            chunk._replace(row=chunk.row + offset)
            for chunk, offset in zip(visit_chunks, offsets)
        )
        events, visits = Block.joined(events), visits._replace(
            node=visits.node.astype(np.intp)
        )
        row, node, sample_counts = visits.take(np.flatnonzero(visits.amount))
        sampled = Visits(
            row,
            node,
            splitting.pack(events.label.take(row) * sample_counts, 1.0 * sample_counts),
        )
        return Subtrees(
            units[unit],
            growth.finish(units[unit], events.bins, sampled),
            events,
            visits,
        )

    def grow_partition(partition):
        payloads_by_unit = defaultdict(list)
        for unit, payload in partition:
            payloads_by_unit[unit].append(payload)
        while payloads_by_unit:
            yield grow_unit(*payloads_by_unit.popitem())

    # Unlike groupByKey, this avoids buffering payloads on the map side and spreads the units evenly across partitions.
    n_partitions = max(min(len(units), table.cores), len(units) // 4)
    return (
        table.blocks.mapPartitions(pack_partition)
        .partitionBy(n_partitions, int)
        .mapPartitions(grow_partition)
    )


def grow_full_trees(table: TrainingTable, growth: GrowthState) -> np.ndarray:
    """Complete the trees from their top levels. Subtrees are collected in batches sized to fit the node limit."""
    nodes = growth.nodes.copy()
    index = np.flatnonzero(growth.nodes["open"])
    tables, size = [nodes], len(nodes)
    for batch in filter(
        len,
        _group_by_load(index, growth.most_descendants(index) / node_tables.MAX_NODES),
    ):
        subtrees_rdd = grow_branches(table, growth, batch).map(
            lambda subtrees: (subtrees.index, subtrees.nodes)
        )
        for leaves, subtree_nodes in subtrees_rdd.collect():
            subtree_nodes["left"][subtree_nodes["left"] >= 0] += size - len(leaves)
            nodes[leaves] = subtree_nodes[: len(leaves)]
            tables.append(subtree_nodes[len(leaves) :])
            size += len(tables[-1])
        subtrees_rdd.cleanShuffleDependencies()
        check_node_limit(size)
    return concat_nodes(tables)
