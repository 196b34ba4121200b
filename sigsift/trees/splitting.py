"""Histogram-based split finding, which runs inside the tasks of a tree-growing pass.

All learners use the same three sums per bin: event count, response and weight. For a booster, response and weight are
the residuals and their Hessians; for a tree or forest, the signal weight and the total weight. In both cases a leaf
predicts response / weight, and the Gini gain equals the boosting gain without regularisation. The sums are exact, so
splits do not depend on partitioning or summation order.

Trees grown together may differ in their random samples, maximum depth and minimum split size. All other settings are
read from the first tree's rule.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sigsift.functions.arrays import mixed, uniform
from sigsift.trees.nodes import (
    NODE,
    filter_nodes,
    find_roots,
    splits_by_level,
    concat_nodes,
)

COUNT, RESPONSE, WEIGHT = range(3)

# A node's three sums are packed into one complex number: the response, and the weight plus a large offset per event.
# They stay exact, and so independent of row order, for up to this many events with values quantised to this grid.
MAX_PACKED_EVENTS = 60_000
GRID = 2.0**-20
_EVENT_UNIT = 2.0**17
# Quantising a forest's leaf values to this grid makes their sum exact in any order.
_VOTE_GRID = 2.0**-40

_TINY = 1e-12
_NEGLIGIBLE_GAIN = 1e-6
_CELLS_PER_STEP = 1 << 14
_CUTS_PER_STEP = 1 << 15
_VISITS_WORTH_A_RUN = 300
_EVENTS_WORTH_SUBTRACTING = 256


class Visits(NamedTuple):
    """Event-to-node assignments: entry i assigns event ``row[i]`` to ``node[i]``.

    ``amount`` is the number of times the tree samples the event or, when building a histogram, its packed sums.
    """

    row: np.ndarray
    node: np.ndarray
    amount: np.ndarray

    def take(self, index: np.ndarray) -> "Visits":
        return Visits(*(column.take(index) for column in self))

    def pieces(self, size: int) -> Iterator["Visits"]:
        return (
            Visits(*(column[start : start + size] for column in self))
            for start in range(0, len(self.row), size)
        )

    def by_node(self, bounds: np.ndarray) -> Iterator["Visits"]:
        """Yield the visits for each node range in ``bounds``, with node indices relative to the range's start."""
        if len(bounds) == 2:
            yield self
            return
        range_ids = (
            np.arange(len(bounds) - 1, dtype=np.min_scalar_type(len(bounds)))
            .repeat(np.diff(bounds))
            .take(self.node)
        )
        order = range_ids.argsort(kind="stable")
        offsets = range_ids.take(order).searchsorted(
            np.arange(len(bounds), dtype=range_ids.dtype)
        )
        for first_node, (start, end) in zip(bounds, pairwise(offsets)):
            group = self.take(order[start:end])
            yield group._replace(node=group.node - first_node)


# A node's best split, with the three sums of its left child and of the node. With no valid split, the left sums are 0.
SPLIT = np.dtype(
    [
        ("left", "f8", 3),
        ("total", "f8", 3),
        ("merit", "f4"),
        ("feature", "i2"),
        ("cut", "u1"),
        ("missing_left", "?"),
    ]
)


class ScanResult(NamedTuple):
    """The splits of the nodes at ``index``, and the histograms retained for sibling subtraction, keyed by node."""

    index: np.ndarray
    splits: np.ndarray
    histograms: dict[int, np.ndarray]


# Maps the smaller of two open siblings to (larger sibling, parent histogram).
ParentHistograms = dict[int, tuple[int, np.ndarray]]


def pack(response: np.ndarray, weight: np.ndarray) -> np.ndarray:
    packed = np.empty(response.shape, complex)
    packed.real, packed.imag = response, weight + _EVENT_UNIT
    return packed


def _unpack_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return count, response and weight from sums that are either packed or stacked along axis 1."""
    if sums.dtype != complex:
        return sums[:, COUNT], sums[:, RESPONSE], sums[:, WEIGHT]
    count = sums.imag * (1 / _EVENT_UNIT)
    weight = np.floor(count, out=count) * -_EVENT_UNIT
    weight += sums.imag
    return count, sums.real.copy(), weight


def unpack(sums: np.ndarray) -> np.ndarray:
    """Return count, response and weight stacked along axis 1."""
    return np.concatenate(
        [component[:, None] for component in _unpack_sums(sums)], axis=1
    )


def init_roots(rules: np.ndarray) -> np.ndarray:
    """Create an open root node for each tree."""
    roots = np.zeros(len(rules), NODE)
    roots["tree"], roots["key"] = np.arange(len(rules)), mixed(rules["seed"], 2)
    roots["left"], roots["open"], roots["path_gain"] = -1, True, np.inf
    return roots


def remaining_depth(nodes: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """Return how many more levels of splits the rules allow below each node."""
    return (
        np.minimum(rules["max_depth"], rules["max_leaves"] - 1)[nodes["tree"]]
        - nodes["depth"]
    )


def candidate_features(nodes: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """Return the features each node may split on, with shape (nodes, candidates). All nodes must have equally many."""
    tree = nodes["tree"]
    allowed = rules["allowed"][tree]
    priority = positions = np.arange(allowed.shape[1])
    is_subsampled = rules["per_split"][tree] < rules["per_tree"][tree]
    if is_subsampled.any():
        priority = np.where(
            is_subsampled[:, None],
            uniform(nodes["key"][:, None], positions + 2),
            positions,
        )
    return np.where(allowed, priority, np.inf).argsort(axis=1)[
        :, : rules["per_split"][tree[0]]
    ]


def _candidate_bins(
    bins: np.ndarray, visits: Visits, features: np.ndarray
) -> Iterator[tuple[np.ndarray, Visits]]:
    """Yield the visits in cache-sized chunks, each with its events' bins for their nodes' candidate features."""
    n_candidates = features.shape[1]
    change_points = np.flatnonzero((features[1:] != features[:-1]).any(axis=1)) + 1
    if len(visits.row) < _VISITS_WORTH_A_RUN * len(change_points):
        for chunk in visits.pieces(_CELLS_PER_STEP // n_candidates + 1):
            flat_idx = features.take(chunk.node, axis=0)
            flat_idx += (chunk.row * bins.shape[1])[:, None]
            yield bins.take(flat_idx, mode="wrap"), chunk
        return
    # When consecutive nodes share their candidates, copying whole rows is faster than gathering single elements.
    bounds = np.array([0, *change_points, len(features)])
    for first_node, group in zip(bounds, visits.by_node(bounds)):
        uses_all_features = np.array_equal(
            features[first_node], np.arange(bins.shape[1])
        )
        for chunk in group._replace(node=group.node + first_node).pieces(
            _CELLS_PER_STEP // n_candidates + 1
        ):
            rows = bins.take(chunk.row, axis=0)
            yield (
                rows
                if uses_all_features
                else np.ascontiguousarray(rows[:, features[first_node]])
            ), chunk


def histograms(
    bins: np.ndarray, visits: Visits, features: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute the packed sums per bin, with shape (nodes, candidates, bins) and indexed by ``visits.node``."""
    sums = np.zeros(features.size * n_bins, complex)
    offsets = np.arange(
        0, len(sums), n_bins, dtype=np.min_scalar_type(len(sums))
    ).reshape(features.shape)
    for chunk_bins, chunk in _candidate_bins(bins, visits, features):
        flat_idx = offsets.take(chunk.node, axis=0)
        flat_idx += chunk_bins
        np.add.at(
            sums,
            flat_idx.reshape(-1).astype(np.intp),
            chunk.amount.repeat(features.shape[1]),
        )
    return sums.reshape(*features.shape, n_bins)


def compute_leaf_values(
    response: np.ndarray, weight: np.ndarray, rule: np.void
) -> np.ndarray:
    soft_thresholded = np.sign(response) * np.maximum(np.abs(response) - rule["l1"], 0)
    values = (
        rule["learning_rate"]
        * soft_thresholded
        / np.maximum(weight + rule["l2"], _TINY)
    )
    return np.rint(values / _VOTE_GRID) * _VOTE_GRID if rule["averaged"] else values


def merit(response: np.ndarray, weight: np.ndarray, rule: np.void) -> np.ndarray:
    """Compute the non-negative score of a leaf with these sums. A split's gain is the increase in total score."""
    if rule["entropy"]:
        return weight + sum(
            part * np.log2(part / (weight + _TINY) + _TINY)
            for part in (response, weight - response)
        )
    if l1 := float(rule["l1"]):
        response = np.abs(response) - l1
        response[response < 0] = 0
    return response * response / (weight + max(float(rule["l2"]), _TINY))


def _compute_child_sums(left: np.ndarray) -> np.ndarray:
    child_sums = np.empty((2, *left.shape), np.float32)
    child_sums[0] = left
    np.subtract(left[:, -1:], left, out=child_sums[1])
    return child_sums


def _find_best_thresholds(
    left: np.ndarray, rule: np.void
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and score of the best threshold in each row of cumulative sums, whose last entry is the total.

    Scores are compared in single precision, and are 0 where a child would be too small.
    """
    scores = np.empty((len(left), left.shape[-1]), np.float32)
    step = _CUTS_PER_STEP // left.shape[-1] + 1
    for start in range(0, len(left), step):
        count, response, weight = _unpack_sums(left[start : start + step])
        weight = _compute_child_sums(weight)
        is_valid = np.minimum(weight[0], weight[1]) >= max(
            float(rule["min_child_weight"]), _TINY
        )
        if rule["min_leaf"] > 1:
            is_valid &= (count >= rule["min_leaf"]) & (
                count <= count[:, -1:] - rule["min_leaf"]
            )
        child_scores = merit(_compute_child_sums(response), weight, rule)
        np.multiply(
            child_scores[0] + child_scores[1],
            is_valid.view(np.uint8),
            out=scores[start : start + step],
        )
    best_idx = scores.argmax(axis=1)
    return best_idx, scores[np.arange(len(left)), best_idx]


def best_splits(left: np.ndarray, features: np.ndarray, rule: np.void) -> np.ndarray:
    """Find each node's best ``SPLIT`` from cumulative sums by node, candidate and bin, either packed or unpacked.

    Bin 0 holds the missing values. They are tried on both sides, and default to the larger child if the node has none.
    """
    node = np.arange(len(left))
    n_bins = left.shape[-1]
    # Indexed by node, candidate, and whether the missing values go right.
    scores = np.zeros((*features.shape, 2), np.float32)
    thresholds = np.zeros((*features.shape, 2), np.intp)
    best_idx, best_score = _find_best_thresholds(
        left.reshape(*left.shape[:-2], -1), rule
    )
    column, threshold = np.divmod(best_idx, n_bins)
    scores[node, column, 0], thresholds[node, column, 0] = best_score, threshold
    has_missing = _unpack_sums(left[..., 0])[COUNT] > 0
    missing_node, missing_col = has_missing.nonzero()
    if missing_node.size:
        adjusted_left = left[missing_node, ..., missing_col, :]
        adjusted_left[..., :-1] -= adjusted_left[..., :1].copy()
        (
            thresholds[missing_node, missing_col, 1],
            scores[missing_node, missing_col, 1],
        ) = _find_best_thresholds(adjusted_left, rule)

    column, missing_right = np.divmod(scores.reshape(len(node), -1).argmax(axis=1), 2)
    best_score = scores[node, column, missing_right]
    threshold = thresholds[node, column, missing_right]
    sums = unpack(left[node, ..., column, :])
    splits = np.empty(len(node), SPLIT)
    left_sums = sums[node, :, threshold]
    total = sums[..., -1]
    splits["merit"], splits["feature"], splits["total"] = (
        best_score,
        features[node, column],
        total,
    )
    splits["left"] = (left_sums - sums[..., 0] * missing_right[:, None]) * (
        best_score[:, None] > 0
    )
    # Thresholds within a run of empty bins split the events identically; the middle one gives the widest margin.
    last_equivalent = (sums[:, COUNT] <= left_sums[:, COUNT, None]).sum(axis=1) - 1
    splits["cut"] = (threshold + last_equivalent) // 2 * (threshold > 0)
    left_is_larger = 2 * left_sums[:, COUNT] >= total[:, COUNT]
    splits["missing_left"] = np.where(
        has_missing[node, column], missing_right == 0, left_is_larger
    )
    return splits


def find_sparse_splits(
    sums: np.ndarray, features: np.ndarray, rule: np.void
) -> np.ndarray:
    """Run ``best_splits`` on sparse ``histograms``, skipping the thresholds at empty bins."""
    occupied = sums.imag > 0
    occupied[..., 0] = True
    occupied_idx = np.flatnonzero(occupied)
    column = occupied_idx // sums.shape[-1]
    bin_idx = occupied_idx - column * sums.shape[-1]
    column_starts = np.flatnonzero(bin_idx == 0)
    rank = np.arange(len(occupied_idx)) - column_starts.take(column)
    dense = np.zeros((*features.shape, rank.max() + 1), complex)
    dense.reshape(-1)[column * dense.shape[-1] + rank] = sums.take(occupied_idx)

    splits = best_splits(dense.cumsum(axis=-1), np.indices(features.shape)[1], rule)
    best_column = np.arange(0, features.size, features.shape[1]) + splits["feature"]
    last_left, first_right = bin_idx.take(
        column_starts[best_column] + splits["cut"] + np.arange(2)[:, None], mode="clip"
    )
    splits["feature"], splits["cut"] = features.take(best_column), (
        last_left + first_right - 1
    ) // 2 * (last_left > 0)
    return splits


def scan(
    nodes: np.ndarray,
    index: np.ndarray,
    sums: np.ndarray,
    rules: np.ndarray,
    parents: ParentHistograms,
) -> ScanResult:
    """Find the splits of the nodes at ``index``, and those of their larger siblings by histogram subtraction."""
    if siblings := [
        (i, *parents[node]) for i, node in enumerate(index.tolist()) if node in parents
    ]:
        smaller, larger, parent_sums = zip(*siblings)
        index, sums = np.append(index, larger), np.concatenate(
            [sums, np.array(parent_sums) - sums.take(smaller, axis=0)]
        )
    leaves, rule = nodes.take(index), rules[0]
    splits = best_splits(sums, candidate_features(leaves, rules), rule)
    should_subtract = (splits["total"][:, COUNT] >= _EVENTS_WORTH_SUBTRACTING) & (
        remaining_depth(leaves, rules) > 1
    )
    reusable_idx = np.flatnonzero(
        should_subtract & (rule["per_split"] == rule["per_tree"])
    )
    return ScanResult(index, splits, {index[i]: sums[i].copy() for i in reusable_idx})


def concat_scans(scans: Iterable[ScanResult]) -> ScanResult:
    index, splits, histogram_maps = zip(*scans)
    histograms = {
        node: sums
        for histogram_map in histogram_maps
        for node, sums in histogram_map.items()
    }
    return ScanResult(np.concatenate(index), np.concatenate(splits), histograms)


def find_open_sibling_parents(
    nodes: np.ndarray, scan_result: ScanResult
) -> ParentHistograms:
    """Return the retained histograms of scanned nodes that now have two open children, keyed by the smaller child."""
    parents = {}
    cover = nodes["cover"]
    is_open = nodes["open"]
    for left, parent_sums in zip(
        nodes["left"][list(scan_result.histograms)].tolist(),
        scan_result.histograms.values(),
    ):
        if left >= 0 and is_open[left] and is_open[left + 1]:
            smaller, larger = sorted((left, left + 1), key=cover.__getitem__)
            parents[smaller] = larger, parent_sums
    return parents


def apply_splits(
    nodes: np.ndarray, index: np.ndarray, splits: np.ndarray, rules: np.ndarray
) -> np.ndarray:
    """Close the nodes at ``index``, and append children for those whose split exceeds the minimum gain."""
    rule = rules[0]
    left = splits["left"]
    total = splits["total"]
    # Each has shape (nodes, 3), with columns for the left child, right child and parent.
    count, response, weight = np.array([left, total - left, total]).T
    scores = merit(response, weight, rule)
    values = compute_leaf_values(response, weight, rule)
    nodes["open"][index], nodes["cover"][index], nodes["value"][index] = (
        False,
        count[:, 2],
        values[:, 2],
    )
    gain = scores[:, 0] + scores[:, 1] - scores[:, 2]
    (accepted,) = (gain > max(rule["min_gain"], _NEGLIGIBLE_GAIN)).nonzero()
    index = index[accepted]
    splits = splits.take(accepted)
    nodes["feature"][index], nodes["threshold"][index] = (
        splits["feature"],
        splits["cut"],
    )
    nodes["missing_left"][index], nodes["gain"][index] = (
        splits["missing_left"],
        gain[accepted],
    )
    nodes["left"][index] = np.arange(len(nodes), len(nodes) + 2 * len(index), 2)

    count, response, weight, values = np.array([count, response, weight, values])[
        :, accepted, :2
    ].reshape(4, -1)
    parents = nodes.take(index.repeat(2))
    children = np.zeros(len(parents), NODE)
    children["tree"], children["depth"], children["left"] = (
        parents["tree"],
        parents["depth"] + 1,
        -1,
    )
    children["key"] = mixed(parents["key"], np.arange(len(parents)) & 1)
    children["path_gain"] = np.minimum(parents["path_gain"], parents["gain"])
    children["cover"], children["value"] = count, values
    children["open"] = (
        (rule["boosted"] or (response != 0) & (response != weight))
        & (remaining_depth(children, rules) > 0)
        & (
            count
            >= np.maximum(rules["min_split"], 2 * rule["min_leaf"])[children["tree"]]
        )
        & (weight >= 2 * rule["min_child_weight"])
    )
    return concat_nodes([nodes, children])


def close_leaves_over_budget(nodes: np.ndarray, rules: np.ndarray) -> None:
    """Close the leaves that best-first growth cannot reach, because better splits already fill the leaf budget."""
    if len(nodes) // 2 < rules["max_leaves"][0] - 1:
        return
    split_nodes = np.flatnonzero(nodes["left"] >= 0)
    tree = nodes["tree"][split_nodes]
    n_splits = np.bincount(tree, minlength=len(rules))
    full_trees = np.flatnonzero(n_splits >= rules["max_leaves"] - 1)
    if full_trees.size:
        priority = np.minimum(
            nodes["gain"][split_nodes], nodes["path_gain"][split_nodes]
        )
        ranked = priority[np.lexsort((-priority, tree))]
        gain_cutoff = np.zeros(len(rules))
        gain_cutoff[full_trees] = ranked[
            (np.cumsum(n_splits) - n_splits)[full_trees]
            + rules["max_leaves"][full_trees]
            - 2
        ]
        nodes["open"] &= nodes["path_gain"] >= gain_cutoff[nodes["tree"]]


def prune_to_leaf_budget(
    nodes: np.ndarray, rules: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prune fully grown trees to the splits that best-first growth makes within their leaf budget.

    Also returns, for each original node, the value predicted for its events after pruning.
    """
    n_splits = np.bincount(nodes["tree"][nodes["left"] >= 0], minlength=len(rules))
    oversized = n_splits >= rules["max_leaves"]
    values = nodes["value"].copy()
    if not oversized.any():
        return nodes, values
    keep = ~oversized[nodes["tree"]]
    left, gain, key = (nodes[name].tolist() for name in ("left", "gain", "key"))
    for root, max_leaves in zip(
        find_roots(nodes)[oversized], rules["max_leaves"][oversized]
    ):
        keep[root] = True
        heap = [(-gain[root], key[root], root)]
        for _ in range(max_leaves - 1):
            left_child = left[heapq.heappop(heap)[-1]]
            for child in (left_child, left_child + 1):
                keep[child] = True
                if left[child] >= 0:
                    heapq.heappush(heap, (-gain[child], key[child], child))
    for parents, left_child in splits_by_level(nodes):
        pruned = ~keep[left_child]
        values[left_child[pruned]] = values[left_child[pruned] + 1] = values[
            parents[pruned]
        ]
    collapsed = (nodes["left"] >= 0) & ~keep[nodes["left"]]
    nodes["left"][collapsed], nodes["gain"][collapsed] = -1, 0
    return filter_nodes(nodes, keep), values
