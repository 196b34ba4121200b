"""A flat node table that stores any number of trees, and utilities for routing events through it.

Trees are numbered from 0 and their roots appear in that order. A split's children are adjacent: the left child is at
``left`` and the right child at ``left + 1``. A table may also hold subtrees, which are rooted below their trees' roots.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

NODE = np.dtype(
    [
        ("threshold", "f8"),  # values <= threshold go left; a bin index during training
        ("value", "f8"),
        ("cover", "f8"),  # number of training events at the node
        ("gain", "f8"),
        ("path_gain", "f8"),  # minimum gain among the node's ancestors
        ("key", "u8"),  # seed for the node's feature sampling
        ("tree", "i4"),
        ("left", "i4"),  # -1 at a leaf
        ("depth", "i4"),
        ("feature", "i2"),
        ("missing_left", "?"),
        ("open", "?"),  # a leaf that may still be split
    ]
)

# Maximum size of a node table that is collected or broadcast (256 MB).
MAX_NODES = 4_000_000

_PAIRS_PER_STEP = 1 << 15
_EVENTS_PER_TRANSPOSE = 512
# Up to this depth, evaluating every split on a full column of bins is cheaper than per-event split lookups.
_LEVELS_BY_COLUMN = 5


def check_node_limit(n_nodes: int) -> None:
    if n_nodes > MAX_NODES:
        raise ValueError(
            f"{n_nodes:,} nodes exceed the limit of {MAX_NODES:,}; lower max_depth or raise min_leaf"
        )


def find_roots(nodes: np.ndarray) -> np.ndarray:
    left = nodes["left"][nodes["left"] >= 0]
    is_root = np.ones(len(nodes), bool)
    is_root[left] = is_root[left + 1] = False
    return np.flatnonzero(is_root)


def splits_by_level(nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all trees' split nodes and their left children, level by level from the roots."""
    left = nodes["left"]
    level = find_roots(nodes)
    while (level := level[left[level] >= 0]).size:
        yield level, left[level]
        level = (left[level, None] + (0, 1)).ravel()


def sort_breadth_first(nodes: np.ndarray) -> np.ndarray:
    """Return the nodes in breadth-first order, which is independent of how the trees were grown."""
    order = np.concatenate(
        [
            find_roots(nodes),
            *((left[:, None] + (0, 1)).ravel() for _, left in splits_by_level(nodes)),
        ]
    )
    ordered = nodes.take(order)
    ordered["left"] = np.where(
        ordered["left"] < 0, -1, order.argsort()[ordered["left"]]
    )
    return ordered


def exclusive_cumsum_by_tree(
    tree: np.ndarray, amounts: np.ndarray | int = 1
) -> np.ndarray:
    """Return the exclusive cumulative sum of ``amounts`` per tree; by default, each entry's index within its tree."""
    order = tree.argsort(kind="stable")
    prefix_sums = np.append(0, np.broadcast_to(amounts, tree.shape)[order].cumsum())
    return (prefix_sums[:-1] - prefix_sums[tree[order].searchsorted(tree[order])])[
        order.argsort()
    ]


def concat_nodes(tables: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate node tables as raw records, which is much faster than copying field by field."""
    return np.concatenate([table.view(f"V{NODE.itemsize}") for table in tables]).view(
        NODE
    )


def filter_nodes(nodes: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Filter nodes by a mask and remap child indices. The mask must include the children of every split it keeps."""
    filtered = nodes.compress(keep)
    filtered["left"] = np.where(
        filtered["left"] < 0, -1, np.cumsum(keep)[filtered["left"]] - 1
    )
    return filtered


def filter_leaves(nodes: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Keep the paths to the selected leaves. Other subtrees become zero-valued leaves, so the results are additive."""
    on_path = keep.copy()
    retained = np.ones(len(nodes), bool)
    for parents, left in reversed(list(splits_by_level(nodes))):
        on_path[parents] = retained[left] = retained[left + 1] = (
            on_path[left] | on_path[left + 1]
        )
    nodes = nodes.copy()
    nodes["left"][~on_path], nodes["value"][~on_path], nodes["open"][~on_path] = (
        -1,
        0,
        False,
    )
    return filter_nodes(nodes, retained)


def filter_trees(nodes: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Filter trees by a mask and renumber them from 0."""
    filtered = filter_nodes(nodes, keep[nodes["tree"]])
    filtered["tree"] = np.cumsum(keep)[filtered["tree"]] - 1
    return filtered


def concat_trees(tables: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate node tables in order, offsetting their child indices and tree numbers."""
    combined = concat_nodes([np.zeros(0, NODE), *tables])
    node_offset = tree_offset = 0
    for table in tables:
        segment = combined[node_offset : node_offset + len(table)]
        segment["left"][segment["left"] >= 0] += node_offset
        segment["tree"] += tree_offset
        node_offset += len(table)
        tree_offset += len(find_roots(table))
    return combined


def build_routing_matrix(values: np.ndarray) -> np.ndarray:
    """Convert (events, features) to (features, 2, events), with missing values lowest in copy 0 and highest in copy 1.

    Each split reads the copy that matches its default direction, so routing needs no separate missing-value check.
    Accepts floats with NaN for missing, or bin indices with 0 for missing.
    """
    matrix = np.empty((values.shape[1], 2, len(values)), values.dtype)
    missing_low = matrix[:, 0]
    missing_high = matrix[:, 1]
    for start in range(0, len(values), _EVENTS_PER_TRANSPOSE):
        missing_low[:, start : start + _EVENTS_PER_TRANSPOSE] = values[
            start : start + _EVENTS_PER_TRANSPOSE
        ].T
    if values.dtype == np.uint8:
        missing_high[:] = missing_low - (missing_low == 0)
    else:
        missing_low[:], missing_high[:] = np.fmax(missing_low, -np.inf), np.fmin(
            missing_low, np.inf
        )
    return matrix


class Router:
    """Routes the events of a routing matrix through the trees of a node table."""

    def __init__(self, nodes: np.ndarray, binned: bool = False):
        is_leaf = nodes["left"] < 0
        self.roots = find_roots(nodes)
        # A leaf points to itself and no value exceeds its threshold, so extra traversal steps are no-ops.
        self._left = np.where(is_leaf, np.arange(len(nodes)), nodes["left"])
        self._column = np.where(
            is_leaf, 0, 2 * nodes["feature"].astype(np.intp) + ~nodes["missing_left"]
        )
        if binned:
            self._threshold = np.where(is_leaf, 255, nodes["threshold"]).astype(
                np.uint8
            )
        else:
            self._threshold = np.where(
                is_leaf, np.inf, np.minimum(nodes["threshold"], np.finfo(float).max)
            )
        self._depths = np.zeros(nodes["tree"].max(initial=0) + 1, nodes["depth"].dtype)
        np.maximum.at(self._depths, nodes["tree"], nodes["depth"])

    def descend(
        self, matrix: np.ndarray, events: np.ndarray, trees: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each event reaches, starting from the root given by the matching entry of ``trees``."""
        return self._descend(matrix, events, self.roots.take(trees), self._depths.max())

    def _descend(
        self, matrix: np.ndarray, events: np.ndarray, node: np.ndarray, levels: int
    ) -> np.ndarray:
        steps = levels if levels <= 8 else 6
        for _ in range(steps):
            cell = self._column.take(node, mode="wrap")
            cell *= matrix.shape[2]
            cell += events
            goes_right = matrix.take(cell, mode="wrap") > self._threshold.take(
                node, mode="wrap"
            )
            node = self._left.take(node, mode="wrap")
            node += goes_right
        if (
            levels > steps
            and (active := np.flatnonzero(self._left.take(node) != node)).size
        ):
            node[active] = self._descend(
                matrix, events.take(active), node.take(active), levels - steps
            )
        return node

    def slices(self, n_events: int) -> list[slice]:
        """Split the trees into batches small enough that routing ``n_events`` through each fits in the CPU cache."""
        step = max(1, _PAIRS_PER_STEP // max(1, n_events))
        n_trees = len(self.roots)
        return [
            slice(start, min(start + step, n_trees))
            for start in range(0, n_trees, step)
        ]

    @cached_property
    def _tops(self) -> list[np.ndarray]:
        """The nodes of each top level, with shape (trees, left-to-right positions). Leaves repeat in lower levels."""
        levels = [self.roots[:, None]]
        for _ in range(_LEVELS_BY_COLUMN):
            left = self._left[levels[-1]]
            levels.append(
                np.stack([left, left + (left != levels[-1])], axis=-1).reshape(
                    len(left), -1
                )
            )
        return levels

    def _below_tops(self, matrix: np.ndarray, trees: slice) -> tuple[np.ndarray, int]:
        """Traverse the top levels column-wise. Return the nodes reached as (trees, events), and the remaining depth."""
        depth = self._depths[trees].max()
        columns = matrix.reshape(2 * len(matrix), matrix.shape[2])
        steps = max(1, min(depth, _LEVELS_BY_COLUMN)) if matrix.dtype == np.uint8 else 1
        *upper_levels, last_level, frontier = (
            level[trees] for level in self._tops[: steps + 1]
        )

        def goes_right(level):
            return (
                columns.take(self._column[level], axis=0) > self._threshold[level, None]
            ).view(np.uint8)

        # Working bottom-up, compute the frontier position that an event would reach from each split.
        position = goes_right(last_level)
        position += np.arange(0, frontier.shape[1], 2, dtype=np.uint8)[:, None]
        for level in reversed(upper_levels):
            position = np.maximum(
                position[:, ::2], goes_right(level) * position[:, 1::2]
            )
        flat_index = position[:, 0].astype(np.intp)
        flat_index += np.arange(0, frontier.size, frontier.shape[1])[:, None]
        return frontier.take(flat_index, mode="wrap"), max(0, depth - steps)

    def leaves(self, matrix: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch of trees from ``slices`` with the leaves that all events reach, shaped (trees, events)."""
        n_events = matrix.shape[2]
        slices = self.slices(n_events)
        events = np.tile(np.arange(n_events), slices[0].stop if slices else 0)
        for trees in slices:
            roots = self.roots[trees]
            if self._depths[trees].max():
                frontier, levels = self._below_tops(matrix, trees)
                leaf_indices = self._descend(
                    matrix, events[: frontier.size], frontier.reshape(-1), levels
                )
            else:
                leaf_indices = roots.repeat(n_events)
            yield trees, leaf_indices.reshape(len(roots), n_events)

    def chosen_leaves(
        self, matrix: np.ndarray, trees: slice, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the events selected by a (trees, events) mask, ordered by tree, and the leaves that they reach."""
        pairs = np.flatnonzero(mask)
        n_events = matrix.shape[2]
        events, (frontier, levels) = (
            pairs - pairs // n_events * n_events,
            self._below_tops(matrix, trees),
        )
        return events, self._descend(
            matrix, events, frontier.take(pairs, mode="wrap"), levels
        )
