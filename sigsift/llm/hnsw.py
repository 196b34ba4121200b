"""Per-shard hierarchical navigable small-world (HNSW) graph over unit vectors (Malkov and Yashunin 2018).

Nodes are numbered by descending level, so node 0 is the entry point and every layer is a prefix of the nodes. The links
of all layers are stored in one flat array, with a fixed number of slots per node, padded with -1. Searches and
insertions are batched so that every step is a vectorized array operation.

Components are quantized to integers whose dot products are exact, so distances are deterministic. A search therefore
needs no visited set, and its memory does not grow with the graph: a revisited node is either a duplicate of an entry
in the beam, or was evicted by nearer nodes and cannot re-enter.
"""

import numpy as np

from sigsift.functions.arrays import expand_counts

BATCH_SIZE = 256
# Number of nearest nodes a search expands per step, and number of new link candidates a node considers per round.
EXPANSIONS_PER_STEP = 4
MAX_LINK_CANDIDATES = 8

# Number of neighbour vector components gathered at a time, small enough to stay in the CPU cache until they are used.
_COMPONENTS_PER_STEP = 1 << 16

# Beam entries are packed sort keys: the distance, the node id plus one, and a low bit that marks the node as expanded.
_EMPTY_KEY = np.int64(np.float32(np.inf).view(np.int32)) << 32 | 1


def _quantize_unit_vectors(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-quantized vectors and half their squared norms. float32 is exact for norms up to 2**12."""
    vectors = np.rint(unit_vectors * (4096 - unit_vectors.shape[1] ** 0.5)).astype(
        np.float32
    )
    return vectors, np.einsum("ij,ij->i", vectors, vectors) / 2


def _encode_sort_keys(distance: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return (
        np.maximum(distance.view(np.int32), 0).astype(np.int64) << 32 | (nodes + 1) << 1
    )


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return ((keys & 0xFFFFFFFF) >> 1) - 1


class Graph:
    """HNSW graph. ``layer_sizes`` holds node counts from the bottom layer up; bottom nodes have 2 * ``degree`` slots."""

    def __init__(
        self,
        vectors: np.ndarray,
        layer_sizes: np.ndarray,
        degree: int,
        links: np.ndarray | None = None,
    ):
        widths = np.array([2 * degree] + [degree] * (len(layer_sizes) - 1))
        ends = np.cumsum(widths * layer_sizes)
        (self.vectors, self._halves), self.layer_sizes, self.degree = (
            _quantize_unit_vectors(vectors),
            layer_sizes,
            degree,
        )
        self.links = np.full(ends[-1], -1, np.int32) if links is None else links
        self.layers = [
            flat.reshape(-1, width)
            for flat, width in zip(np.split(self.links, ends[:-1]), widths)
        ]

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, degree: int, beam_width: int
    ) -> "Graph":
        """Build a graph from vectors sorted by descending level. A batch is never larger than the graph so far."""
        graph = cls(vectors, np.cumsum(np.bincount(levels)[::-1])[::-1], degree)
        start = 1
        while start < len(vectors):
            end = min(2 * start, start + BATCH_SIZE, graph.layer_sizes[levels[start]])
            graph._insert(np.arange(start, end), levels[start], beam_width)
            start = end
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate nearest neighbours per unit query vector, nearest first, padded with -1."""
        quantized = _quantize_unit_vectors(queries)
        return _decode_node_ids(
            self._search_layer(
                self.layers[0], *quantized, self._descend(*quantized, 0), beam_width
            )
        )

    def _distances(
        self, queries: np.ndarray, half_sq_norms: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return half the squared distance from each query to each node in its row, or infinity for -1 padding."""
        products = np.empty((*nodes.shape, 1), np.float32)
        chunk_size = _COMPONENTS_PER_STEP // (nodes.shape[1] * queries.shape[1]) + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        ):
            np.matmul(
                self.vectors.take(nodes[chunk], 0),
                queries[chunk, :, None],
                out=products[chunk],
            )
        return np.where(
            nodes >= 0,
            self._halves.take(nodes) - products[..., 0] + half_sq_norms[:, None],
            np.float32(np.inf),
        )

    def _descend(
        self, queries: np.ndarray, half_sq_norms: np.ndarray, level: int
    ) -> np.ndarray:
        """Run a greedy search from the entry point down through the layers above ``level``."""
        entry = np.zeros((len(queries), 1), np.int64)
        keys = _encode_sort_keys(self._distances(queries, half_sq_norms, entry), entry)
        for layer in self.layers[:level:-1]:
            keys = self._search_layer(layer, queries, half_sq_norms, keys, 1)
        return keys

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        half_sq_norms: np.ndarray,
        entries: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a beam search on one layer, expanding each beam's nearest nodes until none is left unexpanded."""
        keys = np.full((len(queries), beam_width), _EMPTY_KEY)
        keys[:, : entries.shape[1]] = np.where(
            entries == _EMPTY_KEY, _EMPTY_KEY, entries & ~1
        )
        while (
            active := np.flatnonzero((unexpanded := keys & 1 == 0).any(axis=1))
        ).size:
            beams = keys[active]
            unexpanded = unexpanded[active]
            rows = np.arange(len(active))
            neighbours = []
            for _ in range(min(EXPANSIONS_PER_STEP, beam_width)):
                nearest = unexpanded.argmax(axis=1)
                unexpanded[rows, nearest] = False
                beams[rows, nearest] |= 1
                neighbours.append(layer.take(_decode_node_ids(beams[rows, nearest]), 0))
            neighbours = np.hstack(neighbours)
            distance = self._distances(
                queries[active], half_sq_norms[active], neighbours
            )
            is_candidate = (
                distance.view(np.int32) <= (beams[:, -1:] >> 32).astype(np.int32)
            ) & (neighbours >= 0)
            row, slot = expand_counts(is_candidate.sum(axis=1))
            candidate_keys = np.full((len(active), slot.max(initial=0) + 1), _EMPTY_KEY)
            candidate_keys[row, slot] = _encode_sort_keys(
                distance[is_candidate], neighbours[is_candidate]
            )
            # A stable sort merges presorted runs. Deduplicate by keeping the last key: the expanded one, if any.
            merged = np.sort(np.hstack([beams, candidate_keys]), kind="stable")
            merged[:, :-1][merged[:, :-1] ^ merged[:, 1:] <= 1] = _EMPTY_KEY
            keys[active] = np.sort(merged, kind="stable")[:, :beam_width]
        return keys

    def _insert(self, batch: np.ndarray, level: int, beam_width: int) -> None:
        queries = self.vectors[batch]
        half_sq_norms = self._halves[batch]
        # Nodes in the same batch are not yet reachable through the graph, so compare them pairwise.
        batch_keys = np.where(
            batch < batch[:, None],
            _encode_sort_keys(
                half_sq_norms - queries @ queries.T + half_sq_norms[:, None], batch
            ),
            _EMPTY_KEY,
        )
        keys = self._descend(queries, half_sq_norms, level)
        for layer in self.layers[level::-1]:
            keys = self._search_layer(layer, queries, half_sq_norms, keys, beam_width)
            selected = self._diverse(
                batch,
                _decode_node_ids(
                    np.sort(np.hstack([keys, batch_keys]))[:, :beam_width]
                ),
                self.degree,
            )
            layer[batch, : selected.shape[1]] = selected
            self._link_back(
                layer,
                np.repeat(batch, selected.shape[1])[selected.ravel() >= 0],
                selected[selected >= 0],
            )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse links from targets to sources, a few per round, and prune nodes that exceed their link limit."""
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        round_idx, slot = np.divmod(
            np.arange(len(targets)) - targets.searchsorted(targets), MAX_LINK_CANDIDATES
        )
        for in_round in (round_idx == i for i in range(round_idx.max() + 1)):
            nodes, row = np.unique(targets[in_round], return_inverse=True)
            new_links = np.full((len(nodes), MAX_LINK_CANDIDATES), -1)
            new_links[row, slot[in_round]] = sources[in_round]
            candidates = -np.sort(-np.hstack([layer[nodes], new_links]))
            layer[nodes] = candidates[:, : layer.shape[1]]
            over_capacity = np.flatnonzero(candidates[:, layer.shape[1]] >= 0)
            for start in range(0, len(over_capacity), BATCH_SIZE):
                chunk = over_capacity[start : start + BATCH_SIZE]
                layer[nodes[chunk]] = self._diverse(
                    nodes[chunk], candidates[chunk], layer.shape[1]
                )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping candidates closer to a selected neighbour than to the node.

        Links in diverse directions keep clusters connected. Remaining slots go to the nearest skipped candidates.
        """
        vectors = self.vectors.take(candidates, 0)
        half_sq_norms = self._halves.take(candidates)
        rows = np.arange(len(nodes))
        dist_to_node = self._distances(
            self.vectors[nodes], self._halves[nodes], candidates
        )
        products = vectors @ vectors.transpose(0, 2, 1)
        eligible = candidates >= 0
        selected = np.zeros(candidates.shape, bool)
        for _ in range(limit):
            nearest = np.where(eligible, dist_to_node, np.inf).argmin(axis=1)
            selected[rows, nearest] |= eligible[rows, nearest]
            eligible &= (
                half_sq_norms
                - products[rows, nearest]
                + half_sq_norms[rows, nearest, None]
                >= dist_to_node
            )
            eligible[rows, nearest] = False
        return np.take_along_axis(
            candidates, np.lexsort((dist_to_node, ~selected))[:, :limit], axis=1
        )
