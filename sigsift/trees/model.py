"""A fitted decision tree, forest or boosted ensemble."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from sigsift.schema import BOOSTED_LEARNERS


class ModelChunk(NamedTuple):
    """A chunk of a model small enough to broadcast: consecutive trees, or a subset of one large tree's leaves."""

    nodes: np.ndarray
    trees_before: int = 0


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble over an ordered list of features.

    A boosted model scores an event as the logistic of the sum of ``base_margin`` and the leaf values it reaches; other
    models use the mean leaf value. Leaf values are additive across the chunks in ``parts``. Nearly all models have a
    single chunk; larger ones stay in their stored table and are read one chunk at a time.
    """

    learner: str
    features: tuple[str, ...]
    n_trees: int
    parts: Iterable[ModelChunk]
    base_margin: float = 0.0
    params: Mapping = field(default_factory=dict)

    @property
    def boosted(self) -> bool:
        return self.learner in BOOSTED_LEARNERS

    @property
    def nodes(self) -> np.ndarray:
        """The node table. Only available for single-chunk models."""
        (chunk,) = self.parts
        return chunk.nodes


def get_used_features(nodes: np.ndarray, features: Sequence[str]) -> list[str]:
    """Return the features that the trees split on, in column order."""
    return [
        features[position]
        for position in np.unique(nodes["feature"][nodes["left"] >= 0])
    ]


def reindex_features(
    nodes: np.ndarray, features: Sequence[str], new_features: Sequence[str]
) -> np.ndarray:
    """Return a copy of the trees reindexed to ``new_features``, which must include every feature they split on."""
    position_by_name = {name: position for position, name in enumerate(new_features)}
    nodes = nodes.copy()
    nodes["feature"] = np.array([position_by_name.get(name, 0) for name in features])[
        nodes["feature"]
    ]
    return nodes
