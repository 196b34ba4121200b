"""Learner hyperparameters, their defaults, and the per-tree settings (rules) that tasks read."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from importlib import resources

import numpy as np

from sigsift.functions.arrays import mixed, uniform
from sigsift.schema import BOOSTED_LEARNERS, DEFAULT_SEED, LEARNERS
from sigsift.trees.nodes import NODE

UNLIMITED = -1
NO_LIMIT = np.iinfo(np.int32).max
NO_FOLD = -1

_BOOSTING_ONLY_PARAMS = {
    "learning_rate",
    "patience",
    "max_leaves",
    "min_child_weight",
    "l1",
    "l2",
}
_AVERAGING_ONLY_PARAMS = {"criterion", "bootstrap"}


def default_parameters() -> dict[str, dict]:
    """Load the default hyperparameters of every learner from ``defaults.json``."""
    return json.loads(
        resources.files(__package__).joinpath("defaults.json").read_text()
    )


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for one fit. ``for_learner`` loads their defaults from ``defaults.json``.

    ``max_depth`` and ``max_leaves`` take -1 for no limit. ``max_features`` (sqrt, log2 or all) controls sampling per
    split, ``row_share`` and ``column_share`` per tree. ``patience`` is the number of boosting rounds without a better
    held-out AUC that triggers early stopping; None disables it. ``max_bins`` is the number of bins per feature, and
    ``feature_bins`` overrides it by feature name.
    """

    learner: str
    n_trees: int = 1
    criterion: str = "gini"
    max_depth: int = UNLIMITED
    max_leaves: int = UNLIMITED
    min_leaf: int = 1
    min_split: int = 2
    min_child_weight: float = 0.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    max_features: str = "all"
    bootstrap: bool = False
    row_share: float = 1.0
    column_share: float = 1.0
    learning_rate: float = 1.0
    patience: int | None = None
    max_bins: int = 63
    feature_bins: Mapping[str, int] = field(default_factory=dict, hash=False)
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        checks = {
            "n_trees": self.n_trees >= 1
            and (self.n_trees == 1 or self.learner != "decision_tree"),
            "criterion": self.criterion in ("gini", "entropy"),
            "max_depth": self.max_depth == UNLIMITED or self.max_depth >= 1,
            "max_leaves": self.max_leaves == UNLIMITED or self.max_leaves >= 2,
            "min_leaf": self.min_leaf >= 1,
            "min_split": self.min_split >= 2,
            "max_features": self.max_features in ("sqrt", "log2", "all"),
            "row_share": 0 < self.row_share <= 1,
            "column_share": 0 < self.column_share <= 1,
            "learning_rate": self.learning_rate > 0,
            "patience": self.patience is None or self.patience >= 1,
            "max_bins": 2 <= self.max_bins <= 254,
            "feature_bins": all(
                2 <= bins <= 254 for bins in self.feature_bins.values()
            ),
            **{
                name: getattr(self, name) >= 0
                for name in ("min_child_weight", "min_gain", "l1", "l2")
            },
        }
        invalid = [
            f"{name}={getattr(self, name)!r}"
            for name, is_valid in checks.items()
            if not is_valid
        ]
        if invalid:
            raise ValueError(f"Out of range for {self.learner}: {', '.join(invalid)}")

    @classmethod
    def for_learner(
        cls, learner: str, overrides: Mapping | None = None
    ) -> "TreeParams":
        """Apply ``overrides`` to the learner's defaults. ``shrinkage`` is an alias for ``learning_rate``."""
        if learner not in LEARNERS:
            raise ValueError(
                f"Unknown learner {learner!r}; choose from {', '.join(LEARNERS)}"
            )
        settings = {
            "learning_rate" if name == "shrinkage" else name: value
            for name, value in [
                *default_parameters()[learner].items(),
                *(overrides or {}).items(),
            ]
        }
        excluded = (
            _AVERAGING_ONLY_PARAMS
            if learner in BOOSTED_LEARNERS
            else _BOOSTING_ONLY_PARAMS
        )
        unsupported = set(settings) - (
            {item.name for item in fields(cls)} - excluded - {"learner"}
        )
        if unsupported:
            raise ValueError(
                f"{learner} does not take: {', '.join(sorted(unsupported))}"
            )
        return cls(learner, **settings)

    @property
    def boosted(self) -> bool:
        return self.learner in BOOSTED_LEARNERS


@dataclass(frozen=True)
class FitSpec:
    """One model to fit: its hyperparameters, held-out fold and feature indices (None for all features).

    A booster warm-starts from ``first_trees`` if any are given. Their thresholds must be bin indices.
    """

    params: TreeParams
    held_out: int = NO_FOLD
    columns: tuple[int, ...] | None = None
    first_trees: np.ndarray = field(
        default_factory=lambda: np.zeros(0, NODE), compare=False, repr=False
    )


def limit(value: int) -> int:
    """Return a depth or leaf limit as a comparable upper bound, mapping ``UNLIMITED`` to ``NO_LIMIT``."""
    return NO_LIMIT if value == UNLIMITED else value


_COPIED_PARAMS = (
    "min_leaf",
    "min_split",
    "min_child_weight",
    "min_gain",
    "l1",
    "l2",
    "row_share",
    "learning_rate",
)


def build_fit_rules(fits: Sequence[FitSpec], n_features: int) -> np.ndarray:
    """Convert the fits to a structured array, so that tasks can vectorise over the settings of many trees."""
    dtype = np.dtype(
        [("seed", "u8")]
        + [(name, "f8") for name in _COPIED_PARAMS]
        + [
            (name, "i4")
            for name in (
                "fit",
                "tree_no",
                "held_out",
                "max_depth",
                "max_leaves",
                "per_tree",
                "per_split",
            )
        ]
        + [
            (name, "?")
            for name in ("boosted", "averaged", "entropy", "bootstrap", "validated")
        ]
        + [("allowed", "?", (n_features,))],
        align=True,
    )
    rules = np.zeros(len(fits), dtype)
    for fit_idx, (rule, fit) in enumerate(zip(rules, fits)):
        params = fit.params
        columns = list(range(n_features) if fit.columns is None else fit.columns)
        if not columns:
            raise ValueError("A fit needs at least one feature")
        for name in (*_COPIED_PARAMS, "boosted", "bootstrap"):
            rule[name] = getattr(params, name)
        per_tree = max(1, int(params.column_share * len(columns)))
        per_split = {
            "all": per_tree,
            "sqrt": math.isqrt(per_tree),
            "log2": int(math.log2(per_tree)),
        }
        rule["fit"], rule["held_out"], rule["seed"] = (
            fit_idx,
            fit.held_out,
            mixed(params.seed, 0),
        )
        rule["max_depth"], rule["max_leaves"] = limit(params.max_depth), limit(
            params.max_leaves
        )
        rule["per_tree"], rule["per_split"] = per_tree, max(
            1, per_split[params.max_features]
        )
        rule["entropy"], rule["averaged"] = (
            params.criterion == "entropy",
            params.learner == "random_forest",
        )
        rule["allowed"][columns] = True
    return rules


def build_tree_rules(
    rules: np.ndarray, fit_idx: np.ndarray, tree_idx: np.ndarray
) -> np.ndarray:
    """Build rules for the given trees of the given fits, each with its own seed and column sample."""
    tree_rules = rules[fit_idx]
    tree_rules["tree_no"] = tree_idx
    tree_rules["seed"] = mixed(tree_rules["seed"], tree_idx)
    random_values = uniform(
        mixed(tree_rules["seed"], 1)[:, None], np.arange(tree_rules["allowed"].shape[1])
    )
    order = np.where(tree_rules["allowed"], random_values, np.inf).argsort(axis=1)
    tree_rules["allowed"] = order.argsort(axis=1) < tree_rules["per_tree"][:, None]
    return tree_rules
