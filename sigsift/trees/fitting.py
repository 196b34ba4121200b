"""Fit a model on labeled events with any of the five learners."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from sigsift.operators.splits import (
    TRAIN,
    VALIDATION,
    VALIDATION_SHARE,
    split_events,
    filter_splits,
)
from sigsift.schema import FEATURES
from sigsift.sources.models import LazyModelParts, nodes_to_rows, write_node_rows
from sigsift.trees import nodes as node_tables
from sigsift.trees.boosting import BoosterResult, fit_boosters
from sigsift.trees.forest import count_distinct_trees, grow_forest_top_levels
from sigsift.trees.growth import GrowthState, grow_full_trees, grow_branches
from sigsift.trees.model import ModelChunk, TreeModel, reindex_features
from sigsift.trees.nodes import (
    sort_breadth_first,
    concat_trees,
    exclusive_cumsum_by_tree,
)
from sigsift.trees.params import NO_FOLD, FitSpec, TreeParams, limit
from sigsift.trees.training_table import (
    TrainingTable,
    bins_to_thresholds,
    training_table,
)

VALIDATION_FOLD = 1


def get_training_events(split_df: DataFrame) -> DataFrame:
    """Return the train and validation events, with validation events in a separate fold. Test events are excluded."""
    is_validation = col("split_name") == VALIDATION
    return filter_splits(split_df, TRAIN, VALIDATION).withColumn(
        "fold", when(is_validation, VALIDATION_FOLD).otherwise(0)
    )


def _bins_to_thresholds(
    thresholds: np.ndarray,
    binned: Sequence[str],
    features: Sequence[str],
    nodes: np.ndarray,
) -> np.ndarray:
    """Replace bin indices with threshold values and reindex the nodes to the model's feature list."""
    return reindex_features(bins_to_thresholds(thresholds, nodes), binned, features)


def _build_wave_node_rows(
    table: TrainingTable,
    top_levels: GrowthState,
    convert: Callable,
    features: Sequence[str],
) -> RDD:
    """Build the storage rows for a batch of trees, converting each subtree in the task that grows it.

    Each open leaf reserves a range of node ids for its descendants.
    """
    tree = top_levels.nodes["tree"]
    is_open = top_levels.nodes["open"]
    tree_offset = top_levels.rules["tree_no"][0] - 1
    node_ids = exclusive_cumsum_by_tree(tree)
    n_reserved = is_open * top_levels.most_descendants(np.arange(len(tree)))
    first_free_id = np.bincount(tree)[tree] + exclusive_cumsum_by_tree(tree, n_reserved)

    def subtrees_to_rows(subtrees):
        descendant_tree = subtrees.nodes["tree"][len(subtrees.index) :]
        start_id = np.full(len(top_levels.rules), first_free_id.max())
        np.minimum.at(start_id, tree[subtrees.index], first_free_id[subtrees.index])
        subtree_node_ids = np.append(
            node_ids[subtrees.index],
            start_id[descendant_tree] + exclusive_cumsum_by_tree(descendant_tree),
        )
        return nodes_to_rows(
            convert(subtrees.nodes), subtree_node_ids, features, tree_offset
        )

    top_level_rows = nodes_to_rows(
        convert(top_levels.nodes), node_ids, features, tree_offset
    ).filter(~is_open)
    rows_rdd = table.blocks.context.parallelize([top_level_rows], 1)
    if not is_open.any():
        return rows_rdd
    return rows_rdd.union(
        grow_branches(table, top_levels, np.flatnonzero(is_open)).map(subtrees_to_rows)
    )


def _build_model(
    table: TrainingTable, fit: FitSpec, booster: BoosterResult | None
) -> TreeModel:
    """Build a model from a fitted booster, or train a decision tree or forest if ``booster`` is None.

    A model that might exceed the node table limit is never collected to the driver.
    """
    params = fit.params
    features = table.features_of(fit)
    convert = partial(_bins_to_thresholds, table.thresholds(), table.features, features)
    if booster:
        parts = booster.stored or [ModelChunk(convert(booster.nodes))]
        return TreeModel(
            params.learner,
            features,
            booster.n_rounds,
            parts,
            booster.base_margin,
            asdict(params),
        )
    n_trees = count_distinct_trees(params)
    batches = grow_forest_top_levels(table, fit)
    max_leaves = min(
        2 ** min(limit(params.max_depth), 60), table.n_events // params.min_leaf + 1
    )
    if 2 * max_leaves * n_trees <= node_tables.MAX_NODES:
        parts = [
            ModelChunk(
                convert(
                    sort_breadth_first(
                        concat_trees(
                            [
                                grow_full_trees(table, top_levels)
                                for top_levels in batches
                            ]
                        )
                    )
                )
            )
        ]
    else:
        row_rdds = (
            _build_wave_node_rows(table, top_levels, convert, features)
            for top_levels in batches
        )
        parts = LazyModelParts(write_node_rows(table.spark, row_rdds), features)
    return TreeModel(params.learner, features, n_trees, parts, params=asdict(params))


def fit_models(table: TrainingTable, fits: Sequence[FitSpec]) -> list[TreeModel]:
    """Fit several models on one training table. Boosted models are trained together."""
    booster_results = (
        result
        for (result,) in fit_boosters(
            table, [[fit] for fit in fits if fit.params.boosted]
        )
    )
    return [
        _build_model(table, fit, next(booster_results) if fit.params.boosted else None)
        for fit in fits
    ]


def plan_fit(
    table: TrainingTable, params: TreeParams, features: Sequence[str] | None = None
) -> FitSpec:
    """Build the fit spec for a table of ``get_training_events``. Validation is held out only for early stopping."""
    feature_indices = (
        None if features is None else tuple(map(table.features.index, features))
    )
    return FitSpec(
        params, NO_FOLD if params.patience is None else VALIDATION_FOLD, feature_indices
    )


def fit_model(
    events: DataFrame, params: TreeParams, features: Sequence[str] = FEATURES
) -> TreeModel:
    """Fit one model on labeled events with unique ids.

    Uses the ``split_name`` column if present. Otherwise, early stopping holds out a stratified 20% validation split.
    The events are read several times, so materialize them first if they are expensive to compute.
    """
    if "split_name" not in events.columns:
        if params.patience is None:
            events = events.withColumn("split_name", lit(TRAIN))
        else:
            events = split_events(events, 0, VALIDATION_SHARE, params.seed)
    with training_table(get_training_events(events), features, params) as table:
        return fit_models(table, [plan_fit(table, params)])[0]
