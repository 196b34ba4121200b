"""Score events with tree models.

Trees are broadcast, so the events are never shuffled. Only the features used in splits are read, and any number of
models can be scored in a single scan.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    exp,
    posexplode,
    zip_with,
)

from sigsift.functions.arrays import bin_numbers, to_list_array, list_matrix
from sigsift.functions.columns import array_literal, class_name, predicted_label
from sigsift.functions.features import feature_array, require_columns
from sigsift.operators.roc import evaluate_scores
from sigsift.operators.splits import deduplicate_events
from sigsift.operators.stopping import EARLY_STOPPING_ROUNDS, with_early_stopping_flags
from sigsift.runtime import (
    MAX_BROADCAST_ROWS,
    materialize,
    ship_package,
    create_small_df,
    stored,
)
from sigsift.schema import EVENT_ID, LABEL
from sigsift.trees import nodes as node_tables
from sigsift.trees.model import (
    ModelChunk,
    TreeModel,
    reindex_features,
    get_used_features,
)
from sigsift.trees.nodes import Router, concat_trees, find_roots, build_routing_matrix

# (model index, model chunk) pairs that are broadcast together.
TreeBatch = list[tuple[int, ModelChunk]]

_MAX_EDGES = 254
# Break-even point: binning against this many thresholds costs as much as one tree saves by reading bytes, not doubles.
_EDGES_WORTH_A_TREE = 64


def _iter_tree_batches(models: Sequence[TreeModel]) -> Iterator[TreeBatch]:
    batch = []
    for model_idx, model in enumerate(models):
        for chunk in model.parts:
            if (
                batch
                and sum(len(batched_chunk.nodes) for _, batched_chunk in batch)
                + len(chunk.nodes)
                > node_tables.MAX_NODES
            ):
                yield batch
                batch = []
            batch.append((model_idx, chunk))
    yield batch


def merge_tree_batch(
    events: DataFrame, models: Sequence[TreeModel], load: TreeBatch
) -> tuple[np.ndarray, list[str]]:
    """Merge a batch's trees into one node table and return it with the split features, which ``events`` must have."""
    chunks = [(chunk.nodes, models[model_idx].features) for model_idx, chunk in load]
    features = list(
        dict.fromkeys(name for chunk in chunks for name in get_used_features(*chunk))
    )
    require_columns(events, features)
    return (
        concat_trees([reindex_features(*chunk, features) for chunk in chunks]),
        features,
    )


def sum_over_tree_batches(
    events: DataFrame,
    models: Sequence[TreeModel],
    name: str,
    build_batch_column: Callable[[TreeBatch], Column],
) -> DataFrame:
    """Add an array column summed element-wise over tree batches (usually just one), checkpointing between batches."""
    ship_package(events.sparkSession)
    for batch_idx, batch in enumerate(_iter_tree_batches(models)):
        if batch_idx:
            batch_df = materialize(events).withColumn(
                "_load", build_batch_column(batch)
            )
            events = batch_df.withColumn(
                name, zip_with(name, "_load", lambda acc, x: acc + x)
            ).drop("_load")
        else:
            events = events.withColumn(name, build_batch_column(batch))
    return events


def _build_router(
    nodes: np.ndarray, n_features: int
) -> tuple[Router, list[np.ndarray]]:
    """Return a binned router and per-feature bin edges if there are few distinct thresholds, else an unbinned router."""
    split_indices = np.flatnonzero(nodes["left"] >= 0)
    feature = nodes["feature"][split_indices]
    threshold = np.minimum(nodes["threshold"][split_indices], np.finfo(float).max)
    edges = [
        np.unique(threshold[feature == feature_idx])
        for feature_idx in range(n_features)
    ]
    should_bin = (
        0 < sum(map(len, edges)) <= _EDGES_WORTH_A_TREE * len(find_roots(nodes))
        and max(map(len, edges)) <= _MAX_EDGES
    )
    if not should_bin or np.isnan(threshold).any():
        return Router(nodes), []
    binned_nodes = nodes.copy()
    for feature_idx, feature_edges in enumerate(edges):
        binned_nodes["threshold"][split_indices[feature == feature_idx]] = (
            feature_edges.searchsorted(threshold[feature == feature_idx]) + 1
        )
    return Router(binned_nodes, binned=True), edges


def _leaf_sums_column(
    events: DataFrame,
    models: Sequence[TreeModel],
    after_each_tree: bool,
    load: TreeBatch,
) -> Column:
    nodes, features = merge_tree_batch(events, models, load)
    output_sizes = [model.n_trees if after_each_tree else 1 for model in models]
    offsets = np.cumsum([0, *output_sizes])
    output_indices = [
        offsets[model_idx] + after_each_tree * (chunk.trees_before + tree_idx)
        for model_idx, chunk in load
        for tree_idx in range(len(find_roots(chunk.nodes)))
    ]
    broadcast_trees = events.sparkSession.sparkContext.broadcast(
        (*_build_router(nodes, len(features)), nodes["value"].copy(), output_indices)
    )

    @arrow_udf("array<double>")
    def leaf_sums(feature_arrays: pa.Array) -> pa.Array:
        router, edges, node_values, output_idx_by_tree = broadcast_trees.value
        sums = np.zeros((offsets[-1], len(feature_arrays)))
        feature_matrix = list_matrix(feature_arrays, len(features))
        if edges:
            feature_matrix = np.array(
                [*map(bin_numbers, np.ascontiguousarray(feature_matrix.T), edges)]
            ).T
        for tree_slice, leaf_indices in router.leaves(
            build_routing_matrix(feature_matrix)
        ):
            # Accumulate one tree at a time so that an event's score does not depend on its Arrow batch.
            for output_idx, leaf_values in zip(
                output_idx_by_tree[tree_slice], node_values.take(leaf_indices)
            ):
                sums[output_idx] += leaf_values
        for model_sums in np.split(sums, offsets[1:-1]):
            np.cumsum(model_sums, axis=0, out=model_sums)
        return to_list_array(sums.T)

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and score every event twice.
    return leaf_sums.asNondeterministic()(feature_array(features))


def with_leaf_sums(
    events: DataFrame, models: Sequence[TreeModel], after_each_tree: bool = False
) -> DataFrame:
    """Add ``sums``, an array of each model's summed leaf values, or its cumulative sums if ``after_each_tree``."""
    return sum_over_tree_batches(
        events,
        models,
        "sums",
        partial(_leaf_sums_column, events, models, after_each_tree),
    )


def with_scores(
    events: DataFrame, models: Sequence[TreeModel], raw: bool = False
) -> DataFrame:
    """Add ``scores``, an array of each model's signal probability. If ``raw``, boosted models give log-odds instead."""

    def build_score_column(model_idx, model):
        leaf_sum = col("sums")[model_idx]
        if not model.boosted:
            return leaf_sum / model.n_trees
        return (
            model.base_margin + leaf_sum
            if raw
            else 1 / (1 + exp(-(model.base_margin + leaf_sum)))
        )

    scores = array(
        *(build_score_column(*indexed_model) for indexed_model in enumerate(models))
    ).cast("array<double>")
    return with_leaf_sums(events, models).withColumn("scores", scores).drop("sums")


def score_with_model(
    events: DataFrame, model: TreeModel, raw: bool = False
) -> DataFrame:
    """Add ``score`` and ``prediction``. Supports streaming DataFrames. ``raw`` does not affect the predictions."""
    scored_df = (
        with_scores(events, [model], raw)
        .withColumn("score", col("scores")[0])
        .drop("scores")
    )
    prediction = (
        (col("score") > 0).cast("int") if raw and model.boosted else predicted_label()
    )
    return scored_df.withColumn("prediction", prediction)


def explode_scores_by_model(
    scored_df: DataFrame, model_names: Sequence[str], *keep: str
) -> DataFrame:
    """Explode ``scores`` into one row per event and model, with ``model_name``, the ``keep`` columns and ``score``."""
    exploded_df = scored_df.select(*keep, posexplode("scores").alias("number", "score"))
    return exploded_df.select(
        array_literal(model_names, "string")[col("number")].alias("model_name"),
        *keep,
        "score"
    )


def score_with_models(
    events: DataFrame, models: Mapping[str, TreeModel], *keep: str
) -> DataFrame:
    """Return one row per event and model, with ``model_name``, the ``keep`` columns and ``score``."""
    return explode_scores_by_model(
        with_scores(events, list(models.values())), list(models), *keep
    )


def predict_by_ids(
    labeled_df: DataFrame, ids: DataFrame, model: TreeModel
) -> DataFrame:
    """Return the actual and predicted class names for each event whose ID is in ``ids``.

    Features are never shuffled: a small ID set is broadcast-joined before scoring, and a large one is joined after.
    """
    distinct_ids_df = stored(ids.select(EVENT_ID).distinct())
    can_broadcast = distinct_ids_df.count() <= MAX_BROADCAST_ROWS
    predictions_df = score_with_model(
        (
            labeled_df.join(broadcast(distinct_ids_df), EVENT_ID)
            if can_broadcast
            else labeled_df
        ),
        model,
    ).select(
        EVENT_ID,
        class_name(col(LABEL)).alias("actual"),
        class_name(col("prediction")).alias("predicted"),
        "score",
    )
    return (
        deduplicate_events(predictions_df)
        if can_broadcast
        else deduplicate_events(predictions_df).join(distinct_ids_df, EVENT_ID)
    )


def compute_validation_curves(
    labeled_df: DataFrame,
    boosters: Mapping[str, TreeModel],
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Compute each booster's exact ``auc`` after every boosting round and add early stopping flags."""
    model_rounds = [
        (name, tree_idx + 1)
        for name, model in boosters.items()
        for tree_idx in range(model.n_trees)
    ]
    stage_rows = [
        (stage, *model_round) for stage, model_round in enumerate(model_rounds)
    ]
    staged_sums_df = materialize(
        with_leaf_sums(
            labeled_df, list(boosters.values()), after_each_tree=True
        ).select(LABEL, "sums")
    )
    auc_df = evaluate_scores(
        staged_sums_df.select(LABEL, posexplode("sums").alias("stage", "score")),
        ["stage"],
    )
    curves_df = create_small_df(
        labeled_df.sparkSession,
        stage_rows,
        "stage int, model_name string, round_no int",
    )
    curves_df = curves_df.join(auc_df, "stage", "left").select(
        "model_name", "round_no", "auc"
    )
    return with_early_stopping_flags(curves_df, ["model_name"], patience)
