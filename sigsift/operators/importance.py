"""Feature importances for tree models, and feature selection by weight ranking or cutoff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from sigsift.functions.columns import array_literal, is_finite
from sigsift.schema import FEATURES

SELECTOR_SCORERS = ("permutation", "shap", "mutual_info")
SELECTOR_TOP_K = 10
MODEL_TOP_K = 15

# The automatic cutoff is a percentile of the weights, lowered if needed to keep MIN_FEATURES, but never below the floor.
CUTOFF_PERCENTILE = 10
MIN_FEATURES = 3
FALLBACK_FACTOR = 0.99
CUTOFF_FLOOR = 1e-6


def gain_importances(
    models_df: DataFrame, nodes_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``position``, ``n_splits`` and ``importance`` per model and feature. Importances sum to 1 per model.

    The depthwise booster uses the mean gain of a feature's splits and omits unused features. A random forest sums the
    feature's share of each tree's gain. All other learners use the total gain.
    """
    learner = col("learner")
    gains_df = (
        nodes_df.filter("left_no <> -1")
        .groupBy("model_id", "tree_no", "feature")
        .agg(F.sum("gain").alias("gain"), count("*").alias("n_splits"))
        .withColumn(
            "share",
            try_divide(
                "gain", F.sum("gain").over(Window.partitionBy("model_id", "tree_no"))
            ),
        )
        .groupBy("model_id", "feature")
        .agg(*(F.sum(name).alias(name) for name in ("gain", "n_splits", "share")))
    )
    weight = (
        when(learner == "boosted_depthwise", col("gain") / col("n_splits"))
        .when(learner == "random_forest", col("share"))
        .otherwise(col("gain"))
    )
    importance = try_divide(weight, F.sum(weight).over(Window.partitionBy("model_id")))
    return (
        models_df.select(
            "*",
            posexplode(array_literal(features, "string")).alias("position", "feature"),
        )
        .join(gains_df, ["model_id", "feature"], "left")
        .filter((learner != "boosted_depthwise") | col("n_splits").isNotNull())
        .select(
            "model_name",
            "position",
            "feature",
            coalesce("n_splits", lit(0)).cast("int").alias("n_splits"),
            coalesce(importance, lit(0.0)).alias("importance"),
        )
    )


def filter_valid_weights(weights_df: DataFrame) -> DataFrame:
    """Drop non-finite weights and deduplicate to one row per study, scorer and feature."""
    return weights_df.filter(is_finite("weight")).dropDuplicates(
        ["study_id", "scorer", "feature"]
    )


def with_cutoff(
    weights_df: DataFrame,
    group_cols: Sequence[str],
    weight_col: str = "weight",
    min_features: int = MIN_FEATURES,
    percentile: float = CUTOFF_PERCENTILE,
) -> DataFrame:
    """Add each group's ``cutoff`` and a per-feature ``kept`` flag. Groups of up to ``min_features`` get cutoff 0."""
    group_window = Window.partitionBy(*group_cols)
    n = col("_n")

    def weight_at_rank(rank):
        return F.max(when(col("_place") == rank, col(weight_col))).over(group_window)

    rank = (n - 1) * percentile / 100
    lower = weight_at_rank(floor(rank))
    upper = weight_at_rank(ceil(rank))
    min_required_weight = weight_at_rank(n - min_features)
    percentile_cutoff = lower + (upper - lower) * (rank - floor(rank))
    adjusted_cutoff = when(
        min_required_weight < percentile_cutoff, FALLBACK_FACTOR * min_required_weight
    ).otherwise(percentile_cutoff)
    return (
        weights_df.withColumn("_n", count("*").over(group_window))
        .withColumn("_place", row_number().over(group_window.orderBy(weight_col)) - 1)
        .withColumn(
            "cutoff",
            when(n <= min_features, 0.0).otherwise(
                greatest(adjusted_cutoff, lit(CUTOFF_FLOOR))
            ),
        )
        .withColumn("kept", col(weight_col) >= col("cutoff"))
        .drop("_n", "_place")
    )


def select_top_features(
    weights_df: DataFrame,
    group_cols: Sequence[str],
    top_k: int,
    weight_col: str = "weight",
) -> DataFrame:
    """Return the ``top_k`` features per group with their ``feature_rank``, by descending weight and then by name."""
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(col(weight_col).desc(), "feature")
    )
    return weights_df.withColumn("feature_rank", rank).filter(
        col("feature_rank") <= top_k
    )


def is_selector_score() -> Column:
    """Return a predicate for logged weights that come from a feature selector rather than a model's own importances."""
    return col("scorer").isin(*SELECTOR_SCORERS)
