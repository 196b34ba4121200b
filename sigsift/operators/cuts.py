"""Find each feature's best single split between signal and background, using exact values.

Equal values are pre-aggregated before the shuffle, and windows are partitioned by value range, so neither a large
table nor a heavily skewed value ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    least,
    lit,
    log2,
    struct,
    when,
)

from sigsift.functions.features import explode_finite_values
from sigsift.operators.moments import for_every_feature
from sigsift.operators.ordered import (
    GROUP_RANGE_KEY,
    RANGE_COL,
    join_range_summary,
    compute_range_boundaries,
    exclusive_cumsum,
    with_range_id,
)
from sigsift.schema import FEATURES, LABEL

MIN_EVENTS_PER_SIDE = 8
# Gains within this tolerance are treated as ties, so floating-point error cannot determine the best split.
GAIN_TOLERANCE = 1e-12


def _weighted_entropy(n: Column, n_signal: Column) -> Column:
    """Return the label entropy multiplied by the event count."""
    return sum(
        when(n_class > 0, n_class * log2(n / n_class)).otherwise(0.0)
        for n_class in (n_signal, n - n_signal)
    )


def _candidate_splits(labeled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each distinct value with the preceding value (``lower``), event counts below it and feature totals."""
    values_df = explode_finite_values(labeled_df, features, LABEL)
    counts_df = values_df.groupBy("position", "value").agg(
        count("*").alias("own"), F.sum(LABEL).alias("own_signal")
    )
    counts_df = with_range_id(
        counts_df, "value", compute_range_boundaries(values_df, "value")
    )
    feature_window = Window.partitionBy("position")
    within_range_window = Window.partitionBy(GROUP_RANGE_KEY).orderBy("value")
    cross_range_window = feature_window.orderBy(RANGE_COL)
    range_summary_df = (
        counts_df.groupBy("position", RANGE_COL)
        .agg(
            F.sum("own").alias("own"),
            F.sum("own_signal").alias("own_signal"),
            F.max("value").alias("value"),
        )
        .select(
            "position",
            RANGE_COL,
            F.sum("own").over(feature_window).alias("n"),
            F.sum("own_signal").over(feature_window).alias("n_signal"),
            exclusive_cumsum("own", cross_range_window).alias("n_left"),
            exclusive_cumsum("own_signal", cross_range_window).alias("n_left_signal"),
            lag("value").over(cross_range_window).alias("lower"),
        )
    )
    return join_range_summary(counts_df, range_summary_df, ["position"]).withColumns(
        {
            "n_left": col("n_left") + exclusive_cumsum("own", within_range_window),
            "n_left_signal": col("n_left_signal")
            + exclusive_cumsum("own_signal", within_range_window),
            "lower": coalesce(lag("value").over(within_range_window), "lower"),
        }
    )


def find_best_splits(
    labeled_df: DataFrame,
    features: Sequence[str] = FEATURES,
    min_per_side: int = MIN_EVENTS_PER_SIDE,
) -> DataFrame:
    """Return one row per feature with its finite value counts (``n``, ``n_signal``) and its best split.

    A split lies between two adjacent values and leaves at least ``min_per_side`` events on each side. The best split
    has the highest information ``gain`` in bits per event, with ties going to the lowest threshold. ``threshold``,
    ``gain``, ``n_left`` and ``n_left_signal`` are null if no valid split exists. The input must have unique event ids
    and is scanned twice.
    """
    n, n_signal, n_left, n_left_signal, gain = map(
        col, ("n", "n_signal", "n_left", "n_left_signal", "gain")
    )
    child_entropy = _weighted_entropy(n_left, n_left_signal) + _weighted_entropy(
        n - n_left, n_signal - n_left_signal
    )
    is_valid_split = least(n_left, n - n_left) >= max(min_per_side, 1)
    splits_df = _candidate_splits(labeled_df, features).withColumn(
        "gain",
        when(is_valid_split, (_weighted_entropy(n, n_signal) - child_entropy) / n),
    )

    # Prune per range: the best split must beat all lower splits in its range and be within tolerance of the range max.
    range_window = Window.partitionBy(GROUP_RANGE_KEY).orderBy("value")
    preceding_max = coalesce(
        F.max(gain).over(range_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(-1.0),
    )
    range_max = F.max(gain).over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    splits_df = splits_df.withColumn(
        "leads", (gain > preceding_max) & (gain >= range_max - GAIN_TOLERANCE)
    ).filter("leads OR n_left = 0")
    splits_df = splits_df.withColumn(
        "ties",
        gain >= F.max(gain).over(Window.partitionBy("position")) - GAIN_TOLERANCE,
    )

    split = struct(
        n_left,
        n_left_signal,
        (col("lower") / 2 + col("value") / 2).alias("threshold"),
        gain,
    )
    best_df = splits_df.groupBy("position", n, n_signal).agg(
        F.min(when(col("ties"), split)).alias("best")
    )
    split_fields = ("threshold", "gain", "n_left", "n_left_signal")
    all_features_df = for_every_feature(best_df, features).fillna(0, ["n_signal"])
    return all_features_df.select(
        "feature", n, n_signal, *(f"best.{name}" for name in split_fields)
    )
