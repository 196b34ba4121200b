"""Confusion matrix counts and derived classification metrics.

Like the ROC operators, these take a DataFrame with ``is_signal``, ``score`` and optional grouping columns, so a single
job can evaluate many models, folds or samples.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from sigsift.functions.columns import is_finite, predicted_label, ratio_or_zero
from sigsift.schema import LABEL

# The cells of the confusion matrix as (actual, predicted).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
RATE_METRICS = ("accuracy", "signal_precision", "signal_recall", "specificity", "f1")


def confusion_counts(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``tp``, ``fp``, ``fn`` and ``tn`` per group over rows with a finite score. Supports streaming."""
    count_exprs = (
        count_if((col(LABEL) == actual) & (predicted_label() == predicted)).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return (
        scored_df.filter(is_finite("score"))
        .groupBy(*group_cols)
        .agg(count("*").alias("n"), *count_exprs)
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the ``RATE_METRICS`` columns to confusion counts. A metric is 0 when its denominator is 0."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    fractions: tuple[tuple[Column, Column], ...] = (
        (tp + tn, tp + fp + fn + tn),
        (tp, tp + fp),
        (tp, tp + fn),
        (tn, tn + fp),
        (2 * tp, 2 * tp + fp + fn),
    )
    return counts.withColumns(
        {
            name: ratio_or_zero(*fraction)
            for name, fraction in zip(RATE_METRICS, fractions)
        }
    )


def classification_report(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return confusion counts with accuracy, precision, recall, specificity and F1."""
    return with_rates(confusion_counts(scored_df, group_cols))


def unpivot_confusion_counts(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot confusion counts into four rows per group, each with its ``share`` of the actual class."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(name).alias("n"),
            try_divide(name, expr("tp + fn" if actual else "fp + tn")).alias("share"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return counts.select(*group_cols, inline(array(*cells)))
