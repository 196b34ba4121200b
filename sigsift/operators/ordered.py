"""Scalable cumulative sums over groups of any size.

A window partitioned only by group would send each group to a single task. Instead, the sort column is bucketed into
ranges. Windows run within each range and are offset by the totals of the preceding ranges, which come from a summary
table with one row per group and range.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, struct

from sigsift.functions.columns import quantile_levels_literal
from sigsift.runtime import get_shuffle_partitions

RANGE_COL = "range_no"
GROUP_RANGE_KEY = "group_and_range"
MAX_RANGES = 20_000


def compute_range_boundaries(df: DataFrame, value_col: str) -> list[float]:
    """Return quantile boundaries that split a column of finite values into a few ranges per shuffle partition.

    The quantiles are computed across all groups, so a large or tightly clustered group cannot skew a range.
    """
    n_ranges = min(4 * get_shuffle_partitions(df.sparkSession), MAX_RANGES)
    levels = quantile_levels_literal(i / n_ranges for i in range(1, n_ranges))
    boundaries = df.agg(percentile_approx(value_col, levels, 4 * n_ranges)).collect()[
        0
    ][0]
    return sorted({boundary + 0.0 for boundary in boundaries or ()})


def with_range_id(
    df: DataFrame, value_col: str, boundaries: Sequence[float], descending: bool = False
) -> DataFrame:
    """Add the ID of the range containing each finite value. IDs increase in the requested sort order."""
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=RANGE_COL
    ).transform(df)
    return bucketed_df.withColumn(
        RANGE_COL, col(RANGE_COL).cast("int") * (-1 if descending else 1)
    )


def exclusive_cumsum(value: Column | str, window: WindowSpec) -> Column:
    """Return the cumulative sum excluding the current row, or 0 for the first row."""
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def inclusive_cumsum(value: Column | str, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))


def join_range_summary(
    bucketed_df: DataFrame, summary_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join a summary with one row per group and range, adding ``GROUP_RANGE_KEY`` as a null-safe join key.

    A subsequent window partitioned by ``GROUP_RANGE_KEY`` reuses the join's shuffle.
    """
    join_key = struct(*group_cols, RANGE_COL)
    keyed_df = (
        bucketed_df
        if GROUP_RANGE_KEY in bucketed_df.columns
        else bucketed_df.withColumn(GROUP_RANGE_KEY, join_key)
    )
    return keyed_df.join(
        summary_df.withColumn(GROUP_RANGE_KEY, join_key).drop(*group_cols, RANGE_COL),
        GROUP_RANGE_KEY,
    )


def with_cumulative_sums(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column | str,
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Add per-group cumulative sums to a DataFrame with range IDs. ``sum_cols`` maps output to input columns."""
    across_ranges = Window.partitionBy(*group_cols).orderBy(RANGE_COL)
    within_range = Window.partitionBy(GROUP_RANGE_KEY).orderBy(order_by)
    offsets_df = (
        bucketed_df.groupBy(*group_cols, RANGE_COL)
        .agg(*(F.sum(column).alias(name) for name, column in sum_cols.items()))
        .select(
            *group_cols,
            RANGE_COL,
            *(exclusive_cumsum(name, across_ranges).alias(name) for name in sum_cols),
        )
    )
    joined_df = join_range_summary(bucketed_df, offsets_df, group_cols)
    return joined_df.withColumns(
        {
            name: col(name) + inclusive_cumsum(column, within_range)
            for name, column in sum_cols.items()
        }
    )
