"""Exact per-group ROC curves and AUC for a DataFrame with ``is_signal`` and ``score`` columns.

Rows are pre-aggregated by distinct score before the shuffle, and windows are partitioned by score range, so neither
a dominant group nor heavily tied scores cause task skew. Rows with non-finite scores are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lead,
    lit,
    max_by,
    percentile_approx,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from sigsift.functions.columns import (
    round_for_ranking,
    finite_or_null,
    is_finite,
    quantile_levels_literal,
    predicted_label,
)
from sigsift.operators.metrics import with_rates
from sigsift.operators.ordered import (
    GROUP_RANGE_KEY,
    RANGE_COL,
    join_range_summary,
    compute_range_boundaries,
    with_cumulative_sums,
    exclusive_cumsum,
    inclusive_cumsum,
    with_range_id,
)
from sigsift.schema import BACKGROUND_TYPES, EVENT_TYPE, LABEL, SIGNAL_TYPES


def compute_score_boundaries(scored_df: DataFrame) -> list[float]:
    """Return boundaries for range-partitioning the scores. They affect only load balancing, not the results."""
    return compute_range_boundaries(scored_df.filter(is_finite("score")), "score")


def _count_labels_by_score(
    scored_df: DataFrame, group_cols: Sequence[str], edges: Sequence[float] | None
) -> DataFrame:
    """Count signal (``pos``) and background (``neg``) rows per group and score, with range IDs by descending score."""
    counts_df = (
        scored_df.filter(is_finite("score"))
        .groupBy(*group_cols, "score")
        .agg(
            count_if(col(LABEL) == 1).alias("pos"),
            count_if(col(LABEL) == 0).alias("neg"),
        )
    )
    return with_range_id(
        counts_df,
        "score",
        compute_score_boundaries(scored_df) if edges is None else edges,
        descending=True,
    )


def _concordant_pairs(signal_above: Column) -> Column:
    """Count concordant pairs for a score's background rows, with ties as half. Returns a double to avoid overflow."""
    return col("neg") * (signal_above + col("pos") / 2)


def _auc_from_pairs(
    n_concordant: Column, n_signal: Column, n_background: Column
) -> Column:
    return try_divide(n_concordant, n_signal.cast("double") * n_background)


def evaluate_scores(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Return class counts, confusion counts, rates and exact ``auc`` per group. AUC is null if a class is absent.

    ``scored_df`` is scanned twice unless ``edges`` is provided, so materialize it first if it is expensive to compute.
    """
    within_range = Window.partitionBy(*group_cols, RANGE_COL).orderBy(
        col("score").desc()
    )
    across_ranges = Window.partitionBy(*group_cols).orderBy(RANGE_COL)
    count_cols = ("pos", "neg", "tp", "fp", "won")
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    pos, neg, tp, fp, n_concordant = map(col, count_cols)
    range_totals_df = (
        _count_labels_by_score(scored_df, group_cols, edges)
        .withColumns({"tp": pos * predicted_label(), "fp": neg * predicted_label()})
        .withColumn("won", _concordant_pairs(exclusive_cumsum("pos", within_range)))
        .groupBy(*group_cols, RANGE_COL)
        .agg(*sum_exprs)
    )
    totals_df = (
        range_totals_df.withColumn(
            "won",
            n_concordant + neg.cast("double") * exclusive_cumsum("pos", across_ranges),
        )
        .groupBy(*group_cols)
        .agg(*sum_exprs)
    )
    counts_df = totals_df.select(
        *group_cols,
        (pos + neg).alias("n"),
        pos.alias("n_signal"),
        neg.alias("n_background"),
        tp,
        fp,
        (pos - tp).alias("fn"),
        (neg - fp).alias("tn"),
        _auc_from_pairs(n_concordant, pos, neg).alias("auc"),
    )
    return with_rates(counts_df)


def compute_auc(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``n_signal``, ``n_background``, ``n_skipped`` and ``auc`` for every group, even with no finite scores."""
    auc_df = evaluate_scores(scored_df, group_cols).select(
        *group_cols, "n_signal", "n_background", "auc"
    )
    skipped_df = scored_df.filter(finite_or_null("score").isNull()).select(
        *group_cols, lit(1).alias("n_skipped")
    )
    count_exprs = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("n_signal", "n_background", "n_skipped")
    )
    return (
        auc_df.unionByName(skipped_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*count_exprs, F.max("auc").alias("auc"))
    )


def _compute_threshold_counts(
    scored_df: DataFrame, group_cols: Sequence[str], edges: Sequence[float] | None
) -> DataFrame:
    """Return per-score counts with cumulative ``tp`` and ``fp``, class totals, and the ``next`` lower score's counts."""
    counts_df = _count_labels_by_score(scored_df, group_cols, edges)
    label_counts = struct("pos", "neg")
    group_window = Window.partitionBy(*group_cols)
    across_ranges = group_window.orderBy(RANGE_COL)
    within_range = Window.partitionBy(GROUP_RANGE_KEY).orderBy(col("score").desc())
    range_summary_df = (
        counts_df.groupBy(*group_cols, RANGE_COL)
        .agg(
            F.sum("pos").alias("pos"),
            F.sum("neg").alias("neg"),
            max_by(label_counts, "score").alias("head"),
        )
        .select(
            *group_cols,
            RANGE_COL,
            exclusive_cumsum("pos", across_ranges).alias("tp"),
            exclusive_cumsum("neg", across_ranges).alias("fp"),
            lead("head").over(across_ranges).alias("next"),
            F.sum("pos").over(group_window).alias("n_signal"),
            F.sum("neg").over(group_window).alias("n_background"),
        )
    )
    return join_range_summary(counts_df, range_summary_df, group_cols).withColumns(
        {
            "tp": col("tp") + inclusive_cumsum("pos", within_range),
            "fp": col("fp") + inclusive_cumsum("neg", within_range),
            "next": coalesce(lead(label_counts).over(within_range), "next"),
        }
    )


def compute_roc_curve(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Return the ROC curve with the origin as point 0, dropping intermediate points between two identical steps."""
    is_highest_score = expr("tp = pos AND fp = neg")
    vertices_df = (
        _compute_threshold_counts(scored_df, group_cols, edges)
        .filter(is_highest_score | ~col("next").eqNullSafe(struct("pos", "neg")))
        .select(
            *group_cols,
            RANGE_COL,
            GROUP_RANGE_KEY,
            "score",
            "tp",
            "fp",
            "n_signal",
            "n_background",
            lit(1).alias("one"),
        )
    )
    point = struct("point_no", col("score").alias("threshold"), "tp", "fp")
    origin = expr(
        "struct(0L AS point_no, CAST(NULL AS DOUBLE) AS threshold, 0L AS tp, 0L AS fp)"
    )
    points = when(col("point_no") == 1, array(origin, point)).otherwise(array(point))
    return (
        with_cumulative_sums(
            vertices_df, group_cols, col("score").desc(), {"point_no": "one"}
        )
        .select(*group_cols, inline(points), "n_signal", "n_background")
        .withColumns(
            {
                "tpr": try_divide("tp", "n_signal"),
                "fpr": try_divide("fp", "n_background"),
            }
        )
        .drop("n_signal", "n_background")
    )


def compare_roc_curves(
    scored_df: DataFrame, model_col: str = "model_name"
) -> DataFrame:
    """Return each model's maximum ``tpr`` at or below each whole-percent FPR, with its ``auc`` and ``auc_rank``."""
    fpr_buckets_df = (
        _compute_threshold_counts(scored_df, [model_col], None)
        .filter("n_signal > 0 AND n_background > 0")
        .groupBy(
            model_col,
            expr("(100 * fp + n_background - 1) DIV n_background").alias("needed"),
        )
        .agg(
            F.max("tp").alias("tp"),
            F.max("fp").alias("fp"),
            F.sum(_concordant_pairs(col("tp") - col("pos"))).alias("won"),
        )
    )
    model_summary_df = fpr_buckets_df.groupBy(model_col).agg(
        F.max("tp").alias("n_signal"),
        _auc_from_pairs(F.sum("won"), F.max("tp"), F.max("fp")).alias("auc"),
        collect_list(struct("needed", "tp")).alias("steps"),
    )
    max_tp = expr(
        "aggregate(steps, 0L, (most, step) -> IF(step.needed <= fpr_pct, greatest(most, step.tp), most))"
    )
    return (
        model_summary_df.withColumn(
            "auc_rank",
            row_number().over(
                Window.orderBy(round_for_ranking("auc", 12).desc(), model_col)
            ),
        )
        .withColumn("fpr_pct", expr("explode(sequence(0, 100))"))
        .select(
            model_col,
            "fpr_pct",
            (max_tp / col("n_signal")).alias("tpr"),
            "auc",
            "auc_rank",
        )
    )


def compute_auc_by_background(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute AUC and false positive rate against each background type. Requires ``event_type`` and the label."""
    event_type = col(EVENT_TYPE)
    background_types = when(
        event_type.isin(*SIGNAL_TYPES), lit(list(BACKGROUND_TYPES))
    ).otherwise(array(event_type))
    exploded_df = scored_df.filter(
        event_type.isin(*SIGNAL_TYPES, *BACKGROUND_TYPES)
    ).withColumn("background_type", explode(background_types))
    return (
        evaluate_scores(
            exploded_df,
            [*group_cols, "background_type"],
            compute_score_boundaries(scored_df),
        )
        .filter("n_background > 0")
        .withColumn("false_positive_rate", try_divide("fp", "n_background"))
        .select(
            *group_cols,
            "background_type",
            "n_signal",
            "n_background",
            "false_positive_rate",
            "auc",
        )
    )


def summarize_fold_aucs(
    fold_aucs: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the count, unweighted mean and population standard deviation of each group's non-null fold AUCs."""
    return (
        fold_aucs.filter(col("auc").isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").cast("int").alias("n_folds"),
            avg("auc").alias("mean_auc"),
            stddev_pop("auc").alias("std_auc"),
        )
    )


def compute_approx_auc(
    scored_df: DataFrame, group_cols: Sequence[str] = (), max_error: float = 0.001
) -> DataFrame:
    """Estimate AUC to within ``max_error`` in one scan that shuffles only quantile sketches. Class counts are exact.

    Each class is approximated by k quantiles at the midpoints of k equal-probability bins. Regardless of ties, this
    shifts its CDF by at most 1 / 2k plus the sketch's rank error, and the AUC by at most the sum over both classes.
    With k = 2 / max_error and a rank error of max_error / 5, that sum is 0.9 times ``max_error``.
    """
    k = round(2 / max_error)
    midpoints = quantile_levels_literal((i + 0.5) / k for i in range(k))
    is_signal = col(LABEL) == 1
    quantiles_df = (
        scored_df.filter(is_finite("score"))
        .groupBy(*group_cols, LABEL)
        .agg(
            count("*").alias("n"),
            percentile_approx("score", midpoints, round(5 / max_error)).alias("knots"),
        )
        .select(*group_cols, LABEL, "n", explode("knots").alias("score"))
    )
    score_window = Window.partitionBy(*group_cols).orderBy(col("score").desc())
    ties_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    signal_above = (
        count_if(is_signal).over(score_window)
        - count_if(is_signal).over(ties_window) / 2
    )
    return (
        quantiles_df.withColumn("signal_above", signal_above)
        .groupBy(*group_cols)
        .agg(
            F.max(when(is_signal, col("n")).otherwise(0)).alias("n_signal"),
            F.max(when(~is_signal, col("n")).otherwise(0)).alias("n_background"),
            try_divide(
                avg(when(~is_signal, col("signal_above"))), count_if(is_signal)
            ).alias("auc"),
        )
    )
