"""Queries that evaluate the held-out scores in ``event_scores``. Metrics use only rows with a finite score."""

from pyspark.sql import DataFrame, SparkSession

from sigsift.functions.columns import is_finite, signal_label
from sigsift.operators import roc
from sigsift.operators.metrics import (
    classification_report,
    unpivot_confusion_counts,
    confusion_counts,
)
from sigsift.queries.fragments import (
    AUC_SQL,
    COUNTS_AND_RATES_SQL,
    IS_SIGNAL_SQL,
    roc_points_sql,
    mid_rank_sql,
)
from sigsift.queries.inputs import collisions, read_labeled_scores
from sigsift.runtime import build_with_sized_partitions
from sigsift.schema import EVENT_ID, LABEL

_MODEL_GROUP_COLS = ["model_name"]

_SCORED_SQL = (
    f"(SELECT *, {IS_SIGNAL_SQL} AS is_signal FROM event_scores WHERE isfinite(score))"
)
_THRESHOLDS_SQL = f"""
    SELECT model_name, score, sum(is_signal) AS pos, sum(1 - is_signal) AS neg,
        sum(pos) OVER down AS tp, sum(neg) OVER down AS fp,
        sum(pos) OVER (PARTITION BY model_name) AS n_signal, sum(neg) OVER (PARTITION BY model_name) AS n_background
    FROM {_SCORED_SQL} GROUP BY model_name, score WINDOW down AS (PARTITION BY model_name ORDER BY score DESC)
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix as counts and as fractions of the actual class."""
    return unpivot_confusion_counts(
        confusion_counts(read_labeled_scores(spark, data_dir), _MODEL_GROUP_COLS),
        _MODEL_GROUP_COLS,
    )


CONFUSION_MATRIX_SQL = f"""
SELECT model_name, actual, predicted, count(*) FILTER (is_signal = actual AND (score > 0.5)::INT = predicted) AS n,
    n / nullif(count(*) FILTER (is_signal = actual), 0) AS share
FROM {_SCORED_SQL} JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted) ON true
GROUP BY model_name, actual, predicted
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts, accuracy, precision, recall, specificity and F1."""
    return classification_report(
        read_labeled_scores(spark, data_dir), _MODEL_GROUP_COLS
    )


CLASSIFICATION_METRICS_SQL = (
    f"SELECT model_name, {COUNTS_AND_RATES_SQL} FROM {_SCORED_SQL} GROUP BY model_name"
)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return roc.compute_roc_curve(
        read_labeled_scores(spark, data_dir), _MODEL_GROUP_COLS
    )


ROC_CURVE_SQL = roc_points_sql(_SCORED_SQL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, with counts of signal, background and skipped rows."""
    return roc.compute_auc(read_labeled_scores(spark, data_dir), _MODEL_GROUP_COLS)


ROC_AUC_SQL = f"""
WITH areas AS (SELECT model_name, {AUC_SQL} AS auc FROM {mid_rank_sql(_SCORED_SQL, "model_name")} GROUP BY model_name)
SELECT model_name, count(*) FILTER (isfinite(score) AND {IS_SIGNAL_SQL} = 1) AS n_signal,
    count(*) FILTER (isfinite(score) AND {IS_SIGNAL_SQL} = 0) AS n_background,
    count(*) - n_signal - n_background AS n_skipped, any_value(auc) AS auc
FROM event_scores LEFT JOIN areas USING (model_name) GROUP BY model_name
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.001 in a single scan."""
    return roc.compute_approx_auc(
        read_labeled_scores(spark, data_dir), _MODEL_GROUP_COLS
    )


def roc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample all ROC curves to a shared grid of 1% FPR steps for plotting, and rank the models by AUC."""
    return roc.compare_roc_curves(read_labeled_scores(spark, data_dir))


ROC_COMPARISON_SQL = f"""
WITH ranked AS (
    SELECT model_name, auc, row_number() OVER (ORDER BY round(auc, 12) DESC, model_name)::INT AS auc_rank
    FROM ({ROC_AUC_SQL}) WHERE auc IS NOT NULL
)
SELECT model_name, fpr_pct::INT AS fpr_pct,
    coalesce(max(tp / n_signal) FILTER (100 * fp <= fpr_pct * n_background), 0) AS tpr, auc, auc_rank
FROM ({_THRESHOLDS_SQL}) JOIN ranked USING (model_name) JOIN range(101) percents(fpr_pct) ON true
GROUP BY model_name, percents.fpr_pct, auc, auc_rank
"""


def auc_by_background_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and false positive rate against each of the four background types."""
    return roc.compute_auc_by_background(
        read_labeled_scores(spark, data_dir), _MODEL_GROUP_COLS
    )


AUC_BY_BACKGROUND_TYPE_SQL = f"""
WITH paired AS (
    FROM {_SCORED_SQL} JOIN (VALUES (2), (3), (4), (5)) kinds(background_type) ON event_type IN (0, 1, background_type)
)
SELECT model_name, background_type, sum(is_signal)::BIGINT AS n_signal, sum(1 - is_signal)::BIGINT AS n_background,
    count(*) FILTER (is_signal = 0 AND score > 0.5) / n_background AS false_positive_rate, {AUC_SQL} AS auc
FROM {mid_rank_sql("paired", "model_name, background_type")}
GROUP BY model_name, background_type HAVING n_background > 0
"""


def metrics_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and AUC per production sample, using labels from the event table."""
    events = collisions(spark, data_dir).filter("sample_name IS NOT NULL")
    logged_scores = read_labeled_scores(spark, data_dir)
    # Deduplicating on all three columns gives the join its own shuffle, so AQE can split partitions skewed by a hot key.
    sample_labels = events.select(
        EVENT_ID, "sample_name", signal_label().alias(LABEL)
    ).distinct()
    scores = logged_scores.filter(is_finite("score")).select(
        EVENT_ID, "model_name", "score"
    )
    group_cols = [*_MODEL_GROUP_COLS, "sample_name"]

    def compute_metrics():
        metrics = roc.evaluate_scores(
            scores.join(sample_labels, EVENT_ID),
            group_cols,
            roc.compute_score_boundaries(scores),
        )
        return metrics.select(*group_cols, "n", "n_signal", "accuracy", "auc")

    return build_with_sized_partitions(
        spark, events.count() + logged_scores.count(), compute_metrics
    )


METRICS_BY_SAMPLE_SQL = f"""
WITH sampled AS (
    SELECT model_name, sample_name, is_signal, score
    FROM event_scores JOIN (SELECT DISTINCT event_id, sample_name, {IS_SIGNAL_SQL} AS is_signal FROM collisions)
        USING (event_id)
    WHERE isfinite(score) AND sample_name IS NOT NULL
)
SELECT model_name, sample_name, count(*) AS n, sum(is_signal)::BIGINT AS n_signal,
    avg(((score > 0.5)::INT = is_signal)::INT) AS accuracy, {AUC_SQL} AS auc
FROM {mid_rank_sql("sampled", "model_name, sample_name")} GROUP BY model_name, sample_name
"""


def fold_auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's AUC over the folds that contain both classes."""
    fold_scores = read_labeled_scores(spark, data_dir).filter("fold IS NOT NULL")
    return roc.summarize_fold_aucs(
        roc.evaluate_scores(fold_scores, [*_MODEL_GROUP_COLS, "fold"]),
        _MODEL_GROUP_COLS,
    )


FOLD_AUC_SUMMARY_SQL = f"""
SELECT model_name, count(*)::INT AS n_folds, avg(auc) AS mean_auc, stddev_pop(auc) AS std_auc
FROM (SELECT model_name, fold, {AUC_SQL} AS auc FROM {mid_rank_sql(_SCORED_SQL, "model_name, fold")} GROUP BY model_name, fold)
WHERE fold IS NOT NULL AND auc IS NOT NULL GROUP BY model_name
"""
