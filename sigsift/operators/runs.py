"""Compare training runs from feature selection studies by training time and AUC.

``get_latest_valid_runs`` deduplicates retries and reruns in the run log, keeping one run per study, method and
learner. Downstream window partitions therefore contain at most (methods * learners) rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from sigsift.functions.columns import round_for_ranking, finite_or_null, is_finite
from sigsift.schema import BASELINE_METHOD, FEATURES, SELECTION_METHODS

RUN_KEY = ("study_id", "feature_method", "learner")
COMPARISON_METRICS = ("time_speedup", "auc_loss", "efficiency")
TOP_RUNS = 5
MAX_AUC_LOSS = 0.01


def get_latest_valid_runs(run_log: DataFrame) -> DataFrame:
    """Return the latest run with a finite AUC and a finite, positive training time per study, method and learner."""
    valid_df = run_log.filter(
        is_finite("auc") & is_finite("training_time") & (col("training_time") > 0)
    )
    result_cols = [
        name
        for name in ("num_features", "training_time", "accuracy", "auc")
        if name in run_log.columns
    ]
    latest_values = (max_by(name, "run_id").alias(name) for name in result_cols)
    return valid_df.groupBy(*RUN_KEY).agg(
        F.max("run_id").alias("run_id"), *latest_values
    )


def _value_for_method(method: str, value: Column | str) -> Column:
    """Return an aggregate that selects ``value`` from the given method's run within a study and learner."""
    return F.max(
        when(
            col("feature_method") == method,
            col(value) if isinstance(value, str) else value,
        )
    )


def with_baseline_metrics(runs_df: DataFrame) -> DataFrame:
    """Add metrics comparing each run with its learner's all-features baseline; null if either has no result.

    Efficiency is speedup / (1 + |AUC loss|), so an AUC gain is penalized as much as a loss.
    """
    learner_window = Window.partitionBy("study_id", "learner")
    return (
        runs_df.repartition("study_id")
        .withColumn(
            "baseline_time",
            _value_for_method(BASELINE_METHOD, "training_time").over(learner_window),
        )
        .withColumn(
            "auc_loss",
            _value_for_method(BASELINE_METHOD, "auc").over(learner_window) - col("auc"),
        )
        .withColumn("time_speedup", try_divide("baseline_time", "training_time"))
        .withColumn("efficiency", col("time_speedup") / (1 + F.abs("auc_loss")))
    )


def compare_runs_to_baseline(run_log: DataFrame) -> DataFrame:
    """Return the latest valid runs that have a baseline, with their speedup, AUC loss and efficiency."""
    return with_baseline_metrics(get_latest_valid_runs(run_log)).filter(
        col("baseline_time").isNotNull()
    )


def filter_reduced_runs(runs_df: DataFrame) -> DataFrame:
    """Return the runs trained on a feature subset, excluding baseline runs."""
    return runs_df.filter(col("feature_method") != BASELINE_METHOD)


def _rank_in_study(*order_by: Column | str) -> Column:
    return row_number().over(Window.partitionBy("study_id").orderBy(*order_by))


def get_top_runs(
    metrics_df: DataFrame, metric: str, top_n: int = TOP_RUNS
) -> DataFrame:
    """Return each study's ``top_n`` runs by ``metric``, breaking ties in favor of the earlier run."""
    return (
        metrics_df.withColumn("run_rank", _rank_in_study(col(metric).desc(), "run_id"))
        .filter(col("run_rank") <= top_n)
        .select(
            "study_id",
            "run_rank",
            "feature_method",
            "learner",
            "num_features",
            "auc",
            *COMPARISON_METRICS,
        )
    )


def filter_by_auc_loss(
    metrics_df: DataFrame, max_loss: float = MAX_AUC_LOSS
) -> DataFrame:
    """Return the runs whose absolute AUC difference from their baseline is less than ``max_loss``."""
    return metrics_df.filter(F.abs("auc_loss") < max_loss)


def get_best_run_per_learner(metrics_df: DataFrame) -> DataFrame:
    """Return the most efficient reduced-feature run per study and learner, with the time saved in seconds."""
    efficiency_window = Window.partitionBy("study_id", "learner").orderBy(
        col("efficiency").desc(), "run_id"
    )
    return (
        filter_reduced_runs(metrics_df)
        .withColumn("place", row_number().over(efficiency_window))
        .filter("place = 1")
        .select(
            "study_id",
            "learner",
            "feature_method",
            "auc",
            "training_time",
            *COMPARISON_METRICS,
            "baseline_time",
        )
        .withColumn("time_saved", col("baseline_time") - col("training_time"))
    )


def _aggregate_by_method(metrics_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    first_num_features = min_by(
        "num_features", when(col("num_features").isNotNull(), col("run_id"))
    )
    return (
        filter_reduced_runs(metrics_df)
        .groupBy("study_id", "feature_method")
        .agg(
            count("*").cast("int").alias("n_runs"),
            avg("time_speedup").alias("mean_speedup"),
            avg("auc_loss").alias("mean_loss"),
            avg("efficiency").alias("mean_efficiency"),
            first_num_features.alias("num_features"),
            *extra_aggs,
        )
        .withColumn(
            "method_rank",
            _rank_in_study(
                round_for_ranking("mean_efficiency").desc(), "feature_method"
            ),
        )
    )


def rank_methods_by_efficiency(metrics_df: DataFrame) -> DataFrame:
    """Rank each study's feature selection methods by mean efficiency across learners."""
    return _aggregate_by_method(metrics_df)


def build_recommendations(
    metrics_df: DataFrame, n_features: int = len(FEATURES)
) -> DataFrame:
    """Return each study's most efficient reduced-feature run and the method with the highest mean efficiency."""
    sortable_run = struct(
        (-col("efficiency")).alias("order"),
        "run_id",
        "feature_method",
        "learner",
        "auc",
        "efficiency",
    )
    return (
        _aggregate_by_method(metrics_df, F.min(sortable_run).alias("top"))
        .withColumn("top", F.min("top").over(Window.partitionBy("study_id")))
        .filter("method_rank = 1")
        .select(
            "study_id",
            col("top.feature_method").alias("top_method"),
            *(
                col(f"top.{name}").alias(f"top_{name}")
                for name in ("learner", "auc", "efficiency")
            ),
            col("feature_method").alias("best_method"),
            "mean_speedup",
            "mean_loss",
            "mean_efficiency",
            (col("num_features") * 100.0 / n_features).alias("kept_pct"),
        )
    )


def count_method_wins(metrics_df: DataFrame) -> DataFrame:
    """Count the studies in which each feature selection method ranks first by mean efficiency."""
    n_wins = count_if(col("method_rank") == 1)
    return (
        _aggregate_by_method(metrics_df)
        .groupBy("feature_method")
        .agg(
            count("*").alias("n_studies"),
            n_wins.alias("n_wins"),
            (n_wins / count("*")).alias("win_share"),
            avg("mean_efficiency").alias("mean_efficiency"),
        )
    )


def rank_methods_by_time_and_auc(latest_runs_df: DataFrame) -> DataFrame:
    """Rank each study's methods, including the baseline, by mean training time and by mean AUC."""
    return (
        latest_runs_df.repartition("study_id")
        .groupBy("study_id", "feature_method")
        .agg(
            count("*").cast("int").alias("n_runs"),
            avg("training_time").alias("mean_time"),
            avg("auc").alias("mean_auc"),
        )
        .withColumn(
            "time_rank",
            _rank_in_study(round_for_ranking("mean_time"), "feature_method"),
        )
        .withColumn(
            "auc_rank",
            _rank_in_study(round_for_ranking("mean_auc").desc(), "feature_method"),
        )
    )


def pivot_run_metrics(
    metrics_df: DataFrame, methods: Sequence[str] = SELECTION_METHODS
) -> DataFrame:
    """Pivot methods into columns per study, learner and metric. Missing runs are null, or 0 for training time."""

    def build_pivot_column(metric, method):
        value = _value_for_method(method, metric)
        return (
            coalesce(value, lit(0.0)) if metric == "training_time" else value
        ).alias(method)

    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            *(build_pivot_column(metric, method) for method in methods),
        )
        for metric in (*COMPARISON_METRICS, "training_time")
    ]
    pivoted_df = (
        filter_reduced_runs(metrics_df)
        .groupBy("study_id", "learner")
        .agg(array(*metric_structs).alias("grid"))
    )
    return pivoted_df.select("study_id", "learner", inline("grid"))


def get_tradeoff_points(metrics_df: DataFrame) -> DataFrame:
    """Return speedup and AUC loss per reduced-feature run. ``best_quadrant`` flags runs that improve time and AUC."""
    is_best_quadrant = expr("time_speedup > 1 AND auc_loss < 0").alias("best_quadrant")
    return filter_reduced_runs(metrics_df).select(
        *RUN_KEY, "num_features", "auc", "auc_loss", "time_speedup", is_best_quadrant
    )


def compare_method_to_baseline(
    latest_runs_df: DataFrame, method: str = "correlation"
) -> DataFrame:
    """Compare each learner's all-features baseline (m1) with its ``method`` run (m2). Differences are m2 minus m1."""
    metric_cols = {
        "features": "num_features",
        "accuracy": finite_or_null("accuracy"),
        "auc": "auc",
        "time": "training_time",
    }
    method_by_prefix = {"m1": BASELINE_METHOD, "m2": method}
    pivot_exprs = [
        _value_for_method(method_by_prefix[prefix], metric_cols[name]).alias(
            f"{prefix}_{name}"
        )
        for name in metric_cols
        for prefix in method_by_prefix
    ]
    diff_metrics = ("accuracy", "auc")

    def classify_trend(difference):
        return (
            when(difference > 0, "up")
            .when(difference < 0, "down")
            .when(difference == 0, "same")
        )

    return (
        latest_runs_df.filter(col("feature_method").isin(*method_by_prefix.values()))
        .groupBy("study_id", "learner")
        .agg(*pivot_exprs)
        .filter("m1_time IS NOT NULL AND m2_time IS NOT NULL")
        .withColumns(
            {
                f"{name}_diff": col(f"m2_{name}") - col(f"m1_{name}")
                for name in diff_metrics
            }
        )
        .withColumns(
            {
                f"{name}_trend": classify_trend(col(f"{name}_diff"))
                for name in diff_metrics
            }
        )
        .withColumn("time_speedup", try_divide("m1_time", "m2_time"))
    )
