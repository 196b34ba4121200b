"""Early stopping on validation curves, and best-trial selection for hyperparameter searches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    min_by,
    stddev_pop,
    struct,
    when,
)

from sigsift.functions.columns import round_for_ranking, is_finite

EARLY_STOPPING_ROUNDS = 50


def with_best_round(
    curves: DataFrame,
    group_cols: Sequence[str],
    metric: Column,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Add ``best_round``: each curve's first round whose ``metric`` is the maximum up to ``patience`` rounds later.

    ``curves`` has one row per curve and ``round_no``. Improvements after early stopping would trigger are ignored.
    """
    curve_window = Window.partitionBy(*group_cols)
    patience_window = curve_window.orderBy(col("round_no").cast("long")).rangeBetween(
        Window.unboundedPreceding, patience
    )
    return (
        curves.withColumn("_quality", metric)
        .withColumn(
            "_unbeaten", col("_quality") == F.max("_quality").over(patience_window)
        )
        .withColumn(
            "best_round",
            F.min(when(col("_unbeaten"), col("round_no"))).over(curve_window),
        )
        .drop("_quality", "_unbeaten")
    )


def with_early_stopping_flags(
    curves: DataFrame, group_cols: Sequence[str], patience: int = EARLY_STOPPING_ROUNDS
) -> DataFrame:
    """Flag each ``auc`` curve's best boosting round (``is_best``) and the rounds run before stopping (``is_run``)."""
    rounds_since_best = col("round_no") - col("best_round")
    flags = {"is_best": rounds_since_best == 0, "is_run": rounds_since_best <= patience}
    rounds_df = with_best_round(curves, group_cols, col("auc"), patience)
    return rounds_df.withColumns(
        {name: coalesce(flag, lit(False)) for name, flag in flags.items()}
    ).drop("best_round")


def apply_early_stopping_to_trials(
    trial_rounds: DataFrame, patience: int = EARLY_STOPPING_ROUNDS
) -> DataFrame:
    """Return each trial's best boosting round by mean ``valid_auc`` across folds. Duplicate rows count once."""
    round_stats = (
        trial_rounds.filter(is_finite("valid_auc"))
        .dropDuplicates(["trial_id", "round_no", "fold"])
        .groupBy("trial_id", "round_no")
        .agg(
            count("*").cast("int").alias("n_folds"),
            avg("valid_auc").alias("mean_auc"),
            stddev_pop("valid_auc").alias("std_auc"),
        )
    )
    last_round = F.max("round_no").over(Window.partitionBy("trial_id"))
    return (
        with_best_round(
            round_stats, ["trial_id"], round_for_ranking("mean_auc"), patience
        )
        .withColumn("stopped_early", last_round - col("best_round") >= patience)
        .filter("round_no = best_round")
        .select(
            "trial_id", "best_round", "n_folds", "mean_auc", "std_auc", "stopped_early"
        )
    )


def get_best_trials(search_trials: DataFrame, trial_results: DataFrame) -> DataFrame:
    """Return the trial with the highest ``mean_auc`` in each search, breaking ties by the earliest trial."""
    trial = struct(
        "trial_id", "trial_no", "learner", "params", "best_round", "mean_auc"
    )
    sort_key = struct(-round_for_ranking("mean_auc"), "trial_no", "trial_id")
    return (
        search_trials.join(trial_results, "trial_id")
        .groupBy("search_id")
        .agg(
            min_by(trial, sort_key).alias("best"),
            count("*").cast("int").alias("n_trials"),
        )
        .select("search_id", "best.*", "n_trials")
    )
