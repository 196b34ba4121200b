"""Queries that compare the runs logged in ``training_runs``.

Only the latest run with a finite AUC and a positive training time is used per study, method and learner. Its baseline
is the all-features run of the same study and learner. Non-baseline runs are called reduced runs.
"""

from pyspark.sql import DataFrame, SparkSession

from sigsift.operators import runs
from sigsift.plans.resuming import plan_study_runs
from sigsift.queries.fragments import FEATURE_NAMES_SQL
from sigsift.runtime import resolve_output_dir
from sigsift.schema import BASELINE_METHOD, LEARNERS, SELECTION_METHODS
from sigsift.sources.runs_csv import read_runs, write_runs
from sigsift.sources.tables import read_table

_VALID_RUNS_SQL = """(
    FROM training_runs WHERE isfinite(auc) AND isfinite(training_time) AND training_time > 0
    QUALIFY row_number() OVER (PARTITION BY study_id, feature_method, learner ORDER BY run_id DESC) = 1
)"""
_COMPARED_RUNS_SQL = f"""(
    SELECT run.*, base.training_time AS baseline_time, base.training_time / run.training_time AS time_speedup,
        base.auc - run.auc AS auc_loss, time_speedup / (1 + abs(auc_loss)) AS efficiency
    FROM {_VALID_RUNS_SQL} run JOIN {_VALID_RUNS_SQL} base USING (study_id, learner) WHERE base.feature_method = 'all_features'
)"""
_REDUCED_RUNS_SQL = (
    f"(FROM {_COMPARED_RUNS_SQL} WHERE feature_method <> 'all_features')"
)


def _read_valid_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.get_latest_valid_runs(read_table(spark, data_dir, "training_runs"))


def _read_compared_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.compare_runs_to_baseline(read_table(spark, data_dir, "training_runs"))


def _top_five_sql(relation: str, metric_col: str) -> str:
    return f"""
SELECT study_id, row_number() OVER (PARTITION BY study_id ORDER BY {metric_col} DESC, run_id)::INT AS run_rank,
    feature_method, learner, num_features, auc, time_speedup, auc_loss, efficiency
FROM {relation} QUALIFY run_rank <= 5
"""


def run_efficiency_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare each run with its baseline, write the results as CSV, and read them back."""
    output_dir = resolve_output_dir(spark, out)
    write_runs(_read_compared_runs(spark, data_dir), output_dir)
    return read_runs(spark, output_dir).drop("error_text")


RUN_EFFICIENCY_EXPORT_SQL = f"""
SELECT study_id, feature_method, learner, run_id, num_features, training_time, auc, time_speedup, auc_loss, efficiency
FROM {_COMPARED_RUNS_SQL}
"""


def before_after_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each learner's accuracy, AUC and training time before and after correlation pruning."""
    return runs.compare_method_to_baseline(_read_valid_runs(spark, data_dir)).drop(
        "m1_features", "m2_features"
    )


BEFORE_AFTER_COMPARISON_SQL = f"""
SELECT study_id, learner, if(isfinite(m1.accuracy), m1.accuracy, NULL) AS m1_accuracy,
    if(isfinite(m2.accuracy), m2.accuracy, NULL) AS m2_accuracy, m1.auc AS m1_auc, m2.auc AS m2_auc,
    m1.training_time AS m1_time, m2.training_time AS m2_time,
    m2_accuracy - m1_accuracy AS accuracy_diff, m2_auc - m1_auc AS auc_diff,
    ['down', 'same', 'up'][sign(accuracy_diff) + 2] AS accuracy_trend,
    ['down', 'same', 'up'][sign(auc_diff) + 2] AS auc_trend, m1_time / m2_time AS time_speedup
FROM {_VALID_RUNS_SQL} m1 JOIN {_VALID_RUNS_SQL} m2 USING (study_id, learner)
WHERE m1.feature_method = 'all_features' AND m2.feature_method = 'correlation'
"""


def fastest_within_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's top five runs by speedup with an AUC within 0.01 of the baseline, including baselines."""
    return runs.get_top_runs(
        runs.filter_by_auc_loss(_read_compared_runs(spark, data_dir)), "time_speedup"
    )


FASTEST_WITHIN_LOSS_SQL = _top_five_sql(
    f"(FROM {_COMPARED_RUNS_SQL} WHERE abs(auc_loss) < 0.01)", "time_speedup"
)


def top_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's top five reduced runs by efficiency, which balances speedup against AUC loss."""
    return runs.get_top_runs(
        runs.filter_reduced_runs(_read_compared_runs(spark, data_dir)), "efficiency"
    )


TOP_EFFICIENCY_SQL = _top_five_sql(_REDUCED_RUNS_SQL, "efficiency")


def top_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's top five reduced runs by speedup, regardless of AUC."""
    return runs.get_top_runs(
        runs.filter_reduced_runs(_read_compared_runs(spark, data_dir)), "time_speedup"
    )


TOP_SPEEDUP_SQL = _top_five_sql(_REDUCED_RUNS_SQL, "time_speedup")


def best_method_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most efficient selection method per study and learner, with the training time saved."""
    return runs.get_best_run_per_learner(_read_compared_runs(spark, data_dir))


BEST_METHOD_PER_MODEL_SQL = f"""
SELECT study_id, learner, feature_method, auc, training_time, time_speedup, auc_loss, efficiency, baseline_time,
    baseline_time - training_time AS time_saved
FROM {_REDUCED_RUNS_SQL} QUALIFY row_number() OVER (PARTITION BY study_id, learner ORDER BY efficiency DESC, run_id) = 1
"""


def method_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's selection methods by mean efficiency across learners."""
    return runs.rank_methods_by_efficiency(_read_compared_runs(spark, data_dir))


METHOD_AVERAGES_SQL = f"""
SELECT study_id, feature_method, count(*)::INT AS n_runs, avg(time_speedup) AS mean_speedup, avg(auc_loss) AS mean_loss,
    avg(efficiency) AS mean_efficiency, arg_min(num_features, run_id) AS num_features,
    row_number() OVER (PARTITION BY study_id ORDER BY round(mean_efficiency, 9) DESC, feature_method)::INT
        AS method_rank
FROM {_REDUCED_RUNS_SQL} GROUP BY study_id, feature_method
"""


def method_time_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's methods, including the baseline, by mean training time and by mean AUC."""
    return runs.rank_methods_by_time_and_auc(_read_valid_runs(spark, data_dir))


METHOD_TIME_AUC_SQL = f"""
SELECT study_id, feature_method, count(*)::INT AS n_runs, avg(training_time) AS mean_time, avg(auc) AS mean_auc,
    row_number() OVER (PARTITION BY study_id ORDER BY round(mean_time, 9), feature_method)::INT AS time_rank,
    row_number() OVER (PARTITION BY study_id ORDER BY round(mean_auc, 9) DESC, feature_method)::INT AS auc_rank
FROM {_VALID_RUNS_SQL} GROUP BY study_id, feature_method
"""


def run_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each study's speedup, AUC loss, efficiency and training time into learner-by-method tables."""
    return runs.pivot_run_metrics(_read_compared_runs(spark, data_dir))


_PIVOT_COLUMN_TEMPLATE = "coalesce(max(amount) FILTER (feature_method = '{0}'), if(metric = 'training_time', 0, NULL)) AS {0}"

RUN_PIVOTS_SQL = f"""
SELECT study_id, learner, metric, {", ".join(map(_PIVOT_COLUMN_TEMPLATE.format, SELECTION_METHODS))}
FROM (UNPIVOT {_REDUCED_RUNS_SQL} ON time_speedup, auc_loss, efficiency, training_time INTO NAME metric VALUE amount)
GROUP BY study_id, learner, metric
"""


def tradeoff_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for plotting AUC loss against speedup, and feature count against AUC."""
    return runs.get_tradeoff_points(_read_compared_runs(spark, data_dir))


TRADEOFF_POINTS_SQL = f"""
SELECT study_id, feature_method, learner, num_features, auc, auc_loss, time_speedup,
    time_speedup > 1 AND auc_loss < 0 AS best_quadrant
FROM {_REDUCED_RUNS_SQL}
"""


def recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's most efficient reduced run and the selection method with the highest mean efficiency."""
    return runs.build_recommendations(_read_compared_runs(spark, data_dir))


RECOMMENDATION_SQL = f"""
SELECT study_id, run.feature_method AS top_method, learner AS top_learner, auc AS top_auc, efficiency AS top_efficiency,
    best.feature_method AS best_method, mean_speedup, mean_loss, mean_efficiency,
    100 / 59 * best.num_features AS kept_pct
FROM ({TOP_EFFICIENCY_SQL}) run JOIN ({METHOD_AVERAGES_SQL}) best USING (study_id)
WHERE run_rank = 1 AND method_rank = 1
"""


def method_wins_across_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each selection method ranks first across repeated studies."""
    return runs.count_method_wins(_read_compared_runs(spark, data_dir))


METHOD_WINS_ACROSS_STUDIES_SQL = f"""
SELECT feature_method, count(*) AS n_studies, count(*) FILTER (method_rank = 1) AS n_wins,
    n_wins / n_studies AS win_share, avg(mean_efficiency) AS mean_efficiency
FROM ({METHOD_AVERAGES_SQL}) GROUP BY feature_method
"""


def study_cell_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether resuming would reuse, train or skip the run for each study, method and learner."""
    log_tables = (
        read_table(spark, data_dir, name) for name in ("feature_sets", "training_runs")
    )
    return plan_study_runs(*log_tables).drop("features")


STUDY_CELL_STATUS_SQL = f"""
WITH lists AS (
    SELECT DISTINCT ON (study_id, feature_method) * FROM feature_sets ORDER BY set_id DESC
), cells AS (
    SELECT study_id, feature_method, unnest({list(LEARNERS)}) AS learner,
        len([name FOR name IN {FEATURE_NAMES_SQL} IF feature_method = 'all_features' OR list_contains(features, name)])
            AS listed
    FROM (SELECT DISTINCT study_id, unnest({[BASELINE_METHOD, *SELECTION_METHODS]}) AS feature_method FROM training_runs)
        LEFT JOIN lists USING (study_id, feature_method)
)
SELECT study_id, feature_method, learner,
    CASE WHEN run_id IS NOT NULL THEN 'kept' WHEN listed > 0 THEN 'new' ELSE 'skipped' END AS status,
    run_id, if(run_id IS NULL, listed, num_features)::INT AS num_features, training_time, auc
FROM cells LEFT JOIN {_VALID_RUNS_SQL} USING (study_id, feature_method, learner)
"""
