"""Queries that score events with the models in ``saved_models`` and ``tree_nodes``, and explain those models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, size, when

from sigsift.functions.columns import predicted_label
from sigsift.operators.attribution import explain, select_by_attribution
from sigsift.operators.importance import gain_importances, with_cutoff
from sigsift.operators.metrics import CONFUSION_CELLS, RATE_METRICS
from sigsift.operators.permutation import select_by_permutation
from sigsift.operators.roc import compute_roc_curve, evaluate_scores
from sigsift.operators.scoring import (
    explode_scores_by_model,
    predict_by_ids,
    score_with_models,
    compute_validation_curves,
    with_scores,
)
from sigsift.operators.splits import deduplicate_events, label_events
from sigsift.plans.preparation import deduplicate_and_label_events
from sigsift.queries.fragments import (
    AUC_SQL,
    COUNTS_AND_RATES_SQL,
    FEATURE_LIST_SQL,
    IS_SIGNAL_SQL,
    MODEL_SCORES_SQL,
    REACHED_LEAVES_SQL,
    roc_points_sql,
    mid_rank_sql,
)
from sigsift.queries.inputs import (
    BEST_MODEL_NAME,
    read_saved_model,
    collisions,
    read_feed,
    read_model_tables,
)
from sigsift.runtime import stored
from sigsift.schema import BOOSTED_LEARNERS, EVENT_ID, LABEL
from sigsift.sources.models import read_models
from sigsift.sources.tables import read_table


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and predicted class for each distinct event and model."""
    models = read_models(*read_model_tables(spark, data_dir))
    scores = deduplicate_events(
        with_scores(collisions(spark, data_dir), list(models.values())).select(
            EVENT_ID, "scores"
        )
    )
    return explode_scores_by_model(scores, list(models), EVENT_ID).withColumn(
        "prediction", predicted_label()
    )


SCORE_EVENTS_SQL = f"""
WITH events AS (SELECT DISTINCT ON (event_id) event_id AS row_id, * FROM collisions), models AS (FROM saved_models)
SELECT model_name, row_id AS event_id, score, (score > 0.5)::INT AS prediction FROM ({MODEL_SCORES_SQL})
"""


def predict_events(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL_NAME
) -> DataFrame:
    """Return the actual and predicted class names for the held-out events listed in ``event_scores``."""
    events = label_events(collisions(spark, data_dir))
    held_out = read_table(spark, data_dir, "event_scores")
    return predict_by_ids(
        events, held_out, read_saved_model(spark, data_dir, model_name)
    )


PREDICT_EVENTS_SQL = f"""
WITH events AS (
    SELECT DISTINCT ON (event_id) event_id AS row_id, * FROM collisions SEMI JOIN event_scores USING (event_id)
), models AS (FROM saved_models WHERE model_name = 'best_model')
SELECT event_id, if({IS_SIGNAL_SQL} = 1, 'Signal', 'Background') AS actual,
    if(score > 0.5, 'Signal', 'Background') AS predicted, score
FROM ({MODEL_SCORES_SQL}) JOIN events USING (row_id)
"""


def _materialize_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and score every row of the event table with each model, and materialize the result for reuse."""
    models = read_models(*read_model_tables(spark, data_dir))
    return stored(
        score_with_models(label_events(collisions(spark, data_dir)), models, LABEL)
    )


_LABELED_SCORES_CTE = f"""
events AS MATERIALIZED (SELECT row_number() OVER () AS row_id, {IS_SIGNAL_SQL} AS is_signal, * FROM collisions),
models AS (FROM saved_models),
scored AS (SELECT model_name, is_signal, score FROM ({MODEL_SCORES_SQL}) JOIN events USING (row_id))
"""


def saved_model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve over all rows of the event table, dropping redundant points."""
    return compute_roc_curve(
        _materialize_labeled_scores(spark, data_dir), ["model_name"]
    )


SAVED_MODEL_ROC_CURVE_SQL = (
    f"WITH {_LABELED_SCORES_CTE} FROM ({roc_points_sql('scored')})"
)


def saved_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's confusion counts, rate metrics and exact AUC over all rows of the event table."""
    saved_models, tree_nodes = read_model_tables(spark, data_dir)
    scores = _materialize_labeled_scores(spark, data_dir)
    feature_counts = tree_nodes.groupBy("model_id").agg(
        size(collect_set(when(col("left_no") != -1, col("feature")))).alias(
            "num_features"
        )
    )
    report = saved_models.join(feature_counts, "model_id").join(
        evaluate_scores(scores, ["model_name"]), "model_name", "left"
    )
    return report.select(
        "model_name", "num_features", "n", *CONFUSION_CELLS, *RATE_METRICS, "auc"
    ).fillna(0, ["n", *CONFUSION_CELLS, *RATE_METRICS])


SAVED_MODEL_REPORT_SQL = f"""
WITH {_LABELED_SCORES_CTE}, widths AS (
    SELECT model_name, (count(DISTINCT feature) FILTER (left_no <> -1))::INT AS num_features
    FROM tree_nodes JOIN models USING (model_id) GROUP BY model_name
)
SELECT model_name, num_features, {COUNTS_AND_RATES_SQL}, {AUC_SQL} AS auc
FROM {mid_rank_sql("scored", "model_name")} JOIN widths USING (model_name) GROUP BY model_name, num_features
"""


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's feature importances from split gain, using a learner-specific aggregation."""
    return gain_importances(*read_model_tables(spark, data_dir)).drop("position")


SAVED_MODEL_IMPORTANCE_SQL = f"""
WITH splits AS (
    SELECT *, gain / sum(gain) OVER (PARTITION BY model_id, tree_no) AS tree_share FROM tree_nodes WHERE left_no <> -1
), weights AS (
    SELECT model_name, feature, count(gain)::INT AS n_splits,
        CASE learner WHEN 'boosted_depthwise' THEN avg(gain) WHEN 'random_forest' THEN sum(tree_share)
            ELSE sum(gain) END AS weight
    FROM saved_models JOIN ({FEATURE_LIST_SQL}) ON true LEFT JOIN splits USING (model_id, feature)
    GROUP BY model_name, learner, feature HAVING n_splits > 0 OR learner <> 'boosted_depthwise'
)
SELECT model_name, feature, n_splits, coalesce(weight / sum(weight) OVER (PARTITION BY model_name), 0) AS importance
FROM weights
"""


def saved_model_reduced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's features with an importance at or above the automatic cutoff."""
    importances = with_cutoff(
        saved_model_importance(spark, data_dir), ["model_name"], "importance"
    )
    return importances.filter("kept").select(
        "model_name", "feature", "importance", "cutoff"
    )


SAVED_MODEL_REDUCED_FEATURES_SQL = f"""
WITH importances AS MATERIALIZED ({SAVED_MODEL_IMPORTANCE_SQL}), cutoffs AS (
    SELECT model_name, quantile_cont(importance, 0.1) AS tenth, max(importance, 3)[3] AS third,
        if(count(*) <= 3, 0, greatest(if(third < tenth, 0.99 * third, tenth), 0.000001)) AS cutoff
    FROM importances GROUP BY model_name
)
SELECT model_name, feature, importance, cutoff
FROM importances JOIN cutoffs USING (model_name) WHERE importance >= cutoff
"""


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booster's AUC on ``collision_feed`` per boosting round, and mark the early stopping point."""
    saved_models, tree_nodes = read_model_tables(spark, data_dir)
    boosters = read_models(
        saved_models.filter(col("learner").isin(*BOOSTED_LEARNERS)), tree_nodes
    )
    return compute_validation_curves(label_events(read_feed(spark, data_dir)), boosters)


EARLY_STOPPING_CURVE_SQL = f"""
WITH events AS (SELECT delivery_id AS row_id, {IS_SIGNAL_SQL} AS is_signal, * FROM collision_feed),
models AS (FROM saved_models WHERE learner LIKE 'boosted%'),
scored AS (
    SELECT model_name, tree_no AS round_no, is_signal,
        sum(leaf_value) OVER (PARTITION BY model_id, row_id ORDER BY tree_no) AS score
    FROM ({REACHED_LEAVES_SQL}) JOIN events USING (row_id) JOIN models USING (model_id)
), curves AS (
    SELECT model_name, round_no, {AUC_SQL} AS auc FROM {mid_rank_sql("scored", "model_name, round_no")} GROUP BY 1, 2
), best AS (
    SELECT model_name, min(round_no) AS best_round FROM curves own
    WHERE auc IS NOT NULL AND NOT EXISTS (
        FROM curves WHERE model_name = own.model_name AND round_no <= own.round_no + 50 AND auc > own.auc
    ) GROUP BY model_name
)
SELECT model_name, round_no, auc, coalesce(round_no = best_round, false) AS is_best,
    coalesce(round_no <= best_round + 50, false) AS is_run
FROM curves LEFT JOIN best USING (model_name)
"""


def shap_values(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL_NAME
) -> DataFrame:
    """Decompose each event's margin into a base value plus the exact SHAP value of each feature."""
    attributions = explain(
        deduplicate_events(collisions(spark, data_dir)),
        read_saved_model(spark, data_dir, model_name),
    )
    return attributions.select(EVENT_ID, "margin", "base_value", "contributions")


def shap_selection(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL_NAME
) -> DataFrame:
    """Rank features by mean absolute SHAP value and select those with a non-negligible contribution."""
    return select_by_attribution(
        collisions(spark, data_dir), read_saved_model(spark, data_dir, model_name)
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL_NAME
) -> DataFrame:
    """Compute the model's drop in AUC over ten permutations of each feature."""
    model = read_saved_model(spark, data_dir, model_name)
    return select_by_permutation(
        deduplicate_and_label_events(collisions(spark, data_dir)), model
    ).drop("drops")
