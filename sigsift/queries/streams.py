"""Queries that run a streaming job over all available input and return its stored output.

When rerun with the same ``out``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from sigsift.functions.features import feature_array
from sigsift.queries.fragments import (
    COUNTS_AND_RATES_SQL,
    CSV_EVENTS_SQL,
    FEATURE_ARRAY_SQL,
    IS_SIGNAL_SQL,
    MODEL_SCORES_SQL,
    unpivot_finite_features_sql,
    moments,
)
from sigsift.queries.inputs import read_saved_model, collisions
from sigsift.runtime import resolve_output_dir
from sigsift.schema import EVENT_ID, EVENT_TYPE, FEATURES
from sigsift.sources import files
from sigsift.sources.export_folder import write_exports
from sigsift.sources.tables import read_table, read_table_stream, get_table_path
from sigsift.streaming.imports import (
    FILES_PER_BATCH,
    start_import_stream,
    read_imported,
)
from sigsift.streaming.monitors import (
    start_data_quality_monitor,
    start_moments_monitor,
    start_score_monitor,
)
from sigsift.streaming.running import read_report
from sigsift.streaming.scoring import read_scores, start_scoring_stream
from sigsift.streaming.upserts import read_events, start_upsert_stream

IMPORT_BATCHES = 3


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, get_table_path(data_dir, "collision_feed"))


def stream_import_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the CSV exports to a landing directory once, ingest them in micro-batches, and return a per-file report."""
    output_dir = resolve_output_dir(spark, out)
    if not files.find_latest_version(spark, f"{output_dir}/landing"):
        with files.publishing(spark, f"{output_dir}/landing") as landing_dir:
            write_exports(read_table(spark, data_dir, "collision_lines"), landing_dir)
    landing_dir = files.require_latest_version(spark, f"{output_dir}/landing")
    n_exports = sum(name[0] not in "._" for name in files.list_dir(spark, landing_dir))
    files_per_batch = min(FILES_PER_BATCH, max(1, n_exports // IMPORT_BATCHES))
    start_import_stream(
        spark, landing_dir, output_dir, files_per_batch=files_per_batch
    ).awaitTermination()
    return read_imported(spark, output_dir).files.drop("reason")


STREAM_IMPORT_CSV_SQL = f"""
SELECT file_name, header_ok, count(*) FILTER (accepted) AS n_accepted,
    count(*) FILTER (line_no > 1) - n_accepted AS n_rejected,
    count(*) FILTER (accepted AND event_type IN (0, 1)) AS n_signal
FROM ({CSV_EVENTS_SQL}) GROUP BY file_name, header_ok
"""


def stream_score_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score every feed record with ``best_model`` and append the results to a score table."""
    output_dir = resolve_output_dir(spark, out)
    start_scoring_stream(
        _read_feed_stream(spark, data_dir),
        read_saved_model(spark, data_dir),
        output_dir,
    ).awaitTermination()
    return read_scores(spark, output_dir)


STREAM_SCORE_EVENTS_SQL = f"""
WITH events AS (SELECT delivery_id AS row_id, * FROM collision_feed),
models AS (FROM saved_models WHERE model_name = 'best_model')
SELECT delivery_id, event_id, score, (score > 0.5)::INT AS prediction FROM ({MODEL_SCORES_SQL}) JOIN events USING (row_id)
"""


def stream_upsert_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the feed's events into a stored copy of the event table and return its current state."""
    output_dir = resolve_output_dir(spark, out)
    start_upsert_stream(
        _read_feed_stream(spark, data_dir), collisions(spark, data_dir), output_dir
    ).awaitTermination()
    feature_values = feature_array(FEATURES).alias("feature_values")
    return read_events(spark, output_dir).select(
        EVENT_ID, "delivery_id", feature_values, EVENT_TYPE, "sample_name"
    )


STREAM_UPSERT_EVENTS_SQL = f"""
SELECT event_id, delivery_id, {FEATURE_ARRAY_SQL} AS feature_values, event_type, sample_name FROM collision_feed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY produced_at DESC NULLS LAST, delivery_id DESC) = 1
UNION ALL
SELECT DISTINCT ON (event_id) event_id, NULL, {FEATURE_ARRAY_SQL}, event_type, sample_name
FROM collisions ANTI JOIN collision_feed USING (event_id)
"""


def stream_data_check(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return daily data quality metrics for the feed: class balance, missing values and duplicates."""
    output_dir = resolve_output_dir(spark, out)
    start_data_quality_monitor(
        _read_feed_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return read_report(spark, output_dir)


STREAM_DATA_CHECK_SQL = f"""
SELECT make_timestamp(epoch_us(coalesce(produced_at, arrived_at)))::DATE AS event_day, count(*) AS n_rows,
    count(*) FILTER (event_type IN (0, 1)) AS n_signal, count(*) FILTER (event_type IS NULL) AS n_unlabeled,
    sum(gaps)::BIGINT AS n_missing_values, count(*) FILTER (gaps > 0) AS n_incomplete_rows,
    count(*) - count(DISTINCT event_id) AS n_repeats
FROM (SELECT *, len([1 FOR x IN {FEATURE_ARRAY_SQL} IF x IS NULL OR isnan(x)]) AS gaps FROM collision_feed) GROUP BY 1
"""


def stream_classification_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return confusion matrix counts and rates per model and day, including all late-arriving scores."""
    output_dir = resolve_output_dir(spark, out)
    start_score_monitor(
        read_table_stream(spark, get_table_path(data_dir, "event_scores")), output_dir
    ).awaitTermination()
    return read_report(spark, output_dir)


STREAM_CLASSIFICATION_METRICS_SQL = f"""
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_day, {COUNTS_AND_RATES_SQL}
FROM (SELECT *, {IS_SIGNAL_SQL} AS is_signal FROM event_scores WHERE isfinite(score) AND scored_at IS NOT NULL)
GROUP BY 1, 2
"""


def stream_feature_moments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally compute the feed's feature statistics for scaling, skew detection and variance selection."""
    output_dir = resolve_output_dir(spark, out)
    start_moments_monitor(
        _read_feed_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return read_report(spark, output_dir)


STREAM_FEATURE_MOMENTS_SQL = f"""
SELECT * EXCLUDE (feature_no), coalesce(feature_variance > 0.01, false) AS passes_variance,
    coalesce(abs(skew) > 1, false) AS is_skewed
FROM ({moments(unpivot_finite_features_sql("collision_feed"))})
"""
