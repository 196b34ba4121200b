"""Queries over the raw CSV exports in ``collision_lines``."""

from pyspark.sql import DataFrame, SparkSession

from sigsift.functions.features import feature_array
from sigsift.plans.preparation import check_ids
from sigsift.queries.fragments import (
    CSV_EVENTS_SQL,
    CSV_INTEGER_PATTERN,
    CSV_LINES_SQL,
    CSV_NULL_VALUES,
    CSV_NUMBER_PATTERN,
    FEATURE_ARRAY_SQL,
    FEATURE_NAMES_SQL,
)
from sigsift.queries.inputs import collisions, read_feed
from sigsift.runtime import resolve_output_dir
from sigsift.schema import EVENT_ID, EVENT_TYPE, FEATURES
from sigsift.sources.csv_import import Imported, import_csv, infer_column_types
from sigsift.sources.export_folder import Exports, write_exports
from sigsift.sources.tables import read_table


def _restore_and_import_csv(
    spark: SparkSession, data_dir: str, out: str | None
) -> Imported:
    export_dir = resolve_output_dir(spark)
    write_exports(read_table(spark, data_dir, "collision_lines"), export_dir)
    return import_csv(spark, export_dir, resolve_output_dir(spark, out))


def import_collision_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Restore the exports as CSV files and import them, quarantining malformed lines. Return the accepted rows."""
    events = _restore_and_import_csv(spark, data_dir, out).events
    return events.select(
        "file_name",
        "line_no",
        EVENT_ID,
        feature_array(FEATURES).alias("feature_values"),
        EVENT_TYPE,
    )


IMPORT_COLLISION_CSV_SQL = f"""
SELECT file_name, line_no, event_id, feature_values, event_type FROM ({CSV_EVENTS_SQL}) WHERE accepted
"""


def csv_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the headers and lines rejected by the CSV import, each with its first matching rejection reason."""
    return _restore_and_import_csv(spark, data_dir, out).quarantine


CSV_QUARANTINE_SQL = rf"""
SELECT file_name, line_no, reason, regexp_replace(line_text, '^\x{{FEFF}}|\r$', '', 'g') AS line_text
FROM ({CSV_EVENTS_SQL}) JOIN collision_lines USING (file_name, line_no) WHERE reason IS NOT NULL
"""


def event_id_conflicts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find duplicate event IDs across the event table, feed and CSV exports, and flag those with conflicting rows."""
    output_dir = resolve_output_dir(spark, out)
    sources = {
        "collisions": collisions(spark, data_dir),
        "collision_feed": read_feed(spark, data_dir),
        "collision_lines": _restore_and_import_csv(
            spark, data_dir, f"{output_dir}/import"
        ).events,
    }
    return check_ids(sources, output_dir)


EVENT_ID_CONFLICTS_SQL = f"""
WITH pooled AS (
    SELECT event_id, [if(isnan(x), NULL, x + 0) FOR x IN list_append(feature_values, event_type)] AS version FROM (
        SELECT event_id, feature_values, event_type FROM ({CSV_EVENTS_SQL}) WHERE accepted
        UNION ALL SELECT event_id, {FEATURE_ARRAY_SQL}, event_type FROM collisions
        UNION ALL SELECT event_id, {FEATURE_ARRAY_SQL}, event_type FROM collision_feed
    )
)
SELECT event_id, n_rows, len(versions) AS n_versions, n_versions > 1 AS is_conflict,
    [
        name FOR name, place IN list_append({FEATURE_NAMES_SQL}, 'event_type')
        IF len([1 FOR version IN versions IF version[place] IS DISTINCT FROM versions[1][place]]) > 0
    ] AS differing_columns
FROM (SELECT event_id, count(*) AS n_rows, list(DISTINCT version) AS versions FROM pooled GROUP BY 1 HAVING n_rows > 1)
"""


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned column names, inferred types and missing value counts of each CSV export."""
    return infer_column_types(
        Exports.from_lines(read_table(spark, data_dir, "collision_lines"))
    )


CSV_COLUMN_TYPES_SQL = f"""
WITH cells AS (
    SELECT file_name, line_no, generate_subscripts(names, 1) AS column_no, unnest(names) AS name, unnest(fields) AS cell
    FROM ({CSV_LINES_SQL}) WHERE line_no = 1 OR closed AND len(fields) = len(names)
), data AS (
    SELECT * REPLACE (CASE WHEN line_no > 1 THEN cell END AS cell) FROM cells
)
SELECT file_name, column_no::INT AS column_no,
    CASE WHEN name = '' THEN 'Unnamed: ' || (column_no - 1) ELSE name END AS column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN count(cell) = count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, {CSV_INTEGER_PATTERN})) THEN 'bigint'
        WHEN bool_and(cell IN {CSV_NULL_VALUES} OR regexp_full_match(cell, {CSV_NUMBER_PATTERN})) THEN 'double'
        ELSE 'string' END AS column_type,
    count(cell) AS n_rows, count(*) FILTER (cell IN {CSV_NULL_VALUES}) AS n_missing
FROM data GROUP BY file_name, data.column_no, name
"""
