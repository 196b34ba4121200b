"""Queries that label events, project them onto feature sets, and assign them to splits and folds."""

from pyspark.sql import DataFrame, SparkSession

from sigsift.functions.features import feature_array
from sigsift.operators import splits
from sigsift.operators.feature_sets import newest_sets, project_onto_sets
from sigsift.operators.splits import (
    VALIDATION_SHARE,
    assign_folds,
    label_events,
    split_events,
)
from sigsift.plans.preparation import deduplicate_and_label_events, publish_splits
from sigsift.queries.fragments import (
    FEATURE_ARRAY_SQL,
    FEATURE_NAMES_SQL,
    IS_SIGNAL_SQL,
)
from sigsift.queries.inputs import collisions
from sigsift.runtime import resolve_output_dir
from sigsift.schema import EVENT_ID, FEATURES, LABEL
from sigsift.sources.files import publish_table
from sigsift.sources.tables import read_table


def label_signal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's ID, raw features and label. Event types 0 and 1 are signal; all others are background."""
    labeled_df = label_events(collisions(spark, data_dir))
    return labeled_df.select(
        EVENT_ID, feature_array(FEATURES).alias("feature_values"), LABEL
    )


LABEL_SIGNAL_EVENTS_SQL = f"""
SELECT event_id, {FEATURE_ARRAY_SQL} AS feature_values, {IS_SIGNAL_SQL} AS is_signal FROM collisions
"""


def apply_feature_sets(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Project events onto each method's latest feature set. Publish the discarded feature names and skipped methods."""
    latest_sets_df = newest_sets(
        read_table(spark, data_dir, "feature_sets"), ["feature_method"]
    )
    report_df = publish_table(
        latest_sets_df.selectExpr("*", "num_features = 0 AS skipped"),
        resolve_output_dir(spark, out),
    )
    return project_onto_sets(
        deduplicate_and_label_events(collisions(spark, data_dir)), report_df
    )


APPLY_FEATURE_SETS_SQL = f"""
WITH newest AS (
    SELECT * FROM feature_sets QUALIFY row_number() OVER (PARTITION BY feature_method ORDER BY set_id DESC) = 1
), names AS (
    SELECT feature_method, set_id, list_position({FEATURE_NAMES_SQL}, name) AS feature_no, min(place) AS place
    FROM (SELECT *, unnest(features) AS name, generate_subscripts(features, 1) AS place FROM newest)
    WHERE list_contains({FEATURE_NAMES_SQL}, name) GROUP BY ALL
), lists AS (
    SELECT feature_method, set_id, list(feature_no ORDER BY place) AS numbers FROM names GROUP BY ALL
)
SELECT feature_method, event_id, set_id, len(numbers)::INT AS num_features, {IS_SIGNAL_SQL} AS is_signal,
    list_select({FEATURE_ARRAY_SQL}, numbers) AS feature_values
FROM (SELECT DISTINCT ON (event_id) * FROM collisions) JOIN lists ON true
"""


def stratified_split(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create a stratified 70/30 train/test split, and publish both sets with their features and class counts."""
    split_df = split_events(deduplicate_and_label_events(collisions(spark, data_dir)))
    return publish_splits(split_df, resolve_output_dir(spark, out)).select(
        EVENT_ID, LABEL, "split_name"
    )


def validation_split(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish a stratified 56/14/30 train/validation/test split with the same test set as ``stratified_split``."""
    split_df = split_events(
        deduplicate_and_label_events(collisions(spark, data_dir)),
        validation_share=VALIDATION_SHARE,
    )
    return publish_splits(split_df, resolve_output_dir(spark, out)).select(
        EVENT_ID, LABEL, "split_name"
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and class counts for the train, validation and test sets, using only event IDs and types."""
    labeled_df = deduplicate_and_label_events(collisions(spark, data_dir), features=())
    return splits.compute_split_balance(
        split_events(labeled_df, validation_share=VALIDATION_SHARE)
    )


SPLIT_BALANCE_SQL = f"""
WITH classes AS (
    SELECT {IS_SIGNAL_SQL} AS is_signal, count(DISTINCT event_id) AS size, (3 * size + 5) // 10 AS test,
        (2 * (size - test) + 5) // 10 AS validation, size - test - validation AS train
    FROM collisions GROUP BY 1
)
SELECT split_name, sum(part)::BIGINT AS n, sum(part * is_signal)::BIGINT AS n_signal,
    sum(part * (1 - is_signal))::BIGINT AS n_background
FROM (UNPIVOT classes ON train, validation, test INTO NAME split_name VALUE part) GROUP BY 1 HAVING n > 0
"""


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events to five shuffled folds whose sizes differ by at most 1."""
    return assign_folds(
        deduplicate_and_label_events(collisions(spark, data_dir), features=())
    ).select(EVENT_ID, "fold")


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events to five shuffled folds, stratified by class to preserve the signal fraction."""
    return assign_folds(
        deduplicate_and_label_events(collisions(spark, data_dir), features=()),
        stratified=True,
    )
