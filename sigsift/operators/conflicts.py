"""Distinguish exact duplicates from conflicting events that share an id.

Training deduplicates by id, which would lose events when several exports each restart their id sequence, so external
tables are validated first. Only ids and hashes are shuffled, followed by the full rows of conflicting ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    collect_list,
    expr,
    lit,
    posexplode,
    transform,
    xxhash64,
)

from sigsift.functions.columns import array_literal, quoted
from sigsift.functions.features import require_columns
from sigsift.runtime import broadcast_if_small, stored
from sigsift.schema import EVENT_ID, EVENT_TYPE, FEATURES


def _normalized_payload(features: Sequence[str]) -> Column:
    """Return the features and event type as an array of doubles, normalizing -0.0 to 0.0 and null to NaN."""
    value_exprs = (
        f"coalesce(double({quoted(name)}) + 0.0D, double('NaN'))"
        for name in (*features, EVENT_TYPE)
    )
    return expr(f"array({', '.join(value_exprs)})")


def repeated_ids(events_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return a materialized table of duplicate ids with ``n_rows`` and ``is_conflict`` (true if the rows differ)."""
    require_columns(events_df, [EVENT_ID, EVENT_TYPE, *features])
    hashed_df = events_df.select(
        EVENT_ID, xxhash64(_normalized_payload(features)).alias("hash")
    )
    counts_df = hashed_df.groupBy(EVENT_ID).agg(
        expr("count(*) AS n_rows"), expr("min(hash) < max(hash) AS is_conflict")
    )
    return stored(counts_df.filter("n_rows > 1"))


def get_conflicting_rows(
    events_df: DataFrame, duplicate_ids_df: DataFrame
) -> DataFrame:
    """Return all rows whose id was flagged as a conflict by ``repeated_ids``."""
    return events_df.join(
        broadcast_if_small(duplicate_ids_df.filter("is_conflict").select(EVENT_ID)),
        EVENT_ID,
        "left_semi",
    )


def describe_duplicates(
    duplicate_ids_df: DataFrame,
    conflicts_df: DataFrame,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add ``n_versions`` and ``differing_columns`` (in column order) to each duplicate id."""
    versions_df = conflicts_df.select(
        EVENT_ID, _normalized_payload(features).alias("version")
    ).distinct()
    details_df = (
        versions_df.select(EVENT_ID, posexplode("version").alias("position", "value"))
        .groupBy(EVENT_ID, "position")
        .agg(
            expr("count(*) AS n_versions"),
            expr("IF(min(value) < max(value), position, NULL) AS differing"),
        )
        .groupBy(EVENT_ID)
        .agg(
            F.max("n_versions").alias("n_versions"),
            array_sort(collect_list("differing")).alias("differing"),
        )
    )
    column_names = array_literal([*features, EVENT_TYPE], "string")
    differing_columns = transform(
        coalesce("differing", array()), lambda position: column_names[position]
    )
    return duplicate_ids_df.join(details_df, EVENT_ID, "left").select(
        EVENT_ID,
        "n_rows",
        coalesce("n_versions", lit(1)).alias("n_versions"),
        "is_conflict",
        differing_columns.alias("differing_columns"),
    )
