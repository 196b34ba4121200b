"""Load a job's input events from a Parquet table or CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import NumericType

from sigsift.operators.conflicts import get_conflicting_rows, repeated_ids
from sigsift.runtime import collect_bounded, resolve_output_dir
from sigsift.schema import EVENT_ID, EVENT_TYPE, FEATURES, LABEL
from sigsift.sources import files
from sigsift.sources.csv_import import (
    ID_HEADER,
    TYPE_HEADER,
    import_csv,
    infer_column_types,
)
from sigsift.sources.export_folder import read_exports

MAX_FEATURES = 10_000

_NON_FEATURE_COLS = (
    EVENT_ID,
    EVENT_TYPE,
    LABEL,
    ID_HEADER,
    TYPE_HEADER,
    "line_no",
    "delivery_id",
)


def _is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is Parquet, based on its extension or that of its first data file."""
    while not path.endswith(".parquet") and not files.is_file(spark, path):
        names = [name for name in files.list_dir(spark, path) if name[0] not in "._"]
        if not names:
            raise FileNotFoundError(f"There are no events in {path}")
        path = f"{path}/{names[0]}"
    return path.endswith(".parquet")


def read_events(
    spark: SparkSession,
    path: str,
    features: Sequence[str] = FEATURES,
    out: str | None = None,
) -> DataFrame:
    """Read events from a Parquet table, a CSV file or a directory of CSV exports.

    CSV input is first imported into ``out``, where malformed lines are also quarantined.
    """
    if _is_parquet(spark, path):
        return spark.read.parquet(path)
    return import_csv(spark, path, resolve_output_dir(spark, out), features).events


def load_validated_events(
    spark: SparkSession,
    path: str,
    features: Sequence[str] = FEATURES,
    out: str | None = None,
) -> DataFrame:
    """Read events and check for conflicting duplicates, which jobs that deduplicate by ID would silently drop.

    If rows with the same ID differ, publish them under ``out`` as ``conflicts`` and raise ``ValueError``.
    """
    output_dir = resolve_output_dir(spark, out)
    events_df = read_events(spark, path, features, output_dir)
    duplicate_ids_df = repeated_ids(events_df, features)
    if n_conflicts := duplicate_ids_df.filter("is_conflict").count():
        files.publish_table(
            get_conflicting_rows(events_df, duplicate_ids_df), f"{output_dir}/conflicts"
        )
        raise ValueError(
            f"{n_conflicts:,} ids in {path} stand for differing events; see {output_dir}/conflicts"
        )
    return events_df


def discover_features(spark: SparkSession, path: str) -> list[str]:
    """Return the numeric column names of a table or export in column order, excluding ID and label columns."""
    if _is_parquet(spark, path):
        names = [
            field.name
            for field in spark.read.parquet(path).schema
            if isinstance(field.dataType, NumericType)
        ]
    else:
        numeric_columns_df = (
            infer_column_types(read_exports(spark, path))
            .filter(
                "column_type <> 'string' AND NOT startswith(column_name, 'Unnamed: ')"
            )
            .groupBy("column_name")
            .agg(F.min(struct("file_name", "column_no")).alias("first"))
        )
        column_rows = collect_bounded(
            numeric_columns_df, MAX_FEATURES, "numeric columns"
        )
        names = [
            row.column_name for row in sorted(column_rows, key=lambda row: row.first)
        ]
    return [name for name in names if name not in _NON_FEATURE_COLS]
