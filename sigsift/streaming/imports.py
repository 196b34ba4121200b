"""Streaming, exactly-once import of CSV exports from a landing folder."""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sigsift.schema import FEATURES
from sigsift.sources import files
from sigsift.sources.csv_import import Imported, write_import
from sigsift.sources.export_folder import export_started_by, read_exports
from sigsift.sources.tables import UNLIMITED_FILE_AGE
from sigsift.streaming.running import start

FILES_PER_BATCH = 10_000


def _list_empty_files(spark: SparkSession, folder: str, batch_id: int) -> list[str]:
    """List the zero-byte files in a micro-batch. They produce no rows, so they appear only in the checkpoint."""
    source_log_glob = f"{files.escape_glob(folder)}/checkpoint/sources/0/{{{batch_id},{batch_id}.compact}}"
    batch_files_df = spark.read.json(
        source_log_glob, "path string, batchId long"
    ).filter(f"batchId = {batch_id}")
    paths = (unquote(row.path) for row in batch_files_df.collect())
    return [path for path in paths if files.get_size_in_bytes(spark, path) == 0]


def start_import_stream(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    features: Sequence[str] = FEATURES,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that imports new exports from ``landing_dir``. Each must arrive atomically, e.g. via a rename.

    The stream only discovers new files and never loads an entire file: each micro-batch passes their paths to the same
    split-based reader as a batch import. Output is staged and renamed to its batch ID only once complete, so replays
    are idempotent and readers can use all batch folders without checking them for completeness.
    """
    new_files_df = spark.readStream.load(
        files.escape_glob(landing_dir),
        format="binaryFile",
        schema="path string, modificationTime timestamp, length long, content binary",
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )

    def import_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_dir = f"{folder}/batches/{batch_id}"
        paths = [
            *(row.path for row in batch_df.collect()),
            *_list_empty_files(spark, folder, batch_id),
        ]
        export_paths = list(filter(None, map(export_started_by, paths)))
        if export_paths and not files.exists(spark, target_dir):
            staging_dir = f"{folder}/staging/{uuid.uuid4().hex}"
            write_import(
                read_exports(spark, landing_dir, export_paths), staging_dir, features
            )
            files.rename(spark, staging_dir, target_dir)

    return start(
        new_files_df.select("path").writeStream.foreachBatch(import_batch),
        folder,
        trigger_interval,
    )


def read_imported(
    spark: SparkSession, folder: str, features: Sequence[str] = FEATURES
) -> Imported:
    """Read all data that the stream has imported so far."""
    batch_dirs = files.list_dir(spark, f"{folder}/batches")
    return Imported.read(
        spark,
        [f"{files.escape_glob(folder)}/batches/*"] if batch_dirs else [],
        features,
    )
