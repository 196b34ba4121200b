"""Streaming upserts into a merge-on-read event table.

Rewriting a large table for every micro-batch would be too expensive. The table is therefore stored as a snapshot plus
subsequent change sets, merged on read, and compacted only once the changes reach a size or count threshold.
The latest version of an event wins regardless of where it is stored, so stale and replayed deliveries have no effect.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc_nulls_last, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from sigsift.functions.features import select_columns
from sigsift.runtime import broadcast_if_small
from sigsift.schema import EVENT_ID
from sigsift.sources import files
from sigsift.streaming.running import start

# Compact the table at this many change sets, or when they reach this fraction of the snapshot's size in bytes.
MAX_CHANGE_SETS = 200
MAX_CHANGE_SHARE = 0.25


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each event by ``produced_at``, then ``delivery_id``, treating nulls as oldest.

    Spark keeps only each task's top row per event before the shuffle, so heavily duplicated events do not cause skew.
    """
    latest_first_window = Window.partitionBy(EVENT_ID).orderBy(
        *map(desc_nulls_last, ("produced_at", "delivery_id"))
    )
    return (
        versions_df.withColumn("_age", row_number().over(latest_first_window))
        .filter("_age = 1")
        .drop("_age")
    )


class EventTable:
    """A merge-on-read event table stored in one folder. Supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def exists(self) -> bool:
        return files.find_latest_version(self._spark, self._folder) is not None

    def create(self, events: DataFrame) -> None:
        """Create the initial snapshot with null delivery metadata, so that any delivery supersedes these events."""
        null_delivery_columns = {
            "delivery_id": lit(None).cast("long"),
            "produced_at": lit(None).cast("timestamp"),
        }
        self._publish(get_latest_versions(events.withColumns(null_delivery_columns)))

    def merge(self, deliveries_df: DataFrame) -> None:
        """Upsert new and revised events, compacting the table if a threshold is reached."""
        snapshot_path, changes_path = self._paths()
        columns = self._spark.read.parquet(snapshot_path).columns
        files.publish_table(
            get_latest_versions(select_columns(deliveries_df, *columns)), changes_path
        )
        change_ratio = files.get_size_in_bytes(
            self._spark, changes_path
        ) / files.get_size_in_bytes(self._spark, snapshot_path)
        if (
            change_ratio >= MAX_CHANGE_SHARE
            or len(files.list_dir(self._spark, changes_path)) >= MAX_CHANGE_SETS
        ):
            self._publish(self.read())

    def read(self) -> DataFrame:
        """Return the current version of every event. Only events that appear in a change set are ranked."""
        snapshot_path, changes_path = self._paths()
        snapshot_df = self._spark.read.parquet(snapshot_path)
        change_set_paths = list(
            files.iter_published_versions(self._spark, changes_path)
        )
        if not change_set_paths:
            return snapshot_df
        changes_df = self._spark.read.schema(snapshot_df.schema).parquet(
            *change_set_paths
        )
        changed_ids_df = broadcast_if_small(changes_df.select(EVENT_ID))
        matched_df, unchanged_df = (
            snapshot_df.join(changed_ids_df, EVENT_ID, how)
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.unionByName(
            get_latest_versions(matched_df.unionByName(changes_df))
        )

    def _paths(self) -> tuple[str, str]:
        version_path = files.require_latest_version(self._spark, self._folder)
        return f"{version_path}/snapshot", f"{version_path}/changes"

    def _publish(self, events: DataFrame) -> None:
        with files.publishing(self._spark, self._folder) as version_path:
            events.write.parquet(f"{version_path}/snapshot")


def start_upsert_stream(
    feed_df: DataFrame,
    initial_events_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a feed into the ``events`` table in ``folder``, which the first run creates from ``initial_events_df``."""
    table = EventTable(feed_df.sparkSession, f"{folder}/events")
    if not table.exists():
        table.create(
            select_columns(
                initial_events_df,
                *(
                    name
                    for name in initial_events_df.columns
                    if name in feed_df.columns
                ),
            )
        )
    return start(
        feed_df.writeStream.foreachBatch(lambda batch_df, _: table.merge(batch_df)),
        folder,
        trigger_interval,
    )


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    return EventTable(spark, f"{folder}/events").read()
