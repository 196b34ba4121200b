"""Helpers for starting checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sigsift.sources import files


def start(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query checkpointed in ``folder``, resuming from the checkpoint if one exists.

    The query stops after processing all available data, unless ``trigger_interval`` (e.g. "1 minute") is set, in which
    case it keeps polling at that interval.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_report_stream(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame], DataFrame],
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the ``report`` table in ``folder`` as ``finalize(aggregate(all rows so far))``.

    The aggregation is stateful and has no watermark, so late rows are always counted. Each micro-batch republishes
    the full report, which makes replays idempotent.
    """

    def publish_report(aggregated_df, _batch_id):
        files.publish_table(finalize(aggregated_df), f"{folder}/report")

    return start(
        aggregate(stream_df)
        .writeStream.outputMode("complete")
        .foreachBatch(publish_report),
        folder,
        trigger_interval,
    )


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest report published by a ``start_report_stream`` query."""
    return files.read_published(spark, f"{folder}/report")
