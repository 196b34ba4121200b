"""Streaming monitors for daily classification metrics, daily data quality and running feature moments."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from sigsift.functions.columns import quoted, signal_label, utc_date
from sigsift.operators.metrics import confusion_counts, with_rates
from sigsift.operators.moments import (
    for_every_feature,
    is_skewed,
    moments_by_position,
    varies_enough,
)
from sigsift.runtime import map_batches
from sigsift.schema import EVENT_ID, EVENT_TYPE, FEATURES, LABEL
from sigsift.streaming.running import start_report_stream


def start_score_monitor(
    scores_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that reports confusion counts and rates per model and UTC day of ``scored_at``."""

    def compute_daily_counts(df):
        dated_df = df.filter("scored_at IS NOT NULL").withColumn(
            "score_day", utc_date(col("scored_at"))
        )
        return confusion_counts(
            dated_df.withColumn(LABEL, signal_label()), ["model_name", "score_day"]
        )

    return start_report_stream(
        scores_df, compute_daily_counts, with_rates, folder, trigger_interval
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def compute_daily_data_quality(
    feed_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute class balance, missing values and duplicate IDs per UTC day of ``produced_at`` (or ``arrived_at``).

    On a stream, exact duplicate counts keep each day's distinct IDs in the state store, spread across its partitions.
    """
    missing_count_sql = " + ".join(
        f"int(nanvl({quoted(name)}, NULL) IS NULL)" for name in features
    )
    deliveries_df = feed_df.select(
        utc_date(coalesce("produced_at", "arrived_at")).alias("event_day"),
        EVENT_ID,
        EVENT_TYPE,
        expr(missing_count_sql).alias("gaps"),
    )
    # Streaming does not support distinct counts, so union in one marker row per day and ID, with null "gaps".
    # Deduplicate within each task first so that a heavily duplicated event does not skew the shuffle.
    ids_df = deliveries_df.select("event_day", EVENT_ID)
    distinct_ids_df = map_batches(
        ids_df, _deduplicate_within_batches, f"event_day date, {EVENT_ID} long"
    ).dropDuplicates()
    is_delivery = col("gaps").isNotNull()
    return (
        deliveries_df.unionByName(distinct_ids_df, allowMissingColumns=True)
        .groupBy("event_day")
        .agg(
            count_if(is_delivery).alias("n_rows"),
            count_if(signal_label() == 1).alias("n_signal"),
            count_if(is_delivery & col(EVENT_TYPE).isNull()).alias("n_unlabeled"),
            F.sum("gaps").alias("n_missing_values"),
            count_if(col("gaps") > 0).alias("n_incomplete_rows"),
            (count_if(is_delivery) - count_if(~is_delivery)).alias("n_repeats"),
        )
    )


def start_data_quality_monitor(
    feed_df: DataFrame,
    folder: str,
    features: Sequence[str] = FEATURES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the ``compute_daily_data_quality`` report for incoming events."""
    return start_report_stream(
        feed_df,
        lambda df: compute_daily_data_quality(df, features),
        lambda df: df,
        folder,
        trigger_interval,
    )


def start_moments_monitor(
    feed_df: DataFrame,
    folder: str,
    features: Sequence[str] = FEATURES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that reports feature moments with variance and skew flags. State is a few numbers per feature."""

    def add_feature_flags(moments_df):
        flags = {"passes_variance": varies_enough(), "is_skewed": is_skewed()}
        return (
            for_every_feature(moments_df, features).drop("position").withColumns(flags)
        )

    return start_report_stream(
        feed_df,
        lambda df: moments_by_position(df, features),
        add_feature_flags,
        folder,
        trigger_interval,
    )
