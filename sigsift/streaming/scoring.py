"""Streaming classification of incoming events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sigsift.operators.scoring import score_with_model
from sigsift.schema import EVENT_ID
from sigsift.streaming.running import start
from sigsift.trees.model import TreeModel


def start_scoring_stream(
    feed_df: DataFrame,
    model: TreeModel,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each delivery's score to a table. The file sink's commit log guarantees exactly-once output."""
    scores_df = score_with_model(feed_df, model).select(
        "delivery_id", EVENT_ID, "score", "prediction"
    )
    return start(
        scores_df.writeStream.format("parquet").option("path", f"{folder}/scores"),
        folder,
        trigger_interval,
    )


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    schema = f"delivery_id bigint, {EVENT_ID} bigint, score double, prediction int"
    return spark.read.schema(schema).parquet(f"{folder}/scores")
