"""Readers for the input tables shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from sigsift.functions.columns import signal_label
from sigsift.schema import LABEL
from sigsift.sources.models import read_model
from sigsift.sources.tables import read_table
from sigsift.trees.model import TreeModel

BEST_MODEL_NAME = "best_model"


def collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collisions")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collision_feed")


def read_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_scores").withColumn(LABEL, signal_label())


def read_model_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``saved_models`` and ``tree_nodes`` tables."""
    return read_table(spark, data_dir, "saved_models"), read_table(
        spark, data_dir, "tree_nodes"
    )


def read_saved_model(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL_NAME
) -> TreeModel:
    return read_model(*read_model_tables(spark, data_dir), model_name)
