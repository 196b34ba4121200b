"""Batch and streaming readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from sigsift.sources import files

# Effectively disables maxFileAge, so streams pick up new files regardless of their modification time.
UNLIMITED_FILE_AGE = "36500d"


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet file, or a folder of incoming Parquet files, as a stream using the schema of the existing data."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    reader = reader.option("maxFileAge", UNLIMITED_FILE_AGE)
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        folder, _, file_name = files.escape_glob(
            files.qualified(spark, path)
        ).rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return reader.parquet(path)
