"""Hadoop file system helpers and versioned outputs that a rerun supersedes without deleting anything.

Each output is published as a numbered version inside its folder (``v000001``, ``v000002``, ...). Readers use the
latest committed version, so a failed rerun leaves the previous output current.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"v(\d{6,})")
_COMPLETE = "_PUBLISHED"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a folder. Fails if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, path)[1], target_path
    ):
        raise OSError(f"Could not rename {path} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    matches = map(_VERSION.fullmatch, list_dir(spark, folder))
    return sorted(int(match[1]) for match in matches if match)


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of a new version of ``folder``, and commit it as the current version if the block succeeds."""
    version_path = (
        f"{folder}/v{max(_list_version_numbers(spark, folder), default=0) + 1:06d}"
    )
    yield version_path
    write_bytes(spark, f"{version_path}/{_COMPLETE}", b"")


def iter_published_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the paths of the committed versions of ``folder``, newest first."""
    version_paths = (
        f"{folder}/v{number:06d}"
        for number in reversed(_list_version_numbers(spark, folder))
    )
    return (
        version_path
        for version_path in version_paths
        if exists(spark, f"{version_path}/{_COMPLETE}")
    )


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version of ``folder``, or None if there is none."""
    return next(iter_published_versions(spark, folder), None)


def require_latest_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version of ``folder``, or raise ``FileNotFoundError``."""
    version_path = find_latest_version(spark, folder)
    if version_path is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return version_path


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish a DataFrame as Parquet and return a DataFrame that reads the written files."""
    with publishing(df.sparkSession, folder) as version_path:
        df.write.parquet(version_path)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_published(spark: SparkSession, folder: str, table: str = "") -> DataFrame:
    """Read the current version of a published table, or of the named table in a multi-table output."""
    return spark.read.parquet(f"{require_latest_version(spark, folder)}/{table}")
