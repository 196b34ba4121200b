"""Read folders of CSV exports as numbered lines, and write numbered lines back as exports.

An export is either a single file or a partitioned folder of consecutive chunks, ``export=NAME/first_line=N/``, which
lets multiple tasks write a large export. Files of any size are read in splits, and line numbers are derived from the
line counts of the preceding splits.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    url_decode,
    url_encode,
    when,
)

from sigsift.operators.ordered import exclusive_cumsum
from sigsift.runtime import (
    broadcast_if_small,
    create_small_df,
    stored,
    with_fixed_splits,
)
from sigsift.sources import files

LINES_PER_PIECE = 1_000_000

_PIECE = r"^(.*/export=([^/]*))/first_line=(\d+)/[^/]+$"


class Exports(NamedTuple):
    """``lines`` has ``file_name``, ``line_no`` and ``line_text``; ``headers`` has only the first line of each file."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> "Exports":
        return cls(
            lines_df, lines_df.filter("line_no = 1").select("file_name", "line_text")
        )


def write_exports(lines_df: DataFrame, folder: str) -> None:
    """Write numbered lines to a new folder as their original CSV exports, filling numbering gaps with blank lines."""
    chunk_window = Window.partitionBy("export", "first_line").orderBy("line_no")
    line_no = col("line_no")
    gap = line_no - coalesce(lag(line_no).over(chunk_window) + 1, "first_line")
    (
        lines_df.withColumn("export", url_encode("file_name"))
        .withColumn("first_line", line_no - (line_no - 1) % LINES_PER_PIECE)
        .withColumn("value", concat(repeat(lit("\n"), gap.cast("int")), "line_text"))
        .sortWithinPartitions("export", "first_line", "line_no")
        .select("export", "first_line", "value")
        .write.partitionBy("export", "first_line")
        .text(folder, lineSep="\n")
    )


def export_started_by(path: str) -> str | None:
    """Return the path of the export that starts with this file, or None if the file is a later chunk."""
    chunk_match = re.match(_PIECE, path)
    if not chunk_match:
        return path
    return chunk_match[1] if chunk_match[3] == "1" else None


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def read_exports(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> Exports:
    """Read one CSV file, all exports in a folder, or ``only`` those at the given paths within it.

    A single-file export is named by its path relative to the folder, and an empty file gets an empty header. One scan
    counts the lines and extracts the headers; a second runs when the caller evaluates ``lines``.
    """
    paths = [files.escape_glob(path) for path in only or [folder]]
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    scan_df = text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    raw_df = with_fixed_splits(scan_df)
    path = _percent_decode(col("path"))
    is_chunk = path.rlike(_PIECE)
    depth = len(re.split("/+", files.qualified(spark, folder))) - files.is_file(
        spark, folder
    )
    file_name = when(
        is_chunk, url_decode(_percent_decode(regexp_extract(path, _PIECE, 2)))
    ).otherwise(regexp_replace(path, f"^([^/]*/+){{{depth}}}", ""))
    first_line = when(is_chunk, regexp_extract(path, _PIECE, 3).cast("long")).otherwise(
        1
    )
    # Including collect_set makes Spark find each split's first line with hash aggregation instead of sorting the lines.
    split_stats_df = raw_df.groupBy("path", col("split").alias("key")).agg(
        collect_set("split")[0].alias("split"),
        count("*").alias("n_lines"),
        F.min("serial").alias("first_serial"),
        min_by("line_text", "serial").alias("first_text"),
    )
    # Spark skips empty files, so add an empty placeholder split for every input file. Placeholders sort last.
    placeholders_df = create_small_df(
        spark, zip(text_df.inputFiles()), "path string"
    ).withColumn("first_text", lit(""))
    split_window = Window.partitionBy("file_name", "first_line").orderBy(
        asc_nulls_last("split")
    )
    splits_df = stored(
        split_stats_df.unionByName(placeholders_df, allowMissingColumns=True)
        .withColumns({"file_name": file_name, "first_line": first_line})
        .withColumn(
            "start", col("first_line") + exclusive_cumsum("n_lines", split_window)
        )
        .withColumns(
            {
                "offset": expr("start - first_serial"),
                "header": expr("IF(start = 1, first_text, NULL)"),
            }
        )
        .select("path", "split", "file_name", "offset", "header")
    )
    lines_df = raw_df.join(
        broadcast_if_small(splits_df.filter("split IS NOT NULL").drop("header")),
        ["path", "split"],
    )
    return Exports(
        lines_df.selectExpr("file_name", "serial + offset AS line_no", "line_text"),
        splits_df.filter("header IS NOT NULL").selectExpr(
            "file_name", "header AS line_text"
        ),
    )
