"""Import CSV exports into a single typed event table, and infer column types for files with an unknown schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    expr,
    get,
    posexplode,
    size,
    transform,
    when,
)

from sigsift.functions import csv_fields
from sigsift.functions.columns import array_literal, quoted, signal_label
from sigsift.runtime import broadcast_if_small
from sigsift.schema import EVENT_ID, EVENT_TYPE, FEATURES
from sigsift.sources import files
from sigsift.sources.export_folder import Exports, read_exports

# Header names of the event ID and event type columns in the CSV exports.
ID_HEADER = "index"
TYPE_HEADER = "type"

_BAD_HEADER = "bad_header"
_FILE_REPORT_SCHEMA = "file_name string, header_ok boolean, n_accepted long, n_rejected long, n_signal long, reason string"


def _parse_header_names(exports: Exports) -> DataFrame:
    headers_df = exports.headers.withColumn(
        "content", csv_fields.clean_line("line_text")
    )
    return headers_df.select(
        "file_name", "line_text", csv_fields.split_fields(col("content")).alias("names")
    )


def _split_data_lines(exports: Exports, layouts_df: DataFrame) -> DataFrame:
    """Join non-blank data lines to their file's layout and split them into ``fields`` (null if a quote is unclosed)."""
    content = col("content")
    fields = when(
        ~csv_fields.has_unclosed_quote(content), csv_fields.split_fields(content)
    )
    return (
        exports.lines.filter("line_no > 1")
        .withColumn("content", csv_fields.clean_line("line_text"))
        .filter(content != "")
        .join(broadcast_if_small(layouts_df), "file_name")
        .withColumn("fields", fields)
    )


def resolve_header_positions(
    exports: Exports, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the zero-based positions of the ID, type and feature columns in each file, or -1 if absent.

    If a header name is duplicated, its first occurrence is used.
    """

    def find_position(name):
        return (array_position("names", name) - 1).cast("int")

    return (
        _parse_header_names(exports)
        .select(
            "file_name",
            "line_text",
            size("names").alias("n_fields"),
            find_position(ID_HEADER).alias("id_place"),
            find_position(TYPE_HEADER).alias("type_place"),
            transform(array_literal(features, "string"), find_position).alias(
                "feature_places"
            ),
        )
        .withColumn("header_ok", expr("id_place >= 0 AND type_place >= 0"))
    )


def parse_lines(exports: Exports, features: Sequence[str] = FEATURES) -> DataFrame:
    """Parse each data line into a row: event columns if accepted, or a ``reason`` and the raw text if rejected."""
    type_text = get("fields", "type_place")
    rejection_reason = (
        when(~col("header_ok"), "rejected_file")
        .when(col("fields").isNull(), "open_quote")
        .when(size("fields") != col("n_fields"), "field_count")
        .when(col(EVENT_ID).isNull(), "bad_index")
        .when(col(EVENT_TYPE).isNull() & ~csv_fields.is_missing(type_text), "bad_type")
        .when(~csv_fields.all_numbers_or_missing(col("texts")), "bad_feature")
    )
    feature_values = transform(
        "texts",
        lambda text: when(~csv_fields.is_missing(text), text.try_cast("double")),
    )
    return (
        _split_data_lines(
            exports, resolve_header_positions(exports, features).drop("line_text")
        )
        .withColumns(
            {
                EVENT_ID: csv_fields.as_integer(get("fields", "id_place"), "bigint"),
                EVENT_TYPE: csv_fields.as_integer(type_text, "int"),
                "texts": transform(
                    "feature_places", lambda position: get("fields", position)
                ),
            }
        )
        .withColumn("reason", rejection_reason)
        .withColumn("numbers", when(col("reason").isNull(), feature_values))
        .selectExpr(
            "file_name",
            "line_no",
            EVENT_ID,
            *(
                f"numbers[{index}] AS {quoted(name)}"
                for index, name in enumerate(features)
            ),
            EVENT_TYPE,
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
        )
    )


class Imported(NamedTuple):
    """Import result: accepted ``events``, a ``quarantine`` of rejected headers and lines, and a ``files`` report."""

    events: DataFrame
    quarantine: DataFrame
    files: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        import_dirs: Sequence[str],
        features: Sequence[str] = FEATURES,
    ) -> "Imported":
        """Read the union of the imports that ``write_import`` wrote to ``import_dirs``."""
        lines_df = _read_parsed_lines(spark, import_dirs, features)
        report_df = spark.read.schema(_FILE_REPORT_SCHEMA).parquet(
            *(f"{import_dir}/files" for import_dir in import_dirs)
        )
        return cls(
            lines_df.filter("reason IS NULL").drop("reason", "line_text"),
            lines_df.filter("reason IS NOT NULL").select(
                "file_name", "line_no", "reason", "line_text"
            ),
            report_df,
        )


def _read_parsed_lines(
    spark: SparkSession, import_dirs: Sequence[str], features: Sequence[str]
) -> DataFrame:
    features_ddl = "".join(f"{quoted(name)} double, " for name in features)
    event_ddl = f"{EVENT_ID} long, {features_ddl}{EVENT_TYPE} int"
    schema = (
        f"file_name string, line_no long, {event_ddl}, reason string, line_text string"
    )
    return spark.read.schema(schema).parquet(
        *(f"{import_dir}/lines" for import_dir in import_dirs), recursiveFileLookup=True
    )


def write_import(
    exports: Exports, output_dir: str, features: Sequence[str] = FEATURES
) -> None:
    """Parse exports once into a new directory: ``lines/status=accepted``, ``lines/status=rejected`` and ``files``."""
    is_accepted = col("reason").isNull()
    headers_df = resolve_header_positions(exports, features).withColumn(
        "reason", when(~col("header_ok"), _BAD_HEADER)
    )
    bad_headers_df = headers_df.filter(~is_accepted).selectExpr(
        "file_name", "1L AS line_no", "reason", "line_text"
    )
    parsed_df = (
        parse_lines(exports, features)
        .unionByName(bad_headers_df, allowMissingColumns=True)
        .withColumn("line_text", csv_fields.strip_bom_and_cr("line_text"))
        .withColumn("status", when(is_accepted, "accepted").otherwise("rejected"))
    )
    parsed_df.write.partitionBy("status").parquet(f"{output_dir}/lines")
    counts_df = (
        _read_parsed_lines(parsed_df.sparkSession, [output_dir], features)
        .groupBy("file_name")
        .agg(
            count_if(is_accepted).alias("n_accepted"),
            count_if(col("reason") != _BAD_HEADER).alias("n_rejected"),
            count_if(is_accepted & (signal_label() == 1)).alias("n_signal"),
        )
    )
    report_df = headers_df.join(counts_df, "file_name", "left").fillna(0)
    report_df.select(
        "file_name", "header_ok", *counts_df.columns[1:], "reason"
    ).write.parquet(f"{output_dir}/files")


def import_csv(
    spark: SparkSession, source: str, out: str, features: Sequence[str] = FEATURES
) -> Imported:
    """Import a CSV file or a directory of exports and publish the result to ``out``, replacing any previous version."""
    with files.publishing(spark, out) as version_dir:
        write_import(read_exports(spark, source), version_dir, features)
    return Imported.read(spark, [version_dir], features)


def infer_column_types(exports: Exports) -> DataFrame:
    """Return the name, inferred type (bigint, double or string), row count and missing count per file and column.

    Lines with an unclosed quote or a different field count than the header are ignored.
    """
    headers_df = _parse_header_names(exports)
    field = col("field")
    # Rank each field by the narrowest type that can hold it, then widen the column to the highest rank.
    type_names = ("bigint", "double", "string")
    type_rank = (
        when(csv_fields.is_missing(field), 1)
        .when(~csv_fields.is_number(field), 2)
        .otherwise(csv_fields.as_integer(field, "bigint").isNull().cast("int"))
    )
    column_stats_df = (
        _split_data_lines(
            exports, headers_df.select("file_name", size("names").alias("n_fields"))
        )
        .select(
            "file_name",
            expr(
                "posexplode(IF(size(fields) = n_fields, fields, NULL)) AS (place, field)"
            ),
        )
        .groupBy("file_name", "place")
        .agg(
            count("*").alias("n_rows"),
            count_if(csv_fields.is_missing(field)).alias("n_missing"),
            F.max(type_rank).alias("width"),
        )
    )
    return (
        headers_df.select("file_name", posexplode("names").alias("place", "name"))
        .join(column_stats_df, ["file_name", "place"], "left")
        .fillna({"n_rows": 0, "n_missing": 0, "width": type_names.index("string")})
        .select(
            "file_name",
            (col("place") + 1).alias("column_no"),
            expr("IF(name = '', concat('Unnamed: ', place), name)").alias(
                "column_name"
            ),
            array_literal(type_names, "string")[col("width")].alias("column_type"),
            "n_rows",
            "n_missing",
        )
    )
