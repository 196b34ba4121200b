"""Shared helpers for text operators: processing UTF-8 bytes in bounded chunks and avoiding column name collisions."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, shiftrightunsigned
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sigsift.functions.columns import quoted
from sigsift.runtime import ship_package

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 13


def column(name: str) -> Column:
    """Return the column with this literal name, quoting any special characters."""
    return col(quoted(name))


def text_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column(name).cast("binary"), lit(b""))


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1)."""
    return (shiftrightunsigned(hash_col, 12) + 0.5) / 2.0**52


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data buffer and its value offsets, including the end offset."""
    _, offsets_buffer, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the slices of a numeric array between consecutive offsets."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split a binary array into chunks of about ``size`` bytes. A larger value gets its own chunk."""
    _, offsets = flat_bytes(values)
    start = 0
    while start < len(values):
        end = int(
            np.clip(
                offsets.searchsorted(offsets[start] + size, "right") - 1,
                start + 1,
                start + CHUNK_ROWS,
            )
        )
        yield slice(start, end)
        start = end


def text_metrics_struct(
    spark: SparkSession, text: str, metrics_fn: Callable[[pa.Array], tuple], fields: str
) -> Column:
    """Build a struct column of ``fields`` using ``metrics_fn``, which maps a chunk of texts to one array per field."""
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def compute_chunk_metrics(texts: pa.Array) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(metrics_fn(texts), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def compute_text_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_chunk_metrics(texts[chunk]) for chunk in chunk_slices(texts)]
        )

    ship_package(spark)
    return arrow_udf(compute_text_metrics, schema)(text_bytes(text))


def with_text_metrics(
    docs: DataFrame, text: str, metrics_fn: Callable[[pa.Array], tuple], fields: str
) -> DataFrame:
    """Add or replace a column for each field of ``text_metrics_struct``. Only the text column leaves the JVM."""
    metrics_col = unique_column_name(docs, "_measures")
    with_metrics = docs.withColumn(
        metrics_col, text_metrics_struct(docs.sparkSession, text, metrics_fn, fields)
    )
    field_names = with_metrics.schema[metrics_col].dataType.names
    return with_metrics.withColumns(
        {name: col(metrics_col)[name] for name in field_names}
    ).drop(metrics_col)
