"""Audit how many documents each filter removes, for every possible filter order.

Documents are scanned once and counted by part and by a bitmask of the filters they fail. Which documents pass depends
only on the set of filters applied so far. The passing counts are therefore computed once per subset, enumerating the
subsets in Gray-code order to toggle one filter at a time. Each step of each order is the difference of two such counts.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from sigsift.functions.columns import quoted
from sigsift.llm.texts import column, unique_column_name
from sigsift.runtime import map_batches

# Eight filters already produce 322,560 output rows per part.
MAX_FILTERS = 8
ROWS_PER_BATCH = 1 << 16

_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def text_statistics(text: str = "text") -> Column:
    """Return a struct of document-level statistics for simple filters. Null is treated as the empty string.

    The fields are ``n_words`` and ``n_distinct_words`` (split on ASCII whitespace), ``n_code_points``, ``n_capitals``
    (A-Z) and the text's SHA-256 ``digest``.
    """
    value = coalesce(column(text), lit(""))
    words = regexp_extract_all(value, lit(r"[^\x20\x09-\x0D]+"), 0)
    statistics = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "n_code_points": length(value),
        "n_capitals": regexp_count(value, lit("[A-Z]")),
    }
    counts = (count.cast("long").alias(name) for name, count in statistics.items())
    return struct(*counts, unhex(sha2(value, 256)).alias("digest"))


def flag_duplicates(
    df: DataFrame, digest: str = "digest", doc_id: str = "doc_id"
) -> DataFrame:
    """Add ``is_copy``, which is true if a row with a smaller id has the same digest. Scans the input twice.

    Rows tied for the smallest id are not flagged, nor are rows with a null id or digest. The join key includes the id,
    so heavily duplicated texts do not skew the join. An existing ``is_copy`` column is overwritten.
    """
    first_col = unique_column_name(df, "_first")
    key = struct(column(digest).alias("digest"), column(doc_id).alias("id"))
    min_ids = df.groupBy(key["digest"].alias("digest")).agg(
        F.min(key["id"]).alias("id")
    )
    joined = df.join(
        min_ids.select(struct("digest", "id").alias(first_col)),
        key == col(first_col),
        "left",
    )
    has_key = column(doc_id).isNotNull() & column(digest).isNotNull()
    return joined.withColumn("is_copy", has_key & col(first_col).isNull()).drop(
        first_col
    )


def count_passing_by_subset(counts: np.ndarray) -> np.ndarray:
    """Convert counts indexed by failure bitmask (axis 0) into passing counts indexed by active-filter bitmask."""
    masks = np.arange(len(counts))
    active_failures = np.zeros(len(counts), int)
    subset_counts = np.empty_like(counts)
    passing = counts.sum(axis=0)
    active_mask = 0
    subset_counts[active_mask] = passing
    for i in range(1, len(counts)):
        toggled_bit = i & -i
        active_mask ^= toggled_bit
        failing = (masks & toggled_bit) > 0
        if active_mask & toggled_bit:
            passing -= counts[failing & (active_failures == 0)].sum(axis=0)
            active_failures += failing
        else:
            active_failures -= failing
            passing += counts[failing & (active_failures == 0)].sum(axis=0)
        subset_counts[active_mask] = passing
    return subset_counts


def _compute_step_metrics(
    subset_counts: np.ndarray, orders: np.ndarray
) -> list[np.ndarray]:
    """Compute counts, losses and Shapley sums, each (orders, steps, parts), from (subsets, parts, measures) counts."""
    step_bit = 1 << orders
    applied_mask = step_bit.cumsum(axis=1)
    full_mask = len(subset_counts) - 1
    doc_counts = subset_counts[..., 0]
    removed, *losses = np.moveaxis(
        subset_counts[applied_mask - step_bit] - subset_counts[applied_mask], -1, 0
    )
    redundant = doc_counts[0] - doc_counts[step_bit] - removed
    unique_fails = doc_counts[full_mask - step_bit] - doc_counts[full_mask]
    shapley = np.array(
        [
            removed[orders == filter_idx].sum(axis=0)
            for filter_idx in range(orders.shape[1])
        ]
    )
    return [
        doc_counts[applied_mask],
        removed,
        redundant,
        unique_fails,
        *losses,
        shapley[orders],
    ]


def _audit_groups(
    names: Sequence[str],
    separator: str,
    columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    orders = np.array(list(permutations(range(len(names)))))
    labels = pa.array([separator.join(order) for order in permutations(names)])
    chunk_size = ROWS_PER_BATCH // orders.size + 1
    for parts in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, batch.num_rows, chunk_size)
    ):
        mask, *measures = (
            field.to_numpy() for field in parts["cells"].flatten().flatten()
        )
        counts = np.zeros((1 << len(names), parts.num_rows, len(measures)), np.int64)
        counts[
            mask, np.arange(parts.num_rows).repeat(parts["cells"].value_lengths())
        ] = np.transpose(measures)
        order_idx, step_idx, part_idx = np.indices(
            (*orders.shape, parts.num_rows), np.int32
        ).reshape(3, -1)
        keys = [parts["part"].take(part_idx), labels.take(order_idx), step_idx + 1]
        metrics = [
            metric.ravel()
            for metric in _compute_step_metrics(count_passing_by_subset(counts), orders)
        ]
        yield pa.record_batch(
            [*keys, *metrics, pa.array(names).take(orders[order_idx, step_idx])],
            columns,
        )


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column | str = "source",
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, for every permutation of the filters.

    ``failures`` maps each filter name to the condition under which a document fails it, and ``separator`` joins the
    names in ``filter_order``. Each row counts the part's documents that are ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its ``filter`` but were removed earlier) and ``unique_fails`` (fail only this filter). Each
    entry in ``losses`` adds a column counting the removed documents that meet its condition. ``shapley`` is the number
    of documents the filter removes, summed over all orders.

    A null condition is treated as false, and a null part as the empty string. All rows are counted, including
    duplicates. Columns that no condition references are ignored, and empty input gives no rows.
    """
    if not 1 <= len(failures) <= MAX_FILTERS:
        raise ValueError(f"Expected 1 to {MAX_FILTERS} filters")
    losses, part = losses or {}, column(part) if isinstance(part, str) else part
    mask = sum(
        when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(failures.values())
    )
    measures = {
        f"measure_{i}": condition
        for i, condition in enumerate([lit(True), *losses.values()])
    }
    parts = (
        docs.groupBy(
            coalesce(part.cast("string"), lit("")).alias("part"), mask.alias("mask")
        )
        .agg(*(count_if(condition).alias(name) for name, condition in measures.items()))
        .groupBy("part")
        .agg(collect_list(struct("mask", *measures)).alias("cells"))
    )
    types = {"part": "string", "filter_order": "string", "step": "int"}
    types |= dict.fromkeys([*_COUNT_COLUMNS, *losses, "shapley"], "long") | {
        "filter": "string"
    }
    schema = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())
    return map_batches(
        parts, partial(_audit_groups, list(failures), separator, list(types)), schema
    )
