"""Skew-aware exact deduplication with a separate path for heavy hitters, using only DataFrame operations.

Misra-Gries summaries find candidate heavy hitters, and an exact count verifies them and selects the row to keep for
each (the winner). The winners are broadcast, so duplicates of a frequent text are resolved map-side. Only the remaining
digests are shuffled, and none of them accounts for more than ``1 / (counters + 1)`` of the rows.
"""

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    octet_length,
    pmod,
    row_number,
    sha2,
    struct,
    translate,
    when,
    xxhash64,
)

from sigsift.llm.texts import column, unique_column_name
from sigsift.runtime import MAX_BROADCAST_ROWS, get_shuffle_partitions, stored

COUNTERS = 4096
# Number of full summaries (or the equivalent number of rows) merged into one at each level of the merge tree.
FAN_IN = 64


def text_digest(text: str) -> Column:
    """Return the hex SHA-256 digest of a text with A-Z lower-cased. Null is treated as the empty string."""
    value = coalesce(column(text), lit(""))
    translated = translate(value, string.ascii_uppercase, string.ascii_lowercase)
    # For pure ASCII, lower is equivalent to translate and much faster.
    return sha2(
        when(octet_length(value) == length(value), lower(value)).otherwise(translated),
        256,
    )


def _merge_summaries(
    summaries: DataFrame, n_summaries: int, counters: int
) -> DataFrame:
    """Merge into at most ``n_summaries`` summaries: sum the counters, then subtract the (``counters`` + 1)th largest."""
    regrouped = summaries.withColumn(
        "summary", pmod(xxhash64("summary"), lit(n_summaries))
    )
    summed = (
        regrouped.repartition("summary")
        .groupBy("summary", "digest")
        .agg(F.sum("counter").alias("counter"))
    )
    rank_window = Window.partitionBy("summary").orderBy(desc("counter"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(
        nth_value("counter", counters + 1).over(unbounded_window), lit(0)
    )
    return summed.withColumn("counter", col("counter") - decrement).filter(
        "counter > 0"
    )


def misra_gries(digests: DataFrame, n_rows: int, counters: int = COUNTERS) -> DataFrame:
    """Summarize rows of ``digest`` and a unique ``row`` id as at most ``counters`` (``digest``, ``counter``) pairs.

    A counter underestimates its digest's count by at most ``n_rows / (counters + 1)``, so every digest more frequent
    than that is included. Each row starts as its own summary, and summaries are merged in a tree (Agarwal et al. 2012).
    They are partitioned by row id rather than by digest, so skewed digests do not cause skewed tasks.
    """
    summaries = digests.select(
        col("row").alias("summary"), "digest", lit(1).alias("counter")
    )
    n_summaries = max(
        math.ceil(n_rows / (FAN_IN * counters)),
        get_shuffle_partitions(digests.sparkSession),
    )
    while n_summaries > 1:
        summaries = _merge_summaries(summaries, n_summaries, counters)
        n_summaries = math.ceil(min(n_summaries, n_rows / counters) / FAN_IN)
    return _merge_summaries(summaries, 1, counters).select("digest", "counter")


def _build_digest_table(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Build the narrow table used for all counting. It is materialized so that row ids are stable across retries."""
    columns = {
        "doc_id": column(doc_id),
        "digest": text_digest(text),
        "row": monotonically_increasing_id(),
    }
    return stored(docs.select(*(value.alias(name) for name, value in columns.items())))


def _resolve_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return each heavy hitter's ``winner`` and exact ``group_size`` for broadcast, in at most ``counters`` rows."""
    if not 1 <= counters <= MAX_BROADCAST_ROWS:
        raise ValueError(f"counters must lie between 1 and {MAX_BROADCAST_ROWS:,}")
    n_rows = digests.count()
    candidates = broadcast(stored(misra_gries(digests, n_rows, counters)))
    verified = (
        digests.join(candidates, "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.max(struct("doc_id", "row")).alias("winner"),
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > max(1, n_rows // (counters + 1)))
    )
    return broadcast(stored(verified))


def find_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    counters: int = COUNTERS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts of any length are duplicates if they are identical after lower-casing A-Z; null equals the empty string. Each
    group keeps the row with the largest id, with null ids ranked lowest. Identical rows all count toward
    ``group_size``, and exactly one row per group is ``kept``. Other columns are ignored, and empty input gives no rows.
    """
    digests = _build_digest_table(docs, doc_id, text)
    heavy_hitters = _resolve_heavy_hitters(digests, counters)
    digest_window = Window.partitionBy("digest")
    long_tail = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.max(struct("doc_id", "row")).over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(long_tail)
        .selectExpr(
            "doc_id",
            "winner.doc_id AS keep_id",
            "group_size",
            "row = winner.row AS kept",
            "digest AS text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    counters: int = COUNTERS,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all input columns regardless of their names.

    Duplicates of heavy hitters are filtered out map-side, so their texts are never shuffled.
    """
    digest_col, heavy_col, rank_col = (
        unique_column_name(docs, name) for name in ("_digest", "_heavy", "_place")
    )
    heavy_hitters = _resolve_heavy_hitters(
        _build_digest_table(docs, doc_id, text), counters
    )
    heavy_hitters = heavy_hitters.select(
        struct("digest", "winner.doc_id").alias(heavy_col)
    )
    is_duplicate = (col(digest_col) == col(heavy_col)["digest"]) & ~column(
        doc_id
    ).eqNullSafe(col(heavy_col)["doc_id"])
    remaining = (
        docs.withColumn(digest_col, text_digest(text))
        .join(heavy_hitters, is_duplicate, "left")
        .filter(col(heavy_col).isNull())
    )
    rank_window = Window.partitionBy(digest_col).orderBy(
        column(doc_id).desc_nulls_last(), column(text)
    )
    ranked = remaining.withColumn(rank_col, row_number().over(rank_window))
    return ranked.filter(col(rank_col) == 1).drop(digest_col, heavy_col, rank_col)
