"""Pack documents into fixed-length training sequences that each contain the same mixture of sources.

Each source is a queue of tokens, and deficit round-robin schedules the queues across sequences. Texts are
range-partitioned by queue order before tokenization, so a large source is spread over many tasks. Each queue's total,
weight and deficit are kept in a table joined to the documents, so the number of sources is unbounded. Token ids are
then grouped by band (a range of consecutive rounds), where one task concatenates the output of all queues in order.
"""

from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    rpad,
    spark_partition_id,
    struct,
    xxhash64,
)

from sigsift.functions.arrays import column_values
from sigsift.llm.round_robin import Queues, WeightedRoundRobin
from sigsift.llm.texts import (
    binary_array,
    column,
    flat_bytes,
    hash_to_unit_interval,
    chunk_slices,
    text_bytes,
)
from sigsift.llm.word_encoder import WordEncoder
from sigsift.operators.ordered import RANGE_COL, with_cumulative_sums, exclusive_cumsum
from sigsift.runtime import broadcast_if_small, map_batches, create_small_df, stored

# Approximate number of tokens a task packs at a time. Does not affect the result.
BAND_TOKENS = 1 << 18
BANDS_PER_RANGE = 1 << 12
# Each distinct word is looked up once per chunk, so larger chunks save more lookups.
ENCODING_SLAB_BYTES = 2 << 20
ID_TYPE = np.dtype("<u4")


@lru_cache(1)
def _get_encoder(definition: str) -> WordEncoder:
    """Return a per-worker encoder, so that its word cache is reused across tasks."""
    return WordEncoder(definition)


def _sort_into_queues(
    docs: DataFrame, doc_id: str, text: str, source: str, seed: int, copy: Column | None
) -> DataFrame:
    """Range-partition and sort documents by source and a seeded hash, adding the partition id as ``part``."""
    keyed_df = docs.select(
        column(doc_id).cast("long").alias("doc_id"),
        column(source).cast("string").alias("source"),
        text_bytes(text).alias("text"),
        xxhash64(
            lit(seed), column(doc_id), column(source), text_bytes(text), lit(copy)
        ).alias("draw"),
        # Exact duplicates can go in any order, so use the input partition id as a salt to spread them across tasks.
        spark_partition_id().alias("origin"),
    )
    sorted_df = keyed_df.repartitionByRange(
        "source", "draw", "origin"
    ).sortWithinPartitions("source", "draw")
    valid_text = make_valid_utf8(col("text").cast("string")).cast("binary")
    return sorted_df.select(
        "doc_id", "source", spark_partition_id().alias("part"), valid_text.alias("text")
    )


def _tokenize(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace texts with token ids, and add each document's token offset within its partition."""
    token_offset = 0
    for batch in batches:
        for chunk in chunk_slices(batch["text"], ENCODING_SLAB_BYTES):
            ids, offsets = _get_encoder(definition).encode(batch["text"][chunk], end_id)
            passthrough_cols = {
                name: batch[name][chunk] for name in ("doc_id", "source", "part")
            }
            new_cols = {
                "before": token_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": binary_array(ids, offsets),
            }
            yield pa.record_batch(passthrough_cols | new_cols)
            token_offset += offsets[-1]
            # Arrow would otherwise retain the memory of every chunk's hash tables for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def _summarize_queue_partitions(
    tokenized: DataFrame, weights: Mapping[str | None, float], packet: int, seed: int
) -> DataFrame:
    """Return one row per source and partition with its token count, queue offset (``place``) and queue-level values."""
    parts = tokenized.groupBy("source", "part").agg(
        F.sum("doc_tokens").alias("tokens"), F.min("before").alias("first")
    )
    source_window = Window.partitionBy("source")
    parts = parts.select(
        "*",
        exclusive_cumsum("tokens", source_window.orderBy("part")).alias("place"),
        F.sum("tokens").over(source_window).alias("total"),
        # Jitter the initial deficits. Otherwise low-weight queues would all emit in the same round and displace the
        # other sources from that round's sequences.
        (hash_to_unit_interval(xxhash64(lit(seed), "source")) * packet).alias(
            "deficit"
        ),
    )
    weight_rows = [
        (name if name is None else str(name), float(weight))
        for name, weight in weights.items()
    ]
    weights_df = create_small_df(
        tokenized.sparkSession, weight_rows, "name string, weight double"
    )
    return stored(parts.join(weights_df, col("source").eqNullSafe(col("name")), "left"))


def _assign_queue_weights(
    parts: DataFrame, fallback_weight: float, window: int, packet: int
) -> tuple[DataFrame, WeightedRoundRobin]:
    """Split ``fallback_weight`` among the unweighted queues by token count, and build the round-robin plan.

    Collects one row per configured weight to the driver.
    """
    token_totals = (
        parts.groupBy("name", "weight").agg(F.sum("tokens").alias("tokens")).collect()
    )
    unweighted_tokens = sum(row.tokens for row in token_totals if row.weight is None)
    groups = sorted((row.tokens, row.weight or fallback_weight) for row in token_totals)
    plan = WeightedRoundRobin(
        [total for total, _ in groups], [weight for _, weight in groups], window, packet
    )
    return (
        parts.withColumn(
            "weight",
            coalesce(
                "weight", col("total") / max(unweighted_tokens, 1) * fallback_weight
            ),
        ).drop("name"),
        plan,
    )


def _queues_from_batch(batch: pa.RecordBatch | pa.Table) -> Queues:
    return Queues(*(column_values(batch, name) for name in Queues._fields))


def _compute_band_sizes(
    plan: WeightedRoundRobin, rounds: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queues = _queues_from_batch(batch)
        offsets = column_values(batch, "place")
        token_counts = column_values(batch, "tokens")
        for chunk in np.split(
            np.arange(len(token_counts)),
            np.flatnonzero(np.diff(token_counts.cumsum() // BAND_TOKENS)) + 1,
        ):
            _, _, length, band = plan.split(
                queues.take(chunk), offsets[chunk], token_counts[chunk], rounds
            )
            yield pa.record_batch({"band": band, "tokens": length})


def _compute_band_offsets(
    parts: DataFrame, plan: WeightedRoundRobin, rounds: int
) -> DataFrame:
    """Return each band's start offset: the total number of tokens emitted by all queues before it."""
    band_sizes = map_batches(
        parts, partial(_compute_band_sizes, plan, rounds), "band long, tokens long"
    )
    band_sizes = band_sizes.groupBy("band").agg(F.sum("tokens").alias("tokens"))
    ranged_df = stored(
        band_sizes.withColumn(RANGE_COL, floor(col("band") / BANDS_PER_RANGE))
    )
    cumulative_df = with_cumulative_sums(ranged_df, [], "band", {"sent": "tokens"})
    return stored(cumulative_df.selectExpr("band", "sent - tokens AS band_start"))


def _split_into_bands(
    plan: WeightedRoundRobin,
    rounds: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    passthrough_cols = (
        "doc_id",
        "source",
        "doc_tokens",
        "queue_start",
        *Queues._fields,
    )
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["ids"])
    ):
        starts = column_values(rows, "queue_start")
        sizes = column_values(rows, "doc_tokens")
        doc_idx, start, length, band = plan.split(
            _queues_from_batch(rows), starts, sizes, rounds
        )
        ids = binary_array(
            flat_bytes(rows["ids"])[0].view(id_type), np.append(0, length.cumsum())
        )
        new_cols = {"start": start, "band": band, "ids": ids}
        yield pa.record_batch(
            {name: rows[name].take(doc_idx) for name in passthrough_cols} | new_cols
        )


def _split_band_into_pieces(
    plan: WeightedRoundRobin, id_type: np.dtype, band: pa.Table
) -> pa.Table:
    band = band.sort_by([("source", "ascending"), ("queue_start", "ascending")])
    id_bytes, offsets = flat_bytes(band["ids"].combine_chunks())
    start = column_values(band, "start")
    sizes = np.diff(offsets) // np.dtype(id_type).itemsize
    pieces = plan.cut(
        _queues_from_batch(band),
        column_values(band, "queue_start") + start,
        sizes,
        band["band_start"][0].as_py(),
    )
    return pa.table(
        {
            name: band[name].take(pieces.document)
            for name in ("doc_id", "source", "doc_tokens", "queue_start")
        }
        | {
            "start": start[pieces.document] + pieces.start,
            "length": pieces.length,
            "sequence_id": pieces.position // plan.window,
            "offset": pieces.position % plan.window,
            "ids": binary_array(
                id_bytes.view(id_type).astype(ID_TYPE),
                np.append(0, pieces.length.cumsum()),
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    *,
    end_id: int = 0,
    packet: int = 1,
    copy: Column | None = None,
    seed: int = 42,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``window`` tokens.

    Only the last sequence can be shorter. Each sequence mixes the sources in proportion to ``weights``; when a source
    is exhausted, its share is redistributed to the others. Every source has its own queue, however many there are.
    Unweighted sources split the smallest weight in proportion to their token counts, so the default mixture matches
    the whole corpus. Queues emit multiples of ``packet`` tokens, so a larger packet produces longer pieces but takes
    more sequences to reach the target mixture.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``queue_start`` (the document's offset in its
    queue), ``start`` and ``length`` within the document, ``sequence_id``, ``offset`` within the sequence, and ``ids``
    as little-endian unsigned 32-bit integers. The result does not depend on how the input is partitioned.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. Long texts span multiple
    sequences. A null source is treated as its own source, and rows with a null id are packed normally. Duplicate rows
    are all packed, each with a different ``queue_start``. They are adjacent in their queue unless ``copy`` gives each
    a distinct number, which spreads them across it. Other columns are ignored, and empty input produces no pieces.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    encoder = _get_encoder(definition)
    if not 1 <= packet <= window or not 0 <= end_id < encoder.n_ids:
        raise ValueError(
            "packet must lie between 1 and window, and end_id within the vocabulary"
        )
    weights = weights or {}
    if not all(0 < weight < np.inf for weight in weights.values()):
        raise ValueError("Expected positive, finite weights")

    tokenized = map_batches(
        _sort_into_queues(docs, doc_id, text, source, seed, copy),
        partial(_tokenize, definition, end_id),
        "doc_id long, source string, part int, before long, doc_tokens long, ids binary",
    )
    tokenized = stored(tokenized, compression="zstd")

    fallback_weight = float(min(weights.values(), default=1))
    parts, plan = _assign_queue_weights(
        _summarize_queue_partitions(tokenized, weights, packet, seed),
        fallback_weight,
        window,
        packet,
    )
    join_key = struct("source", "part").alias("key")
    joined_df = tokenized.select("*", join_key).join(
        broadcast_if_small(parts.select("*", join_key).drop("source", "part")), "key"
    )
    queue_start = (col("place") + col("before") - col("first")).alias("queue_start")

    rounds = max(1, BAND_TOKENS // window)
    id_type = encoder.id_type
    segments = map_batches(
        joined_df.select(
            "doc_id", "source", "doc_tokens", queue_start, *Queues._fields, "ids"
        ),
        partial(_split_into_bands, plan, rounds, id_type),
        "doc_id long, source string, doc_tokens long, queue_start long, "
        "total long, weight double, deficit double, start long, band long, ids binary",
    )
    bands = segments.join(
        broadcast_if_small(_compute_band_offsets(parts, plan, rounds)), "band"
    ).groupBy("band")
    return bands.applyInArrow(
        lambda band: _split_band_into_pieces(plan, id_type, band),
        "doc_id long, source string, doc_tokens long, queue_start long, "
        "start long, length long, sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and ``ids``, padded to ``window`` tokens.

    ``pieces`` must come from ``pack_documents`` with the same window and contain no duplicates, which bounds each
    group's size regardless of document length. Only the position, length and ``ids`` columns are read, and empty input
    produces no sequences.
    """
    sorted_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(sorted_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        window * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def unpack_token_ids(ids: str) -> Column:
    """Convert the binary token ids of pieces or sequences to an integer array, for trainers that expect lists."""

    @arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        id_bytes, offsets = flat_bytes(packed)
        return pa.ListArray.from_arrays(
            pa.array(offsets // ID_TYPE.itemsize, pa.int32()), id_bytes.view("<i4")
        )

    return unpack(column(ids))
