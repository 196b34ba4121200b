"""Benchmark decontamination: find and remove passages of benchmark items in training texts.

Each task splits its texts into bounded-size shards and builds a word-level FM-index per shard. Benchmark windows (word
n-grams) are matched by backward search, their occurrences are located, and overlapping or adjacent matches are merged
into spans. No text is shuffled, and frequent passages or heavily duplicated texts cost no more than their word count.
The benchmark is broadcast in bounded-size blocks, with one scan of the texts per block.

Building the indexes dominates the runtime. ``index_corpus`` returns them as a table, which
``find_contamination_in_index`` can query for later benchmarks without reading the texts.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_union,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    explode,
    inline,
    lit,
    octet_length,
    shiftright,
    sort_array,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from sigsift.functions.arrays import expand_counts
from sigsift.llm.fm_index import INDEX_FIELDS, FmIndex
from sigsift.llm.texts import (
    binary_array,
    column,
    flat_bytes,
    chunk_slices,
    text_bytes,
    unique_column_name,
)
from sigsift.operators.ordered import RANGE_COL, with_cumulative_sums
from sigsift.runtime import map_batches, ship_package, stored

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_SPANS = "array<struct<start: long, end: long>>"
_FINDINGS = f"struct<n_words: long, spans: {_SPANS}, items: array<string>>"
_SHARD = (
    f"struct<vocabulary: array<binary>, n_words: array<long>, index: {INDEX_FIELDS}>"
)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts into one flat array of words with A-Z lower-cased, and return it with each text's word count."""
    data, offsets = flat_bytes(texts)
    is_letter = (data | 0x20) - ord("a") < 26
    in_word = is_letter | (data - ord("0") < 10) | (data >= 0x80)
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = (data | is_letter.view(np.uint8) << 5)[in_word]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words.dictionary_encode(), np.diff(
        np.flatnonzero(is_word_start).searchsorted(offsets)
    )


class _Shard(NamedTuple):
    """An FM-index over a batch of texts, with words encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    n_words: np.ndarray
    index: FmIndex

    @classmethod
    def of(cls, texts: pa.Array) -> "_Shard":
        words, n_words = _words(texts)
        # Terminate each text with a unique sentinel so that no match crosses a text boundary.
        sentinels = np.arange(len(texts), dtype=np.int32) + len(words.dictionary)
        symbols = np.insert(words.indices.to_numpy(), n_words.cumsum(), sentinels)
        return cls(words.dictionary, n_words, FmIndex.of(symbols))

    @classmethod
    def read(cls, row: pa.StructScalar) -> "_Shard":
        return cls(
            row["vocabulary"].values,
            row["n_words"].values.to_numpy(),
            FmIndex(**row["index"].as_py()),
        )

    def fields(self) -> dict:
        return {
            "vocabulary": self.vocabulary.to_pylist(),
            "n_words": self.n_words,
            "index": self.index.fields(),
        }


class _Windows(NamedTuple):
    """A benchmark block: its ``words`` as indices into ``vocabulary``, and each window's start, length and item."""

    vocabulary: pa.Array
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, size: int) -> "_Windows":
        words, n_words = _words(items["text"].combine_chunks())
        item_idx, offset = expand_counts(np.maximum(n_words - size + 1, n_words > 0))
        window_fields = (
            (n_words.cumsum() - n_words)[item_idx] + offset,
            np.minimum(n_words, size)[item_idx],
            item_idx,
        )
        int32_fields = (field.astype(np.int32) for field in window_fields)
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            *int32_fields,
            items["id"].combine_chunks(),
        )

    def search(
        self, index: FmIndex, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows that occur in a shard, with each one's suffix array range ``[low, high)`` and length."""
        symbols = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .take(self.words)
        )
        oov_cumsum = np.append(0, np.cumsum(symbols < 0))
        candidates = np.flatnonzero(
            oov_cumsum[self.start] == oov_cumsum[self.start + self.length]
        )
        low, high = index.search(
            symbols, self.start[candidates], self.length[candidates]
        )
        return (
            candidates[low < high],
            np.column_stack([low, high, self.length[candidates]])[low < high],
        )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _group_into_lists(
    list_idx: np.ndarray, n_lists: int, values: pa.Array
) -> pa.ListArray:
    """Group values into lists by ``list_idx``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        list_idx.searchsorted(np.arange(n_lists + 1)).astype(np.int32), values
    )


def _distinct_text_item_pairs(
    text: np.ndarray, phrase: np.ndarray, phrase_items: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, item) pairs of the matches. Deduplicates per text, as many items may share a phrase."""
    text, phrase = np.divmod(np.unique(text << 32 | phrase), 1 << 32)
    unique_texts, group_starts = np.unique(text, return_index=True)
    item_groups = [
        pc.unique(phrase_items.take(group).flatten()).to_numpy()
        for group in np.split(phrase, group_starts)
    ]
    return unique_texts.repeat(
        [len(group) for group in item_groups[1:]]
    ), np.concatenate(item_groups)


def _search_shard(
    windows: _Windows, shard: _Shard, earlier: pa.ListArray
) -> pa.StructArray:
    """Return a ``_FINDINGS`` struct for each text in a shard, merging the new spans with the ``earlier`` ones."""
    vocabulary, n_words, index = shard
    text_starts = (n_words + 1).cumsum() - n_words - 1

    window_idx, ranges = windows.search(index, vocabulary)
    phrases, window_to_phrase = np.unique(ranges, axis=0, return_inverse=True)
    phrase_idx, positions = index.locate(phrases[:, 0], phrases[:, 1])
    order = window_to_phrase.argsort()
    phrase_items = _group_into_lists(
        window_to_phrase[order], len(phrases), pa.array(windows.item[window_idx[order]])
    )
    text_idx, item_idx = _distinct_text_item_pairs(
        text_starts.searchsorted(positions, "right") - 1, phrase_idx, phrase_items
    )

    prev_spans = [
        bounds.to_numpy() + text_starts.repeat(earlier.value_lengths())
        for bounds in earlier.flatten().flatten()
    ]
    starts, ends = _merge_spans(
        np.append(positions, prev_spans[0]),
        np.append(positions + phrases[phrase_idx, 2], prev_spans[1]),
    )
    span_to_text = text_starts.searchsorted(starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - text_starts[span_to_text], ends - text_starts[span_to_text]],
        ["start", "end"],
    )
    fields = [
        n_words,
        _group_into_lists(span_to_text, len(n_words), spans),
        _group_into_lists(text_idx, len(n_words), windows.item_ids.take(item_idx)),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "spans", "items"])


def _pieces(text: bytes, size: int, overlap: int) -> Iterator[tuple[bytes, int]]:
    """Split a text at word boundaries about every ``size`` bytes. Yield each chunk and its overlap in words."""
    start = 0
    while start < len(text):
        boundary_word = _WORD.match(text, start + size)
        end = boundary_word.end() if boundary_word else start + size
        overlap_words = [
            word.group() for word in islice(_WORD.finditer(text, end), overlap)
        ]
        yield b" ".join([text[start:end], *overlap_words]), len(overlap_words)
        start = (
            next_word.start() if (next_word := _WORD.search(text, end)) else len(text)
        )


def _search_texts(
    windows: _Windows, shard_bytes: int, texts: pa.Array, earlier: pa.ListArray
) -> pa.StructArray:
    """Index and search a batch of texts. A single text larger than a shard is searched in overlapping chunks."""
    if len(texts) > 1 or texts[0].as_buffer().size <= shard_bytes:
        return _search_shard(windows, _Shard.of(texts), earlier)
    n_words = 0
    items = set()
    spans = [np.array(earlier.flatten().flatten(), np.int64)]
    for chunk, n_overlap in _pieces(
        texts[0].as_py(), shard_bytes, int(windows.length.max(initial=1)) - 1
    ):
        matches = _search_shard(
            windows, _Shard.of(pa.array([chunk])), pa.array([[]], earlier.type)
        )
        spans.append(
            np.array(matches.field("spans").flatten().flatten(), np.int64) + n_words
        )
        items.update(matches[0]["items"].as_py())
        n_words += matches[0]["n_words"].as_py() - n_overlap
    return pa.array(
        [(n_words, list(zip(*_merge_spans(*np.hstack(spans)))), sorted(items))],
        matches.type,
    )


def _findings(
    windows: Broadcast, shard_bytes: int, text: str, earlier_spans: Column
) -> Column:
    @arrow_udf(_FINDINGS)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        search_chunk = partial(_search_texts, windows.value, shard_bytes)
        return pa.concat_arrays(
            [
                search_chunk(texts[chunk], earlier[chunk])
                for chunk in chunk_slices(texts, shard_bytes)
            ]
        )

    # Prevent the optimizer from duplicating the UDF call into filters, which would index every text twice.
    return search.asNondeterministic()(text_bytes(text), earlier_spans)


def _item_id_as_string(item_id: str) -> Column:
    return coalesce(column(item_id).cast("string"), lit(""))


def _iter_benchmark_blocks(
    benchmark: DataFrame, item_id: str, text: str
) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks, each exceeding ``BLOCK_BYTES`` by at most one item."""
    items = benchmark.select(
        _item_id_as_string(item_id).alias("id"), text_bytes(text).alias("text")
    ).distinct()
    items = items.withColumn(
        "size", octet_length("id").cast("long") + octet_length("text") + 8
    )
    total_bytes = items.agg(F.sum("size")).collect()[0][0] or 0
    if total_bytes <= BLOCK_BYTES:
        yield items.toArrow()
        return
    bucketed = items.withColumn(RANGE_COL, shiftright(xxhash64("id", "text"), 54))
    blocks = with_cumulative_sums(bucketed, [], "id", {"upto": "size"}).selectExpr(
        "*", f"upto DIV {BLOCK_BYTES} AS block"
    )
    blocks = stored(
        blocks.select("id", "text", "block").repartition("block"), partitionBy="block"
    )
    for block_id in range(total_bytes // BLOCK_BYTES + 1):
        if len(block := blocks.where(col("block") == block_id).toArrow()):
            yield block


def _broadcast_windows(
    benchmark: DataFrame, window: int, item_id: str, text: str
) -> Iterator[Broadcast]:
    if window < 1:
        raise ValueError("A window needs at least one word")
    ship_package(benchmark.sparkSession)
    for block in _iter_benchmark_blocks(benchmark, item_id, text):
        yield benchmark.sparkSession.sparkContext.broadcast(_Windows.of(block, window))


def _contamination_columns(matches: Column) -> dict[str, Column]:
    return {
        "n_words": matches["n_words"],
        "n_hit": aggregate(
            matches["spans"],
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
        "hit_spans": matches["spans"],
        "items": sort_array(array_distinct(matches["items"])),
    }


def _with_match_struct(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> tuple[DataFrame, str]:
    """Add a ``_FINDINGS`` struct column to the documents, and return them with the name of that column."""
    if shard_bytes < 1:
        raise ValueError("A shard needs at least one byte")
    match_col = unique_column_name(docs, "_findings")
    latest_col = unique_column_name(docs, "_latest")
    for block_idx, windows in enumerate(
        _broadcast_windows(benchmark, window, item_id, item_text)
    ):
        if block_idx:
            with_latest = stored(docs).withColumn(
                latest_col,
                _findings(windows, shard_bytes, text, col(match_col)["spans"]),
            )
            items = array_union(col(latest_col)["items"], col(match_col)["items"])
            docs = with_latest.withColumn(
                match_col, col(latest_col).withField("items", items)
            ).drop(latest_col)
        else:
            docs = docs.withColumn(
                match_col, _findings(windows, shard_bytes, text, array().cast(_SPANS))
            )
    return docs, match_col


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Match documents against a benchmark, adding ``n_words``, ``n_hit``, ``hit_spans`` and ``items``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is ``window``
    consecutive words of an item (default 10); a shorter, non-empty item is a single window. ``hit_spans`` are the spans
    covered by matching windows, and ``n_hit`` is the number of words in them. Spans have a ``start`` and an exclusive
    ``end`` as zero-based word offsets, and are never overlapping or adjacent. ``items`` holds the ids, as sorted
    strings, of all items with a window in the text. Other options are ``shard_bytes``, the amount of text per index,
    and the column names ``text``, ``item_id`` and ``item_text``.

    A null or empty text has no words, in either table. Texts of any length are searched in full, if necessary across
    several indexes that overlap by a window. Items with the same id count as one, and a null id is treated as the empty
    string. All documents are kept, including duplicates. Empty input gives empty output, and an empty benchmark matches
    nothing. Existing columns with the output names are overwritten; all others pass through.
    """
    with_matches, match_col = _with_match_struct(docs, benchmark, **options)
    return with_matches.withColumns(_contamination_columns(col(match_col))).drop(
        match_col
    )


def index_corpus(
    docs: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Index a corpus without a shuffle: one row per ``shard`` of about ``shard_bytes`` of text, with its ``doc_ids``.

    Every row is indexed, including duplicates and rows with a null id or a null or empty text. A text larger than
    ``shard_bytes`` gets its own shard, which must fit in a task's memory. Other columns are ignored, and empty input
    produces no shards.
    """
    texts = docs.select(column(doc_id).alias("id"), text_bytes(text).alias("text"))
    schema = StructType.fromDDL(f"shard {_SHARD}").add(
        "doc_ids", ArrayType(texts.schema["id"].dataType)
    )
    arrow_schema = to_arrow_schema(schema)

    def build_shards(batches):
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], shard_bytes)
        ):
            shard_row = {
                "shard": _Shard.of(rows["text"]).fields(),
                "doc_ids": rows["id"].to_pylist(),
            }
            yield pa.RecordBatch.from_pylist([shard_row], arrow_schema)

    return map_batches(texts, build_shards, schema)


def _index_match_struct(windows: Broadcast, earlier_spans: Column) -> Column:
    @arrow_udf(f"array<{_FINDINGS}>")
    def search(shards: pa.Array, earlier: pa.Array) -> pa.Array:
        matches = [
            _search_shard(windows.value, _Shard.read(shard), spans.values)
            for shard, spans in zip(shards, earlier)
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, matches)], dtype=np.int32),
            pa.concat_arrays(matches),
        )

    return search.asNondeterministic()("shard", earlier_spans)


def find_contamination_in_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Search an ``index_corpus`` table, returning each indexed ``doc_id`` with the ``find_contamination`` columns.

    An index can be reused for any benchmark and any ``window``. Results and edge cases match ``find_contamination``.
    """

    def merge_items(latest: Column, earlier: Column) -> Column:
        return latest.withField("items", array_union(latest["items"], earlier["items"]))

    shards = index.select("shard", "doc_ids")
    empty_spans = array_repeat(array().cast(_SPANS), F.size("doc_ids"))
    for block_idx, windows in enumerate(
        _broadcast_windows(benchmark, window, item_id, item_text)
    ):
        if block_idx:
            with_latest = stored(shards).withColumn(
                "latest", _index_match_struct(windows, col("found.spans"))
            )
            shards = with_latest.withColumn(
                "found", zip_with("latest", "found", merge_items)
            ).drop("latest")
        else:
            shards = shards.withColumn(
                "found", _index_match_struct(windows, empty_spans)
            )
    docs = shards.select(inline(arrays_zip("doc_ids", "found"))).toDF("doc_id", "found")
    return docs.withColumns(_contamination_columns(col("found"))).drop("found")


def _replace_spans(text: bytes, spans: list[dict], marker: bytes) -> str:
    words = [word.span() for word in _WORD.finditer(text)]
    bounds = [
        0,
        *(
            pos
            for span in spans
            for pos in (words[span["start"]][0], words[span["end"] - 1][1])
        ),
        len(text),
    ]
    return marker.join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    ).decode(errors="replace")


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    marker: str = "",
    **options,
) -> DataFrame:
    """Remove the ``find_contamination`` spans from each text, from their first to their last word character.

    Each span is replaced with ``marker``. Without a marker, the surrounding words become adjacent and may form a window
    that was not in the original text. All rows are kept. Unmatched texts, including nulls, and all other columns are
    unchanged.
    """

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                doc and _replace_spans(doc, doc_spans, marker.encode())
                for doc, doc_spans in rows
            ],
            pa.string(),
        )

    with_matches, match_col = _with_match_struct(docs, benchmark, text=text, **options)
    spans = col(match_col)["spans"]
    cleaned = remove_spans(when(F.size(spans) > 0, text_bytes(text)), spans)
    return with_matches.withColumn(text, coalesce(cleaned, column(text))).drop(
        match_col
    )


def count_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    **options,
) -> DataFrame:
    """Return each benchmark ``item_id``, as a string, with the ``n_documents`` that contain any of its windows.

    Use this to decide which items to exclude when evaluating an already trained model. ``first_doc_id`` is the smallest
    id among the matching documents, or null if none has an id. Duplicate documents are counted separately, and items
    that match many documents are pre-aggregated map-side. Options and other edge cases match ``find_contamination``.
    """
    matches = find_contamination(docs, benchmark, item_id=item_id, **options)
    leaks = matches.select(
        explode("items").alias("item_id"),
        column(doc_id).alias("doc_id"),
        lit(1).alias("n"),
    )
    items = benchmark.select(
        _item_id_as_string(item_id).alias("item_id"), lit(0).alias("n")
    )
    return (
        leaks.unionByName(items, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(F.sum("n").alias("n_documents"), F.min("doc_id").alias("first_doc_id"))
    )
