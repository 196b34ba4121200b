"""Compressing vectors to a few bytes by product quantization (Jégou et al. 2011), in exact integer arithmetic.

Every vector is cut into parts, and each part position learns a codebook by Lloyd's rounds over all rows. A row keeps
its codes and their exact distances from round to round. Where a part's entry stayed fixed, no other fixed entry can
have become nearer, so only the entries that moved are compared; the other parts are scanned anew. A round shuffles
nothing but sums by entry, and the result is the same for any layout of the table.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    conv,
    flatten,
    floor,
    lit,
    posexplode,
    raise_error,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from sigsift.functions.arrays import to_list_array
from sigsift.functions.columns import array_literal
from sigsift.llm.texts import binary_array, column, flat_bytes
from sigsift.runtime import collect_bounded, map_batches, create_small_df, stored

ROWS_PER_STEP = 4096
# Between two stored tables the rows are only cached, and a lost partition replays the rounds since the last.
ROUNDS_PER_CHECKPOINT = 8
CODEBOOK_SCHEMA = "part int, entry int, components array<double>, scale double"

# What a row carries from round to round, as packed arrays: its components, and each part's entry and distance.
_STATE_DTYPES = {"vector": np.int32, "code": np.uint8, "distances": np.int64}
_STATE_SCHEMA = "error long, vector binary, code binary, distances binary"
_MAX_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class CompressedVectors:
    """The ``codes``, and the ``codebooks`` as parts by entries by components, which are times ``scale``."""

    codes: DataFrame
    codebooks: np.ndarray
    scale: float

    def _entries(self) -> list[list[list[float]]]:
        return ((self.codebooks + 0.5) / self.scale).tolist()

    def decoded(self, code: str = "code") -> Column:
        """The vector that a code stands for, with any padding."""
        entries = array_literal(self._entries(), "array<array<double>>")
        return flatten(
            transform(entries, lambda own, at: own[_byte_at(column(code), at)])
        )

    def codebook_table(self) -> DataFrame:
        """The ``components`` that each ``entry`` of each ``part`` stands for, and the ``scale``."""
        rows = (
            (part, *entry, self.scale)
            for part, own in enumerate(self._entries())
            for entry in enumerate(own)
        )
        return create_small_df(self.codes.sparkSession, rows, CODEBOOK_SCHEMA)


def _byte_at(code: Column, at: Column) -> Column:
    return conv(F.hex(substring(code, at + 1, 1)), 16, 10).cast("int")


def reassign(
    parts: np.ndarray,
    codebook: np.ndarray,
    moved: np.ndarray,
    code: np.ndarray,
    distance: np.ndarray,
) -> None:
    """Bring the ``code`` and ``distance`` of some parts up to date, in place, after the entries under a mask moved."""
    stale = moved[code]
    distance[stale] = _MAX_DISTANCE
    scans = (np.flatnonzero(stale), np.arange(len(codebook))), (
        np.flatnonzero(~stale),
        np.flatnonzero(moved),
    )
    for rows, entries in scans:
        if rows.size and entries.size:
            own, rivals = parts[rows], codebook[entries]
            relative = (rivals * rivals).sum(axis=1) - 2 * own @ rivals.T
            entry = entries[relative.argmin(axis=1)]
            nearest = relative.min(axis=1) + (own * own).sum(axis=1)
            wins = (nearest < distance[rows]) | (
                (nearest == distance[rows]) & (entry < code[rows])
            )
            code[rows[wins]], distance[rows[wins]] = entry[wins], nearest[wins]


def _pack_matrix(matrix: np.ndarray) -> pa.BinaryArray:
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _unpack_state(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """Some rows at a time, with a matrix for each of the named columns of their state."""
    for rows in (
        batch.slice(at, ROWS_PER_STEP)
        for batch in batches
        for at in range(0, len(batch), ROWS_PER_STEP)
    ):
        yield rows, *(
            flat_bytes(rows[name])[0]
            .view(_STATE_DTYPES[name])
            .reshape(len(rows), -1)
            .copy()
            for name in names
        )


def _pad_vectors(lists: pa.ListArray, length: int) -> np.ndarray:
    vectors = np.zeros((len(lists), length), _STATE_DTYPES["vector"])
    vectors[np.arange(length) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten()
    )
    return vectors


def _init_state(
    n_parts: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unset = (
            _pack_matrix(np.zeros((len(batch), n_parts), _STATE_DTYPES[name]))
            for name in ("code", "distances")
        )
        state = [_pack_matrix(_pad_vectors(batch["vector"], n_parts * width)), *unset]
        yield pa.record_batch(
            [batch["row"], pa.nulls(len(batch), pa.int64()), *state],
            ["row", "error", *_STATE_DTYPES],
        )


def _assign_codes(
    codebooks: np.ndarray, moved: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, vectors, codes, distances in _unpack_state(batches, *_STATE_DTYPES):
        parts = (
            vectors.astype(np.int64)
            .reshape(len(rows), len(codebooks), -1)
            .swapaxes(0, 1)
        )
        for position in zip(parts, codebooks, moved, codes.T, distances.T):
            reassign(*position)
        state = [rows["vector"], _pack_matrix(codes), _pack_matrix(distances)]
        yield pa.record_batch(
            [rows["row"], distances.sum(axis=1), *state],
            ["row", "error", *_STATE_DTYPES],
        )


def _sum_subvectors(
    shape: tuple[int, int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A partition's number of parts, and the sums of their components, for each entry of each codebook."""
    n_parts, n_entries, width = shape
    counts = np.zeros(n_parts * n_entries, np.int64)
    sums = np.zeros((width, n_parts * n_entries), np.int64)
    for _, vectors, codes in _unpack_state(batches, "vector", "code"):
        entry = (codes + np.arange(n_parts) * n_entries).ravel()
        counts += np.bincount(entry, minlength=len(counts))
        for own, components in zip(sums, vectors.astype(np.int64).reshape(-1, width).T):
            np.add.at(own, entry, components)
    used = np.flatnonzero(counts)
    yield pa.record_batch(
        {"entry": used, "parts": counts[used], "sums": to_list_array(sums.T[used])}
    )


def _update_centroids(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry that is in use at the mean of its parts, rounded down."""
    summed = partial(_sum_subvectors, codebooks.shape)
    totals = (
        map_batches(
            state.select("vector", "code"),
            summed,
            "entry long, parts long, sums array<long>",
        )
        .select("entry", "parts", posexplode("sums").alias("place", "total"))
        .groupBy("entry", "place")
        .agg(F.sum(col("total").cast("decimal(38, 0)")), F.sum("parts"))
    )
    centred = codebooks.reshape(-1, codebooks.shape[2]).copy()
    for entry, place, total, count in totals.collect():
        centred[entry, place] = int(total) // count
    return centred.reshape(codebooks.shape)


def _quantize_vectors(
    vectors: DataFrame, columns: Sequence[str], vector: str, scale: int
) -> DataFrame:
    """The usable rows: their ``columns`` in a struct, and their components as integers."""
    columns = [
        name for name in dict.fromkeys(columns) if name.lower() not in ("code", "error")
    ]
    scaled = transform(
        column(vector).cast("array<double>"), lambda component: component * scale
    )
    rows = vectors.select(
        struct(*map(column, columns)).alias("row"), scaled.alias("vector")
    )
    # A null component makes the squared length null, and NaN counts as larger than any number.
    usable = rows.filter(
        aggregate("vector", lit(0.0), lambda total, own: total + own * own) < 2.0**58
    )
    return usable.withColumn(
        "vector", transform("vector", lambda own: floor(own).cast("int"))
    )


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    keep: Sequence[str] = (),
) -> CompressedVectors:
    """Learn codebooks from all vectors and encode them: the id, the ``keep`` columns, a ``code`` and an ``error``.

    A component x counts as floor(``scale`` * x). The codebooks start as the parts of the ``entries`` vectors with the
    smallest ids, or of all if there are fewer. A code has one byte per part, the index of the nearest entry, the lower
    one on ties. The error is the squared distance between the scaled vector and its entries.

    Vectors take no part if they are null, hold a null, NaN or infinity, or are longer than 2**29 / ``scale``, beyond
    which distances would overflow. The others, even empty ones, are padded with zeros to one length that the parts
    divide. Every row counts, repeated ones too. Null ids come last, and equal ids in the order of their vectors. Other
    columns are ignored, as are kept ones named like the new ones. An empty table gives no codes and no entries.
    """
    if parts < 1 or not 1 <= entries <= 256 or rounds < 0 or scale <= 0:
        raise ValueError(
            "Expected at least one part, 1 to 256 entries, no negative rounds and a positive scale"
        )
    rows = stored(_quantize_vectors(vectors, [vec_id, *keep], vector, scale))
    width = math.ceil((rows.agg(F.max(size("vector"))).collect()[0][0] or 1) / parts)
    first = (
        rows.orderBy(col("row")[vec_id].asc_nulls_last(), "vector")
        .limit(entries)
        .select("vector")
        .toArrow()
    )
    codebooks = (
        _pad_vectors(first["vector"].combine_chunks(), parts * width)
        .reshape(-1, parts, width)
        .swapaxes(0, 1)
    )
    codebooks, moved = codebooks.astype(np.int64, order="C"), np.ones(
        codebooks.shape[:2], bool
    )

    schema = StructType([rows.schema["row"], *StructType.fromDDL(_STATE_SCHEMA)])
    state = map_batches(rows, partial(_init_state, parts, width), schema)
    try:
        for round_no in range(1, rounds + 1):
            earlier, state = state, map_batches(
                state, partial(_assign_codes, codebooks, moved), schema
            )
            state = (
                state.persist() if round_no % ROUNDS_PER_CHECKPOINT else stored(state)
            )
            centred = _update_centroids(state, codebooks)
            earlier.unpersist()
            codebooks, moved = centred, (centred != codebooks).any(axis=2)
            if not moved.any():
                break
        codes = stored(
            map_batches(state, partial(_assign_codes, codebooks, moved), schema).select(
                "row.*", "code", "error"
            )
        )
    finally:
        state.unpersist()
    return CompressedVectors(codes, codebooks, scale)


def _read_codebooks(table: DataFrame) -> tuple[np.ndarray, float]:
    """The integer codebooks and the scale behind a ``codebook_table``."""
    n_parts, n_entries = table.agg(F.max("part") + 1, F.max("entry") + 1).collect()[0]
    if not n_entries or n_entries > 256:
        raise ValueError("Expected codebooks of 1 to 256 entries")
    entries = table.select(StructType.fromDDL(CODEBOOK_SCHEMA).names)
    rows = sorted(collect_bounded(entries, n_parts * n_entries, "codebook entries"))
    if [row[:2] for row in rows] != list(np.ndindex(n_parts, n_entries)):
        raise ValueError("Expected every entry of every part exactly once")
    components = np.reshape([row.components for row in rows], (n_parts, n_entries, -1))
    scale = rows[0].scale
    return np.floor(components * scale).astype(np.int64), scale


def encode_vectors(
    vectors: DataFrame,
    codebook_table: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode further vectors with the codebooks of an earlier ``compress_vectors``, in one scan without a shuffle.

    Columns and odd rows are as there, and a vector gets the same code as there. One with more components than the
    codebooks cover fails the job, rather than lose them. Empty or incomplete codebooks raise ``ValueError``.
    """
    codebooks, scale = _read_codebooks(codebook_table)
    n_parts, n_entries, width = codebooks.shape
    too_long = raise_error(
        lit(f"The codebooks cover only {n_parts * width} components")
    )
    fitting = when(size("vector") > n_parts * width, too_long).otherwise(col("vector"))
    rows = _quantize_vectors(vectors, [vec_id, *keep], vector, scale).withColumn(
        "vector", fitting
    )

    def encode(batches):
        assigned = _assign_codes(
            codebooks,
            np.ones((n_parts, n_entries), bool),
            _init_state(n_parts, width, batches),
        )
        return (batch.select(["row", "code", "error"]) for batch in assigned)

    schema = StructType(
        [rows.schema["row"], *StructType.fromDDL("code binary, error long")]
    )
    return map_batches(rows, encode, schema).select("row.*", "code", "error")


def decode_vectors(
    codes: DataFrame,
    codebook_table: DataFrame,
    code: str = "code",
    vector: str = "embedding",
) -> DataFrame:
    """Add the ``vector`` that each code stands for, in place of any column of that name. A null code gives null.

    Every row is kept, and an empty table stays empty. Empty or incomplete codebooks raise ``ValueError``.
    """
    return codes.withColumn(
        vector, CompressedVectors(codes, *_read_codebooks(codebook_table)).decoded(code)
    )
