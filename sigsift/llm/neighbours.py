"""Approximate nearest neighbour search by cosine similarity, using one HNSW graph per shard.

The index is a regular table with one row of flat arrays per shard, so it can be persisted and reloaded for searching.
Vectors are hash-partitioned into shards sized to a memory budget, regardless of their distribution: every query
searches every shard, and a large graph costs little more to search than a small one. Queries are stored in blocks of
bounded size. Each task reads a subset of the shards and blocks, so the index is never shuffled and no vectors are
collected to the driver. Each task merges its results locally, and only those partial results are merged across tasks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from sigsift.functions.arrays import column_values, expand_counts, uniform
from sigsift.llm.hnsw import BATCH_SIZE, Graph
from sigsift.llm.texts import column
from sigsift.runtime import broadcast_if_small, map_batches, stored

SHARD_BYTES = 64 << 20
# Minimum build parallelism, even for tables that would fit in fewer shards.
MIN_SHARDS = 8
# Approximate number of 8-byte values in a query block, including its results.
NUMBERS_PER_BLOCK = 1 << 22

INDEX_SCHEMA = (
    "dimension int, shard long, degree int, ids array<long>, vectors array<double>, "
    "node_starts array<int>, layer_sizes array<int>, links array<int>"
)
HITS_SCHEMA = "query_id long, vec_id long, score double"
_BLOCK_SCHEMA = "dimension int, query_ids array<long>, queries array<double>"

BeamWidth = int | Literal["auto"] | None


class _Hits(NamedTuple):
    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def best_of(cls, parts: Iterable["_Hits"], k: int) -> "_Hits":
        """Return the top ``k`` distinct ids per query, breaking ties by the smaller id."""
        query_ids, vec_ids, scores = map(np.concatenate, zip(*parts))
        by_pair = np.lexsort((-scores, vec_ids, query_ids))
        deduped = np.delete(
            by_pair,
            1
            + np.flatnonzero(
                (np.diff(query_ids[by_pair]) == 0) & (np.diff(vec_ids[by_pair]) == 0)
            ),
        )
        ranked = deduped[np.lexsort((-scores[deduped], query_ids[deduped]))]
        top_k = ranked[
            np.arange(len(ranked)) - query_ids[ranked].searchsorted(query_ids[ranked])
            < k
        ]
        return cls(query_ids[top_k], vec_ids[top_k], scores[top_k])


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Return the distinct rows with a non-null id and a finite, non-zero vector."""
    rows = df.select(
        column(vec_id).cast("long").alias("id"),
        column(vector).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = rows.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return stored(
        valid_df.distinct().withColumns(
            {"dimension": size("vector"), "draw": xxhash64("id", "vector")}
        )
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves precision and prevents overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )


def _to_single_row_table(
    header: dict[str, pa.Array], arrays: dict[str, np.ndarray]
) -> pa.Table:
    return pa.table(
        header
        | {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )


def _build_sharded_table(
    rows: DataFrame, n_shards: Column, pack: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Hash-partition the rows of each dimension into shards, apply ``pack`` to each, and materialize the result.

    ``n_shards`` is an aggregate expression, evaluated per dimension.
    """
    shard_counts = stored(
        rows.groupBy("dimension").agg(
            least(ceil(n_shards), F.count("*")).alias("shards")
        )
    )
    rows = (
        rows.join(broadcast_if_small(shard_counts), "dimension")
        .withColumn("shard", pmod("draw", "shards"))
        .drop("shards")
    )
    n_tasks = shard_counts.agg(F.sum("shards")).first()[0] or 1
    # Shards are small but compute-heavy, so assign partitions explicitly rather than rely on hash partitioning or AQE.
    partitioned = rows.repartitionById(
        n_tasks, pmod(col("shard") + F.hash("dimension"), lit(n_tasks)).cast("int")
    )
    return stored(
        map_batches(
            partitioned.sortWithinPartitions("dimension", "shard"),
            partial(_pack_shards, pack),
            schema,
        )
    )


def _pack_shards(
    pack: Callable[[pa.Table], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``pack`` to each shard of the sorted input, holding only one shard in memory at a time."""

    def iter_shard_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            keys = np.column_stack(
                [column_values(batch, name) for name in ("dimension", "shard")]
            )
            boundaries = np.flatnonzero(
                np.diff(keys, axis=0, prepend=-1, append=-1).any(axis=1)
            )
            yield from (
                (keys[start].tolist(), batch[start:end])
                for start, end in pairwise(boundaries)
            )

    for _, shard_slices in groupby(iter_shard_slices(), itemgetter(0)):
        yield from pack(
            pa.Table.from_batches(map(itemgetter(1), shard_slices))
        ).to_batches()


def _build_shard(degree: int, beam: int, seed: int, rows: pa.Table) -> pa.Table:
    """Build the HNSW graph for one shard.

    Vectors with the same direction share a node, so duplicates cannot form an isolated cluster in the graph.
    """
    rows = rows.sort_by([("id", "ascending"), ("draw", "ascending")])
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    )
    unit_vectors = _l2_normalize(vectors).astype(np.float32)
    _, unique_idx, inverse_idx = np.unique(
        unit_vectors, axis=0, return_index=True, return_inverse=True
    )
    levels = -np.log1p(
        -uniform(column_values(rows, "draw")[unique_idx], seed)
    ) / np.log(degree)
    by_level = np.argsort(-levels, kind="stable")
    graph = Graph.build(
        unit_vectors[unique_idx[by_level]], levels[by_level].astype(int), degree, beam
    )
    node_ids = np.argsort(by_level)[inverse_idx]
    by_node = np.argsort(node_ids, kind="stable")
    arrays = {
        "ids": column_values(rows, "id")[by_node],
        "vectors": vectors[by_node].ravel(),
        "node_starts": np.append(0, np.bincount(node_ids).cumsum()).astype(np.int32),
        "layer_sizes": graph.layer_sizes.astype(np.int32),
        "links": graph.links,
    }
    header = {
        "dimension": rows["dimension"][:1],
        "shard": rows["shard"][:1],
        "degree": pa.array([degree], pa.int32()),
    }
    return _to_single_row_table(header, arrays)


def build_index(
    vectors: DataFrame,
    shard_rows: int | None = None,
    degree: int = 16,
    beam: int = 100,
    seed: int = 42,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Index all valid rows and return the materialized index (``INDEX_SCHEMA``).

    Each shard holds up to roughly ``shard_bytes`` of vectors and links, or ``shard_rows`` rows if set. Building a shard
    needs about six times its size in memory.

    Each new node links to ``degree`` of the ``beam`` nearest nodes found. Rows with a null id are skipped, as are
    vectors that are null, empty or zero, or that contain a null, NaN or infinity. Rows are deduplicated, and each
    vector dimension is sharded separately. Other columns are ignored, and empty input produces an empty index.
    """
    if degree < 2 or beam < degree:
        raise ValueError("degree must be at least 2, and beam at least degree")
    row_bytes = 8 * col("dimension").cast("long") + 8 * degree + 16
    shards_by_size = greatest(F.sum(row_bytes) / shard_bytes, lit(MIN_SHARDS))
    n_shards = F.count("*") / shard_rows if shard_rows else shards_by_size
    build_fn = partial(_build_shard, degree, beam, seed)
    return _build_sharded_table(
        _filter_valid_vectors(vectors, vec_id, vector), n_shards, build_fn, INDEX_SCHEMA
    )


def _brute_force_knn(
    unit_queries: np.ndarray, node_vectors: np.ndarray, count: int
) -> np.ndarray:
    """Return the ``count`` nearest nodes per query by exhaustive search, in arbitrary order."""
    count, chunk_size = (
        min(count, len(node_vectors)),
        NUMBERS_PER_BLOCK // len(node_vectors) + 1,
    )
    similarities = (
        unit_queries[start : start + chunk_size] @ node_vectors.T
        for start in range(0, len(unit_queries), chunk_size)
    )
    return np.concatenate(
        [chunk.argpartition(-count)[:, -count:].copy() for chunk in similarities]
    )


def _search_shard(
    shard: dict[str, np.ndarray],
    degree: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    beam: BeamWidth,
) -> Iterator[_Hits]:
    """Yield the top ``k`` rows per query in one shard, with exact scores. Uses brute force if ``beam`` is ``None``."""
    ids = shard["ids"]
    node_starts = shard["node_starts"]
    vectors = shard["vectors"].reshape(len(ids), -1)
    node_vectors = _l2_normalize(vectors[node_starts[:-1]])
    graph = Graph(node_vectors, shard["layer_sizes"], degree, shard["links"])
    # The graph ranks reduced-precision vectors, so over-fetch candidates and rescore them.
    n_candidates = 4 * (k + 1)
    if beam == "auto":
        beam = max(96, round(0.9 * math.sqrt(len(node_vectors))))
    for start in range(0, len(queries), BATCH_SIZE):
        unit_queries = _l2_normalize(queries[start : start + BATCH_SIZE])
        candidates = (
            graph.search(unit_queries, max(beam, n_candidates))
            if beam
            else _brute_force_knn(unit_queries, node_vectors, n_candidates)
        )
        query_offset, candidate_idx = np.nonzero(candidates[:, :n_candidates] >= 0)
        node_ids = candidates[query_offset, candidate_idx]
        # Rows within a node tie on score and are sorted by id, so only the first k + 1 can reach the top k.
        hit_idx, row_offset = expand_counts(
            np.minimum(np.diff(node_starts)[node_ids], k + 1)
        )
        query_idx = start + query_offset[hit_idx]
        row_idx = node_starts[node_ids[hit_idx]] + row_offset
        query_idx, row_idx = (
            query_idx[ids[row_idx] != query_ids[query_idx]],
            row_idx[ids[row_idx] != query_ids[query_idx]],
        )
        yield _Hits.best_of(
            [
                _Hits(
                    query_ids[query_idx],
                    ids[row_idx],
                    _cosine_similarities(queries[query_idx], vectors[row_idx]),
                )
            ],
            k,
        )


def _search_shards(
    k: int, beam: BeamWidth, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` rows per query across all (shard, query block) pairs in one partition."""
    top_hits = []
    for batch in batches:
        array_cols = [
            field.name for field in batch.schema if pa.types.is_list(field.type)
        ]
        for row_idx, degree in enumerate(batch["degree"].to_pylist()):
            pair = {name: batch[name][row_idx].values.to_numpy() for name in array_cols}
            queries = pair["queries"].reshape(len(pair["query_ids"]), -1)
            top_hits = [
                _Hits.best_of(
                    [
                        *top_hits,
                        *_search_shard(
                            pair, degree, pair["query_ids"], queries, k, beam
                        ),
                    ],
                    k,
                )
            ]
    yield from (pa.record_batch(hits._asdict()) for hits in top_hits)


def _build_query_block(rows: pa.Table) -> pa.Table:
    arrays = {
        "query_ids": column_values(rows, "id"),
        "queries": rows["vector"].combine_chunks().flatten().to_numpy(),
    }
    return _to_single_row_table({"dimension": rows["dimension"][:1]}, arrays)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    scores = (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam: BeamWidth = "auto",
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by the smaller id. A
    wider ``beam`` improves recall; ``None`` runs an exact search, for use as ground truth. By default the beam scales
    with the square root of the shard size, which keeps recall above 0.9 even for 64 independent components. Data with
    more components needs a wider beam.

    A query only matches vectors of the same dimension, and never its own id. Queries that ``build_index`` would skip
    return no rows. Duplicate ids, in the queries or the index, are merged by keeping the highest score.
    """
    n_blocks = F.sum(col("dimension") + k * len(_Hits._fields)) / NUMBERS_PER_BLOCK
    blocks = _build_sharded_table(
        _filter_valid_vectors(queries, vec_id, vector),
        n_blocks,
        _build_query_block,
        _BLOCK_SCHEMA,
    )
    # With this hint each task reads its shards and blocks directly from their files, avoiding a shuffle or broadcast.
    pairs = index.join(blocks.hint("shuffle_replicate_nl"), "dimension")
    return stored(
        _rank_top_k(
            map_batches(pairs, partial(_search_shards, k, beam), HITS_SCHEMA), k
        )
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours that were retrieved, or ``None`` if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    return (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )
