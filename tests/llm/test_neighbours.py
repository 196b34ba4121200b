"""Test nearest neighbour search against a brute-force, all-pairs reference."""

import io
from contextlib import redirect_stdout
from unittest import mock

import numpy as np
import pytest

from sigsift.llm import neighbours, queries
from sigsift.llm.hnsw import Graph
from sigsift.llm.neighbours import build_index, recall, search_index
from sigsift.runtime import create_small_df
from tests.builders import INF, NAN
from tests.llm.documents import read_rows, with_colliding_columns


def embeddings(spark, rows):
    return create_small_df(spark, rows, "vec_id long, embedding array<double>")


def reference_neighbours(ids, vectors, step):
    """Compute the exact five nearest neighbours of every id that is a multiple of ``step``.

    Return the sorted ``(query_id, rank, vec_id)`` tuples and each query's cosine similarity to every vector.
    """
    norms = np.linalg.norm(vectors, axis=1)
    nearest, cosines = [], {}
    for query in np.flatnonzero(ids % step == 0):
        scores = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
        top_k = [row for row in np.lexsort((ids, -scores))[:6] if row != query][:5]
        nearest += [(ids[query], rank, ids[row]) for rank, row in enumerate(top_k, 1)]
        cosines[ids[query]] = dict(zip(ids, scores))
    return sorted(nearest), cosines


def test_hnsw_graph_has_valid_links_and_high_recall():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3100, 48))
    index_vectors, query_vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [3000]
    )
    graph = Graph.build(
        index_vectors, np.sort(rng.geometric(15 / 16, 3000))[::-1] - 1, 16, 100
    )
    assert len(graph.layers) >= 3 and graph.links.shape == (
        sum(layer.size for layer in graph.layers),
    )
    for layer in graph.layers:
        for node, links in enumerate(layer):
            adjacent = links[links >= 0]
            assert (
                min(16, len(layer) - 1) <= len(set(adjacent) - {node}) == len(adjacent)
                and (adjacent < len(layer)).all()
            )
    approx = graph.search(query_vectors, 100)[:, :5]
    exact = np.argsort(-query_vectors @ index_vectors.T)[:, :5]
    assert (approx[:, :, None] == exact[:, None]).any(axis=1).mean() >= 0.97


def test_search_across_shards_and_blocks_has_high_recall_with_many_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "NUMBERS_PER_BLOCK", 5000)
    rng = np.random.default_rng(1)
    ids = np.arange(6000)
    vectors = rng.normal(size=(6000, 32)) * rng.uniform(0.1, 9, (6000, 1))
    vectors[::3], vectors[1::9] = vectors[0], vectors[1] + 0.1 * rng.normal(
        size=(667, 32)
    )
    table = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(table, shard_rows=2000)
    query_df = table.where("vec_id % 20 = 0")
    assert (
        sorted(sum((row.ids for row in index.select("ids").collect()), [])) == list(ids)
        and index.count() == 3
    )

    nearest, cosines = reference_neighbours(ids, vectors, 20)
    exact = search_index(index, query_df, beam=None)
    approx = search_index(index, query_df, beam=40)
    assert (
        sorted(row[:3] for row in exact.collect()) == nearest
        and recall(approx, exact) >= 0.97
    )
    rows = approx.collect()
    assert all(row.score == cosines[row.query_id][row.vec_id] for row in rows)
    assert [row.vec_id for row in sorted(rows) if row.query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_task_merges_shard_results_and_deduplicates_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "NUMBERS_PER_BLOCK", 150)
    vectors = np.random.default_rng(2).normal(size=(40, 3, 8))
    table = embeddings(
        spark,
        [
            (vec_id, vector)
            for vec_id, group in enumerate(vectors.tolist())
            for vector in group
        ],
    )
    result = search_index(
        build_index(table, shard_rows=30).coalesce(1), table.where("vec_id < 4")
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=2, keepdims=True)
    max_scores = np.einsum("aid,bjd->abij", unit_vectors[:4], unit_vectors).max(
        axis=(2, 3)
    )
    assert sorted(result.collect()) == [
        (query, rank, vec_id, pytest.approx(max_scores[query, vec_id]))
        for query in range(4)
        for rank, vec_id in enumerate(np.argsort(-max_scores[query])[1:6], 1)
    ]


def test_beam_search_returns_unique_nodes_for_near_duplicate_vectors():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 19))
    vectors[::3] = vectors[0] + 1e-5 * rng.normal(size=(300, 19))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = Graph.build(
        unit_vectors, np.sort(rng.geometric(7 / 8, 900))[::-1] - 1, 8, 40
    )
    assert all(
        len(set(nodes[nodes >= 0])) == (nodes >= 0).sum() > 8
        for nodes in graph.search(unit_vectors[:200], 50)
    )


def test_shards_are_sized_by_byte_budget_for_any_dimension(spark):
    rng = np.random.default_rng(4)
    low_dim, high_dim = (
        rng.normal(size=(2000, dimension)).tolist() for dimension in (4, 62)
    )
    table = embeddings(spark, enumerate(low_dim + high_dim))
    shards = build_index(table, shard_bytes=100_000).toPandas()
    sizes = 8 * (shards.vectors.map(len) + shards.ids.map(len)) + 4 * (
        shards.links.map(len) + shards.ids.map(len)
    )
    assert shards.dimension.value_counts().to_dict() == {
        4: neighbours.MIN_SHARDS,
        62: 13,
    }
    assert sizes.max() < 125_000 and sorted(np.concatenate(shards.ids)) == list(
        range(4000)
    )


def test_search_scans_shard_and_query_block_files_without_exchange(spark):
    table = embeddings(
        spark, enumerate(np.random.default_rng(5).normal(size=(50, 4)).tolist())
    )
    index = build_index(table)
    with mock.patch.object(
        neighbours, "map_batches", wraps=neighbours.map_batches
    ) as map_batches_spy:
        assert search_index(index, table).count() == 250
    with redirect_stdout(io.StringIO()) as plan:
        map_batches_spy.call_args.args[0].explain()
    assert plan.getvalue().count("FileScan") == 2 and "Exchange" not in plan.getvalue()


def test_handles_edge_case_rows_and_empty_table(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [0.0, -1e-300]),
        (4, [0.0, 2.0]),
        (5, [1.0]),
    ]
    invalid_rows = [
        (None, [1.0, 0.0]),
        *enumerate([None, [], [0.0, -0.0], [None, 1.0], [NAN, 1.0], [-INF, 1.0]], 10),
    ]
    table = with_colliding_columns(embeddings(spark, valid_rows + invalid_rows))
    rows = sorted(search_index(build_index(table), table).collect())
    assert [row.query_id for row in rows] == sorted([1, 2, 3, 4] * 3)
    assert rows[:3] == [(1, 1, 2, pytest.approx(0.5**0.5)), (1, 2, 3, 0), (1, 3, 4, 0)]
    assert search_index(build_index(embeddings(spark, [])), table).collect() == []
    assert search_index(build_index(table), embeddings(spark, [])).collect() == []


def test_query_meets_recall_target_with_exact_scores(spark, small_dir):
    table = read_rows(small_dir, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in table]) for name in ("vec_id", "embedding")
    )
    nearest, cosines = reference_neighbours(ids, vectors, 50)
    rows = queries.nearest_neighbours(spark, small_dir).collect()
    assert sorted(row[:2] for row in rows) == [expected[:2] for expected in nearest]
    assert len(
        {row[:3:2] for row in rows} & {expected[::2] for expected in nearest}
    ) >= 0.9 * len(nearest)
    assert all(row.score == cosines[row.query_id][row.vec_id] for row in rows)
