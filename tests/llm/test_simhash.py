"""Test SimHash, Hamming-distance search and connected components against brute-force references."""

import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from sigsift.llm import components, pigeonhole, queries
from sigsift.llm.components import connected_components
from sigsift.llm.pigeonhole import (
    allocate_thresholds,
    bit_correlations,
    group_bits,
    find_hamming_edges,
    choose_partition_count,
)
from sigsift.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.builders import make_dataframe
from tests.comparing import get_query_plan
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents_from_texts,
    read_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_pairs(values, max_distance):
    unsigned = values.view(np.uint64)
    return values[
        np.argwhere(
            np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance, 1)
        )
    ].tolist()


def reference_component_roots(edges):
    """Map each non-root node to its root, the smallest node in its connected component."""
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return {node: find_root(node) for node in parent}


def flip_random_bits(rng, values, n_bits, max_flips):
    flip_positions = (
        rng.choice(n_bits, rng.integers(max_flips + 1), replace=False).tolist()
        for _ in values
    )
    return [
        value ^ sum(1 << bit for bit in positions)
        for value, positions in zip(values, flip_positions)
    ]


@pytest.fixture(scope="module")
def fingerprints():
    """Return fingerprints forming many small clusters, one cluster that shares most bits, and one dense cluster."""
    rng = np.random.default_rng(0)
    centres = rng.integers(2**64, size=300, dtype=np.uint64).tolist()
    values = flip_random_bits(rng, centres * 3, 64, 3) + flip_random_bits(
        rng, centres[:1] * 500, 24, 8
    )
    values += [
        centres[1] ^ sum(1 << bit for bit in bits)
        for bits in combinations(range(64), 2)
    ]
    return np.unique(
        np.array(
            values + flip_random_bits(rng, centres[1:2] * 200, 64, 5), np.uint64
        ).view(np.int64)
    )


@pytest.mark.parametrize(
    ("distance", "partitions", "known"),
    [(2, 3, 999), (2, 2, 999), (2, 4, 0), (1, 2, 3), (3, 3, 9)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, fingerprints, monkeypatch, distance, partitions, known
):
    monkeypatch.setattr(pigeonhole, "MAX_KNOWN_BUCKETS", known)
    edges = (
        find_hamming_edges(
            make_dataframe(spark, fingerprint=fingerprints), distance, partitions
        )
        .toPandas()
        .to_numpy()
    )
    edges = np.unique(np.sort(edges), axis=0).tolist()
    pairs = find_near_pairs(fingerprints, distance)
    assert set(map(tuple, edges)) <= set(
        map(tuple, pairs)
    ) and reference_component_roots(edges) == reference_component_roots(pairs)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).exponential(size=(4, 50, 5)).cumsum(axis=2)
    thresholds, cost = allocate_thresholds(costs)
    valid_allocations = [
        np.array(allocation)
        for allocation in product(range(5), repeat=4)
        if sum(allocation) == 4
    ]
    for query, query_thresholds in enumerate(thresholds.T):
        assert (query_thresholds + 1).sum() == 4 and costs[
            range(4), query, query_thresholds + 1
        ].sum() == pytest.approx(cost[query])
        assert cost[query] == pytest.approx(
            min(
                costs[range(4), query, allocation].sum()
                for allocation in valid_allocations
            )
        )
    assert (
        choose_partition_count(10**6, 2),
        choose_partition_count(10**10, 2),
    ) == (3, 2)


def test_correlated_bits_share_a_partition(spark):
    rng = np.random.default_rng(2)
    correlated_bits = range(3, 64, 4)
    bits = rng.integers(2, size=(2000, 64), dtype=np.uint8)
    bits[:, correlated_bits] = bits[:, [3]] ^ (rng.random((2000, 16)) < 0.1)
    values = np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()
    partitions = group_bits(
        bit_correlations(make_dataframe(spark, fingerprint=values), 2000), 4
    )
    assert partitions[0] == list(correlated_bits) and sorted(
        sum(partitions, [])
    ) == list(range(64))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_connected_components_on_chain_star_and_random_edges(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(components, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(3)
    chain = rng.permutation(12).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((150, node) for node in range(100, 200)),
        *rng.integers(-300, 0, (60, 2)),
    ]
    actual = connected_components(
        make_dataframe(
            spark, a=[edge[0] for edge in edges], b=[edge[1] for edge in edges]
        )
    ).collect()
    assert sorted(actual) == sorted(reference_component_roots(edges).items())


def test_deduplication_keeps_one_document_per_cluster_and_shuffles_texts_once(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    text = LONG_TEXT[:40_000]
    docs = documents_from_texts(
        spark,
        [
            "Something else entirely",
            f"{text} and more",
            text.upper().replace("Ü", "ü"),
            text,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1]
    assert len(re.findall("Exchange .*_identity", get_query_plan(deduplicated_df))) == 1


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = Counter(
        (row[0], row[1] % 2**64, row[2])
        for row in find_near_duplicates(odd_docs).collect()
    )
    cluster_ids = [1, 2, 2, 2, 5, 6, 6, 6, 8, 8, None]
    assert actual == Counter(
        (row[0], reference_fingerprint(row[1]), cluster_id)
        for row, cluster_id in zip(EDGE_CASE_ROWS, cluster_ids)
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 5, 6, 8, 8, None]
    )
    assert find_near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force_components(spark, small_dir):
    fingerprint_by_id = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(small_dir)
    }
    roots = reference_component_roots(
        pair
        for pair in combinations(fingerprint_by_id, 2)
        if (fingerprint_by_id[pair[0]] ^ fingerprint_by_id[pair[1]]).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{value:016x}", roots.get(doc_id, doc_id))
        for doc_id, value in sorted(fingerprint_by_id.items())
    ]
    assert sorted(queries.near_duplicates(spark, small_dir).collect()) == expected
