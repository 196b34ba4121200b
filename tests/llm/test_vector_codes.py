"""Test product quantization against Lloyd's k-means in pure-Python integers, with a full scan in every iteration."""

import hashlib
import math
from collections import Counter
from itertools import batched

import numpy as np
import pytest

from sigsift.llm import queries
from sigsift.llm.vector_codes import (
    compress_vectors,
    decode_vectors,
    encode_vectors,
    reassign,
)
from sigsift.runtime import create_small_df
from tests.builders import INF, NAN
from tests.comparing import get_query_plan
from tests.llm.documents import read_rows, with_colliding_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_kmeans(
    vectors, n_subvectors=8, n_centroids=16, n_iterations=6, scale=4096
):
    """Return the codes, quantization errors and codebooks for `vectors`, which must be sorted by id."""
    codes, errors, codebooks = [b""] * len(vectors), [0] * len(vectors), []
    for subvectors in zip(
        *(
            batched(
                (math.floor(scale * x) for x in vector), len(vector) // n_subvectors
            )
            for vector in vectors
        )
    ):
        codebook = list(subvectors[:n_centroids])
        for iteration in range(n_iterations + 1):
            distances = (
                [
                    sum((a - b) ** 2 for a, b in zip(subvector, centroid))
                    for centroid in codebook
                ]
                for subvector in subvectors
            )
            nearest = [(row.index(min(row)), min(row)) for row in distances]
            for centroid_idx in range(len(codebook) * (iteration < n_iterations)):
                if members := [
                    subvector
                    for subvector, (code, _) in zip(subvectors, nearest)
                    if code == centroid_idx
                ]:
                    codebook[centroid_idx] = [
                        sum(values) // len(members) for values in zip(*members)
                    ]
        codes = [
            code + bytes([centroid_idx])
            for code, (centroid_idx, _) in zip(codes, nearest)
        ]
        errors = [error + distance for error, (_, distance) in zip(errors, nearest)]
        codebooks.append(list(map(list, codebook)))
    return codes, errors, codebooks


def assert_query_matches_reference_kmeans(spark, data_dir, valid_rows):
    codes, errors, codebooks = reference_kmeans([vector for _, vector, _ in valid_rows])
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for (*_, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    expected = [
        (row[0], code.hex(), error, error_by_label[row[2]], digest)
        for row, code, error in zip(valid_rows, codes, errors)
    ]
    assert Counter(
        map(tuple, queries.vector_codes(spark, data_dir).collect())
    ) == Counter(expected)


def test_reassign_checks_only_moved_centroids_when_assigned_centroid_is_unchanged():
    codebook = np.array([[2], [0], [9], [-2]])
    moved = np.array([True, False, False, True])
    # The third subvector is deliberately assigned to the wrong centroid; a full scan would reassign it to centroid 1.
    code = np.array([1, 1, 2, 3])
    distance = np.array([1, 1, 81, 0])
    reassign(np.array([[1], [-1], [0], [0]]), codebook, moved, code, distance)
    assert (code.tolist(), distance.tolist()) == ([0, 1, 0, 1], [1, 1, 4, 0])


@pytest.mark.parametrize("rounds", [0, 12])
def test_codes_match_reference_kmeans_with_ties_and_many_duplicates(
    spark, setting, rounds
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    vectors = np.random.default_rng(0).integers(-14, 14, size=(300, 6)) / 4
    vectors[::3] = vectors[0]
    vectors_df = create_small_df(
        spark, [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)], SCHEMA
    ).repartition(3)
    compressed = compress_vectors(
        vectors_df, parts=3, entries=7, rounds=rounds, scale=2
    )
    _, codes, errors, decoded = zip(
        *sorted(compressed.codes.withColumn("decoded", compressed.decoded()).collect())
    )
    assert (
        list(codes),
        list(errors),
        compressed.codebooks.tolist(),
    ) == reference_kmeans(vectors, 3, 7, rounds, 2)
    assert (
        ((np.floor(2 * vectors) - np.floor(2 * np.array(decoded))) ** 2).sum(axis=1)
        == errors
    ).all()


def test_pads_short_vectors_and_drops_invalid_vectors(spark):
    valid_vectors = [[1.0, 2.0, -1e5], [], [5.0]]
    rows = enumerate([*valid_vectors, None, [1.0, None], [NAN], [-INF], [1e30]])
    vectors_df = with_colliding_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )
    compressed = compress_vectors(
        vectors_df.selectExpr("*", "1 AS code"),
        parts=2,
        entries=2,
        keep=["a.b", "code"],
    )
    codes, errors, _ = reference_kmeans(
        [vector + [0] * (4 - len(vector)) for vector in valid_vectors], 2, 2
    )
    assert sorted(compressed.codes.collect()) == list(
        zip(range(3), ["clash"] * 3, codes, errors)
    )


def test_empty_input_returns_no_codes(spark):
    compressed = compress_vectors(create_small_df(spark, [], SCHEMA))
    assert compressed.codes.collect() == [] and compressed.codebooks.size == 0


def test_query_matches_reference_kmeans(spark, small_dir):
    rows = sorted(tuple(row.values()) for row in read_rows(small_dir, "embeddings"))
    assert_query_matches_reference_kmeans(spark, small_dir, rows)


def test_query_handles_small_input_with_edge_case_rows(spark, tmp_path):
    first, second, third = np.random.default_rng(1).normal(size=(3, 16)).tolist()
    valid_rows = [
        (-5, first, None),
        (2, second, 1),
        (2, second, 1),
        (7, [0.0] * 16, None),
        (None, third, 1),
    ]
    create_small_df(spark, [*valid_rows[::-1], (0, None, 1)], SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_query_matches_reference_kmeans(spark, str(tmp_path), valid_rows)


@pytest.fixture(scope="module")
def learned(spark):
    vectors = np.random.default_rng(2).integers(-9, 9, size=(60, 4)) / 3
    vectors_df = create_small_df(
        spark, [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)], SCHEMA
    )
    return vectors_df, compress_vectors(
        vectors_df, parts=2, entries=5, rounds=2, scale=3
    )


def test_saved_codebooks_reproduce_codes_and_vectors_without_shuffle(
    spark, learned, out
):
    vectors_df, compressed = learned
    compressed.codebook_table().write.parquet(out)
    codes_df = encode_vectors(vectors_df, spark.read.parquet(out))
    assert sorted(codes_df.collect()) == sorted(
        compressed.codes.collect()
    ) and "Exchange" not in get_query_plan(codes_df)
    decoded_df = decode_vectors(codes_df, spark.read.parquet(out))
    assert sorted(decoded_df.collect()) == sorted(
        compressed.codes.withColumn("embedding", compressed.decoded()).collect()
    )
    assert {
        row.error
        for row in encode_vectors(decoded_df, spark.read.parquet(out)).collect()
    } == {0}


def test_encodes_unseen_and_edge_case_vectors_to_nearest_centroids(spark, learned):
    _, compressed = learned
    valid_vectors = [[0.1, -2.0, 7.0, 0.5], [1.0], [1.0], []]
    expected = []
    for vec_id, vector in enumerate(valid_vectors):
        subvectors = np.floor(3 * np.array(vector + [0] * (4 - len(vector)))).reshape(
            2, 1, 2
        )
        distances = ((subvectors - compressed.codebooks) ** 2).sum(axis=2)
        expected.append(
            (
                vec_id,
                bytes(distances.argmin(axis=1).tolist()),
                distances.min(axis=1).sum(),
            )
        )
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate([*valid_vectors, None, [NAN] * 9, [1.0, None]])
    ]
    vectors_df = with_colliding_columns(create_small_df(spark, rows, SCHEMA))
    assert (
        sorted(encode_vectors(vectors_df, compressed.codebook_table()).collect())
        == expected
    )
    assert (
        encode_vectors(vectors_df.limit(0), compressed.codebook_table()).collect() == []
    )
    assert decode_vectors(
        spark.sql("SELECT binary(NULL) AS code"), compressed.codebook_table()
    ).collect() == [(None, None)]


def test_rejects_invalid_or_incompatible_codebooks(spark, learned):
    vectors_df = learned[0]
    codebooks_df = learned[1].codebook_table()
    for invalid_df in (
        codebooks_df.limit(0),
        codebooks_df.filter("part + entry > 0"),
        codebooks_df.union(codebooks_df),
    ):
        with pytest.raises(ValueError, match="entr"):
            encode_vectors(vectors_df, invalid_df)
    with pytest.raises(Exception, match="cover only 4 components"):
        encode_vectors(
            create_small_df(spark, [(1, [0.0] * 5, None)], SCHEMA), codebooks_df
        ).collect()
