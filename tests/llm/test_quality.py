"""Test the compression-based quality classifier on held-out data. The prose and spam texts are synthetic."""

import math
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from sigsift.functions.arrays import logistic
from sigsift.llm import queries
from sigsift.llm.quality import (
    fit_platt_scaling,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from sigsift.runtime import create_small_df, stored
from tests.comparing import pairwise_auc
from tests.llm.documents import (
    assert_columns_preserved,
    documents_from_texts,
    read_rows,
    with_colliding_columns,
)

PROSE_WORDS = "the river runs through a quiet valley where farmers gather their harvest before winter comes again".split()
SPAM_WORDS = "BUY!!! $$$ CLICK >>> FREE ### WIN 100% ***NOW*** @@@".split()


def make_random_text(rng, vocabulary, n_words=None):
    """Generate text from ``vocabulary``. The default length is random so that it does not leak the label."""
    return " ".join(rng.choice(vocabulary, n_words or rng.integers(40, 400)))


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2)) * (0.05, 1)
    slopes, intercept = fit_platt_scaling(
        features, (rng.random(20_000) < logistic(40 * features[:, 0] + 1)).astype(int)
    )
    assert (*slopes, intercept) == pytest.approx((40, 0, 1), rel=0.06, abs=0.06)


def test_model_trains_on_bounded_sample_and_scores_full_text(spark):
    rng = np.random.default_rng(1)
    docs = documents_from_texts(
        spark,
        [
            make_random_text(rng, PROSE_WORDS if i % 5 else SPAM_WORDS)
            for i in range(600)
        ],
    )
    labels = make_labels_df(spark, [(i, int(i % 5 > 0)) for i in range(600)])
    model = fit_quality_model(docs, labels, examples_per_label=60)
    test_texts = [make_random_text(rng, PROSE_WORDS), make_random_text(rng, SPAM_WORDS)]
    test_texts.append(
        f"{make_random_text(rng, PROSE_WORDS, 500)} {make_random_text(rng, SPAM_WORDS, 9000)}"
    )
    assert [
        row.doc_id
        for row in drop_low_quality(
            documents_from_texts(spark, test_texts), model, 0.3
        ).collect()
    ] == [0]


def test_passage_limit_is_configurable_and_balanced_across_long_and_short_texts(spark):
    sizes = [2500] * 20 + [2] * 100
    texts = [
        "".join(f"{doc_id} {i}".ljust(1024) for i in range(size))
        for doc_id, size in enumerate(sizes)
    ]
    docs = stored(documents_from_texts(spark, texts))
    labels = make_labels_df(spark, [(doc_id, 1) for doc_id in range(len(sizes))])

    def count_passages_by_doc(limit):
        with mock.patch.object(
            zstandard, "train_dictionary", wraps=zstandard.train_dictionary
        ) as train_spy:
            fit_quality_model(docs, labels, passages_per_dictionary=limit)
        return Counter(
            int(passage.split()[0]) for passage in train_spy.call_args.args[1]
        )

    uncapped_counts = count_passages_by_doc(None)
    assert uncapped_counts.total() > 8192 and all(
        count == sizes[doc_id] for doc_id, count in uncapped_counts.items()
    )
    assert count_passages_by_doc(2 * len(uncapped_counts)) == dict.fromkeys(
        uncapped_counts, 2
    )


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = make_labels_df(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (3, None),
            (5, 0),
            (6, 1),
            (6, 0),
            (8, 1),
            (None, 1),
            (7, 5),
        ],
    )
    model = fit_quality_model(odd_docs, with_colliding_columns(labels))
    scored = score_quality(odd_docs, model)
    assert_columns_preserved(
        scored, rows := scored.collect(), ["compression_saving", "quality_score"]
    )
    assert all(
        0 < row.quality_score < 1 if row.text else row.quality_score == 0
        for row in rows
    )
    assert drop_low_quality(odd_docs, model, 0.3).columns == odd_docs.columns


def test_score_defaults_to_one_half_without_labels(spark, no_docs):
    model = fit_quality_model(no_docs, make_labels_df(spark, []))
    assert score_quality(no_docs, model).collect() == []
    assert (
        score_quality(documents_from_texts(spark, ["any text"]), model)
        .first()
        .quality_score
        == 0.5
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, small_dir).collect()
    }
    labels = read_rows(small_dir, "labels")
    docs = read_rows(small_dir)
    assert len(scores) == len(docs)
    assert all(
        (row.held_out, row.predicted) == (is_held_out(row.doc_id), row.score >= 0.3)
        for row in scores.values()
    )
    true_labels, predictions = zip(
        *(
            (row["quality"], scores[row["doc_id"]])
            for row in labels
            if is_held_out(row["doc_id"])
        )
    )
    assert (
        np.mean(
            [label == row.predicted for label, row in zip(true_labels, predictions)]
        )
        >= 0.95
    )
    assert pairwise_auc(true_labels, [row.score for row in predictions]) >= 0.95

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(docs[::-1]).select(["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    } == scores


def test_scores_match_reference_per_passage_compression(spark):
    rng = np.random.default_rng(5)
    texts = [
        make_random_text(rng, PROSE_WORDS if i % 2 else SPAM_WORDS) for i in range(120)
    ]
    model = fit_quality_model(
        documents_from_texts(spark, texts),
        make_labels_df(spark, [(i, i % 2) for i in range(120)]),
    )

    def compressed_size(content, dictionary):
        options = {"write_content_size": False, "write_dict_id": False}
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), **options
        )
        return sum(
            len(compressor.compress(content[start : start + 1024])) - 9
            for start in range(0, len(content), 1024)
        )

    test_texts = [
        "é",
        make_random_text(rng, PROSE_WORDS + SPAM_WORDS, 3000),
        *texts[:2],
    ]
    for row in score_quality(documents_from_texts(spark, test_texts), model).collect():
        bad_size, good_size = (
            compressed_size(row.text.encode(), dictionary)
            for dictionary in model.dictionaries
        )
        features = [
            n_bytes / (len(row.text.encode()) + 200)
            for n_bytes in (bad_size - good_size, min(bad_size, good_size), 200)
        ]
        terms = zip(model.slopes, features, *model.limits)
        logit = model.intercept + sum(
            slope * min(max(value, low), high) for slope, value, low, high in terms
        )
        assert row[-2:] == pytest.approx((features[0], 1 / (1 + math.exp(-logit))))
