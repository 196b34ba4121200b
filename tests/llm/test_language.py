import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sigsift.llm import language, queries
from sigsift.llm.language import (
    Ftrl,
    count_ngrams,
    fit_language_model,
    fit_temperature,
    identify_languages,
)
from sigsift.llm.sampling import sample_per_label
from tests.llm.documents import (
    assert_columns_preserved,
    documents,
    documents_from_texts,
    read_rows,
)
from tests.llm.test_quality import is_held_out


def plain_ngrams(text):
    normalized = "".join(
        char.lower() if char.isalpha() else " " for char in f" {text} "
    )
    ngrams = (
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " " and "  " not in ngram)


@pytest.mark.parametrize("step", [7, 1000])
def test_ngram_counts_match_reference(monkeypatch, step):
    monkeypatch.setattr(language, "CHARACTERS_PER_STEP", step)
    texts = ["Banana bandana, BANANA!", "", "12", "a", "Straße größer"]
    text_indices, _, counts = count_ngrams(texts, 3)
    for i, text in enumerate(texts):
        assert sorted(counts[text_indices == i]) == sorted(plain_ngrams(text).values())


def test_vectors_match_reference_tf_idf_and_ties_resolve_to_first_language(spark):
    texts = ["banana bandana", "Ananas und Bananen", "un ananas"]
    model = fit_language_model(
        documents(spark, zip(range(3), texts, ["en", "de", "Fr"], "abc"))
    )
    doc_freq = Counter(ngram for text in texts for ngram in plain_ngrams(text))
    text_indices, _, values = model.vocabulary.vectors(
        test_texts := [*texts, "a bandit"]
    )
    for i, counts in enumerate(map(plain_ngrams, test_texts)):
        tf_idf = [
            (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[gram])))
            for gram, n in counts.items()
            if doc_freq[gram]
        ]
        assert sorted(values[text_indices == i]) == pytest.approx(
            sorted(x / math.hypot(*tf_idf) for x in tf_idf)
        )
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    assert identify_languages(
        documents_from_texts(spark, ["banana"]), zero_weight_model
    ).first()[-2:] == ("Fr", 1 / 3)


def test_ftrl_matches_reference_per_coordinate_update():
    rng = np.random.default_rng(2)
    ftrl = Ftrl(0.5, 0.2, 0.3, 0.1)
    state = np.zeros((2, 6, 3))
    z, n = Counter(), Counter()

    def weight(coord):
        thresholded = (
            z[coord] - math.copysign(0.3, z[coord]) if abs(z[coord]) > 0.3 else 0
        )
        return -thresholded / ((0.2 + math.sqrt(n[coord])) / 0.5 + 0.1)

    for label in rng.integers(3, size=40):
        features, values = rng.choice(6, 3, replace=False), rng.random(3)
        exp_logits = [
            math.exp(
                sum(x * weight((feature, k)) for feature, x in zip(features, values))
            )
            for k in range(3)
        ]
        for feature, x in zip(features, values):
            for k in range(3):
                gradient, coord = x * (
                    exp_logits[k] / sum(exp_logits) - (k == label)
                ), (feature, k)
                z[coord] += gradient - (
                    math.sqrt(n[coord] + gradient**2) - math.sqrt(n[coord])
                ) / 0.5 * weight(coord)
                n[coord] += gradient**2
        ftrl.learn(state, features, values, label)
    assert ftrl.weights(state).ravel() == pytest.approx(
        [weight(coord) for coord in np.ndindex(6, 3)]
    )


def test_model_with_300_languages_respects_max_model_bytes(spark):
    # Each synthetic language uses its own two-character alphabet.
    rows = [
        (i, f"{chr(0x4E00 + i)}{chr(0x6000 + i)} " * 3, f"lang{i}", None)
        for i in range(300)
    ]
    model = fit_language_model(docs := documents(spark, rows), max_model_bytes=2 << 20)
    assert len(model.languages) == 300 and 1 << 20 < model.weights.nbytes <= 2 << 20
    assert identify_languages(docs, model).filter("lang = lang_pred").count() == 300


def test_ftrl_learns_informative_features_and_keeps_noise_weights_at_zero():
    rng = np.random.default_rng(0)
    ftrl = Ftrl(l1=1.0)
    state = np.zeros((2, 500, 3))
    for label in rng.integers(3, size=600):
        ftrl.learn(state, np.array([label, rng.integers(3, 500)]), np.ones(2), label)
    weights = ftrl.weights(state)
    assert (
        weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
        and (weights[3:] == 0).mean() > 0.99
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(20_000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_sample_is_bounded_and_keeps_label_with_only_duplicates(spark):
    df = spark.range(9000).selectExpr(
        "id % 3 AS label", "xxhash64(IF(id % 3 = 0, 0, id)) AS key"
    )
    sample = sample_per_label(df, 40).collect()
    for label in range(3):
        keys = sorted({row.key % 2**64 for row in df.collect() if row.label == label})
        assert (
            sorted(row.key % 2**64 for row in sample if row.label == label) == keys[:40]
        )


def test_handles_edge_case_rows(odd_docs):
    identified = identify_languages(odd_docs, fit_language_model(odd_docs))
    assert_columns_preserved(
        identified, rows := identified.collect(), ["lang_pred", "lang_score"]
    )
    for row in rows:
        if row.doc_id in (2, 3, 4):
            assert (row.lang_pred, row.lang_score) == ("und", 0)
        else:
            assert row.lang_pred == row.lang and 1 / 3 < row.lang_score <= 1


def test_model_fit_on_empty_table_predicts_undetermined(spark, no_docs):
    model = fit_language_model(no_docs)
    assert identify_languages(no_docs, model).collect() == []
    assert identify_languages(documents_from_texts(spark, ["any text"]), model).first()[
        -2:
    ] == ("und", 0)


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    predictions = {
        row.doc_id: row for row in queries.languages(spark, small_dir).collect()
    }
    docs = read_rows(small_dir)
    held_out = [
        (row["lang"], predictions[row["doc_id"]])
        for row in docs
        if is_held_out(row["doc_id"])
    ]
    assert len(predictions) == len(docs) and sum(
        row.held_out for row in predictions.values()
    ) == len(held_out)
    accuracy = np.mean([lang == row.lang_pred for lang, row in held_out])
    assert accuracy >= 0.98 and np.mean(
        [row.score for _, row in held_out]
    ) == pytest.approx(accuracy, abs=0.03)

    mislabeled = [
        row
        | {"lang": "xx" if is_held_out(row["doc_id"]) else row["lang"], "source": ""}
        for row in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(mislabeled[::-1]), tmp_path / "documents.parquet"
    )
    assert {
        row.doc_id: row for row in queries.languages(spark, str(tmp_path)).collect()
    } == predictions
