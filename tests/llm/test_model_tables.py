"""Test that classifiers produce identical scores after a Parquet round trip."""

from collections import Counter

import pytest

from sigsift.llm.language import fit_language_model, identify_languages
from sigsift.llm.model_tables import (
    language_model_from_table,
    language_model_to_table,
    quality_model_from_table,
    quality_model_to_table,
)
from sigsift.llm.quality import fit_quality_model, score_quality
from sigsift.runtime import stored
from sigsift.sources.tables import read_table


@pytest.fixture(params=["documents", "empty table"])
def examples(request, spark, tiny_dir, no_docs):
    return (
        read_table(spark, tiny_dir, "documents")
        if request.param == "documents"
        else no_docs
    )


def test_quality_model_round_trip(spark, tiny_dir, examples, odd_docs):
    model = fit_quality_model(examples, read_table(spark, tiny_dir, "labels"))
    table = stored(quality_model_to_table(spark, model))
    before, after = (
        Counter(score_quality(odd_docs, m).collect())
        for m in (model, quality_model_from_table(table))
    )
    assert before == after
    for invalid_table in (table.limit(0), table.union(table), odd_docs.limit(1)):
        with pytest.raises(ValueError, match="exactly one quality model"):
            quality_model_from_table(invalid_table)


def test_language_model_round_trip(spark, examples, odd_docs):
    model = fit_language_model(examples)
    loaded = language_model_from_table(stored(language_model_to_table(spark, model)))
    before, after = (
        Counter(identify_languages(odd_docs, m).collect()) for m in (model, loaded)
    )
    assert before == after
