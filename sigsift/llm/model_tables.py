"""Serialize fitted classifiers as single-row DataFrames, so they can be saved to Parquet and reused across corpora.

A deserialized model produces exactly the same scores as the original, even if it was fitted on no training examples.
"""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from sigsift.llm.language import LanguageModel, Vocabulary
from sigsift.llm.quality import QualityModel
from sigsift.runtime import create_small_df

QUALITY_SCHEMA = "dictionaries array<binary>, limits array<array<double>>, slopes array<double>, intercept double"
LANGUAGE_SCHEMA = (
    "languages array<string>, longest_ngram int, feature_of array<int>, idf array<double>, weights array<float>, "
    "temperature double"
)


def _collect_single_row(table: DataFrame, schema: str, model_type: str) -> Row:
    rows = table.take(2) if table.columns == StructType.fromDDL(schema).names else []
    if len(rows) != 1:
        raise ValueError(f"Expected a table with exactly one {model_type} model")
    return rows[0]


def quality_model_to_table(spark: SparkSession, model: QualityModel) -> DataFrame:
    """Serialize the model's two dictionaries and calibration parameters to a single-row DataFrame."""
    limits = [limit.tolist() for limit in model.limits]
    return create_small_df(
        spark,
        [(model.dictionaries, limits, model.slopes, model.intercept)],
        QUALITY_SCHEMA,
    )


def quality_model_from_table(table: DataFrame) -> QualityModel:
    """Load a model serialized by ``quality_model_to_table``. Raise ``ValueError`` for any other table."""
    row = _collect_single_row(table, QUALITY_SCHEMA, "quality")
    dictionaries = tuple(map(bytes, row.dictionaries))
    limits = tuple(map(np.array, row.limits))
    return QualityModel(dictionaries, limits, np.array(row.slopes), row.intercept)


def language_model_to_table(spark: SparkSession, model: LanguageModel) -> DataFrame:
    """Serialize the model's languages, vocabulary, weights (row-major) and temperature to a single-row DataFrame."""
    vocab = model.vocabulary
    row = (
        model.languages,
        vocab.longest,
        vocab.feature_of,
        vocab.idf,
        model.weights.ravel(),
        model.temperature,
    )
    return create_small_df(spark, [row], LANGUAGE_SCHEMA)


def language_model_from_table(table: DataFrame) -> LanguageModel:
    """Load a model serialized by ``language_model_to_table``. Raise ``ValueError`` for any other table."""
    row = _collect_single_row(table, LANGUAGE_SCHEMA, "language")
    vocabulary = Vocabulary(
        row.longest_ngram, np.array(row.feature_of, np.int32), np.array(row.idf)
    )
    weights = np.array(row.weights, np.float32).reshape(
        len(row.idf), len(row.languages)
    )
    return LanguageModel(tuple(row.languages), vocabulary, weights, row.temperature)
