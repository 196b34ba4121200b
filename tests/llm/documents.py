"""Small synthetic document tables for tests."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sigsift.runtime import create_small_df

SCHEMA = "doc_id long, text string, lang string, source string"

LONG_TEXT = " ".join(f"Word{i % 977} über{i % 13}," for i in range(70_000))
EDGE_CASE_ROWS = [
    (1, "A plain text, and nothing else.", "en", "web"),
    (2, None, None, None),
    (3, "", "en", "web"),
    (4, " \t\r\n", "en", None),
    (5, LONG_TEXT, "de", "books"),
    (6, "The very same row comes twice", "en", "web"),
    (6, "The very same row comes twice", "en", "web"),
    (7, "THE VERY SAME ROW COMES TWICE", "en", "books"),
    (8, "One id \0 with two texts 😀", "en", "web"),
    (8, "ÉCOLE İstanbul ΣΊΣΥΦΟΣ", "fr", "web"),
    (None, "This one has no id", "en", "books"),
]

# Output and intermediate column names used by the operators, plus some names that require quoting.
COLLIDING_COLUMNS = """
    _measures _digest _heavy _place _identity _winner _plan _copy a.b `tick` before cell component_id copies count
    digest draw fingerprint first group id ids KEY label lang_pred licenses n_tokens n_words part personal_data
    quality_score queue rank root row salt score shard start target vector weight winner _run _shift rows
    _first _findings _latest items n_hit error
""".split()


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_small_df(spark, rows, SCHEMA)


def documents_from_texts(spark: SparkSession, texts) -> DataFrame:
    return documents(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("clash").alias(name) for name in COLLIDING_COLUMNS))


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_columns_preserved(
    result_df: DataFrame, rows: list, added_columns: list[str]
) -> None:
    """Assert that the edge-case rows and all colliding columns are unchanged, apart from ``added_columns``."""
    passthrough_columns = [
        name for name in COLLIDING_COLUMNS if name not in added_columns
    ]
    assert sorted(result_df.columns) == sorted(
        {"doc_id", "text", "lang", "source", *COLLIDING_COLUMNS, *added_columns}
    )
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert {row[name] for row in rows for name in passthrough_columns} == {"clash"}
