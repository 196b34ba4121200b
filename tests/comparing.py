"""Helpers for comparing Spark results with DuckDB, and shared brute-force reference statistics."""

import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
        )
    return connection


def _is_close(first, second) -> bool:
    if isinstance(first, (list, tuple)) and isinstance(second, (list, tuple)):
        return len(first) == len(second) and all(map(_is_close, first, second))
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(first) and math.isnan(second)
        )
    return type(first) is type(second) and first == second


def _row_sort_key(row: tuple) -> str:
    return repr(
        [
            value
            for value in row
            if value is not None and not isinstance(value, (float, list))
        ]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding.

    Rows are aligned by sorting on their non-null values, excluding floats and lists.
    """
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())


def get_query_plan(df) -> str:
    """Return the current physical plan. After an action, this is the final plan that was executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def pairwise_auc(labels, scores) -> float | None:
    """Return the fraction of signal-background pairs in which signal scores higher, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signal = scores[labels == 1][:, None]
    background = scores[labels == 0]
    if not signal.size or not background.size:
        return None
    return float((signal > background).mean() + (signal == background).mean() / 2)


def digamma(n):
    return (
        np.concatenate([[0], np.cumsum(1 / np.arange(1, np.max(n) + 1))])[
            np.asarray(n) - 1
        ]
        - np.euler_gamma
    )


def knn_mutual_information(values, labels):
    """Return the number of usable values and their k-NN mutual information (k=5), using all pairwise distances."""
    values, labels = values[np.isfinite(values)], labels[np.isfinite(values)]
    has_neighbor = np.bincount(labels, minlength=2)[labels] > 1
    values = values[has_neighbor]
    labels = labels[has_neighbor]
    if not len(values):
        return 0, 0.0
    class_size = np.bincount(labels)[labels]
    k = np.minimum(5, class_size - 1)
    distance = np.abs(values[:, None] - values)
    radius = np.sort(np.where(labels[:, None] == labels, distance, np.inf), axis=1)[
        np.arange(len(k)), k
    ]
    n_within_radius = (distance < radius[:, None]).sum(axis=1)
    return len(values), max(
        0,
        digamma(len(values))
        + np.mean(digamma(k) - digamma(class_size) - digamma(n_within_radius)),
    )
