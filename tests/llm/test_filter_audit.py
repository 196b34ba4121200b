"""Test the filter audit against applying the filters sequentially in every order."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col

from sigsift.llm import queries
from sigsift.llm.filter_audit import (
    audit_filters,
    flag_duplicates,
    count_passing_by_subset,
)
from tests.builders import make_dataframe
from tests.comparing import assert_matches_sql
from tests.llm.documents import EDGE_CASE_ROWS, documents, with_colliding_columns


def test_counts_passing_rows_for_every_filter_subset():
    counts_by_mask = np.random.default_rng(0).integers(100, size=(32, 3))
    expected = [
        sum(counts_by_mask[mask] for mask in range(32) if not mask & active)
        for active in range(32)
    ]
    assert np.array_equal(count_passing_by_subset(counts_by_mask), expected)


def test_audit_steps_match_sequential_filtering(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rng = np.random.default_rng(1)
    filter_names = ["short", "mask", "step"]
    flags = {
        name: rng.choice([True, False, None], 300).tolist()
        for name in (*filter_names, "cells")
    }
    docs_df = make_dataframe(
        spark,
        part=rng.choice(["hot", "hot", "a", "b", "", None], 300).tolist(),
        **flags,
    )
    expected, shapley = [], Counter()
    for group in ("hot", "a", "b", ""):
        rows = [row for row in docs_df.collect() if (row.part or "") == group]
        for order in permutations(filter_names):
            remaining = rows
            for step, name in enumerate(order, 1):
                dropped, remaining = [row for row in remaining if row[name]], [
                    row for row in remaining if not row[name]
                ]
                failing = [row for row in rows if row[name]]
                n_unique = sum(
                    sum(bool(row[other]) for other in filter_names) == 1
                    for row in failing
                )
                counts = (
                    len(remaining),
                    len(dropped),
                    len(failing) - len(dropped),
                    n_unique,
                    sum(bool(row.cells) for row in dropped),
                )
                expected.append((group, ">".join(order), step, *counts, name))
                shapley[group, name] += len(dropped)
    audit_df = audit_filters(
        docs_df,
        {name: col(name) for name in filter_names},
        "part",
        {"a.b": col("cells")},
        ">",
    )
    assert sorted(audit_df.collect()) == sorted(
        (*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in expected
    )


def test_flags_only_rows_above_min_id_as_duplicates(spark):
    docs_df = with_colliding_columns(
        make_dataframe(
            spark, doc_id=[3, 1, 1, None, 2, 4, 5], key_of_text=[*"aaaab", None, None]
        )
    )
    flagged_df = flag_duplicates(docs_df, "key_of_text")
    assert (
        flagged_df.columns == [*docs_df.columns, "is_copy"] and flagged_df.count() == 7
    )
    assert [row.doc_id for row in flagged_df.collect() if row.is_copy] == [3]


def test_handles_empty_input_and_rejects_empty_filters(no_docs):
    assert audit_filters(no_docs, {"A": col("text").isNull()}).collect() == []
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filters(no_docs, {})


def test_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.filter_interactions(spark, small_dir),
        queries.FILTER_INTERACTIONS_SQL,
        small_dir,
    )


def test_query_matches_sql_on_edge_cases_and_boundary_values(spark, tmp_path):
    half_distinct = " ".join(f"w{i // 2}" for i in range(200))
    texts = [
        half_distinct,
        f"{half_distinct}\x0bw0",
        half_distinct[3:],
        "A" + "😀" * 49,
        "A" + "😀" * 48,
        "a\xa0a | b",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((20 + i, text, "en", "") for i, text in enumerate(texts)),
    ]
    with_colliding_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = make_dataframe(
        spark,
        doc_id=[1, 1, 6, 22, 99, None],
        quality=[1, 1, None, 0, 1, 1],
        toxic=[0, 0, 1, None, 1, 1],
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    audit_df = queries.filter_interactions(spark, str(tmp_path))
    assert_matches_sql(audit_df, queries.FILTER_INTERACTIONS_SQL, str(tmp_path))
