import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sigsift.llm import exact_dedup, queries
from sigsift.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.builders import make_dataframe
from tests.comparing import assert_matches_sql, get_query_plan
from tests.llm.documents import EDGE_CASE_ROWS, documents_from_texts


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(doc_id)
    for digest, ids in groups.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


def test_misra_gries_finds_heavy_hitters_within_error_bound(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 4)
    digests = np.random.default_rng(0).zipf(1.3, 5000).astype(str)
    summary = dict(
        misra_gries(
            make_dataframe(spark, digest=digests, row=range(5000)), 5000, counters=19
        ).collect()
    )
    assert 3 <= len(summary) <= 19
    assert all(
        0 <= count - summary.get(digest, 0) <= 5000 / 20
        for digest, count in Counter(digests).items()
    )


def test_deduplicates_skewed_and_regular_keys_consistently(spark):
    texts = ["Hot TEXT" if i % 3 == 0 else f"Text {i % 200}" for i in range(900)] + [
        "hot text"
    ]
    docs_df = documents_from_texts(spark, texts)
    expected = list(reference_duplicate_groups(enumerate(texts)))
    assert sorted(find_exact_duplicates(docs_df, counters=8).collect()) == sorted(
        expected
    )
    deduped_rows = drop_exact_duplicates(docs_df, counters=8).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        {keep_id for _, keep_id, *_ in expected}
    )


def test_case_folding_is_ascii_only(spark):
    rows = sorted(
        find_exact_duplicates(
            documents_from_texts(spark, ["ÉCOLE", "École", "école", "\u212a", "k"])
        ).collect()
    )
    assert [row.keep_id for row in rows] == [1, 1, 2, 3, 4]


@pytest.mark.parametrize("counters", [1, 100])
def test_handles_edge_cases_on_skewed_and_regular_paths(odd_docs, counters):
    assert Counter(
        find_exact_duplicates(odd_docs, counters=counters).collect()
    ) == Counter(reference_duplicate_groups(EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(
        odd_docs.where("doc_id IS DISTINCT FROM 7"), counters=counters
    )
    assert deduped_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 3, 4, 5, 6, 8, 8, None]
    )


def test_handles_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_sql_without_python_udfs(spark, small_dir):
    result_df = queries.exact_duplicates(spark, small_dir)
    assert_matches_sql(result_df, queries.EXACT_DUPLICATES_SQL, small_dir)
    assert "BroadcastHashJoin" in get_query_plan(result_df) and not re.search(
        "Python|Arrow|Pandas|RDD", get_query_plan(result_df)
    )
