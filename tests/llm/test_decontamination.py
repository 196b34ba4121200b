"""Test benchmark decontamination against a brute-force sliding-window reference."""

from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sigsift.llm import decontamination, queries
from sigsift.llm.decontamination import (
    count_leaks,
    find_contamination,
    find_contamination_in_index,
    index_corpus,
    remove_contamination,
)
from sigsift.llm.fm_index import FmIndex, suffix_array
from sigsift.runtime import create_small_df
from tests.comparing import assert_matches_sql, get_query_plan
from tests.llm.documents import (
    LONG_TEXT,
    assert_columns_preserved,
    documents_from_texts,
    read_rows,
    with_colliding_columns,
)
from tests.llm.test_licenses import words

ADDED_COLUMNS = ["n_words", "n_hit", "hit_spans", "items"]


def make_benchmark_df(spark, items):
    return with_colliding_columns(
        create_small_df(spark, items, "item_id long, text string")
    )


def reference_contamination(text, items, window):
    doc_words = words(text)
    hits = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items if words(item_text)
    ):
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + size]) in ngrams:
                hits.update(range(i, i + size))
                matched_ids.add("" if item_id is None else str(item_id))
    starts = sorted(i for i in hits if i - 1 not in hits)
    ends = sorted(i + 1 for i in hits if i + 1 not in hits)
    return [len(doc_words), len(hits), list(zip(starts, ends)), sorted(matched_ids)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=200),
    st.lists(st.integers(0, 2), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(symbols, pattern):
    text = [*symbols, 3]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    index = FmIndex(**FmIndex.of(np.array(text), sample_step=5).fields())
    _, positions = index.locate(
        *index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    )
    assert sorted(positions) == [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (300, 250)]
)
def test_matches_reference_for_any_shard_and_block_size(
    spark, monkeypatch, shard_bytes, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(0)
    vocabulary = ["Ab", "aB,", "c_1", "É", "é", "[z]", "@`{"]

    def make_random_text(word_limit):
        return " ".join(rng.choice(vocabulary, rng.integers(word_limit)))

    texts = [
        *(make_random_text(60) for _ in range(80)),
        "ab " * 500,
        "ab " * 500,
        "only a",
        "phrase",
        "Only a: phrase",
    ]
    items = [
        *((item_id, make_random_text(12)) for item_id in range(2, 14)),
        (2, "ab " * 9),
        (None, "only a phrase"),
        (1, None),
    ]
    items += [(100, items[5][1]), items[0]]
    result_df = find_contamination(
        documents_from_texts(spark, texts),
        make_benchmark_df(spark, items),
        window=4,
        shard_bytes=shard_bytes,
    )
    assert [
        [row[name] for name in ADDED_COLUMNS] for row in sorted(result_df.collect())
    ] == [reference_contamination(text, items, 4) for text in texts]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("aAé  ,", max_size=150),
    st.lists(st.text("aé  ", max_size=14), max_size=4),
    st.integers(1, 40),
)
def test_long_text_is_fully_searched_with_bounded_index_size(text, items, shard_bytes):
    block = {
        "id": pa.array(map(str, range(len(items))), pa.string()),
        "text": pa.array(items, pa.binary()),
    }
    windows = decontamination._Windows.of(pa.table(block), 3)
    empty_spans = pa.array(
        [[]], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    )
    with mock.patch.object(FmIndex, "of", side_effect=FmIndex.of) as build_spy:
        (result,) = decontamination._search_texts(
            windows, shard_bytes, pa.array([text.encode()]), empty_spans
        ).to_pylist()
    n_words, _, spans, item_ids = reference_contamination(text, enumerate(items), 3)
    assert (result["n_words"], sorted(result["items"])) == (n_words, item_ids)
    assert [tuple(span.values()) for span in result["spans"]] == spans
    assert (
        max(len(call.args[0]) for call in build_spy.call_args_list)
        <= shard_bytes // 2 + 4
    )


@pytest.mark.parametrize(("window", "block_bytes"), [(10, 1 << 20), (2, 100)])
def test_saved_index_matches_reference(
    spark, odd_docs, monkeypatch, out, window, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [
        (1, LONG_TEXT[-300:]),
        (2, "very SAME row"),
        (3, ""),
        (4, "two texts 😀"),
        (None, "has no id"),
    ]
    items += [(5, "row comes twice" + " " * 200), (2, "the very" + " " * 200)]
    index_df = index_corpus(odd_docs, shard_bytes=70)
    index_df.write.parquet(out)
    result_df = find_contamination_in_index(
        spark.read.parquet(out), make_benchmark_df(spark, items), window
    )
    rows = [
        [row.doc_id, row.n_words, row.n_hit, list(map(tuple, row.hit_spans)), row[4]]
        for row in result_df.collect()
    ]
    expected = [
        [row.doc_id, *reference_contamination(row.text, items, window)]
        for row in odd_docs.collect()
    ]
    assert result_df.columns == ["doc_id", *ADDED_COLUMNS] and sorted(
        rows, key=repr
    ) == sorted(expected, key=repr)
    assert "Exchange" not in get_query_plan(result_df)


def test_handles_empty_index_and_empty_benchmark(spark, odd_docs, no_docs):
    assert (
        find_contamination_in_index(
            index_corpus(no_docs), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert {
        row.n_hit
        for row in find_contamination_in_index(
            index_corpus(odd_docs), make_benchmark_df(spark, [])
        ).collect()
    } == {0}


def test_removes_only_contaminated_spans(spark):
    texts = ["Begin. One, TWO three; four — für one two three!", "one two four", None]
    cleaned_df = remove_contamination(
        documents_from_texts(spark, texts),
        make_benchmark_df(spark, [(1, "one two three four")]),
        window=3,
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        "Begin.  — für !",
        *texts[1:],
    ]


def test_marker_prevents_new_matches_across_removed_span(spark):
    docs_df = documents_from_texts(spark, ["one two red green three"])
    benchmark_df = make_benchmark_df(spark, [(1, "one two three"), (2, "red green")])
    unmarked_df, marked_df = (
        remove_contamination(docs_df, benchmark_df, marker=marker)
        for marker in ("", "<X>")
    )
    assert [
        find_contamination(df, benchmark_df).first().n_hit
        for df in (unmarked_df, marked_df)
    ] == [3, 0]
    assert marked_df.first().text == "one two <X> three"


def test_counts_leaks_for_every_benchmark_item(spark, odd_docs, no_docs):
    benchmark_df = make_benchmark_df(
        spark,
        [(2, "very SAME row"), (2, "comes twice"), (3, None), (None, "has no id")],
    )
    assert sorted(count_leaks(odd_docs, benchmark_df).collect()) == [
        ("", 1, None),
        ("2", 3, 6),
        ("3", 0, None),
    ]
    assert [
        row.n_documents for row in count_leaks(no_docs, benchmark_df).collect()
    ] == [0, 0, 0]
    assert count_leaks(odd_docs, make_benchmark_df(spark, [])).collect() == []


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    items = [(1, LONG_TEXT[-300:]), (2, "very SAME row"), (3, ""), (4, "two texts 😀")]
    benchmark_df = make_benchmark_df(spark, items)
    result_df = find_contamination(odd_docs, benchmark_df)
    assert_columns_preserved(result_df, rows := result_df.collect(), ADDED_COLUMNS)
    assert all(
        [row[name] for name in ADDED_COLUMNS]
        == reference_contamination(row.text, items, 10)
        for row in rows
    )
    cleaned_df = remove_contamination(odd_docs, benchmark_df)
    assert cleaned_df.columns == odd_docs.columns
    changed_rows = Counter(cleaned_df.collect()) - Counter(odd_docs.collect())
    assert sorted(row.doc_id for row in changed_rows.elements()) == [5, 6, 6, 7, 8]
    assert find_contamination(no_docs, benchmark_df).collect() == []
    assert {
        row.n_hit
        for row in find_contamination(odd_docs, make_benchmark_df(spark, [])).collect()
    } == {0}


def test_query_matches_sql_in_single_scan_without_shuffle(spark, small_dir):
    report_df = queries.benchmark_overlap(spark, small_dir)
    assert_matches_sql(report_df, queries.BENCHMARK_OVERLAP_SQL, small_dir)
    assert (
        "Exchange" not in get_query_plan(report_df)
        and get_query_plan(report_df).count("ArrowEvalPython") == 1
    )
    assert 0 < report_df.filter("contaminated").count() < report_df.count() / 4


def test_leaked_items_query_matches_sql(spark, tiny_dir):
    assert_matches_sql(
        queries.leaked_benchmark_items(spark, tiny_dir),
        queries.LEAKED_BENCHMARK_ITEMS_SQL,
        tiny_dir,
    )


def test_decontaminated_documents_have_no_hits_and_retain_other_words(spark, small_dir):
    benchmark_df = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    overlap_by_id = {
        row.doc_id: row for row in queries.benchmark_overlap(spark, small_dir).collect()
    }
    original_texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir)}
    rows = find_contamination(
        queries.decontaminated_documents(spark, small_dir), benchmark_df
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(original_texts)
    for row in rows:
        n_clean_words = (
            overlap_by_id[row.doc_id].n_words - overlap_by_id[row.doc_id].n_hit
        )
        assert (row.n_hit, row.n_words - row.text.count(queries.REMOVAL_MARKER)) == (
            0,
            n_clean_words,
        )
        assert (row.text != original_texts[row.doc_id]) == overlap_by_id[
            row.doc_id
        ].contaminated
