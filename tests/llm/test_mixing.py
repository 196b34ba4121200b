"""Test source mixing against a reference implementation based on a sort and a running sum."""

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from sigsift.llm import mixing, queries
from sigsift.llm.mixing import (
    copy_index,
    assign_cyclic_weights,
    mix_sources,
    plan_mixture,
    size_and_quality,
)
from sigsift.llm.texts import hash_to_unit_interval
from tests.builders import INF, NAN, make_dataframe
from tests.comparing import assert_matches_sql
from tests.llm.documents import (
    assert_columns_preserved,
    documents,
    with_colliding_columns,
)


def reference_targets(sizes, weights):
    targets, uncapped = {}, set(sizes)
    while True:
        per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if weights[source] * per_weight > 3 * sizes[source]
        }
        if not over_cap:
            return targets | {
                source: weights[source] * per_weight for source in uncapped
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped -= over_cap


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.mark.parametrize("ranges", [mixing.RANGES_PER_OCTAVE, (1, 4)])
def test_plan_takes_full_epochs_then_lowest_sampling_keys(spark, monkeypatch, ranges):
    monkeypatch.setattr(mixing, "RANGES_PER_OCTAVE", ranges)
    rng = np.random.default_rng(0)
    weights = {"hot": 2, "tiny": 5, "small": 2, "middle": 3, None: 1}
    docs = make_dataframe(
        spark,
        doc_id=range(3000),
        source=rng.choice(list(weights), 3000, p=[0.6, 0.01, 0.06, 0.23, 0.1]),
        size=rng.integers(50, size=3000),
        quality=rng.choice([0.1, 1.0], 3000),
    ).withColumn("draw", hash_to_unit_interval(xxhash64(lit(42), "doc_id", "size")))
    groups = group_by_source(
        plan_mixture(
            docs.repartition(ranges[0] % 5 + 1), weights, quality="quality"
        ).collect()
    )
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}
    targets = reference_targets(sizes, weights)
    assert (targets["tiny"], targets["small"]) == (
        3 * sizes["tiny"],
        3 * sizes["small"],
    )
    for source, rows in groups.items():
        epochs, remaining = divmod(targets[source], sizes[source])
        for row in sorted(rows, key=lambda row: -np.log(row.draw) / row.quality):
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.copies == epochs + (remaining > 0 and 2 * remaining >= row.size)
            assert row.taken == pytest.approx(
                epochs * row.size + np.clip(remaining, 0, row.size), abs=0.5
            )
            remaining -= row.size
    sampled_by_quality = Counter(row.quality for row in groups["hot"] if row.copies)
    assert sampled_by_quality[1.0] > 4 * sampled_by_quality[0.1] > 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_budget_cutoff_within_duplicate_rows_keeps_as_many_as_fit(spark, partitions):
    rows = [
        (1, "three more words", "en", "hot"),
        (None, "two words", "en", None),
    ] * 300 + [(2, "one", "en", "tiny")]
    docs = with_colliding_columns(documents(spark, rows)).repartition(partitions)
    mixed = mix_sources(
        docs, {"hot": 1, None: 2, "tiny": 1}, size=size_and_quality(spark)["size"]
    )
    assert mixed.columns == docs.columns
    # The tiny source is capped at 3 of the 1,501 words, leaving targets of 499 1/3 and 998 2/3 for the others.
    assert Counter(row.source for row in mixed.collect()) == {
        "hot": 166,
        None: 499,
        "tiny": 3,
    }


def test_weights_cycle_in_code_point_order_with_null_last(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [
        *sorted(["", "B", "a", "é", "\uffff", "😀", *(f"src{i}" for i in range(30))]),
        None,
    ]
    weights_df = assign_cyclic_weights(
        make_dataframe(spark, source=names[::-1] * 2), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == dict(zip(names, cycle((5, 2, 1))))


def test_handles_edge_case_sizes_qualities_and_weights(spark):
    docs = make_dataframe(
        spark,
        doc_id=range(8),
        source=["a", "a", "a", "a", "a", "unweighed", "empty", "empty"],
        size=[10, 10, 10, 10, 10, 30, None, -4],
        quality=[None, NAN, -1.0, 0.0, INF, 1.0, 1.0, 1.0],
    )
    rows = sorted(
        plan_mixture(
            docs, {"a": 1, "empty": 9, "absent": 9}, quality="quality", budget=0.75
        ).collect()
    )
    assert [(row.target, row.copies) for row in rows] == [
        *[(60, 1)] * 4,
        (60, 2),
        *[(0, 0)] * 3,
    ]


def test_handles_edge_case_rows_and_empty_table(spark, odd_docs, no_docs):
    options = {
        "weights": {"web": 5, "books": 1, None: 1},
        "size": size_and_quality(spark)["size"],
    }
    planned = plan_mixture(odd_docs, **options)
    assert_columns_preserved(
        planned, rows := planned.collect(), ["source_size", "target", "taken", "copies"]
    )
    assert {(row.source_size, row.copies) for row in rows if row.source == "web"} == {
        (28, 3)
    }
    mixed = mix_sources(odd_docs, **options)
    assert mixed.columns == odd_docs.columns
    assert Counter(row[:4] for row in mixed.collect()) == Counter(
        row[:4] for row in rows for _ in range(row.copies)
    )
    assert plan_mixture(no_docs, **options).collect() == []


def test_truncation_meets_target_word_counts_exactly(spark):
    book = "".join(f"\t w{i}" for i in range(100_000))
    docs = documents(
        spark, [(1, book, "en", "book"), *[(2, "a b c d e f g ", "en", "web")] * 100]
    )
    options = {"size": size_and_quality(spark)["size"], "budget": 26_000 / 100_700}
    planned = plan_mixture(docs, {"book": 25, "web": 1}, **options)
    assert dict(planned.groupBy("source").sum("taken").collect()) == {
        "book": 25_000,
        "web": 1000,
    }
    text_counts = Counter(
        row.text
        for row in mix_sources(
            docs, {"book": 25, "web": 1}, "text", **options
        ).collect()
    )
    assert text_counts == {
        book[: book.index("\t w25000")]: 1,
        "a b c d e f g ": 142,
        "a b c d e f": 1,
    }


def test_copy_index_continues_across_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = (
        make_dataframe(spark, doc_id=[4, 4, 4, 4, 4, None, None, 2, 4])
        .coalesce(1)
        .select(copy_index("doc_id"))
        .collect()
    )
    assert [row[0] for row in rows] == [0, 1, 2, 3, 4, 0, 1, 0, 0]


@pytest.mark.parametrize("tables", ["tiny_dir", "small_dir"])
def test_query_samples_each_source_within_one_word_of_target(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = queries.source_mixture(spark, data_dir)
    assert_matches_sql(
        result.select("doc_id", "size", "source_size"),
        queries.SOURCE_SIZES_SQL,
        data_dir,
    )
    groups = group_by_source(result.collect())
    sizes = {source: rows[0].source_size for source, rows in groups.items()}
    for source, target in reference_targets(
        sizes, dict(zip(sorted(sizes), cycle((5, 2, 1))))
    ).items():
        rows = groups[source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) < 1
