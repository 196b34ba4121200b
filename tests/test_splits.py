from collections import Counter

import numpy as np
import pytest

from sigsift.operators.splits import assign_folds, label_events, split_events
from sigsift.plans.preparation import deduplicate_and_label_events, publish_splits
from sigsift.runtime import create_small_df
from sigsift.sources.files import read_published
from tests.builders import SYNTHETIC_FEATURES, make_dataframe, make_synthetic_events


def make_labeled_events(spark, n_background, n_signal):
    return create_small_df(
        spark,
        enumerate([0] * n_background + [1] * n_signal),
        "event_id long, is_signal int",
    )


def test_unknown_and_null_event_types_are_labeled_background(spark):
    events = make_dataframe(spark, event_id=range(6), event_type=[0, 1, 2, 5, 9, None])
    assert [row.is_signal for row in label_events(events, ()).collect()] == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        (
            (1005, 15),
            {(0, "test"): 302, (0, "validation"): 141, (0, "train"): 562}
            | {(1, "test"): 5, (1, "validation"): 2, (1, "train"): 8},
        ),
        ((1, 2), {(0, "train"): 1, (1, "test"): 1, (1, "train"): 1}),
        ((0, 0), {}),
    ],
)
def test_split_sizes_are_exact_and_round_half_up(spark, sizes, expected):
    rows = split_events(
        make_labeled_events(spark, *sizes), validation_share=0.2
    ).collect()
    assert Counter((row.is_signal, row.split_name) for row in rows) == expected


def test_test_set_depends_only_on_seed(spark):
    def get_test_ids(events, **options):
        return {
            row.event_id
            for row in split_events(events, **options)
            .filter("split_name = 'test'")
            .collect()
        }

    events = make_labeled_events(spark, 1200, 800)
    baseline_ids = get_test_ids(events)
    assert baseline_ids == get_test_ids(
        events.orderBy(-events.event_id).repartition(7), validation_share=0.2
    )
    assert len(baseline_ids & get_test_ids(events, seed=1)) < 0.4 * len(baseline_ids)
    assert np.mean(list(baseline_ids)) == pytest.approx(1000, abs=40)


def test_remainder_is_assigned_to_first_folds(spark):
    fold_counts = Counter(
        row.fold for row in assign_folds(make_labeled_events(spark, 60, 43)).collect()
    )
    assert [fold_counts[fold] for fold in range(5)] == [21, 21, 21, 20, 20]


def test_stratified_folds_balance_rare_class(spark):
    fold_counts = Counter(
        (row.is_signal, row.fold)
        for row in assign_folds(
            make_labeled_events(spark, 52, 3), stratified=True
        ).collect()
    )
    assert [[fold_counts[label, fold] for fold in range(5)] for label in (0, 1)] == [
        [11, 11, 10, 10, 10],
        [1, 1, 1, 0, 0],
    ]


def test_published_splits_are_deduplicated_and_include_features(spark, out):
    events = make_synthetic_events(spark, 100)
    published_df = publish_splits(
        split_events(
            deduplicate_and_label_events(events.union(events), SYNTHETIC_FEATURES)
        ),
        out,
    )
    assert published_df.columns == [
        "event_id",
        *SYNTHETIC_FEATURES,
        "is_signal",
        "split_name",
    ]
    balance = read_published(spark, out, "balance").collect()
    assert (
        sum(row.n for row in balance)
        == sum(row.n_signal + row.n_background for row in balance)
        == 100
    )
