"""Test the best split per feature against a brute-force search over all thresholds."""

import numpy as np
import pytest

from sigsift.operators.cuts import find_best_splits
from tests.builders import INF, NAN, make_dataframe
from tests.comparing import get_query_plan


def entropy(labels):
    return -sum(p * np.log2(p) for p in (labels.mean(), 1 - labels.mean()) if p)


def brute_force_best_cut(values, labels):
    values, labels = values[np.isfinite(values)], labels[np.isfinite(values)]
    distinct_values, splits = np.unique(values), []
    for lower, upper in zip(distinct_values, distinct_values[1:]):
        left = labels[values <= lower]
        right = labels[values > lower]
        if min(len(left), len(right)) >= 8:
            gain = entropy(labels) - (
                len(left) * entropy(left) + len(right) * entropy(right)
            ) / len(labels)
            splits.append((lower / 2 + upper / 2, gain, len(left), left.sum()))
    best_splits = (
        split
        for split in splits
        if split[1] >= max(gain for _, gain, *_ in splits) - 1e-12
    )
    return len(labels), labels.sum(), *next(best_splits, [None] * 4)


def test_best_splits_match_brute_force(spark):
    rng, n = np.random.default_rng(0), 400
    labels = np.arange(n, dtype=np.int32) % 2
    base_values = rng.normal(size=n) + labels
    columns = {
        "plain": base_values,
        "steep": np.exp(120 * base_values),
        "huge": 1.5e308 + 1e306 * base_values,
        "tied": np.where(
            rng.random(n) < 0.2, rng.choice([NAN, INF, -INF], n), base_values.round()
        ),
        "mirrored": np.where(labels == 1, 1.0, np.arange(n) % 4),
        "useless": np.arange(n) // 2 * 1.0,
        "zeros": np.where(labels == 1, 0.0, -0.0),
        "rare": (np.arange(n) < 7) * 1.0,
        "absent": np.full(n, NAN),
    }
    splits_df = find_best_splits(
        make_dataframe(spark, is_signal=labels, **columns), list(columns)
    )
    actual = {row.feature: row[1:] for row in splits_df.collect()}
    assert actual == {
        name: pytest.approx(brute_force_best_cut(values, labels), abs=1e-12)
        for name, values in columns.items()
    }
    assert actual["steep"][3:] == actual["plain"][3:] and (
        actual["mirrored"][2],
        actual["useless"][4],
    ) == (0.5, 8)
    assert "SinglePartition" not in get_query_plan(splits_df)


def test_empty_input_returns_null_split(spark):
    events = make_dataframe(spark, is_signal=[1], x=[1.0]).filter("x < 0")
    assert find_best_splits(events, ["x"]).collect() == [
        ("x", 0, 0, None, None, None, None)
    ]
