"""Tests for profiling, moments, correlations and quantiles, checked against hand-computed and NumPy results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from sigsift.operators.density import compute_density_histograms
from sigsift.operators.profile import count_classes, build_data_quality_report
from sigsift.plans.preparation import prune
from sigsift.sources.files import read_published
from tests.builders import (
    INF,
    NAN,
    SYNTHETIC_FEATURES,
    make_dataframe,
    make_synthetic_events,
)


def test_duplicate_check_distinguishes_null_from_nan_and_by_column(spark):
    df = make_dataframe(
        spark,
        a=[1.0, None, NAN, NAN, INF],
        b=[None, 1.0, None, None, 0.0],
        flag=[True] * 5,
        **{"odd.name": ["x", "x", "x", "x", "X "]},
    )
    assert {row[:3]: row.n for row in build_data_quality_report(df).collect()} == {
        ("missing", "a", ""): 3,
        ("missing", "b", ""): 3,
        ("missing", "flag", ""): 0,
        ("missing", "odd.name", ""): 0,
        ("duplicates", "", ""): 1,
        ("value_count", "odd.name", "x"): 4,
        ("value_count", "odd.name", "X "): 1,
    }


def test_class_totals_include_empty_classes(spark):
    counts = dict(
        count_classes(make_dataframe(spark, event_type=[1, 1, -1, None])).collect()
    )
    assert counts == {"1": 2, "-1": 1, "signal": 2, "background": 0}


def test_pruning_publishes_reduced_events_and_correlation_matrix(spark, out):
    prune(make_synthetic_events(spark), out, [90], SYNTHETIC_FEATURES)
    retained_features = [name for name in SYNTHETIC_FEATURES if name != "twin"]
    assert read_published(spark, out, "events_90").columns == [
        "event_id",
        *retained_features,
        "event_type",
    ]
    assert (
        read_published(spark, out, "correlations_90").count()
        == len(retained_features) ** 2
    )


@pytest.fixture(scope="module")
def shapes():
    rng, n = np.random.default_rng(3), 40_002
    return {
        "heavy": rng.standard_cauchy(n),
        "tied": rng.poisson(1.0, n).astype(float),
        "mostly_zero": rng.exponential(size=n) * (rng.random(n) < 0.25),
        "few": np.array([4.0, 1.0, 2.0, *[NAN] * (n - 3)]),
    }


def test_density_histograms_integrate_to_one(spark):
    bins = compute_density_histograms(
        make_synthetic_events(spark), SYNTHETIC_FEATURES
    ).toPandas()
    assert np.allclose(
        (bins.density * bins.bin_width).groupby([bins.feature, bins.event_type]).sum(),
        1,
    )
    constant_bins = bins[bins.feature == "flat"]
    assert set(
        zip(constant_bins.bin_no, constant_bins.range_min, constant_bins.bin_width)
    ) == {(0, 1.0, 1.0)}
