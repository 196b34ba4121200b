from decimal import Decimal, localcontext
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest

from sigsift.operators.power import BOX_COX, YEO_JOHNSON, PowerTransform
from sigsift.operators.transforms import LogTransform, QuantileTransform, Standardizer
from sigsift.plans.preparation import deskew_features, load_transform, save_transform
from sigsift.sources.files import read_published
from tests.builders import INF, NAN, make_dataframe


def columns(df):
    return df.toArrow().to_pydict()


def test_standardizer_centers_constant_feature_without_scaling(spark):
    train_df = make_dataframe(
        spark, x=[1.0, 2.0, 3.0, 10.0], flat=[0.1] * 4, empty=[NAN] * 4
    )
    test_df = make_dataframe(
        spark, x=[4 + 12.5**0.5, INF, None], flat=[0.1, 2.1, NAN], empty=[1.0] * 3
    )
    result = columns(Standardizer(train_df.columns).fit(train_df).transform(test_df))
    assert result == {
        "x": [pytest.approx(1), None, None],
        "flat": [0, 2, None],
        "empty": [None] * 3,
    }


def test_log_transform_shifts_by_training_minimum(spark):
    train_df = make_dataframe(
        spark, signed=[-2.0, 0.0, 3.0], plain=[0.0, 1.0, 3.0], other=[7.0] * 3
    )
    fitted = LogTransform(["signed", "plain"]).fit(train_df)
    assert columns(fitted.transform(train_df)) == {
        "signed": pytest.approx(np.log([2, 4, 7])),
        "plain": pytest.approx(np.log([1, 2, 4])),
        "other": [7.0] * 3,
    }
    assert columns(
        fitted.transform(make_dataframe(spark, signed=[-3.0, -4.0], plain=[-1.0, NAN]))
    ) == {
        "signed": [0, None],
        "plain": [None, None],
    }
    assert (
        columns(LogTransform(["signed"], offset=0).fit(train_df).transform(train_df))[
            "signed"
        ][0]
        == 0
    )


@pytest.mark.parametrize("n", [7, 999, 20_000])
def test_uniform_quantile_transform_matches_mid_rank(spark, n):
    rng = np.random.default_rng(n)
    train_data = {
        "smooth": rng.lognormal(size=n),
        "tied": rng.poisson(2.0, n).astype(float),
        "flat": np.ones(n),
    }
    test_data = {
        name: np.sort([*values, *(values + 0.25), -5.0, 1e9])
        for name, values in train_data.items()
    }
    fitted = QuantileTransform(list(train_data), "uniform").fit(
        make_dataframe(spark, **train_data)
    )
    for name, levels in columns(
        fitted.transform(make_dataframe(spark, **test_data))
    ).items():
        sorted_train, values, levels = (
            np.sort(train_data[name]),
            test_data[name],
            np.array(levels),
        )
        mid_rank = (
            sorted_train.searchsorted(values)
            + sorted_train.searchsorted(values, "right")
        ) / (2 * n)
        clipped_low = values <= sorted_train[0]
        clipped_high = (values >= sorted_train[-1]) & (values > sorted_train[0])
        assert (
            (levels[clipped_low] == 0).all()
            and (levels[clipped_high] == 1).all()
            and (np.diff(levels) >= 0).all()
        )
        assert (
            np.abs(levels - mid_rank)[~clipped_low & ~clipped_high] <= 0.003 + 1 / n
        ).all()


def test_normal_quantile_transform_matches_inverse_cdf(spark):
    fitted = QuantileTransform(["x"]).fit(make_dataframe(spark, x=np.arange(101.0)))
    result = columns(
        fitted.transform(
            make_dataframe(spark, x=[0.0, 2.5, 50.0, 90.0, 100.0, NAN, -INF, None])
        )
    )["x"]
    assert result[1:4] == pytest.approx(
        [NormalDist().inv_cdf(level) for level in (0.025, 0.5, 0.9)], abs=1e-7
    )
    assert [round(result[0], 4), round(result[4], 4), *result[5:]] == [
        -5.1993,
        5.1993,
        None,
        None,
        None,
    ]


def reference_mle_transform(values, method, low, high):
    """Return the maximum-likelihood power and standardized values, using textbook formulas at 120-digit precision."""
    unique_values, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    with localcontext(prec=120):
        weights = [Decimal(int(count)) / len(values) for count in counts]
        logs = [
            x.ln() if method == BOX_COX else (1 + abs(x)).ln().copy_sign(x)
            for x in map(Decimal, unique_values)
        ]

        def apply_power(u, p):
            if method == BOX_COX:
                # Omit the constant -1 / p: centering removes it, and it would exhaust even 120 digits of precision.
                return (p * u).exp() / p
            return (
                ((p * u).exp() - 1) / p
                if u >= 0
                else -(((p - 2) * u).exp() - 1) / (2 - p)
            )

        def transform_and_center(p):
            transformed = [apply_power(u, p) for u in logs]
            mean = sum(w * x for w, x in zip(weights, transformed))
            return [x - mean for x in transformed], sum(
                w * (x - mean) ** 2 for w, x in zip(weights, transformed)
            )

        def log_likelihood(p):
            return -transform_and_center(p)[1].ln() / 2 + (p - 1) * sum(
                w * u for w, u in zip(weights, logs)
            )

        low, high = Decimal(low), Decimal(high)
        for _ in range(40):
            mid = (low + high) / 2
            low, high = (
                (mid, high)
                if log_likelihood(mid + Decimal("1e-12")) > log_likelihood(mid)
                else (low, mid)
            )
        centered, variance = transform_and_center(low)
        return (
            float(low),
            np.array([float(x / variance.sqrt()) for x in centered])[inverse],
        )


@pytest.mark.parametrize("method", [YEO_JOHNSON, BOX_COX])
def test_fitted_powers_maximize_likelihood(spark, method):
    rng, n = np.random.default_rng(5), 300
    train_data = {
        "skewed": np.round(rng.lognormal(size=n), 1) + 0.1,
        "narrow": np.round(rng.lognormal(-5, 0.5, n), 4),
        "outlier": np.array([1e9, *np.round(1 + rng.random(n - 1), 2)]),
        "two_values": rng.choice([1.0, 5.0], n, p=[0.9, 0.1]),
    }
    if method == YEO_JOHNSON:
        train_data |= {
            "mixed": np.round(rng.standard_t(2, n), 1),
            "negative": -np.round(rng.exponential(size=n), 1),
        }
    train_df = make_dataframe(spark, **train_data)
    fitted = PowerTransform(list(train_data), method).fit(train_df)
    for name, result in columns(fitted.transform(train_df)).items():
        search_bound = 501 if name == "narrow" else 21
        power, expected = reference_mle_transform(
            train_data[name], method, -search_bound, search_bound + 0.1
        )
        assert fitted.statistics[name]["power"] == pytest.approx(
            power, rel=1e-4, abs=1e-5
        )
        assert result == pytest.approx(expected, rel=1e-5, abs=1e-5)


def test_power_transforms_handle_unsupported_features(spark):
    train_df = make_dataframe(
        spark,
        fine=[1.0, 2.0, 7.0],
        zero=[0.0, 1.0, 2.0],
        flat=[3.0] * 3,
        empty=pa.nulls(3, pa.float64()),
    )
    test_df = make_dataframe(
        spark, fine=[0.0, NAN], zero=[1.0, INF], flat=[5.0, None], empty=[1.0, 1.0]
    )
    fitted = PowerTransform(train_df.columns, BOX_COX).fit(train_df)
    assert fitted.rejected == {
        "zero": "not strictly positive",
        "flat": "constant",
        "empty": "no finite values",
    }
    assert columns(fitted.transform(test_df)) == dict.fromkeys(
        train_df.columns, [None, None]
    )
    assert columns(PowerTransform(train_df.columns).fit(train_df).transform(test_df))[
        "flat"
    ] == [2, None]


@pytest.mark.parametrize(
    "stage", [Standardizer, LogTransform, QuantileTransform, PowerTransform]
)
def test_reloaded_transform_matches_original(spark, out, stage):
    df = make_dataframe(spark, **{"dotted.name": [-1.0, 0.3, 2.0, 9.0, None]})
    fitted = stage(df.columns).fit(df)
    save_transform(spark, fitted, out)
    assert columns(load_transform(spark, out).transform(df)) == columns(
        fitted.transform(df)
    )


def test_deskewed_features_are_standardized_and_reproducible(spark, out):
    rng = np.random.default_rng(0)
    df = make_dataframe(
        spark, event_id=range(200), tail=rng.lognormal(size=200), even=rng.random(200)
    )
    assert [
        row.logged for row in deskew_features(df, out, ["tail", "even"]).collect()
    ] == [True, False]
    published_df = read_published(spark, f"{out}/events").orderBy("event_id")
    values = published_df.toPandas()[["tail", "even"]]
    assert np.allclose(values.mean(), 0) and np.allclose(values.std(ddof=0), 1)
    assert columns(load_transform(spark, f"{out}/transform").transform(df)) == columns(
        published_df
    )
