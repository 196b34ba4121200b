"""The queries whose result SQL cannot state, on the supplied tables, against NumPy and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest

from sigsift.queries import evaluation, saved_models, splitting, training, transforming
from sigsift.schema import FEATURES, LEARNERS
from sigsift.sources.files import read_published
from sigsift.sources.models import load_model
from tests.comparing import pairwise_auc


def finite_features(table: pd.DataFrame) -> np.ndarray:
    values = table[list(FEATURES)].to_numpy(float)
    return np.where(np.isfinite(values), values, np.nan)


def transformed_columns(query, spark, data_dir):
    """Per feature: the finite values fitted on, and every finite input of both tables with its result."""
    train, feed = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("collisions", "collision_feed")
    )
    result = (
        query(spark, data_dir).toArrow().to_pandas().sort_values(["origin", "row_id"])
    )
    inputs = finite_features(
        pd.concat([feed.sort_values("delivery_id"), train.sort_values("event_id")])
    )
    for fitted, values, mapped in zip(
        finite_features(train).T, inputs.T, np.vstack(result.feature_values).T
    ):
        usable = ~np.isnan(values)
        assert np.isnan(mapped[~usable]).all()
        yield np.sort(fitted[~np.isnan(fitted)]), values[usable], mapped[usable]


def test_uniform_levels_follow_the_mid_rank(spark, small_dir):
    for fitted, values, levels in transformed_columns(
        transforming.quantile_uniform, spark, small_dir
    ):
        mid_rank = (
            fitted.searchsorted(values) + fitted.searchsorted(values, "right")
        ) / (2 * len(fitted))
        inside = (values > fitted[0]) & (values < fitted[-1])
        assert (np.abs(levels - mid_rank)[inside] <= 0.003 + 1 / len(fitted)).all()
        assert (levels == (values > fitted[0]))[~inside].all() and (
            np.diff(levels[values.argsort()]) >= 0
        ).all()


def yeo_johnson(x, power):
    exponent = np.where(x >= 0, power, 2 - power)
    return np.sign(x) * np.expm1(exponent * np.log1p(np.abs(x))) / exponent, np.sign(
        x
    ) * np.log1p(np.abs(x))


def box_cox(x, power):
    logs = np.log(np.where(x > 0, x, np.nan))
    return np.expm1(power * logs) / power, logs


@pytest.mark.parametrize("family", [yeo_johnson, box_cox])
def test_power_transforms_equal_those_of_a_likelihood_scan(spark, small_dir, family):
    def likelihood(fitted, power):
        transformed, logs = family(fitted, power)
        return (power - 1) * logs.mean() - np.log(transformed.std())

    for fitted, values, mapped in transformed_columns(
        getattr(transforming, family.__name__), spark, small_dir
    ):
        if family is box_cox and (fitted[0] <= 0 or not np.ptp(fitted)):
            assert np.isnan(mapped).all()
        elif not np.ptp(fitted):
            assert (mapped == values - fitted[0]).all()
        else:
            # Further out, the textbook formula cancels to nothing in doubles.
            power, reach = 0.123, 12 / np.abs(family(fitted, 0.5)[1]).mean()
            for _ in range(12):
                power = max(
                    power + reach * np.linspace(-1, 1, 9),
                    key=lambda own: likelihood(fitted, own),
                )
                reach /= 4
            on_fitted = family(fitted, power)[0]
            expected = (family(values, power)[0] - on_fitted.mean()) / on_fitted.std()
            np.testing.assert_allclose(mapped, expected, rtol=1e-4, atol=1e-4)


def test_contributions_add_up_to_the_scored_margin(spark, tiny_dir):
    scores = (
        saved_models.score_events(spark, tiny_dir)
        .where("model_name = 'best_model'")
        .toPandas()
    )
    explained = (
        saved_models.shap_values(spark, tiny_dir)
        .toPandas()
        .merge(scores, on="event_id", validate="1:1")
    )
    totals = explained.base_value + np.vstack(explained.contributions).sum(axis=1)
    assert len(explained) == len(scores) and np.allclose(
        totals, explained.margin, rtol=0, atol=1e-12
    )
    assert np.allclose(1 / (1 + np.exp(-totals)), explained.score, rtol=0, atol=1e-12)


def test_estimated_areas_are_near_the_exact_ones(spark, small_dir):
    exact = {
        row.model_name: row for row in evaluation.roc_auc(spark, small_dir).collect()
    }
    for row in evaluation.approx_roc_auc(spark, small_dir).collect():
        assert row[:3] == exact[row.model_name][:3] and row.auc == pytest.approx(
            exact[row.model_name].auc, abs=0.001
        )


def test_validation_split_keeps_the_test_set(spark, tiny_dir):
    two, three = (
        {row.event_id: row.split_name for row in query(spark, tiny_dir).collect()}
        for query in (splitting.stratified_split, splitting.validation_split)
    )
    assert (
        two
        == {
            event_id: name.replace("validation", "train")
            for event_id, name in three.items()
        }
        != three
    )


def test_reloaded_models_score_the_feed_as_the_fitted_ones_do(spark, tiny_dir):
    scores = training.model_roundtrip(spark, tiny_dir).toPandas()
    feed = pd.read_parquet(
        f"{tiny_dir}/collision_feed.parquet", columns=["delivery_id", "event_type"]
    )
    assert (scores.score == scores.reloaded_score).all() and len(scores) == len(
        LEARNERS
    ) * len(feed)
    for _, own in scores.merge(feed).groupby("learner"):
        assert pairwise_auc(own.event_type.isin([0, 1]), own.score) > 0.6


def test_best_model_is_published_with_its_results(spark, tiny_dir, out):
    summary = training.publish_best_model(spark, tiny_dir, out).first()
    assert load_model(spark, f"{out}/models", "best_model").features == tuple(
        summary.features
    )
    assert (
        summary.reduction_pct == pytest.approx(100 * (1 - len(summary.features) / 59))
        and summary.auc > 0.75
    )
    importances = read_published(
        spark, f"{out}/models/best_model", "importances"
    ).collect()
    assert (
        summary.top_features
        == [
            row.feature for row in sorted(importances, key=lambda row: -row.importance)
        ][:15]
    )
