"""End-to-end tests of the searches and studies at full settings on 5,000 events. The suite takes about an hour."""

from itertools import product

import numpy as np
import pytest
from sigsift.queries import training
from sigsift.schema import BASELINE_METHOD, LEARNERS, SELECTION_METHODS
from sigsift.sources.models import load_model
from sigsift.sources.tables import read_table
from tests.comparing import pairwise_auc

slow = pytest.mark.slow

DEPTHS = range(3, 11)
RATES = (0.01, 0.3)
SHARES = (0.5, 1)
PENALTIES = [0, 0.01, 0.1, 0.5, 1]
SAMPLING_GRID = {"learning_rate": RATES, "row_share": SHARES, "column_share": SHARES}


def min_expected_auc(learner):
    return {"decision_tree": 0.78, "random_forest": 0.84}.get(learner, 0.87)


def held_out_aucs(scores):
    test_scores = scores[scores.split_name == "test"]
    return {
        learner: pairwise_auc(group.is_signal, group.score)
        for learner, group in test_scores.groupby("learner")
    }


@slow
def test_cross_validated_booster(spark, small_dir):
    scores = training.cross_validate_booster(spark, small_dir).toPandas()
    assert list(scores) == [
        "event_id",
        "is_signal",
        "fold",
        "score",
        "fold_auc",
        "mean_auc",
        "std_auc",
    ]
    aucs = {
        fold: pairwise_auc(group.is_signal, group.score)
        for fold, group in scores.groupby("fold")
    }
    assert (
        scores.event_id.is_unique
        and list(aucs) == list(range(5))
        and np.ptp(scores.fold.value_counts()) <= 1
    )
    assert scores.fold_auc.tolist() == pytest.approx(
        scores.fold.map(aucs).tolist(), abs=1e-12
    )
    assert 0.88 <= scores.mean_auc[0] <= 0.98


@slow
def test_training_on_a_supplied_split(spark, small_dir, out):
    scores = training.train_on_supplied_split(spark, small_dir, out).toPandas()
    assert list(scores) == [
        "learner",
        "event_id",
        "is_signal",
        "split_name",
        "score",
        "prediction",
    ]
    logged_ids = (
        read_table(spark, small_dir, "event_scores")
        .select("event_id")
        .toPandas()
        .event_id
    )
    assert (
        scores.split_name == np.where(scores.event_id.isin(logged_ids), "test", "train")
    ).all()
    aucs = held_out_aucs(scores)
    assert 0.76 <= aucs.pop("decision_tree") and all(
        min_expected_auc(name) <= aucs[name] <= 0.98 for name in LEARNERS[1:]
    )
    signal_rates = (
        scores.query("learner == 'decision_tree' and split_name == 'train'")
        .groupby("score")
        .is_signal.mean()
    )
    assert signal_rates.tolist() == pytest.approx(
        signal_rates.index.tolist(), abs=1e-12
    )


@slow
def test_tuned_defaults(spark, small_dir, out):
    scores = training.publish_tuned_defaults(spark, small_dir, out).toPandas()
    assert list(scores) == [
        "learner",
        "event_id",
        "trial_id",
        "max_rounds",
        "is_signal",
        "split_name",
        "score",
    ]
    assert len(aucs := held_out_aucs(scores)) == 2 and all(
        0.8 <= auc <= 0.98 for auc in aucs.values()
    )
    for learner, max_rounds in scores.groupby("learner").max_rounds.max().items():
        assert load_model(spark, f"{out}/models", learner).n_trees <= max_rounds


@slow
def test_full_vs_reduced_features(spark, small_dir, out):
    rows = training.full_vs_reduced_study(spark, small_dir, out).collect()
    assert {row.learner for row in rows} == set(LEARNERS) and len(rows[0]) == 13
    for row in rows:
        assert (
            row.m1_features == 59 > row.m2_features
            and row.time_speedup == row.m1_time / row.m2_time
        )
        assert all(
            min_expected_auc(row.learner) <= auc <= 0.98
            for auc in (row.m1_auc, row.m2_auc)
        )


@slow
def test_selector_details(spark, small_dir, out):
    details = (
        training.selector_study_details(spark, small_dir, out)
        .toPandas()
        .sort_values("feature_rank")
    )
    assert list(details)[2:] == [
        "feature_rank",
        "measurements",
        "mean_value",
        "std_value",
        "selected",
    ]
    (_, cv_curve), (_, importances) = details.set_index("feature").groupby(
        "feature_method"
    )
    for group, n_measurements in ((cv_curve, 5), (importances, 10)):
        assert list(group.feature_rank) == list(range(1, 60)) and set(
            group.measurements.map(len)
        ) == {n_measurements}
        assert group.selected["cos_thrust"] and group.std_value["cos_thrust"] > 0
    assert (
        0.88 <= cv_curve.mean_value.max() <= 0.98
        and cv_curve.selected.sum() == cv_curve.mean_value.argmax() + 1
    )
    assert importances.mean_value.is_monotonic_decreasing and not any(
        importances.measurements["field_strength"]
    )


@slow
def test_seven_selectors(spark, small_dir, out):
    scores_df = training.seven_selector_study(spark, small_dir, out)
    assert (
        scores_df.columns == ["feature_method", "feature", "score", "selected"]
        and scores_df.count() == 413
    )
    assert scores_df.where("feature = 'cos_thrust' AND selected").count() == 7


@slow
def test_selection_and_retraining(spark, small_dir, out):
    runs_df = training.selection_retraining_study(spark, small_dir, out)
    assert (
        runs_df.columns[2:]
        == "num_features training_time auc time_speedup auc_loss efficiency error_text".split()
    )
    rows = {row[:2]: row for row in runs_df.collect()}
    assert set(rows) == set(product((BASELINE_METHOD, *SELECTION_METHODS), LEARNERS))
    assert all(
        row.error_text is None and 0.75 <= row.auc <= 0.98 and row.training_time > 0
        for row in rows.values()
    )
    for learner in LEARNERS:
        assert (
            rows[BASELINE_METHOD, learner][5:8] == (1, 0, 1)
            and rows["mutual_info", learner].num_features <= 29
        )


@slow
def test_resumes_latest_unfinished_study(spark, small_dir, out):
    rows = training.resume_retraining_study(spark, small_dir, out).collect()
    assert {row[1:3] for row in rows} == set(
        product((BASELINE_METHOD, *SELECTION_METHODS), LEARNERS)
    )
    new_runs = [row for row in rows if row.status == "new"]
    assert new_runs and all(
        row.run_id is row.error_text is None and 0.65 <= row.auc <= 0.98
        for row in new_runs
    )
    assert (
        load_model(
            spark,
            f"{out}/models",
            f"{new_runs[0].learner}.{new_runs[0].feature_method}",
        ).learner
        == new_runs[0].learner
    )
