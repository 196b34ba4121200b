"""Tests for resuming interrupted studies and searches from their output directory or an earlier run's logs."""

from dataclasses import replace
from unittest import mock

import pytest

from sigsift.cli import main
from sigsift.plans.resuming import METHOD_LEARNER_GRID, resume_study
from sigsift.runtime import create_small_df
from sigsift.sources.files import read_published
from sigsift.trees.gang import MAX_TASKS_SETTING
from tests.builders import NAN, SYNTHETIC_FEATURES, make_synthetic_events

RUN_LOG_SCHEMA = (
    "run_id long, study_id long, feature_method string, learner string, num_features int, training_time double, "
    "auc double"
)
FEATURE_SETS_SCHEMA = "set_id long, study_id long, feature_method string, features array<string>, selection_time double"
MISSING_RUNS = [
    ("all_features", "decision_tree"),
    ("shap", "random_forest"),
    ("shap", "boosted_leafwise"),
]
RUNS_WITHOUT_FEATURES = [
    ("permutation", "decision_tree"),
    ("mutual_info", "decision_tree"),
]


@pytest.fixture(scope="module")
def events(spark):
    return make_synthetic_events(spark)


@pytest.fixture(scope="module")
def logs(spark):
    """Study 8 is complete. Study 7 has failed runs, a retry, a duplicate row, and dirty or missing feature sets."""
    runs = [
        (100 + i, 8, *pair, 6, 1.0, 0.9) for i, pair in enumerate(METHOD_LEARNER_GRID)
    ]
    runs += [
        (i, 7, *pair, 4, 2.0, 0.8)
        for i, pair in enumerate(METHOD_LEARNER_GRID)
        if pair not in MISSING_RUNS + RUNS_WITHOUT_FEATURES
    ]
    runs += [
        (40, 7, *MISSING_RUNS[0], 6, 0.0, 0.8),
        (41, 7, *MISSING_RUNS[1], 2, 1.0, NAN),
    ]
    runs += [(42, 7, "shap", "decision_tree", None, 0.5, 0.7)] * 2 + [
        (43, 7, "shap", "decision_tree", 2, None, None)
    ]
    feature_sets = [
        (1, 7, "shap", ["noise"], 1.0),
        (2, 7, "shap", ["weak", None, "is_signal", "strong", "weak", "Noise"], None),
        (3, 7, "permutation", None, 1.0),
        (4, 8, "mutual_info", ["strong"], 1.0),
    ]
    return create_small_df(spark, feature_sets, FEATURE_SETS_SCHEMA), create_small_df(
        spark, runs, RUN_LOG_SCHEMA
    )


def fail_on_nth_call(target, name, call_number, error=KeyboardInterrupt):
    """Patch a function to raise `error` on the given call and delegate to the original on all others."""
    original = getattr(target, name)

    def side_effect(*args):
        if getattr(target, name).call_count == call_number:
            raise error
        return original(*args)

    return mock.patch.object(target, name, autospec=True, side_effect=side_effect)


def test_resume_returns_empty_result_when_no_runs_are_missing(events, logs, out):
    feature_sets_df, run_log_df = logs
    result = resume_study(
        events,
        feature_sets_df,
        run_log_df.filter("study_id = 8"),
        out,
        features=SYNTHETIC_FEATURES,
    )
    assert result.isEmpty() and len(result.columns) == 12
