"""Test the jobs end to end, from input events to published results."""

import time
from dataclasses import replace
from itertools import pairwise
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, expr, when

from sigsift.cli import main
from sigsift.operators.classifier import TreeClassifier
from sigsift.operators.scoring import score_with_model
from sigsift.operators.splits import label_events
from sigsift.operators.transforms import CorrelationPruner
from sigsift.plans.defaults import read_defaults, train_with_tuned_defaults
from sigsift.plans.preparation import prepare_events
from sigsift.plans.training import cross_validate, select_features_by_importance, train
from sigsift.queries import training
from sigsift.sources.files import read_published
from sigsift.sources.models import load_model
from sigsift.trees.binning import bin_edges
from sigsift.trees.fitting import fit_model
from sigsift.trees.params import TreeParams, default_parameters
from sigsift.trees.training_table import training_table
from tests.builders import (
    SYNTHETIC_FEATURES,
    FAST_PARAMS,
    make_dataframe,
    make_synthetic_columns,
    make_synthetic_events,
)
from tests.comparing import pairwise_auc


@pytest.fixture(scope="module")
def events(spark):
    events = make_synthetic_events(spark)
    return events.union(events.limit(50))


def test_training_publishes_model_and_report_consistent_with_scores(spark, events, out):
    trained = train(
        events, "boosted_depthwise", out, "mine", FAST_PARAMS, SYNTHETIC_FEATURES
    )
    scores = trained.scores.toPandas()
    test_scores = scores[scores.split_name == "test"]
    assert scores.event_id.is_unique and len(scores) == 600
    assert set(scores.split_name) == {"train", "validation", "test"}

    summary = trained.result("summary").first()
    assert (
        summary.auc
        == pytest.approx(pairwise_auc(test_scores.is_signal, test_scores.score))
        and summary.auc > 0.85
    )
    assert summary.accuracy == pytest.approx(
        (test_scores.is_signal == test_scores.prediction).mean()
    )
    assert (summary.n_test, summary.best_round) == (
        len(test_scores),
        trained.model.n_trees,
    ) and summary.training_time > 0
    roc_curve = trained.result("roc_curve").toPandas().sort_values("point_no")
    assert np.trapezoid(roc_curve.tpr, roc_curve.fpr) == pytest.approx(summary.auc)
    assert sum(row.n for row in trained.result("confusion_matrix").collect()) == len(
        test_scores
    )
    assert sum(
        row.importance for row in trained.result("importances").collect()
    ) == pytest.approx(1)
    assert "strong" in [
        row.feature for row in trained.result("reduced_features").collect()
    ]
    assert select_features_by_importance(spark, trained.model).where(
        "feature = 'flat'"
    ).first()[1::2] == (None, False)
    rescored_df = score_with_model(events, load_model(spark, out, "mine")).select(
        "event_id", "score"
    )
    assert dict(rescored_df.collect()) == dict(zip(scores.event_id, scores.score))


def test_test_split_does_not_leak_into_training(events):
    prepared_df = prepare_events(events, SYNTHETIC_FEATURES)
    params = TreeParams.for_learner("boosted_leafwise", FAST_PARAMS)
    is_test = col("split_name") == "test"
    perturbed_df = prepared_df.withColumns(
        {
            name: when(is_test, 1).otherwise(col(name))
            for name in (*SYNTHETIC_FEATURES, "is_signal")
        }
    )
    assert (
        fit_model(perturbed_df.repartition(3), params, SYNTHETIC_FEATURES).nodes
        == fit_model(prepared_df, params, SYNTHETIC_FEATURES).nodes
    ).all()


@pytest.mark.parametrize(
    "name",
    ["'holdout'", "string(NULL)", "IF(spark_partition_id() = 0, 'test', 'train')"],
)
def test_rejects_unknown_or_ambiguous_split(events, name):
    with pytest.raises(ValueError, match="needs one split_name"):
        prepare_events(events.withColumn("split_name", expr(name)), SYNTHETIC_FEATURES)


def test_best_trial_with_valid_params_becomes_default(spark, events, out):
    params = ["[1]", None, '{"max_depth": 2, "unknown": 0}', '{"max_depth": 3}', "{}"]
    trials_df = make_dataframe(
        spark,
        trial_id=range(5),
        learner=[*["boosted_leafwise"] * 4, "random_forest"],
        params=params,
    )
    aucs = [0.9, 1.0, 0.9, 1.0, 0.7, 0.8, 0.8, 0.7, 0.9, 1.0]
    rounds_df = make_dataframe(
        spark,
        trial_id=np.arange(10) // 2,
        fold=[0] * 10,
        round_no=[1, 2] * 5,
        valid_auc=aucs,
    )
    scores = train_with_tuned_defaults(
        events, trials_df, rounds_df, out, SYNTHETIC_FEATURES
    )
    assert scores.groupBy("learner", "trial_id", "max_rounds").count().collect() == [
        ("boosted_leafwise", 2, 2, 600)
    ]
    expected = default_parameters()
    expected["boosted_leafwise"] |= {"max_depth": 2, "n_trees": 2}
    assert read_defaults(spark, f"{out}/defaults") == expected
    assert (
        load_model(spark, f"{out}/models", "boosted_leafwise").nodes["depth"].max() == 2
    )


def test_pruned_tree_is_saved_with_its_ordered_features(spark, small_dir, out):
    summary = training.pruned_decision_tree(spark, small_dir, out).first()
    features = load_model(spark, f"{out}/models", "decision_tree").features
    assert (
        features[0] == "fw_ratio"
        and "fw_ratio_alt" not in features
        and len(features) == summary.num_features
    )
    assert (
        summary.n_test / (summary.n_train + summary.n_test)
        == pytest.approx(0.3, abs=1e-3)
        and summary.auc > 0.78
    )


def test_cross_validation_returns_all_out_of_fold_scores(events):
    scores = cross_validate(
        events, "boosted_stochastic", FAST_PARAMS, SYNTHETIC_FEATURES, n_folds=3
    ).toPandas()
    aucs = {
        fold: pairwise_auc(fold_scores.is_signal, fold_scores.score)
        for fold, fold_scores in scores.groupby("fold")
    }
    assert list(scores.fold.value_counts()) == [200] * 3 and np.allclose(
        scores.fold_auc, scores.fold.map(aucs)
    )
    assert np.allclose(
        scores[["mean_auc", "std_auc"]],
        [np.mean([*aucs.values()]), np.std([*aucs.values()])],
    )


def assert_sequential(intervals, expected_count):
    assert len(intervals) == expected_count and all(
        first[1] <= second[0] for first, second in pairwise(sorted(intervals))
    )


def test_pruner_and_classifier_run_and_reload_as_ml_stages(spark, out):
    labeled_df = label_events(
        make_synthetic_events(spark), SYNTHETIC_FEATURES
    ).withColumnsRenamed({"strong": "fw_ratio", "twin": "dz"})
    stages = [
        CorrelationPruner(["fw_ratio", "dz"]),
        TreeClassifier("boosted_depthwise", FAST_PARAMS, rawScores=True),
    ]
    pipeline_model = Pipeline(stages=stages).fit(labeled_df)
    pipeline_model.save(out)
    models = pipeline_model, PipelineModel.load(out)
    scores = [
        dict(model.transform(labeled_df).select("event_id", "score").collect())
        for model in models
    ]
    assert (
        pipeline_model.stages[1].trees.features == ("fw_ratio",)
        and scores[0] == scores[1]
        and min(scores[0].values()) < 0
    )


def test_cli_trains_on_csv_and_scores_event_by_id(spark, tmp_path, out, capsys):
    path = tmp_path / "events.csv"
    pd.DataFrame(make_synthetic_columns(300)).rename(
        columns={"event_id": "index", "event_type": " type"}
    ).to_csv(path)
    common_args = ["--events", str(path), "--out", out, "--name", "first"]
    train_args = [
        "--features",
        "auto",
        "--learner",
        "decision_tree",
        "--test-share",
        "0",
    ]
    main(["train", *common_args, *train_args, "--params", '{"max_depth": 2}'])
    assert (
        read_published(spark, f"{out}/models/first", "summary").first().n_train == 300
    )
    assert load_model(spark, f"{out}/models", "first").features == SYNTHETIC_FEATURES
    main(["score", *common_args, "--ids", "3000000070"])
    assert "|3000000070|" in capsys.readouterr().out


def test_tuned_boosters_share_bins_and_match_standalone_scores(spark, events, out):
    learners = ["boosted_depthwise", "boosted_leafwise"]
    params = ["{}", '{"patience": null}']
    trials_df = make_dataframe(spark, trial_id=[0, 1], learner=learners, params=params)
    rounds_df = make_dataframe(
        spark, trial_id=[0, 1], fold=[0, 0], round_no=[3, 3], valid_auc=[0.9, 0.9]
    )
    with mock.patch(
        "sigsift.trees.training_table.bin_edges", side_effect=bin_edges
    ) as bin_edges_spy:
        scores = train_with_tuned_defaults(
            events, trials_df, rounds_df, out, SYNTHETIC_FEATURES
        ).collect()
    assert bin_edges_spy.call_count == 1
    prepared_df = prepare_events(events, SYNTHETIC_FEATURES)
    defaults = read_defaults(spark, f"{out}/defaults")
    for learner in learners:
        standalone_model = fit_model(
            prepared_df,
            TreeParams.for_learner(learner, defaults[learner]),
            SYNTHETIC_FEATURES,
        )
        expected = dict(
            score_with_model(prepared_df, standalone_model)
            .select("event_id", "score")
            .collect()
        )
        assert {
            row.event_id: row.score for row in scores if row.learner == learner
        } == expected
