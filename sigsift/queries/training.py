"""Queries that train models on ``collisions`` and publish the models and their results under ``out``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from sigsift.operators.metrics import CONFUSION_CELLS, RATE_METRICS
from sigsift.operators.scoring import with_scores
from sigsift.operators.splits import TEST, TRAIN
from sigsift.plans.comparison import compare_full_and_reduced, compare_learners
from sigsift.plans.defaults import train_with_tuned_defaults
from sigsift.plans.preparation import prepare_events
from sigsift.plans.resuming import resume_study
from sigsift.plans.selection import select_and_retrain, select_features
from sigsift.plans.training import (
    cross_validate,
    fit_all_learners,
    train,
    train_each_learner,
    train_pruned,
)
from sigsift.queries.inputs import BEST_MODEL_NAME, collisions, read_feed
from sigsift.runtime import map_concurrently, resolve_output_dir
from sigsift.schema import EVENT_ID
from sigsift.sources.files import read_published
from sigsift.sources.models import load_model, save_model
from sigsift.sources.tables import read_table


def _get_models_dir(spark: SparkSession, out: str | None) -> str:
    return f"{resolve_output_dir(spark, out)}/models"


def train_decision_tree(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a decision tree with the entropy criterion and score every event."""
    return train(
        collisions(spark, data_dir), "decision_tree", _get_models_dir(spark, out)
    ).scores


def train_random_forest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a random forest with Gini impurity and bootstrap sampling, and score every event."""
    return train(
        collisions(spark, data_dir), "random_forest", _get_models_dir(spark, out)
    ).scores


def train_boosted_depthwise(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a regularized depthwise booster with early stopping on validation AUC, and score every event."""
    return train(
        collisions(spark, data_dir), "boosted_depthwise", _get_models_dir(spark, out)
    ).scores


def train_boosted_leafwise(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a leafwise booster with a leaf limit and early stopping on validation AUC, and score every event."""
    return train(
        collisions(spark, data_dir), "boosted_leafwise", _get_models_dir(spark, out)
    ).scores


def train_boosted_stochastic(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a fixed number of boosted trees on random subsamples and score every event."""
    return train(
        collisions(spark, data_dir), "boosted_stochastic", _get_models_dir(spark, out)
    ).scores


def train_on_supplied_split(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit all five learners, holding out the events in ``event_scores`` as the test set, and score every event."""
    test_ids_df = (
        read_table(spark, data_dir, "event_scores")
        .select(EVENT_ID, lit(TEST).alias("split_name"))
        .distinct()
    )
    split_df = (
        collisions(spark, data_dir)
        .join(test_ids_df, EVENT_ID, "left")
        .fillna({"split_name": TRAIN})
    )
    return train_each_learner(split_df, _get_models_dir(spark, out))


def publish_tuned_defaults(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the best logged trials' parameters as defaults, fit their boosters from that file, and score every event."""
    log_dfs = (
        read_table(spark, data_dir, name) for name in ("search_trials", "trial_rounds")
    )
    return train_with_tuned_defaults(
        collisions(spark, data_dir), *log_dfs, resolve_output_dir(spark, out)
    )


def pruned_decision_tree(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Drop redundant features, fit a decision tree, and return its accuracy and AUC."""
    summary_df = train_pruned(
        collisions(spark, data_dir), "decision_tree", _get_models_dir(spark, out)
    ).result("summary")
    return summary_df.select(
        "learner", "num_features", "n_train", "n_test", "accuracy", "auc"
    )


def publish_best_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Prune correlated features, fit the depthwise booster, publish it as ``best_model`` and return its summary."""
    trained = train_pruned(
        collisions(spark, data_dir),
        "boosted_depthwise",
        _get_models_dir(spark, out),
        BEST_MODEL_NAME,
    )
    return trained.result("summary").select(
        "features",
        "num_features",
        "reduction_pct",
        "n_test",
        *CONFUSION_CELLS,
        *RATE_METRICS,
        "auc",
        "training_time",
        "top_features",
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit, save and reload all five learners, then score ``collision_feed`` with the original and reloaded models."""
    models_dir = _get_models_dir(spark, out)
    fitted_models = fit_all_learners(prepare_events(collisions(spark, data_dir)))

    def save_and_reload(model):
        save_model(spark, model, models_dir, model.learner)
        return load_model(spark, models_dir, model.learner)

    reloaded_models = map_concurrently(
        spark, save_and_reload, fitted_models, len(fitted_models)
    )
    score_structs = [
        struct(
            lit(model.learner).alias("learner"),
            "delivery_id",
            EVENT_ID,
            col("scores")[index].alias("score"),
            col("scores")[len(fitted_models) + index].alias("reloaded_score"),
        )
        for index, model in enumerate(fitted_models)
    ]
    return with_scores(
        read_feed(spark, data_dir), fitted_models + reloaded_models
    ).select(inline(array(*score_structs)))


def cross_validate_booster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the stochastic booster and return each event's out-of-fold score."""
    return cross_validate(collisions(spark, data_dir), "boosted_stochastic")


def baseline_model_comparison(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare the five learners' metrics and training times, using all features and the same split."""
    return compare_learners(collisions(spark, data_dir), resolve_output_dir(spark, out))


def full_vs_reduced_study(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare the five learners before and after correlation pruning."""
    return compare_full_and_reduced(
        collisions(spark, data_dir), resolve_output_dir(spark, out)
    )


def seven_selector_study(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run seven feature selection methods on the training set and return the results per method and feature."""
    return select_features(collisions(spark, data_dir), resolve_output_dir(spark, out))


def selector_study_details(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return per-fold AUCs at each feature elimination step and each feature's score drops under permutation."""
    output_dir = resolve_output_dir(spark, out)
    select_features(
        collisions(spark, data_dir), output_dir, methods=("elimination", "permutation")
    )
    return read_published(spark, f"{output_dir}/selection", "details")


def selection_retraining_study(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Retrain every learner on each selected feature set and report speedup, AUC loss and efficiency."""
    return select_and_retrain(
        collisions(spark, data_dir), resolve_output_dir(spark, out)
    )


def resume_retraining_study(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Resume the latest incomplete study from its logged feature sets and training runs."""
    log_dfs = (
        read_table(spark, data_dir, name) for name in ("feature_sets", "training_runs")
    )
    return resume_study(
        collisions(spark, data_dir), *log_dfs, resolve_output_dir(spark, out)
    )
