"""Derive a default parameters file from hyperparameter search logs, and train models from that file."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    schema_of_variant,
    struct,
    try_parse_json,
)

from sigsift.functions.columns import round_for_ranking
from sigsift.operators.stopping import apply_early_stopping_to_trials
from sigsift.plans.preparation import prepare_events
from sigsift.plans.training import train_on_split
from sigsift.runtime import create_small_df
from sigsift.schema import FEATURES
from sigsift.sources import files
from sigsift.trees.fitting import get_training_events
from sigsift.trees.params import TreeParams, default_parameters
from sigsift.trees.training_table import training_table

# Learners whose searches log a validation curve for every trial.
TUNED_LEARNERS = ("boosted_depthwise", "boosted_leafwise")

_SCORES_SCHEMA = "learner string, event_id long, trial_id long, max_rounds int, is_signal int, split_name string, score double"


def get_best_trial_per_learner(
    search_trials: DataFrame, trial_rounds: DataFrame
) -> dict[str, Row]:
    """Return each learner's best trial across all searches, breaking ties by the lowest trial id.

    Trials whose ``params`` is not a JSON object are ignored.
    """
    is_json_object = schema_of_variant(try_parse_json("params")).startswith("OBJECT")
    valid_trials = search_trials.filter(
        col("learner").isin(*TUNED_LEARNERS) & is_json_object
    )
    best_trial = min_by(
        struct("trial_id", "params", "best_round"),
        struct(-round_for_ranking("mean_auc"), "trial_id"),
    )
    return dict(
        valid_trials.join(apply_early_stopping_to_trials(trial_rounds), "trial_id")
        .groupBy("learner")
        .agg(best_trial)
        .collect()
    )


def write_defaults(
    spark: SparkSession, best_trials: Mapping[str, Row], folder: str
) -> None:
    """Publish the default parameters of all learners.

    A learner's best trial overrides the matching defaults, and its best round becomes ``n_trees``.
    """
    defaults = default_parameters()
    for learner, trial in best_trials.items():
        overrides = {
            name: value
            for name, value in json.loads(trial.params).items()
            if name in defaults[learner]
        }
        defaults[learner] |= {**overrides, "n_trees": trial.best_round}
    with files.publishing(spark, folder) as version_dir:
        files.write_bytes(
            spark,
            f"{version_dir}/defaults.json",
            json.dumps(defaults, indent=2).encode(),
        )


def read_defaults(spark: SparkSession, folder: str) -> dict[str, dict]:
    """Read the published parameters, keyed by learner, in the format that jobs accept as ``params``."""
    return json.loads(
        files.read_text(
            spark, f"{files.require_latest_version(spark, folder)}/defaults.json"
        )
    )


def train_with_tuned_defaults(
    events: DataFrame,
    search_trials: DataFrame,
    trial_rounds: DataFrame,
    out: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Publish ``defaults`` from the search logs, then use that file to train each learner that has a best trial.

    Models are published under ``models``. Returns every event's score from each model, with the best ``trial_id`` and
    its boosting round limit, ``max_rounds``.
    """
    spark = events.sparkSession
    best_trials = get_best_trial_per_learner(search_trials, trial_rounds)
    write_defaults(spark, best_trials, f"{out}/defaults")
    defaults = read_defaults(spark, f"{out}/defaults")
    split_df = prepare_events(events, features)
    tuned_params = [
        TreeParams.for_learner(learner, defaults[learner])
        for learner in sorted(best_trials)
    ]
    empty_df = create_small_df(spark, [], _SCORES_SCHEMA)
    if not tuned_params:
        return empty_df

    def train_and_score(params, table):
        metadata = {
            "learner": params.learner,
            "trial_id": best_trials[params.learner].trial_id,
            "max_rounds": params.n_trees,
        }
        trained = train_on_split(
            split_df, params, f"{out}/models", features=features, table=table
        )
        return trained.scores.drop("prediction").withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )

    # The defaults file does not set bin counts, so all learners can share one binned training table.
    with training_table(
        get_training_events(split_df), features, tuned_params[0]
    ) as table:
        return reduce(
            DataFrame.unionByName,
            [train_and_score(params, table) for params in tuned_params],
            empty_df,
        )
