"""Resume a logged study from its saved feature sets and runs, without repeating feature selection or completed fits."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, size, when

from sigsift.functions.columns import array_literal
from sigsift.operators.feature_sets import newest_sets
from sigsift.operators.runs import RUN_KEY, get_latest_valid_runs
from sigsift.operators.splits import TEST_SHARE
from sigsift.plans.comparison import LearnerParams, Outcome, journaled_runs
from sigsift.plans.preparation import prepare_events
from sigsift.plans.selection import publish_runs
from sigsift.runtime import create_small_df
from sigsift.schema import BASELINE_METHOD, FEATURES, LEARNERS, SELECTION_METHODS
from sigsift.sources.journal import Journal

METHOD_LEARNER_GRID = tuple(product((BASELINE_METHOD, *SELECTION_METHODS), LEARNERS))
KEPT, NEW, SKIPPED = "kept", "new", "skipped"

_RESULT_SCHEMA = (
    "study_id bigint, feature_method string, learner string, status string, run_id bigint, num_features int, "
    "training_time double, auc double, time_speedup double, auc_loss double, efficiency double, error_text string"
)


def plan_study_runs(
    feature_sets: DataFrame,
    run_log: DataFrame,
    study_id: int | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return the ``status`` and ``features`` of each (method, learner) pair, for one study or all logged studies.

    A pair with a valid run is ``kept`` and includes that run's results. Otherwise it is ``new`` if the method's latest
    feature set is non-empty, and ``skipped`` if not.
    """
    studies = run_log.select("study_id").distinct()
    if study_id is not None:
        studies = create_small_df(
            run_log.sparkSession, [(study_id,)], "study_id bigint"
        )
        feature_sets, run_log = (
            df.filter(col("study_id") == study_id) for df in (feature_sets, run_log)
        )
    grid_records = (dict(zip(RUN_KEY[1:], pair)) for pair in METHOD_LEARNER_GRID)
    grid_df = studies.select(
        "*",
        inline(
            array_literal(
                grid_records, "struct<feature_method: string, learner: string>"
            )
        ),
    )
    latest_feature_sets = newest_sets(feature_sets, RUN_KEY[:2], features).select(
        *RUN_KEY[:2], "kept"
    )
    baseline_features = when(
        col("feature_method") == BASELINE_METHOD, array_literal(features, "string")
    )
    has_run = col("run_id").isNotNull()
    n_features = size("features")
    return (
        grid_df.join(latest_feature_sets, list(RUN_KEY[:2]), "left")
        .join(get_latest_valid_runs(run_log), list(RUN_KEY), "left")
        .withColumn(
            "features", coalesce(baseline_features, "kept", array_literal([], "string"))
        )
        .withColumn(
            "status", when(has_run, KEPT).when(n_features > 0, NEW).otherwise(SKIPPED)
        )
        .withColumn(
            "num_features", when(has_run, col("num_features")).otherwise(n_features)
        )
        .select(
            *RUN_KEY,
            "status",
            "run_id",
            "num_features",
            "training_time",
            "auc",
            "features",
        )
    )


def resume_study(
    events: DataFrame,
    feature_sets: DataFrame,
    run_log: DataFrame,
    out: str,
    study_id: int | None = None,
    features: Sequence[str] = FEATURES,
    params: LearnerParams = None,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Fit the runs that ``plan_study_runs`` marks as new, and compare every run with its existing or new baseline.

    ``study_id`` defaults to the highest logged id with a pending run; if there is none, the result is empty.
    Each new run is published with its model under ``models`` as soon as it finishes, so later calls do not repeat it.
    Also publishes the ``runs`` as CSV, with new run ids following the highest logged one, and their ``rankings``.
    """
    spark = events.sparkSession
    empty_df = create_small_df(spark, [], _RESULT_SCHEMA)
    if study_id is None:
        pending_df = plan_study_runs(feature_sets, run_log, None, features).filter(
            col("status") == NEW
        )
        if (study_id := pending_df.agg(F.max("study_id")).first()[0]) is None:
            return empty_df
    rows = plan_study_runs(feature_sets, run_log, study_id, features).collect()
    run_plan = {(row.feature_method, row.learner): row for row in rows}

    outcomes = {}
    for pair in METHOD_LEARNER_GRID:
        error_text = (
            "The method's list names no feature"
            if run_plan[pair].status == SKIPPED
            else None
        )
        outcomes[pair] = Outcome(
            run_plan[pair].num_features,
            run_plan[pair].training_time,
            run_plan[pair].auc,
            error_text,
        )
    if pending_runs := {
        pair: run_plan[pair].features
        for pair in METHOD_LEARNER_GRID
        if run_plan[pair].status == NEW
    }:
        split_df = prepare_events(events, features, test_share=test_share)
        outcomes |= journaled_runs(
            split_df, Journal(split_df, out), pending_runs, features, params
        )

    next_run_id = (run_log.agg(F.max("run_id")).first()[0] or 0) + 1
    run_ids = [
        run_plan[pair].run_id if run_plan[pair].status == KEPT else next_run_id + idx
        for idx, pair in enumerate(METHOD_LEARNER_GRID)
    ]
    published_runs = publish_runs(
        spark, out, study_id, outcomes, run_ids, len(features)
    )
    statuses = create_small_df(
        spark,
        (row[1:4] for row in rows),
        "feature_method string, learner string, status string",
    )
    results_df = published_runs.join(statuses, list(RUN_KEY[1:]))
    return results_df.withColumn(
        "run_id", when(col("status") == KEPT, col("run_id"))
    ).select(empty_df.columns)
