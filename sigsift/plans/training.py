"""Jobs that fit a model, evaluate it on held-out events, and publish it together with its results."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit

from sigsift.functions.columns import array_literal
from sigsift.operators.correlation import (
    FINAL_THRESHOLD,
    correlations,
    surviving_features,
)
from sigsift.operators.importance import MODEL_TOP_K, gain_importances, with_cutoff
from sigsift.operators.metrics import (
    CONFUSION_CELLS,
    RATE_METRICS,
    unpivot_confusion_counts,
)
from sigsift.operators.roc import (
    compute_roc_curve,
    evaluate_scores,
    compute_score_boundaries,
    summarize_fold_aucs,
)
from sigsift.operators.scoring import score_with_model
from sigsift.operators.splits import (
    TEST,
    TEST_SHARE,
    TRAIN,
    VALIDATION,
    assign_folds,
    compute_split_balance,
    filter_splits,
)
from sigsift.plans.preparation import deduplicate_and_label_events, prepare_events
from sigsift.runtime import materialize, create_small_df, stored, write_tables
from sigsift.schema import EVENT_ID, FEATURES, LABEL, LEARNERS
from sigsift.sources import files
from sigsift.sources.models import get_model_dir, model_to_tables
from sigsift.trees.fitting import fit_model, fit_models, get_training_events, plan_fit
from sigsift.trees.model import TreeModel
from sigsift.trees.params import FitSpec, TreeParams
from sigsift.trees.training_table import TrainingTable, training_table


@dataclass(frozen=True)
class TrainedModel:
    """A published model, its ``scores`` for all events, and the ``folder`` that holds the model and its results."""

    model: TreeModel
    scores: DataFrame
    folder: str

    def result(self, name: str) -> DataFrame:
        """Read a result table: summary, metrics, confusion_matrix, roc_curve, balance, importances or reduced_features."""
        return self.scores.sparkSession.read.parquet(f"{self.folder}/{name}")


def _rank_importances(
    tables: Mapping[str, DataFrame], features: Sequence[str]
) -> DataFrame:
    """Return a model's feature importances with the automatic ``cutoff`` and a ``kept`` flag for each feature."""
    importances = gain_importances(
        tables["saved_models"], tables["tree_nodes"], features
    )
    return with_cutoff(importances, ["model_name"], "importance").drop("model_name")


def select_features_by_importance(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return every feature of a model with its ``importance`` (null if it has none) and a ``selected`` flag."""
    importances = _rank_importances(
        model_to_tables(spark, model, model.learner), model.features
    )
    by_feature = {row.feature: row for row in importances.collect()}
    cutoff = max((row.cutoff for row in by_feature.values()), default=0.0)
    rows = [
        (
            (name, by_feature[name].importance, cutoff, by_feature[name].kept)
            if name in by_feature
            else (name, None, cutoff, False)
        )
        for name in model.features
    ]
    return create_small_df(
        spark,
        rows,
        "feature string, importance double, cutoff double, selected boolean",
    )


def _write_report(
    model: TreeModel, tables: Mapping[str, DataFrame], folder: str, facts: Mapping
) -> None:
    """Write the evaluation tables to a saved model's folder. ``facts`` holds extra columns for the one-row summary."""
    scores = tables["scores"]
    spark = scores.sparkSession
    test_scores = filter_splits(scores, TEST)
    edges = compute_score_boundaries(test_scores)
    evaluation_tables = {
        "metrics": evaluate_scores(test_scores, edges=edges),
        "roc_curve": compute_roc_curve(test_scores, edges=edges),
        "importances": _rank_importances(tables, model.features),
        "balance": compute_split_balance(scores),
    }
    metrics, _, importances, balance = write_tables(
        spark, folder, evaluation_tables
    ).values()

    top_features = (
        importances.orderBy(desc("importance"), "position").limit(MODEL_TOP_K).collect()
    )
    facts = {
        "learner": model.learner,
        "num_features": len(model.features),
        "n_trees": model.n_trees,
        "best_round": lit(model.n_trees if model.params.get("patience") else None).cast(
            "int"
        ),
        "features": array_literal(model.features, "string"),
        "top_features": array_literal((row.feature for row in top_features), "string"),
        "n_train": lit(
            sum(row.n for row in balance.collect() if row.split_name != TEST)
        ).cast("long"),
        **facts,
    }
    summary = metrics.select(
        col("n").alias("n_test"), *CONFUSION_CELLS, *RATE_METRICS, "auc"
    )
    summary_tables = {
        "summary": summary.withColumns(
            {name: lit(value) for name, value in facts.items()}
        ),
        "confusion_matrix": unpivot_confusion_counts(metrics),
        "reduced_features": importances.filter("kept").select("position", "feature"),
    }
    write_tables(spark, folder, summary_tables)


def train_on_split(
    split_df: DataFrame,
    params: TreeParams,
    models_dir: str,
    name: str | None = None,
    features: Sequence[str] = FEATURES,
    raw_scores: bool = False,
    facts: Mapping | None = None,
    table: TrainingTable | None = None,
) -> TrainedModel:
    """Fit a model on prepared events, score all of them, and publish the model with its test set report.

    Several fits can share one ``table`` built from ``get_training_events(split_df)``. Their training times then exclude
    binning.
    """
    if params.patience is None:
        split_df = split_df.replace(VALIDATION, TRAIN, "split_name")
    start_time = time.perf_counter()
    if table is None:
        model = fit_model(split_df, params, features)
    else:
        (model,) = fit_models(table, [plan_fit(table, params, features)])
    facts = {"training_time": time.perf_counter() - start_time, **(facts or {})}
    score_cols = (EVENT_ID, LABEL, "split_name", "score", "prediction")
    spark = split_df.sparkSession
    name = name or params.learner
    with files.publishing(spark, get_model_dir(models_dir, name)) as folder:
        tables = {
            **model_to_tables(spark, model, name),
            "scores": score_with_model(split_df, model).select(*score_cols),
        }
        tables = write_tables(spark, folder, tables)
        _write_report(model, tables, folder, facts)
    scores = (
        score_with_model(split_df, model, raw=True).select(*score_cols)
        if raw_scores
        else tables["scores"]
    )
    return TrainedModel(model, scores, folder)


def train(
    events: DataFrame,
    learner: str,
    models_dir: str,
    name: str | None = None,
    params: Mapping | None = None,
    features: Sequence[str] = FEATURES,
    raw_scores: bool = False,
    test_share: float = TEST_SHARE,
) -> TrainedModel:
    """Label and split events, fit a learner, and publish the model under ``name``, replacing any previous version.

    ``params`` override the learner's defaults. With ``raw_scores``, a boosted model's returned scores are log-odds. An
    existing ``split_name`` column is preserved; otherwise ``test_share`` of each class is held out.
    """
    tree_params = TreeParams.for_learner(learner, params)
    split_df = prepare_events(events, features, tree_params.seed, test_share)
    return train_on_split(split_df, tree_params, models_dir, name, features, raw_scores)


def train_pruned(
    events: DataFrame,
    learner: str,
    models_dir: str,
    name: str | None = None,
    params: Mapping | None = None,
    features: Sequence[str] = FEATURES,
    threshold: float = FINAL_THRESHOLD,
    test_share: float = TEST_SHARE,
) -> TrainedModel:
    """Like ``train``, but drop highly correlated features first and add ``reduction_pct`` to the summary."""
    tree_params = TreeParams.for_learner(learner, params)
    split_df = prepare_events(events, features, tree_params.seed, test_share)
    selected_features = surviving_features(correlations(split_df, features), threshold)
    facts = {"reduction_pct": 100 * (1 - len(selected_features) / len(features))}
    return train_on_split(
        split_df, tree_params, models_dir, name, selected_features, facts=facts
    )


def train_each_learner(
    events: DataFrame,
    models_dir: str,
    params: Mapping[str, Mapping] | None = None,
    features: Sequence[str] = FEATURES,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Train and publish all five learners on the same split, and return their scores with a ``learner`` column.

    ``params`` is keyed by learner. Validation events, used only for early stopping, are reported as training events.
    """
    split_df = prepare_events(events, features, test_share=test_share)

    def train_and_score(learner):
        tree_params = TreeParams.for_learner(learner, (params or {}).get(learner))
        trained = train_on_split(split_df, tree_params, models_dir, features=features)
        return trained.scores.select(lit(learner).alias("learner"), "*")

    return reduce(DataFrame.union, map(train_and_score, LEARNERS)).replace(
        VALIDATION, TRAIN, "split_name"
    )


def fit_all_learners(
    split_df: DataFrame, features: Sequence[str] = FEATURES
) -> list[TreeModel]:
    """Fit all five learners together on prepared events, using their default parameters."""
    default_params = [TreeParams.for_learner(learner) for learner in LEARNERS]
    with training_table(
        get_training_events(split_df), features, default_params[0]
    ) as table:
        return fit_models(table, [plan_fit(table, params) for params in default_params])


def cross_validate(
    events: DataFrame,
    learner: str,
    params: Mapping | None = None,
    features: Sequence[str] = FEATURES,
    n_folds: int = 5,
    stratified: bool = False,
) -> DataFrame:
    """Return each event's out-of-fold ``score``, with its ``fold_auc`` and the AUC mean and standard deviation.

    Early stopping is disabled, because stopping on the held-out fold would bias its scores optimistically.
    """
    tree_params = replace(TreeParams.for_learner(learner, params), patience=None)
    folds_df = stored(
        assign_folds(
            deduplicate_and_label_events(events, features),
            n_folds,
            stratified,
            tree_params.seed,
        )
    )
    with training_table(folds_df, features, tree_params) as table:
        models = fit_models(
            table, [FitSpec(tree_params, fold) for fold in range(n_folds)]
        )
    fold_scores = [
        score_with_model(folds_df.filter(col("fold") == fold), model)
        for fold, model in enumerate(models)
    ]
    scores = materialize(
        reduce(DataFrame.union, fold_scores).select(EVENT_ID, LABEL, "fold", "score")
    )
    fold_aucs = materialize(evaluate_scores(scores, ["fold"]).select("fold", "auc"))
    auc_summary = summarize_fold_aucs(fold_aucs).collect()[0]
    return scores.join(broadcast(fold_aucs), "fold").select(
        *scores.columns,
        col("auc").alias("fold_auc"),
        *(
            lit(auc_summary[name]).cast("double").alias(name)
            for name in ("mean_auc", "std_auc")
        ),
    )
