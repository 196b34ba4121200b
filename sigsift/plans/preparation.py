"""Jobs that prepare events for training: splitting, transforming and pruning."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sigsift.functions.features import select_columns
from sigsift.operators.conflicts import (
    get_conflicting_rows,
    describe_duplicates,
    repeated_ids,
)
from sigsift.operators.correlation import (
    correlations,
    prune_correlated,
    restrict_matrix,
    surviving_features,
)
from sigsift.operators.moments import SKEW_THRESHOLD
from sigsift.operators.power import PowerTransformModel
from sigsift.operators.splits import (
    TEST_SHARE,
    VALIDATION_SHARE,
    complete_supplied_split,
    deduplicate_events,
    deduplicate_wide_events,
    label_events,
    compute_split_balance,
    split_events,
)
from sigsift.operators.transforms import (
    CorrelationPrunerModel,
    FeatureModel,
    LogTransform,
    LogTransformModel,
    QuantileTransformModel,
    Standardizer,
    StandardizerModel,
)
from sigsift.runtime import materialize, create_small_df, stored, write_tables
from sigsift.schema import DEFAULT_SEED, EVENT_ID, EVENT_TYPE, FEATURES
from sigsift.sources import files

_STAGE_CLASSES = (
    StandardizerModel,
    LogTransformModel,
    QuantileTransformModel,
    PowerTransformModel,
    CorrelationPrunerModel,
)
_STAGE_CLASSES_BY_NAME = {stage_cls.__name__: stage_cls for stage_cls in _STAGE_CLASSES}
_ROW_GROUP_BYTES = 16 << 20


def deduplicate_and_label_events(
    events: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per event with its id, features and label."""
    return deduplicate_events(label_events(events, features))


def prepare_events(
    events: DataFrame,
    features: Sequence[str] = FEATURES,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Label, deduplicate and split events into train, validation and test, stored partitioned by split for reuse.

    An existing ``split_name`` column is preserved; otherwise ``test_share`` of each class is assigned to test. If the
    input has no validation set, 20% of the remaining events are held out to create one.
    """
    if "split_name" in events.columns:
        split_df = complete_supplied_split(
            label_events(events, features, "split_name"), seed
        )
    else:
        split_df = split_events(
            deduplicate_wide_events(label_events(events, features)),
            test_share,
            VALIDATION_SHARE,
            seed,
        )
    return stored(split_df, _ROW_GROUP_BYTES, partitionBy="split_name")


def check_ids(
    sources: Mapping[str, DataFrame], out: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Union the named event tables and report each duplicate id's rows, distinct versions and differing columns.

    Publishes ``conflicts``, which holds all rows of the ids with conflicting versions, each tagged with its ``source``.
    """
    tagged_dfs = (
        select_columns(events, EVENT_ID, *features, EVENT_TYPE).withColumn(
            "source", lit(name)
        )
        for name, events in sources.items()
    )
    combined_df = reduce(DataFrame.unionByName, tagged_dfs)
    duplicate_ids = repeated_ids(combined_df, features)
    conflicts_df = files.publish_table(
        get_conflicting_rows(combined_df, duplicate_ids), f"{out}/conflicts"
    )
    return describe_duplicates(duplicate_ids, conflicts_df, features)


def publish_splits(split_df: DataFrame, out: str) -> DataFrame:
    """Publish ``events``, partitioned by split, and their class ``balance``. Returns the stored events."""
    spark = split_df.sparkSession
    with files.publishing(spark, out) as version_dir:
        split_df.write.partitionBy("split_name").parquet(f"{version_dir}/events")
        written_df = spark.read.schema(split_df.schema).parquet(f"{version_dir}/events")
        compute_split_balance(written_df).write.parquet(f"{version_dir}/balance")
    return written_df


def save_transform(
    spark: SparkSession, model: FeatureModel | PipelineModel, folder: str
) -> None:
    """Publish a fitted transform or pipeline as human-readable JSON, so that it can be reapplied to new events."""
    stages = [
        {
            "stage": type(stage).__name__,
            **{param.name: value for param, value in stage.extractParamMap().items()},
        }
        for stage in (model.stages if isinstance(model, PipelineModel) else [model])
    ]
    with files.publishing(spark, folder) as version_dir:
        files.write_bytes(
            spark,
            f"{version_dir}/transform.json",
            json.dumps(stages, indent=1).encode(),
        )


def load_transform(spark: SparkSession, folder: str) -> PipelineModel:
    stages = []
    for stage_config in json.loads(
        files.read_text(
            spark, f"{files.require_latest_version(spark, folder)}/transform.json"
        )
    ):
        stages.append(_STAGE_CLASSES_BY_NAME[stage_config.pop("stage")]())
        for name, value in stage_config.items():
            stages[-1].set(stages[-1].getParam(name), value)
    return PipelineModel(stages)


def deskew_features(
    events: DataFrame,
    out: str,
    features: Sequence[str] = FEATURES,
    min_skew: float = SKEW_THRESHOLD,
) -> DataFrame:
    """Log-transform skewed features, then standardize all features. Publishes ``events`` and the fitted ``transform``.

    Returns each feature's original skewness, and its moments after the log transform but before standardization.
    """
    spark = events.sparkSession
    pipeline_model = Pipeline(
        stages=[LogTransform(features, minSkew=min_skew), Standardizer(features)]
    ).fit(events)
    files.publish_table(pipeline_model.transform(events), f"{out}/events")
    save_transform(spark, pipeline_model, f"{out}/transform")

    def summarize_feature(name):
        before, after = (stage.statistics[name] for stage in pipeline_model.stages)
        if not after:
            return name, 0, None, False, None, None, None
        return (
            name,
            after["n"],
            before["skew"],
            before["logged"],
            after["mean"],
            after["std"],
            after["skew"],
        )

    schema = (
        "feature string, n bigint, skew_before double, logged boolean, mean_after double, std_after double, "
        "skew_after double"
    )
    return create_small_df(spark, map(summarize_feature, features), schema)


def prune(
    events: DataFrame,
    out: str,
    threshold_pcts: Sequence[int],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Prune correlated features at each threshold (in percent), reusing a single correlation matrix.

    Publishes ``events_N`` and ``correlations_N`` with the features kept at each threshold N. Returns whether each
    feature was kept at each threshold.
    """
    spark = events.sparkSession
    corr_matrix = materialize(correlations(events, features))
    tables, results_df = {}, None
    for pct in threshold_pcts:
        selected_features = surviving_features(corr_matrix, pct / 100)
        tables[f"events_{pct}"] = events.drop(
            *(name for name in features if name not in selected_features)
        )
        tables[f"correlations_{pct}"] = restrict_matrix(
            corr_matrix, selected_features
        ).select("feature_a", "feature_b", "n", "r")
        pruning_df = prune_correlated(corr_matrix, pct / 100)
        pruning_df = pruning_df.select(
            lit(pct).alias("threshold_pct"), "feature", "max_abs_r", "kept"
        )
        results_df = pruning_df if results_df is None else results_df.union(pruning_df)
    with files.publishing(spark, out) as version_dir:
        write_tables(spark, version_dir, tables)
    return results_df
