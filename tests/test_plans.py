"""Test the physical plan properties that the queries rely on at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, when

from sigsift import runtime
from sigsift.operators.ordered import RANGE_COL, compute_range_boundaries, with_range_id
from sigsift.operators.splits import split_events
from sigsift.plans.preparation import deduplicate_and_label_events
from sigsift.queries import evaluation, run_history, saved_models, splitting
from sigsift.queries.inputs import collisions
from tests.comparing import assert_same_rows, get_query_plan


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(r"FileScan parquet \[(.*?)\]", get_query_plan(df))),
        )
    )


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.debug.maxToStringFields", "1000")


def test_scans_prune_columns_and_push_down_filters(spark, tiny_dir):
    assert get_scanned_columns(splitting.kfold_assign(spark, tiny_dir)) == {"event_id"}
    metrics_df = evaluation.classification_metrics(spark, tiny_dir)
    assert get_scanned_columns(metrics_df) == {"model_name", "event_type", "score"}
    assert (
        "PushedFilters: [IsNotNull(score), GreaterThanOrEqual(score"
        in get_query_plan(metrics_df)
    )
    assert not {"field_strength", "remark", "event_type"} & get_scanned_columns(
        saved_models.shap_values(spark, tiny_dir)
    )


def test_features_are_shuffled_once_after_map_side_deduplication(spark, tiny_dir):
    plan = get_query_plan(
        split_events(deduplicate_and_label_events(collisions(spark, tiny_dir)))
    )
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_all_models_score_in_one_arrow_call(spark, tiny_dir):
    plan = get_query_plan(
        saved_models.score_events(spark, tiny_dir).filter("score > 0.5")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_curve,
        evaluation.roc_auc,
        run_history.recommendation,
        splitting.apply_feature_sets,
    ],
)
def test_plan_avoids_single_partition_and_cartesian_or_nested_loop_joins(
    spark, tiny_dir, query
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop",
        get_query_plan(query(spark, tiny_dir)),
    )


def test_skewed_group_with_clustered_scores_is_spread_across_ranges(spark):
    is_hot = col("id") % 3 == 0
    scores_df = spark.range(30_000).select(
        is_hot.alias("hot"), when(is_hot, 0.5 + rand(1) * 1e-9).otherwise(rand(2))
    )
    scores_df = scores_df.toDF("hot", "score")
    ranged_df = with_range_id(
        scores_df, "score", compute_range_boundaries(scores_df, "score")
    )
    assert (
        ranged_df.groupBy("hot", RANGE_COL).count().agg(F.max("count")).first()[0]
        < 30_000 / 16
    )


def test_hot_join_key_triggers_adaptive_skew_join(spark, tmp_path, setting):
    events_df = spark.range(1000).selectExpr(
        "id AS event_id", "'all' AS sample_name", "int(id % 6) AS event_type"
    )
    events_df.write.parquet(str(tmp_path / "collisions.parquet"))
    scores_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 7, id % 1000) AS event_id",
        "'m' AS model_name",
        "0 AS event_type",
        "rand(1) AS score",
    )
    scores_df.write.parquet(str(tmp_path / "event_scores.parquet"))
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.shuffle.partitions", "32")
    result_df = evaluation.metrics_by_sample(spark, str(tmp_path))
    assert result_df.collect()[
        0
    ].n == 60_000 and "SortMergeJoin(skew=true)" in get_query_plan(result_df)


def test_join_and_rank_shuffle_partitions_scale_with_score_count(
    spark, tmp_path, monkeypatch
):
    events_df = spark.range(1000).selectExpr(
        "id AS event_id", "string(id % 7) AS sample_name", "id % 6 AS event_type"
    )
    events_df.write.parquet(str(tmp_path / "collisions.parquet"))
    columns = (
        "id % 1000 AS event_id",
        "'m' AS model_name",
        "0 AS event_type",
        "rand(1) AS score",
    )
    spark.range(19_000).selectExpr(*columns).write.parquet(
        str(tmp_path / "event_scores.parquet")
    )
    expected = evaluation.metrics_by_sample(spark, str(tmp_path)).collect()
    plans = []
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    original_conf = list(map(spark.conf.get, conf_keys))

    def record_plan_and_store(df, store=runtime.stored):
        plans.append(get_query_plan(df))
        return store(df)

    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 1000)
    with mock.patch.object(runtime, "stored", record_plan_and_store):
        assert_same_rows(
            evaluation.metrics_by_sample(spark, str(tmp_path)).collect(), expected
        )
    assert set(re.findall(r"Exchange hashpartitioning.*, (\d+)\), ENSURE", *plans)) == {
        "20"
    }
    assert list(map(spark.conf.get, conf_keys)) == original_conf
