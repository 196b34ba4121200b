"""Test shuffles and data transfer between processes while preparing events for training."""

from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, count_distinct, input_file_name

from sigsift.operators import splits
from sigsift.plans.preparation import prepare_events
from sigsift.runtime import stored
from sigsift.trees.params import TreeParams
from sigsift.trees.training_table import Block, training_table
from tests.builders import INF, NAN, make_dataframe


@pytest.mark.parametrize("supplied", [(), ("'train' AS split_name",)])
def test_large_table_shuffles_only_duplicate_events(spark, supplied):
    columns = (
        "id AS event_id",
        "int(id % 5) AS event_type",
        "double(id DIV 300000) AS origin",
        *supplied,
    )
    events_df = (
        spark.range(0, 1_200_000, 1, 4)
        .union(spark.range(0, 1_200_000, 1000, 1))
        .selectExpr(*columns)
    )
    prepared_df = prepare_events(events_df, ["origin"])
    assert prepared_df.agg(count("*"), count_distinct("event_id")).first() == (
        1_200_000,
        1_200_000,
    )
    expected_sizes = (960_000, 240_000) if supplied else (672_000, 168_000, 360_000)
    assert dict(prepared_df.groupBy("split_name").count().collect()) == dict(
        zip(["train", "validation", "test"], expected_sizes)
    )
    file_origins = (
        prepared_df.filter("event_id % 1000 > 0")
        .select(input_file_name(), "origin")
        .distinct()
        .collect()
    )
    assert len(file_origins) == len(dict(file_origins))


@pytest.mark.parametrize("most_broadcast", [1, 10])
def test_deduplicates_wide_events_above_and_below_broadcast_threshold(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(splits, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(splits, "MAX_BROADCAST_ROWS", most_broadcast)
    events_df = make_dataframe(
        spark,
        event_id=[1, None, 0, 1, None, 2, 1],
        count=[5.0, 6.0, 7.0, 5.0, 6.0, None, 5.0],
    )
    actual = splits.deduplicate_wide_events(events_df).orderBy("event_id").collect()
    assert actual == [(None, 6.0), (0, 7.0), (1, 5.0), (2, None)]


def test_single_task_writes_multiple_row_groups(spark):
    (path,) = stored(
        spark.range(0, 100_000, 1, 1), row_group_bytes=1 << 16
    ).inputFiles()
    metadata = pq.read_metadata(path.removeprefix("file://"))
    assert metadata.num_rows == 100_000 and metadata.num_row_groups > 4


def test_mixed_type_features_are_binned_from_single_array_column(spark):
    features = {
        "a.b": [0.5, None, NAN, INF, -1.0],
        "values": [3, 1, None, 2, 1],
        "c": [True, False] * 2 + [True],
    }
    events_df = make_dataframe(
        spark, event_id=range(5), is_signal=[0, 1, 0, 1, 0], **features
    )
    df_class = type(events_df)
    with mock.patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as arrow_spy:
        with training_table(
            events_df, list(features), TreeParams.for_learner("decision_tree")
        ) as table:
            block = Block.joined(table.blocks.collect())
    assert block.bins[np.argsort(block.key)].T.tolist() == [
        [2, 0, 0, 0, 1],
        [3, 1, 0, 2, 1],
        [2, 1, 2, 1, 2],
    ]
    assert arrow_spy.called and not any(
        "a.b" in call.args[0].columns for call in arrow_spy.call_args_list
    )
