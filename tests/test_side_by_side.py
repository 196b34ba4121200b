"""Tests that independent boosters trained concurrently share the cores and match sequential training."""

import math

import pytest
from sigsift.trees import training_table as tables


def test_concurrent_training_respects_max_partition_size(spark):
    n_events = spark.sparkContext.defaultParallelism * tables.MAX_PARTITION_EVENTS
    assert tables.choose_num_partitions(
        spark, n_events, 100
    ) == tables.choose_num_partitions(spark, n_events)
