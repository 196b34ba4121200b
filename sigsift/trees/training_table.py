"""Binned training events, stored with one byte per feature in blocks distributed across partitions.

Fitting scans the same events hundreds of times with imperative per-partition code, so the blocks are kept as a
cached RDD: a pass over it costs half as much as planning the same pass as a DataFrame query.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sigsift.functions.arrays import (
    bin_numbers,
    column_values,
    list_matrix_transposed,
    mixed,
    uniform,
)
from sigsift.functions.columns import MAX_DOUBLE
from sigsift.functions.features import feature_array, require_columns
from sigsift.runtime import map_batches, get_shared_dir
from sigsift.schema import EVENT_ID, LABEL
from sigsift.trees.binning import bin_edges
from sigsift.trees.gang import BarrierStageRunner
from sigsift.trees.params import FitSpec, TreeParams
from sigsift.trees.splitting import MAX_PACKED_EVENTS

MIN_PARTITION_EVENTS = 8_192
MAX_PARTITION_EVENTS = 1_000_000
# Partitions may be this many times larger if all then fit in one barrier stage, saving boosting a job per tree level.
MAX_GANG_OVERFILL = 3
MAX_LANES = 8
FAN_IN = 256

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]).astype(
    np.float32
)


@cache
def settle_worker() -> None:
    """Tune a Python worker's garbage collector and allocator for many short passes."""
    # Exclude the loaded modules from the full garbage collection that follows every task.
    gc.collect()
    gc.freeze()
    # Freeing a large block raises glibc's mmap threshold, so arrays up to that size reuse memory instead of mapping it.
    np.empty(30 << 20, np.uint8)


def choose_num_partitions(
    spark: SparkSession, n_events: int, side_by_side: int = 1
) -> int:
    """Choose one partition per core, fewer if they would be nearly empty, or more if they would be too large.

    When ``side_by_side`` boosters train concurrently, they share the cores instead. Every task sends whole histograms
    and waits for the others at each level, so several small stages have higher throughput than one large stage.
    """
    cores = spark.sparkContext.defaultParallelism
    min_partitions = math.ceil(n_events / MAX_PARTITION_EVENTS)
    if (
        cores < min_partitions <= MAX_GANG_OVERFILL * cores
        and BarrierStageRunner(spark, max(2, cores)).possible
    ):
        min_partitions = cores
    if side_by_side > 1 and BarrierStageRunner(spark, max(2, min_partitions)).possible:
        cores = math.ceil(cores / min(side_by_side, MAX_LANES))
    return max(2, min(cores, n_events // MIN_PARTITION_EVENTS), min_partitions)


class Block(NamedTuple):
    """A batch of binned events. ``bins`` has shape (events, features), with 0 for missing values."""

    key: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    bins: np.ndarray

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        return cls(*map(np.concatenate, zip(*blocks)))

    @classmethod
    def from_records(cls, buffer: bytes, n_features: int) -> "Block":
        records = np.frombuffer(buffer, _record_dtype(n_features))
        return cls(*(records[name].copy() for name in records.dtype.names))

    def draws(self, rules: np.ndarray) -> np.ndarray:
        """Return sample counts per tree and event: 0 in the held-out fold, Poisson-distributed when bootstrapping."""
        sample_counts = self.fold != rules["held_out"][:, None]
        # The folds of a trial share a seed, so their row sample only needs computing once.
        seeds = rules["seed"][
            : 1 if (rules["seed"] == rules["seed"][:1]).all() else None
        ]
        if (rules["row_share"] < 1).any():
            sample_counts &= (
                uniform(mixed(seeds, 3)[:, None], self.key)
                < rules["row_share"][:, None]
            )
        if rules["bootstrap"].any():
            random_values = uniform(mixed(rules["seed"], 4)[:, None], self.key).astype(
                np.float32
            )
            poisson = sum(
                (random_values > cdf_value).view(np.uint8) for cdf_value in _POISSON_CDF
            )
            poisson[~rules["bootstrap"]] = 1
            sample_counts = sample_counts * poisson
        return sample_counts


@dataclass(frozen=True)
class TrainingTable:
    """Binned events, with the edges that map bins back to values and the event counts by fold and label.

    ``pinned`` holds the same events as one block per partition and has a partitioner, so that derived RDDs can be
    cached separately and stay co-partitioned with it. It costs one shuffle of whole blocks, and only if it is used.
    """

    spark: SparkSession
    blocks: RDD
    pinned: RDD
    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    counts: dict[tuple[int, int], int]
    partitions: int
    cores: int
    gangs: BarrierStageRunner

    @property
    def n_events(self) -> int:
        return sum(self.counts.values())

    @property
    def n_bins(self) -> int:
        return max(map(len, self.edges)) + 2

    @property
    def lanes(self) -> int:
        """The number of untimed jobs to run concurrently: several if a single job would leave cores idle."""
        return min(MAX_LANES, max(1, 2 * self.cores // self.partitions))

    def by_partition(self) -> RDD:
        """Return an RDD with exactly one block per partition, including empty partitions."""
        return self.blocks.mapPartitions(partial(_merge_blocks, len(self.features)))

    def features_of(self, fit: FitSpec) -> tuple[str, ...]:
        return (
            self.features
            if fit.columns is None
            else tuple(self.features[column] for column in fit.columns)
        )

    def log_odds(self, held_out: int) -> float:
        """Return the smoothed log-odds of signal among the events outside the held-out fold."""
        background, signal = (
            0.5
            + sum(
                n
                for (fold, label), n in self.counts.items()
                if fold != held_out and label == target_label
            )
            for target_label in (0, 1)
        )
        return math.log(signal / background)

    def thresholds(self) -> np.ndarray:
        """Return the upper edge of each bin, with shape (features, bins)."""
        values = np.full((len(self.features), self.n_bins), MAX_DOUBLE)
        values[:, 0] = -MAX_DOUBLE
        for feature_idx, edges in enumerate(self.edges):
            values[feature_idx, 1 : len(edges) + 1] = edges
        return values


def bins_to_thresholds(thresholds: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return a copy of the fitted trees with their bin indices replaced by a table's ``thresholds``."""
    converted = nodes.copy()
    converted["threshold"] = thresholds[
        nodes["feature"], nodes["threshold"].astype(int)
    ]
    return converted


def _bin_events(
    events: DataFrame, features: Sequence[str], edges: Sequence[np.ndarray]
) -> DataFrame:
    """Encode each event as a compact binary record, so that the shuffle into blocks moves an eighth of the bytes."""
    dtype = _record_dtype(len(features))

    def encode(batches):
        for batch in batches:
            records = np.zeros(batch.num_rows, dtype)
            for name in (EVENT_ID, LABEL, "fold"):
                records[name] = column_values(batch, name)
            for feature_idx, values in enumerate(
                list_matrix_transposed(batch["values"], len(features))
            ):
                records["bins"][:, feature_idx] = bin_numbers(
                    values, edges[feature_idx]
                )
            packed = pa.Array.from_buffers(
                pa.binary(dtype.itemsize), len(records), [None, pa.py_buffer(records)]
            )
            yield pa.record_batch(
                {EVENT_ID: records[EVENT_ID].copy(), "record": packed.cast(pa.binary())}
            )

    input_df = events.select(
        EVENT_ID, LABEL, "fold", feature_array(features).alias("values")
    )
    return map_batches(input_df, encode, f"{EVENT_ID} long, record binary")


def _record_dtype(n_features: int) -> np.dtype:
    return np.dtype(
        [
            (EVENT_ID, "<i8"),
            (LABEL, "i1"),
            ("fold", "<i2"),
            ("bins", "u1", (n_features,)),
        ]
    )


def _build_blocks(binned: DataFrame, n_features: int) -> RDD:
    def pack(batches):
        for batch in batches:
            for records in batched(column_values(batch, "record"), MAX_PACKED_EVENTS):
                yield pa.record_batch({"records": [b"".join(records)]})

    return map_batches(binned, pack, "records binary").rdd.map(
        lambda row: Block.from_records(row.records, n_features)
    )


def _merge_blocks(n_features: int, blocks: Iterable[Block]) -> list[Block]:
    """Merge a partition's blocks into one, sorted by fold, with ``bins`` in column-major order."""
    *other_fields, bin_arrays = zip(Block.from_records(b"", n_features), *blocks)
    bins = np.concatenate(
        bin_arrays,
        out=np.empty((sum(map(len, bin_arrays)), n_features), np.uint8, order="F"),
    )
    events = Block(*map(np.concatenate, other_fields), bins)
    order = events.fold.argsort(kind="stable")
    for column in (events.key, events.label, events.fold, *bins.T):
        column[:] = column.take(order)
    return [events]


def _pin_blocks(blocks: RDD, n_features: int) -> RDD:
    keyed_rdd = blocks.mapPartitionsWithIndex(
        lambda index, items: ((index, block) for block in items)
    )
    partitioned_rdd = keyed_rdd.partitionBy(blocks.getNumPartitions(), int)
    return partitioned_rdd.mapPartitions(
        lambda items: _merge_blocks(n_features, (block for _, block in items)), True
    )


@contextmanager
def training_table(
    events: DataFrame,
    features: Sequence[str],
    params: TreeParams,
    side_by_side: int = 1,
) -> Iterator[TrainingTable]:
    """Bin and cache labeled events for the duration of a ``with`` block.

    An optional ``fold`` column marks the events that a fit can hold out. ``params`` supplies the bin counts.
    ``side_by_side`` is the number of boosters, or groups of boosters, that can train concurrently.
    """
    if not features:
        raise ValueError("A fit needs at least one feature")
    require_columns(events, [EVENT_ID, LABEL, *features, *params.feature_bins])
    spark = events.sparkSession
    if "fold" not in events.columns:
        events = events.withColumn("fold", lit(0))
    counts = {
        (fold, label): n
        for fold, label, n in events.groupBy("fold", LABEL).count().collect()
    }
    if any(fold is None or fold < 0 or label not in (0, 1) for fold, label in counts):
        raise ValueError(f"{LABEL} must be 0 or 1 and fold must be 0 or more")
    edges = bin_edges(
        events,
        {name: params.feature_bins.get(name, params.max_bins) for name in features},
    )

    target_partitions = choose_num_partitions(spark, sum(counts.values()), side_by_side)
    blocks = _build_blocks(
        _bin_events(events, features, edges).repartition(target_partitions, EVENT_ID),
        len(features),
    )
    cores = spark.sparkContext.defaultParallelism
    n_partitions = blocks.getNumPartitions()
    get_shared_dir(spark)
    runner = BarrierStageRunner(spark, n_partitions)
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    pinned = _pin_blocks(blocks, len(features)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        blocks.count()
        yield TrainingTable(
            spark,
            blocks,
            pinned,
            tuple(features),
            tuple(edges),
            counts,
            n_partitions,
            cores,
            runner,
        )
    finally:
        blocks.unpersist()
        pinned.unpersist()


def merge_by_key(rdd: RDD, merge_fn: Callable, n_reducers: int) -> RDD:
    """Reduce values by key, using a salted two-stage aggregation if a reducer would fetch from too many partitions."""
    n_partitions = rdd.getNumPartitions()
    if n_partitions > FAN_IN:
        n_salts = math.isqrt(n_partitions)
        salted_rdd = rdd.mapPartitionsWithIndex(
            lambda index, items: (
                ((key, index % n_salts), value) for key, value in items
            )
        )
        reduced_rdd = salted_rdd.reduceByKey(
            merge_fn, max(n_reducers, min(n_partitions, n_reducers * n_salts))
        )
        rdd = reduced_rdd.map(lambda item: (item[0][0], item[1]))
    return rdd.reduceByKey(merge_fn, n_reducers)
