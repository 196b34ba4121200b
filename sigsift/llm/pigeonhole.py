"""Link 64-bit fingerprints within a Hamming distance, using the generalized pigeonhole principle (Qin et al. 2018).

The bits are split into partitions, each with a threshold of -1 or more. If the sum of (threshold + 1) exceeds the
distance, any two fingerprints within that distance differ by at most the threshold in some partition. Correlated bits
are grouped to concentrate skew in a few partitions, and each fingerprint picks the thresholds that minimize its
estimated candidate count: -1 skips a partition where its bucket is large, at the cost of a wider probe in another.

Fingerprints in regions so dense that every threshold allocation is expensive do not probe. Fingerprints outside the
region still find them, and neighbours inside it are matched on a shared midpoint value, so connectivity is preserved
without a self-join on an oversized bucket.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, posexplode, when

from sigsift.functions.arrays import column_values
from sigsift.runtime import map_batches

BITS = 64
MAX_DISTANCE = 6
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 8
# Maximum number of large buckets with exact sizes. All other buckets are assumed to be of average size.
MAX_KNOWN_BUCKETS = 200_000
KEYS_PER_STEP = 1 << 20


def _bitmask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n_flips) for n_flips in range(radius + 1))


def _bit_flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of the given bits, ordered by number of flips."""
    return np.array(
        [
            _bitmask(subset)
            for n_flips in range(radius + 1)
            for subset in combinations(bits, n_flips)
        ],
        np.int64,
    )


def _count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair_counts = np.zeros((BITS, BITS))
    for batch in batches:
        bits = (
            column_values(batch, "fingerprint")[:, None] >> np.arange(BITS) & 1
        ).astype(float)
        pair_counts += bits.T @ bits
    yield pa.record_batch(
        {"pair": np.arange(pair_counts.size), "together": pair_counts.ravel()}
    )


def bit_correlations(fingerprints: DataFrame, n_rows: int) -> np.ndarray:
    """Return the absolute pairwise correlations between fingerprint bits, with 0 for constant bits."""
    partial_counts = map_batches(
        fingerprints, _count_bit_pairs, "pair long, together double"
    )
    pair_counts = (
        partial_counts.groupBy("pair")
        .agg(F.sum("together").alias("together"))
        .toArrow()
    )
    joint_probs = np.zeros((BITS, BITS))
    joint_probs.put(
        column_values(pair_counts, "pair"),
        column_values(pair_counts, "together") / max(n_rows, 1),
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return np.abs(covariance) / np.outer(stddev, stddev)


def group_bits(correlations: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Split the bits into evenly sized partitions, growing each greedily from the most correlated remaining pair."""
    affinity = correlations * (1 - np.eye(BITS))
    unassigned = list(range(BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        members = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(members) < width:
            members.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, members)].sum(axis=1).argmax()
                )
            )
        partitions.append(sorted(members))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimum-cost thresholds for each query by dynamic programming.

    ``costs[partition, query, t + 1]`` is the cost of threshold ``t``, from -1 up to the distance. Returns the
    thresholds, with shape (partitions, queries), and the total cost per query.
    """
    n_partitions, n_queries, width = costs.shape
    # min_cost[query, budget] is the lowest cost of allocating that budget so far, where threshold t uses t + 1 of it.
    min_cost = costs[0]
    choices = [np.broadcast_to(np.arange(width), (n_queries, width))]
    prev_budget = np.arange(width)[:, None] - np.arange(width)
    for partition_costs in costs[1:]:
        totals = np.where(
            prev_budget >= 0,
            min_cost[:, prev_budget] + partition_costs[:, None, :],
            np.inf,
        )
        min_cost = totals.min(axis=2)
        choices.append(totals.argmin(axis=2))
    allocated = np.empty((n_partitions, n_queries), int)
    remaining = np.full(n_queries, width - 1)
    for partition in reversed(range(n_partitions)):
        allocated[partition] = choices[partition][np.arange(n_queries), remaining]
        remaining -= allocated[partition]
    return allocated - 1, min_cost[:, -1]


def choose_partition_count(n_rows: int, distance: int) -> int:
    """Return the lowest-cost partition count for uniform fingerprints. More rows favour fewer, wider partitions."""

    def estimate_cost(n_partitions):
        width = BITS // n_partitions
        threshold_costs = [
            _hamming_ball_size(width, radius) * (PROBE_COST + n_rows / 2**width)
            for radius in range(-1, distance + 1)
        ]
        return allocate_thresholds(np.tile(threshold_costs, (n_partitions, 1, 1)))[1][0]

    return min(range(1, distance + 2), key=estimate_cost)


def _build_key_batch(
    values: np.ndarray, keys: np.ndarray, partition: int
) -> pa.RecordBatch:
    """Explode a (fingerprints, keys) matrix into one row per key."""
    columns = (
        np.repeat(values, keys.shape[1]),
        np.full(keys.size, partition),
        keys.ravel(),
    )
    return pa.record_batch(list(columns), ["fingerprint", "partition", "key"])


class _ProbeGenerator:
    """Estimates candidate counts from known bucket sizes and generates the join keys for each fingerprint."""

    def __init__(
        self,
        partitions: list[list[int]],
        distance: int,
        n_rows: int,
        known_buckets: pa.Table,
    ):
        self.distance = distance
        self.widths = [len(bits) for bits in partitions]
        self.half_way = _bit_flip_masks(range(BITS), (distance + 1) // 2)
        self.limit = max(len(self.half_way), BITS) * PROBE_COST
        self.masks = [_bitmask(bits) for bits in partitions]
        self.flips = [
            _bit_flip_masks(bits, self._widest_affordable(len(bits)))
            for bits in partitions
        ]
        self.usual_sizes = [n_rows / 2**width for width in self.widths]
        partition_ids, keys, sizes = (
            column_values(known_buckets.sort_by("key"), name)
            for name in ("partition", "key", "count")
        )
        self.known = [
            (keys[partition_ids == i], sizes[partition_ids == i])
            for i in range(len(partitions))
        ]

    def _widest_affordable(self, width: int) -> int:
        return max(
            t
            for t in range(self.distance + 1)
            if _hamming_ball_size(width, t) * PROBE_COST <= self.limit
        )

    def _bucket_sizes(self, partition: int, keys: np.ndarray) -> np.ndarray:
        known_keys, sizes = self.known[partition]
        if not len(known_keys):
            return np.full(keys.shape, self.usual_sizes[partition])
        idx = np.minimum(known_keys.searchsorted(keys), len(known_keys) - 1)
        return np.where(
            known_keys[idx] == keys, sizes[idx], self.usual_sizes[partition]
        )

    def _allocated(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of fingerprints with their thresholds and a mask of those in dense regions."""
        chunk_size = KEYS_PER_STEP // len(self.half_way)
        for batch in batches:
            for values in np.split(
                column_values(batch, "fingerprint"),
                range(chunk_size, batch.num_rows, chunk_size),
            ):
                costs = np.full(
                    (len(self.masks), len(values), self.distance + 2), np.inf
                )
                costs[:, :, 0] = 0
                for partition, (mask, flips, width) in enumerate(
                    zip(self.masks, self.flips, self.widths)
                ):
                    cumulative_costs = (
                        PROBE_COST
                        + self._bucket_sizes(
                            partition, (values & mask)[:, None] ^ flips
                        )
                    ).cumsum(1)
                    for threshold in range(self._widest_affordable(width) + 1):
                        costs[partition, :, threshold + 1] = cumulative_costs[
                            :, _hamming_ball_size(width, threshold) - 1
                        ]
                thresholds, total_cost = allocate_thresholds(costs)
                yield values, thresholds, total_cost > self.limit

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's bucket keys, skipping buckets too large to probe within the cost limit."""
        for batch in batches:
            values = column_values(batch, "fingerprint")
            for partition, mask in enumerate(self.masks):
                indexed_values = values[
                    self._bucket_sizes(partition, values & mask) <= self.limit
                ]
                yield _build_key_batch(
                    indexed_values, (indexed_values & mask)[:, None], partition
                )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, thresholds, is_dense in self._allocated(batches):
            for partition, (mask, flips, width) in enumerate(
                zip(self.masks, self.flips, self.widths)
            ):
                for threshold in np.unique(thresholds[partition]):
                    probe_values = values[
                        ~is_dense & (thresholds[partition] == threshold)
                    ]
                    yield _build_key_batch(
                        probe_values,
                        (probe_values & mask)[:, None]
                        ^ flips[: _hamming_ball_size(width, threshold)],
                        partition,
                    )

    def meeting_points(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for values, _, is_dense in self._allocated(batches):
            yield _build_key_batch(
                values[is_dense], values[is_dense, None] ^ self.half_way, 0
            )


def _collect_largest_buckets(
    fingerprints: DataFrame, partitions: list[list[int]], n_rows: int
) -> pa.Table:
    keys = array(
        *(col("fingerprint").bitwiseAND(int(_bitmask(bits))) for bits in partitions)
    )
    bucket_sizes = (
        fingerprints.select(posexplode(keys).alias("partition", "key"))
        .groupBy("partition", "key")
        .count()
    )
    large_buckets = bucket_sizes.filter(
        col("count") > PROBE_COST + 2 * n_rows / 2 ** min(map(len, partitions))
    )
    return (
        large_buckets.orderBy(desc("count"), "partition", "key")
        .limit(MAX_KNOWN_BUCKETS)
        .toArrow()
    )


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, n_partitions: int | None = None
) -> DataFrame:
    """Return (``fingerprint``, ``neighbour``) edges with a Hamming distance of at most ``distance``.

    Every pair within that distance is connected, directly or transitively: in dense regions, neighbours that share a
    midpoint are linked to one representative instead of to each other. The output may contain duplicate edges.

    The input must be a single column of distinct ``fingerprint`` values, and is scanned several times.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must lie between 0 and {MAX_DISTANCE}")
    n_rows = fingerprints.count()
    partitions = group_bits(
        bit_correlations(fingerprints, n_rows),
        n_partitions or choose_partition_count(n_rows, distance),
    )
    generator = _ProbeGenerator(
        partitions,
        distance,
        n_rows,
        _collect_largest_buckets(fingerprints, partitions, n_rows),
    )
    probes, postings, midpoints = (
        map_batches(fingerprints, key_fn, "fingerprint long, partition long, key long")
        for key_fn in (generator.probes, generator.postings, generator.meeting_points)
    )
    candidates = probes.join(
        postings.withColumnRenamed("fingerprint", "neighbour"), ["partition", "key"]
    )
    representative = when(
        expr("bit_count(fingerprint ^ key)") <= distance // 2, col("fingerprint")
    )
    midpoint_candidates = midpoints.withColumn(
        "neighbour", F.min(representative).over(Window.partitionBy("key"))
    )
    is_within_distance = expr("bit_count(fingerprint ^ neighbour)").between(1, distance)
    return (
        candidates.unionByName(midpoint_candidates)
        .filter(is_within_distance)
        .select("fingerprint", "neighbour")
    )
