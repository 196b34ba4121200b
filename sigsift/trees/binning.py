"""Compute each feature's bin edges from all of its values.

The first scan builds a histogram over fixed buckets (cells), and later scans subdivide buckets that hold too many
values. Counts, minima and maxima can be merged in any order, so unlike a sketch or a sample, this gives the same edges
for any partitioning of the table and never misses a rare value. Buckets are subdivided evenly in the order-preserving
integer encoding of a double, so each scan adds eight bits of precision at any magnitude.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigsift.functions.arrays import column_values, list_matrix_transposed
from sigsift.functions.features import feature_array
from sigsift.runtime import map_batches, get_shuffle_partitions

# The initial buckets are log-spaced: four per power of two, on both sides of zero.
_MAGNITUDES = 2.0 ** np.arange(-64, 64, 0.25)
_FIRST_CUTS = np.concatenate([-_MAGNITUDES[::-1], [0], _MAGNITUDES])
_PIECES_PER_CELL = 256
# Each task emits thousands of buckets per feature even for small inputs, so limit a scan to this many waves of tasks.
_MAX_WAVES = 4


def _compute_bucket_stats(
    events: DataFrame, cuts_by_feature: Mapping[str, np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Return, per feature, the count, min and max of the finite values in each non-empty bucket, in ascending order."""

    def aggregate_partition(batches):
        feature_stats = [
            np.tile([[0], [np.inf], [-np.inf]], len(cuts) + 1)
            for cuts in cuts_by_feature.values()
        ]
        for batch in batches:
            for values, cuts, (n, low, high) in zip(
                list_matrix_transposed(batch["values"], len(cuts_by_feature)),
                cuts_by_feature.values(),
                feature_stats,
            ):
                values = np.sort(values[~np.isnan(values)]) + 0.0
                bucket_ids = cuts.searchsorted(values)
                np.add.at(n, bucket_ids, 1.0)
                np.minimum.at(low, bucket_ids, values)
                np.maximum.at(high, bucket_ids, values)
        for position, stats in enumerate(feature_stats):
            bucket_ids = np.flatnonzero(stats[0])
            yield pa.record_batch(
                [
                    np.full(len(bucket_ids), position),
                    bucket_ids,
                    *stats[:, bucket_ids].copy(),
                ],
                column_names,
            )

    column_names = ["position", "cell", "n", "low", "high"]
    schema = "position long, cell long, n double, low double, high double"
    # Spark transfers a single array column to Python about twice as fast as one column per feature.
    arrays_df = events.select(feature_array(list(cuts_by_feature)).alias("values"))
    coalesced_df = arrays_df.coalesce(
        _MAX_WAVES * get_shuffle_partitions(events.sparkSession)
    )
    grouped_stats = map_batches(coalesced_df, aggregate_partition, schema).groupBy(
        "position", "cell"
    )
    merged_stats = (
        grouped_stats.agg(F.sum("n"), F.min("low"), F.max("high"))
        .toDF(*column_names)
        .toArrow()
        .sort_by("cell")
    )
    position, _, *stats = (column_values(merged_stats, name) for name in column_names)
    return (
        tuple(stat[position == feature_index] for stat in stats)
        for feature_index in range(len(cuts_by_feature))
    )


def _target_bin_size(n: np.ndarray, bins: int) -> float:
    """Return the target value count per bin. A frequent value is capped at two bins so it does not starve the rest."""
    while n.max() > 2.01 * n.sum() / bins:
        n = np.minimum(n, 2 * n.sum() / bins)
    return n.sum() / bins


def _flip_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert the bit patterns of doubles to order-preserving integers, or back. The mapping is its own inverse."""
    return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)


def _subdivide_buckets(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return cut points that evenly divide the representable doubles in each bucket. No bucket may span both signs."""
    start = _flip_sortable_bits(low.view(np.int64))
    end = _flip_sortable_bits(high.view(np.int64))
    offsets = (np.linspace(0, 1, _PIECES_PER_CELL)[:-1, None] * (end - start)).astype(
        np.int64
    )
    # Doubles are evenly spaced between consecutive powers of two, so narrow buckets can be divided linearly.
    is_narrow = end - start < 1 << np.finfo(float).nmant
    return np.where(
        is_narrow,
        np.linspace(low, high, _PIECES_PER_CELL)[:-1],
        _flip_sortable_bits(start + offsets).view(float),
    )


def bin_edges(events: DataFrame, bins: Mapping[str, int]) -> list[np.ndarray]:
    """Return the upper edges of at most ``bins[name]`` bins per feature: distinct values if few, else quantiles."""
    cuts_by_feature = dict.fromkeys(bins, _FIRST_CUTS)
    edges = {}
    while cuts_by_feature:
        refined_cuts = {}
        for name, (n, low, high) in zip(
            cuts_by_feature, _compute_bucket_stats(events, cuts_by_feature)
        ):
            edges[name], needs_split = high[:-1], low < high
            if len(n) > bins[name]:
                target_size = _target_bin_size(n, bins[name])
                weight = np.minimum(n, 2 * target_size)
                bin_no = np.floor(
                    (weight.cumsum() - weight / 2) * bins[name] / weight.sum()
                )
                edges[name], needs_split = high[
                    np.flatnonzero(np.diff(bin_no))
                ], needs_split & (n > target_size / 4 + 1)
            if needs_split.any():
                refined_cuts[name] = np.union1d(
                    high, _subdivide_buckets(low[needs_split], high[needs_split])
                )
        cuts_by_feature = refined_cuts
    return [edges[name] for name in bins]
