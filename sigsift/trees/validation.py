"""Compute the exact AUC of many candidate models at once from NumPy arrays of scores.

Each task aggregates its scores into class counts per distinct score. The counts are shuffled by candidate and score
range. Pairs within a range are counted directly; pairs across ranges are derived from each range's class totals.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
from pyspark import RDD

from sigsift.trees.gang import BarrierCommunicator

EVENTS_PER_RANGE = 1_000_000

TALLY = np.dtype([("score", "f8"), ("background", "i4"), ("signal", "i4")])


def range_levels(n_events: int, min_ranges: int = 1) -> np.ndarray:
    """Return the quantile levels used to range-partition the scores. The boundaries do not affect the AUC."""
    return np.linspace(
        0, 1, max(min_ranges, math.ceil(n_events / EVENTS_PER_RANGE)) + 1
    )[1:-1]


def tallies(
    scores: np.ndarray, labels: np.ndarray, edges: Sequence[float] = ()
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(range_id, class counts per distinct score)`` for each non-empty score range."""
    distinct, counts = np.unique(scores, return_counts=True)
    signal = np.diff(
        np.sort(scores[labels == 1]).searchsorted(distinct, "right"), prepend=0
    )
    tally = np.empty(len(distinct), TALLY)
    tally["score"], tally["background"], tally["signal"] = (
        distinct,
        counts - signal,
        signal,
    )
    return (
        (range_id, part)
        for range_id, part in enumerate(np.split(tally, distinct.searchsorted(edges)))
        if len(part)
    )


def count_pairs(parts: Iterable[np.ndarray | bytes]) -> tuple[float, float, float]:
    """Merge partial tallies and return the background count, signal count and number of concordant pairs.

    A signal-background pair is concordant if the signal event scores higher. Ties count as half.
    """
    tally = np.frombuffer(b"".join(parts), TALLY)
    # With few ties, sorting each class's scores is much faster than ranking the entries.
    if tally["background"].sum() + tally["signal"].sum() <= 2 * len(tally):
        background, signal = (
            np.sort(tally["score"].repeat(tally[name]))
            for name in ("background", "signal")
        )
        n_below = background.searchsorted(signal)
        tied_scores = (
            signal[background.take(n_below, mode="clip") == signal]
            if len(background)
            else background
        )
        n_ties = (
            background.searchsorted(tied_scores, "right")
            - background.searchsorted(tied_scores)
        ).sum()
        return (
            float(len(background)),
            float(len(signal)),
            float(n_below.sum() + n_ties / 2),
        )
    dense_ranks = np.unique(tally["score"], return_inverse=True)[1]
    background, signal = (
        np.bincount(dense_ranks, tally[name]) for name in ("background", "signal")
    )
    return (
        float(background.sum()),
        float(signal.sum()),
        float(signal @ (np.cumsum(background) - background / 2)),
    )


def auc_from_pair_counts(range_counts: Sequence[tuple[float, float, float]]) -> float:
    """Compute the AUC from per-range ``count_pairs`` results in ascending score order, or NaN if a class is absent."""
    background, signal, concordant = np.reshape(range_counts, (-1, 3)).T
    n_pairs = signal.sum() * background.sum()
    return (
        float(
            (concordant.sum() + signal @ (np.cumsum(background) - background)) / n_pairs
        )
        if n_pairs
        else np.nan
    )


def _aucs_by_key(pair_counts: Iterable[tuple[tuple[Hashable, int], tuple]]) -> dict:
    """Combine ``count_pairs`` results per ``(key, range_id)`` into one AUC per key. Missing keys default to NaN."""
    counts_by_key = defaultdict(list)
    for (key, _), range_counts in sorted(pair_counts):
        counts_by_key[key].append(range_counts)
    return defaultdict(
        lambda: np.nan,
        {key: auc_from_pair_counts(counts) for key, counts in counts_by_key.items()},
    )


def compute_block_aucs(
    blocks: RDD,
    score_block: Callable[..., Iterable[tuple[Hashable, np.ndarray, np.ndarray]]],
    n_events: int,
) -> dict:
    """Compute the AUC per key, NaN where undefined. ``score_block`` yields ``(key, scores, labels)`` for a block."""
    scored_rdd, levels, edges = blocks.flatMap(score_block), range_levels(n_events), {}
    if len(levels):
        # Blocks are random samples of the events, so the quantiles of a key's largest block give balanced ranges.
        non_empty_rdd = scored_rdd.filter(lambda x: len(x[1]))
        quantiles_rdd = non_empty_rdd.map(
            lambda x: (x[0], (len(x[1]), *np.quantile(x[1], levels)))
        ).reduceByKey(max)
        edges = {
            key: np.array(block_stats[1:])
            for key, block_stats in quantiles_rdd.collect()
        }

    def key_by_range(key, scores, labels):
        return (
            ((key, range_id), part)
            for range_id, part in tallies(scores, labels, edges.get(key, ()))
        )

    pair_counts_rdd = (
        scored_rdd.flatMap(lambda x: key_by_range(*x))
        .groupByKey(blocks.getNumPartitions())
        .mapValues(count_pairs)
    )
    aucs = _aucs_by_key(pair_counts_rdd.collect())
    pair_counts_rdd.cleanShuffleDependencies()
    return aucs


def compute_barrier_aucs(
    comm: BarrierCommunicator,
    predictions: Sequence[tuple[Hashable, np.ndarray, np.ndarray]],
    levels: np.ndarray,
) -> dict:
    """Compute the same AUCs as ``compute_block_aucs`` across the tasks of a barrier stage.

    Every task must pass the same keys, with the scores and labels of its local events.
    """
    edges = [()] * len(predictions)
    if len(levels):
        sorted_scores = (np.sort(key_scores) for _, key_scores, _ in predictions)
        task_quantiles = comm.share(
            [
                (len(x), *x[(levels * len(x)).astype(int)]) if len(x) else ()
                for x in sorted_scores
            ]
        )
        edges = [max(key_quantiles)[1:] for key_quantiles in zip(*task_quantiles)]
    send_buffers = [{} for _ in range(comm.size)]
    for key_index, (key, scores, labels) in enumerate(predictions):
        for range_id, part in tallies(scores, labels, edges[key_index]):
            send_buffers[(key_index + range_id) % comm.size][
                key, range_id
            ] = part.tobytes()
    received = defaultdict(list)
    for message in comm.deal(send_buffers):
        for range_key, part in message.items():
            received[range_key].append(part)
    pair_counts = [
        (range_key, count_pairs(parts)) for range_key, parts in received.items()
    ]
    return _aucs_by_key(chain.from_iterable(comm.share(pair_counts)))


def mean_and_std(aucs: Iterable[float]) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation of the fold AUCs, ignoring NaNs."""
    valid_aucs = [auc for auc in aucs if not np.isnan(auc)]
    return (
        (float(np.mean(valid_aucs)), float(np.std(valid_aucs)))
        if valid_aucs
        else (None, None)
    )
