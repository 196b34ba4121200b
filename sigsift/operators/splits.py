"""Labeling, deduplication, and exact, deterministic assignment of splits and folds.

Events are ordered by a seeded hash of their id, and each split or fold is a contiguous range of that order. Only the
boundary hashes are computed, using just ids and labels; the assignment itself is a per-row comparison. This avoids a
global sort, never shuffles the feature columns, and is independent of row order and file layout.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    row_number,
    shiftright,
    when,
)

from sigsift.functions.columns import shuffle_key, signal_label
from sigsift.functions.features import select_columns, require_columns
from sigsift.runtime import (
    MAX_BROADCAST_ROWS,
    ROWS_PER_TASK,
    get_shuffle_partitions,
    stored,
)
from sigsift.schema import DEFAULT_SEED, EVENT_ID, EVENT_TYPE, FEATURES, LABEL

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TEST_SHARE = 0.3
VALIDATION_SHARE = 0.2

_MAX_BUCKET_BITS = 17


def label_events(
    events: DataFrame, features: Sequence[str] = FEATURES, *keep: str
) -> DataFrame:
    """Derive the label from the event type, and select the id, features, label and any ``keep`` columns."""
    require_columns(events, [EVENT_ID, EVENT_TYPE, *features])
    return select_columns(
        events.withColumn(LABEL, signal_label()), EVENT_ID, *features, LABEL, *keep
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per event id, assuming that rows with the same id are identical.

    Each task drops its local duplicates before the shuffle. Unlike ``dropDuplicates``, which aggregates every column,
    a ``row_number`` window shuffles the rows unchanged.
    """
    row_num = row_number().over(Window.partitionBy(EVENT_ID).orderBy(EVENT_ID))
    return events.withColumn("_copy", row_num).filter("_copy = 1").drop("_copy")


def deduplicate_wide_events(events: DataFrame) -> DataFrame:
    """Like ``deduplicate_events``, but for wide rows: eagerly count the ids and shuffle only the duplicated rows.

    Falls back to a full shuffle if there are too many duplicate ids to broadcast, or if the table is small: it may
    then have fewer input partitions than there are cores, and the shuffle improves parallelism.
    """
    if events.count() <= ROWS_PER_TASK:
        return deduplicate_events(events)
    duplicate_ids = stored(
        events.groupBy(col(EVENT_ID).alias("_repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if duplicate_ids.count() > MAX_BROADCAST_ROWS:
        return deduplicate_events(events)
    join_condition = col(EVENT_ID).eqNullSafe(col("_repeated"))
    unique_df, duplicates_df = (
        events.join(broadcast(duplicate_ids), join_condition, how)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(deduplicate_events(duplicates_df))


def _stratified_bucket_id(
    events: DataFrame,
    key: Column,
    stratum: Column,
    get_sizes: Callable[[int], Sequence[int]],
) -> Column:
    """Divide each stratum into contiguous ranges of ``key`` and return a column with each row's range index.

    ``get_sizes`` maps a stratum's row count to the sizes of all its ranges except the last.
    """
    bits = min(
        _MAX_BUCKET_BITS,
        (16 * get_shuffle_partitions(events.sparkSession)).bit_length(),
    )
    keys_df = events.select(
        stratum.alias("stratum"),
        shiftright(key, 64 - bits).alias("bucket"),
        key.alias("key"),
    )
    histograms = defaultdict(list)
    for stratum_value, bucket, count in sorted(
        keys_df.groupBy("stratum", "bucket").count().collect()
    ):
        histograms[stratum_value].append((bucket, count))

    # Locate each range's upper boundary as (stratum, bucket, rank in bucket). An empty leading range has no boundary.
    boundaries = defaultdict(list)
    for stratum_value, counts in histograms.items():
        offsets = [0, *accumulate(count for _, count in counts)]
        for rank in accumulate(get_sizes(offsets[-1])):
            idx = bisect.bisect_left(offsets, rank) - 1
            boundaries[stratum_value].append(
                (stratum_value, counts[idx][0], rank - offsets[idx]) if rank else None
            )
    all_bounds = [bound for bounds in boundaries.values() for bound in bounds if bound]
    candidates_df = (
        keys_df.filter(col("bucket").isin([bucket for _, bucket, _ in all_bounds]))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("stratum", "bucket").orderBy("key")),
        )
        .filter(col("place").isin([row_num for _, _, row_num in all_bounds]))
    )
    boundary_keys = {
        (row.stratum, row.bucket, row.place): row.key for row in candidates_df.collect()
    }

    range_index = lit(0)
    for stratum_value, bounds in boundaries.items():
        n_bounds_below = sum(
            (key > boundary_keys[bound]).cast("int") if bound else lit(1)
            for bound in bounds
        )
        range_index = when(stratum == stratum_value, n_bounds_below).otherwise(
            range_index
        )
    return range_index


def _fraction_to_count(count: int, fraction: float) -> int:
    """Return ``count * fraction``, rounded half up using exact arithmetic."""
    return math.floor(count * Fraction(str(fraction)) + Fraction(1, 2))


def split_events(
    labeled_df: DataFrame,
    test_share: float = TEST_SHARE,
    validation_share: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a stratified ``split_name`` column to labeled events with unique ids.

    Exactly ``test_share`` of each class is assigned to test, and ``validation_share`` of the remainder to validation.
    Requesting a validation set does not change the test set.
    """
    if not (0 <= test_share <= 1 and 0 <= validation_share <= 1):
        raise ValueError("Shares must lie between 0 and 1")

    def get_split_sizes(count):
        n_test = _fraction_to_count(count, test_share)
        return n_test, _fraction_to_count(count - n_test, validation_share)

    split_index = _stratified_bucket_id(
        labeled_df, shuffle_key(EVENT_ID, seed, "split"), col(LABEL), get_split_sizes
    )
    return labeled_df.withColumn(
        "split_name", lit([TEST, VALIDATION, TRAIN])[split_index]
    )


def complete_supplied_split(
    labeled_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deduplicate events and keep their existing ``split_name``. Each id must have exactly one valid split name.

    If there is no validation set, 20% of the training events in each class are held out to create one.
    """
    split_name = coalesce("split_name", lit(""))
    names_per_id = labeled_df.groupBy(EVENT_ID).agg(
        collect_set(split_name).alias("names")
    )
    name_sets = {
        tuple(row.names)
        for row in names_per_id.select("names").distinct().limit(4).collect()
    }
    if invalid := name_sets - {(TRAIN,), (VALIDATION,), (TEST,)}:
        raise ValueError(
            f"Every event needs one split_name of {TRAIN}, {VALIDATION} or {TEST}, not {invalid.pop()}"
        )
    split_df = deduplicate_wide_events(labeled_df)
    if (VALIDATION,) in name_sets:
        return split_df
    key = shuffle_key(EVENT_ID, seed, "split")
    split_index = _stratified_bucket_id(
        filter_splits(split_df, TRAIN),
        key,
        col(LABEL),
        lambda count: [_fraction_to_count(count, VALIDATION_SHARE)],
    )
    return split_df.withColumn(
        "split_name",
        when((split_name == TRAIN) & (split_index == 0), VALIDATION).otherwise(
            split_name
        ),
    )


def assign_folds(
    events: DataFrame,
    n_folds: int = 5,
    stratified: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``fold`` column to events with unique ids. Fold sizes differ by at most 1, per class if ``stratified``."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")

    def get_fold_sizes(count):
        return [
            count // n_folds + (fold < count % n_folds) for fold in range(n_folds - 1)
        ]

    stratum = col(LABEL) if stratified else lit(0)
    return events.withColumn(
        "fold",
        _stratified_bucket_id(
            events, shuffle_key(EVENT_ID, seed, "folds"), stratum, get_fold_sizes
        ),
    )


def filter_splits(split_df: DataFrame, *split_names: str) -> DataFrame:
    """Return the events in the given splits, keeping all columns."""
    return split_df.filter(col("split_name").isin(*split_names))


def compute_split_balance(split_df: DataFrame) -> DataFrame:
    """Return the row count and class counts of each split."""
    return split_df.groupBy("split_name").agg(
        F.count("*").alias("n"),
        count_if(col(LABEL) == 1).alias("n_signal"),
        count_if(col(LABEL) == 0).alias("n_background"),
    )
