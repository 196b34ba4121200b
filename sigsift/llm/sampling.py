"""Bounded, deterministic sampling of training data for the classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import approx_count_distinct, col, row_number

from sigsift.llm.texts import hash_to_unit_interval
from sigsift.runtime import broadcast_if_small, stored


def sample_per_label(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` distinct rows with the lowest hashed ``key`` for each ``label``. Rows should be narrow.

    Each label is first prefiltered to a fraction of its keys large enough to contain the sample, so only a few extra
    rows are sorted. The result is materialized, with a broadcast hint if it is small.
    """
    df = stored(df)
    fractions = df.groupBy("label").agg(
        ((1.5 * limit + 100) / approx_count_distinct("key")).alias("share")
    )
    unit_hash = hash_to_unit_interval(col("key"))
    candidates = (
        df.join(broadcast_if_small(fractions), "label")
        .filter(unit_hash < col("share"))
        .drop("share")
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(unit_hash, "key"))
    return broadcast_if_small(
        stored(
            candidates.withColumn("place", rank)
            .filter(col("place") <= limit)
            .drop("place")
        )
    )
