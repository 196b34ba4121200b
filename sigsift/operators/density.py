"""Per-feature histograms by event type, for comparing signal and background distributions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from sigsift.functions.features import explode_finite_values
from sigsift.operators.quantiles import Spread, exact_quantiles
from sigsift.runtime import create_small_df
from sigsift.schema import EVENT_TYPE, FEATURES

_MAX_BINS = 2**62


def _compute_bin_layout(stats: Spread) -> tuple[float, float, int]:
    """Return the range start, range length and bin count, using the finer of Sturges and Freedman-Diaconis."""
    length = stats.high - stats.low
    if length == 0:
        return stats.low - 0.5, 1.0, 1
    n_bins = (stats.n - 1).bit_length() + 1
    q1, q3 = stats.quantiles
    if q3 > q1:
        n_bins = max(
            n_bins,
            math.ceil(min(length * math.cbrt(stats.n) / (2 * (q3 - q1)), _MAX_BINS)),
        )
    return stats.low, length, n_bins


def compute_density_histograms(
    events_df: DataFrame,
    features: Sequence[str] = FEATURES,
    group_col: str = EVENT_TYPE,
) -> DataFrame:
    """Return one row per feature, non-null group and non-empty bin. Groups share bins and are normalized to area 1."""
    valid_df = events_df.filter(col(group_col).isNotNull())
    feature_stats = exact_quantiles(valid_df, features, (0.25, 0.75))
    bin_layout_df = create_small_df(
        events_df.sparkSession,
        [
            (position, features[position], *_compute_bin_layout(stats))
            for position, stats in feature_stats.items()
        ],
        "position int, feature string, range_min double, length double, bins long",
    )
    bin_no = expr("least(floor((value - range_min) / length * bins), bins - 1)")
    group_size = F.sum("n").over(Window.partitionBy("position", group_col))
    return (
        explode_finite_values(valid_df, features, group_col)
        .join(broadcast(bin_layout_df), "position")
        .groupBy("position", group_col, bin_no.alias("bin_no"))
        .agg(count("*").alias("n"))
        .join(broadcast(bin_layout_df), "position")
        .withColumn("bin_width", col("length") / col("bins"))
        .withColumn("density", col("n") / (group_size * col("bin_width")))
        .select(
            "feature", group_col, "bin_no", "range_min", "bin_width", "n", "density"
        )
    )
