"""Yeo-Johnson and Box-Cox transforms with maximum-likelihood powers, fitted in two scans.

Both transforms are exponential functions of a log-scaled value: ``u = ln(x)`` for Box-Cox and
``u = sign(x) * ln(1 + |x|)`` for Yeo-Johnson. Standardization removes any offset and scale, so the transform is
centered to have value 0 and slope 1 at the mean of ``u``. This prevents overflow for powers in the hundreds and
cancels the Jacobian term, so the maximum-likelihood power is the one that minimizes the variance.

The first scan computes that mean. The second aggregates ``u`` into narrow bins, whose number is bounded by the range
of a double. Two weighted points per bin reproduce its first three moments, and the optimizer runs on those points.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    log,
    log1p,
    signum,
    skewness,
    stddev_pop,
)

from sigsift.functions.features import explode_finite_values
from sigsift.operators.transforms import (
    FeatureEstimator,
    VectorizedModel,
    declare_param,
)
from sigsift.runtime import ship_package, create_small_df
from sigsift.schema import FEATURES

YEO_JOHNSON, BOX_COX = "yeo-johnson", "box-cox"

# Ratio of a bin's distance from the mean to its width.
_BIN_RESOLUTION = 64
_POWER_FIT_SCHEMA = "position int, power double, mean double, std double"


def _to_log_scale(value: Column, method: str) -> Column:
    return log(value) if method == BOX_COX else signum(value) * log1p(F.abs(value))


def _centered_power_transform(
    u: np.ndarray, power: float, center: float, method: str
) -> np.ndarray:
    def scaled_expm1(rate, distance):
        return np.expm1(rate * distance) / rate if rate else distance

    if method == BOX_COX:
        return scaled_expm1(power, u - center)
    # Exponential rates for values with the same sign as the center and with the opposite sign.
    same_sign_rate, opposite_sign_rate = (
        (power, power - 2) if center >= 0 else (power - 2, power)
    )
    opposite_sign_values = scaled_expm1(same_sign_rate, -center) + np.exp(
        -same_sign_rate * center
    ) * scaled_expm1(opposite_sign_rate, u)
    return np.where(
        (u >= 0) == (center >= 0),
        scaled_expm1(same_sign_rate, u - center),
        opposite_sign_values,
    )


def _minimize_convex(objective: Callable[[float], float], start: float) -> float:
    """Return the argmin of a convex function by expanding a bracket around ``start``, then using ternary search."""
    radius, start_value = 1.0, objective(start)
    while (
        min(objective(start - radius), objective(start + radius))
        <= start_value * (1 + 1e-9)
        and radius < 1e300
    ):
        radius *= 2
    low, high = start - radius, start + radius
    for _ in range(60):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        # If the objective overflows at both points, the minimum lies toward the starting point.
        keep_left = (objective(left), abs(left - start)) < (
            objective(right),
            abs(right - start),
        )
        low, high = (low, right) if keep_left else (left, high)
    return (low + high) / 2


def _fit_power(bin_stats: pd.DataFrame, method: str) -> pd.DataFrame:
    """Fit one feature's power from per-bin moments and return it with the transformed mean and standard deviation."""
    half_skew = bin_stats["skew"].fillna(0).to_numpy() / 2
    half_spread = np.sqrt(1 + half_skew**2)
    points = np.concatenate(
        [
            bin_stats["mean"] + bin_stats["std"] * (half_skew + sign * half_spread)
            for sign in (-1, 1)
        ]
    )
    weights = np.concatenate(
        [bin_stats["n"] * (1 - sign * half_skew / half_spread) for sign in (-1, 1)]
    )
    weights, center = weights / weights.sum(), bin_stats["centre"].iloc[0]

    def compute_moments(power):
        with np.errstate(over="ignore", invalid="ignore"):
            transformed = _centered_power_transform(points, power, center, method)
            mean = weights @ transformed
            variance = weights @ (transformed - mean) ** 2
        return mean, variance if np.isfinite(variance) else np.inf

    power = _minimize_convex(
        lambda candidate: compute_moments(candidate)[1],
        0.0 if method == BOX_COX else 1.0,
    )
    mean, variance = compute_moments(power)
    return pd.DataFrame(
        {
            "position": bin_stats["position"][:1],
            "power": power,
            "mean": mean,
            "std": math.sqrt(variance),
        }
    )


def _apply_power(values: np.ndarray, statistics: dict, method: str) -> np.ndarray:
    if "power" not in statistics:
        return values - statistics.get("constant", np.nan)
    if method == BOX_COX:
        u = np.log(np.where(values > 0, values, np.nan))
    else:
        u = np.copysign(np.log1p(np.abs(values)), values)
    with np.errstate(over="ignore", invalid="ignore"):
        transformed = _centered_power_transform(
            u, statistics["power"], statistics["centre"], method
        )
    return (transformed - statistics["mean"]) / (statistics["std"] or 1)


class PowerTransform(FeatureEstimator):
    """Fit a power transform that makes features more Gaussian, then standardizes them.

    ``yeo-johnson`` accepts values of any sign; constant features are only centered. ``box-cox`` rejects features that
    are constant or not strictly positive: they become null, and the model's ``rejected`` property gives the reasons.
    """

    method = declare_param("method", "yeo-johnson or box-cox")

    def __init__(self, inputCols: Sequence[str] = FEATURES, method: str = YEO_JOHNSON):
        super().__init__(inputCols, method=method)

    def _fit(self, dataset: DataFrame) -> "PowerTransformModel":
        method = self.getOrDefault(self.method)
        spark = dataset.sparkSession
        if method not in (YEO_JOHNSON, BOX_COX):
            raise ValueError(
                f"Unknown method {method!r}; choose {YEO_JOHNSON} or {BOX_COX}"
            )
        values_df = explode_finite_values(dataset, self.getInputCols()).withColumn(
            "u", _to_log_scale(col("value"), method)
        )
        feature_stats = values_df.groupBy("position").agg(
            F.min("value").alias("low"),
            avg("u").alias("centre"),
            (F.min("u") < F.max("u")).alias("varies"),
        )
        feature_stats = feature_stats.collect()

        def get_skip_reason(row):
            if method == BOX_COX and row.low <= 0:
                return "not strictly positive"
            return None if row.varies else "constant"

        centers = [
            (row.position, row.centre)
            for row in feature_stats
            if not get_skip_reason(row)
        ]
        distance = col("u") - col("centre")
        ship_package(spark)
        powers_df = (
            values_df.join(
                broadcast(
                    create_small_df(spark, centers, "position int, centre double")
                ),
                "position",
            )
            .groupBy(
                "position",
                "centre",
                distance > 0,
                floor(log(F.abs(distance)) * _BIN_RESOLUTION),
            )
            .agg(
                count("*").alias("n"),
                avg("u").alias("mean"),
                stddev_pop("u").alias("std"),
                skewness("u").alias("skew"),
            )
            .select("position", "centre", "n", "mean", "std", "skew")
            .groupBy("position")
            .applyInPandas(
                lambda bin_stats: _fit_power(bin_stats, method), _POWER_FIT_SCHEMA
            )
        )
        fits_by_position = {row.position: row for row in powers_df.collect()}

        def build_statistics(row):
            if get_skip_reason(row):
                return (
                    {"rejected": get_skip_reason(row)}
                    if method == BOX_COX
                    else {"constant": row.low}
                )
            fit = fits_by_position[row.position]
            return {
                "power": fit.power,
                "centre": row.centre,
                "mean": fit.mean,
                "std": fit.std,
            }

        return PowerTransformModel(
            self._by_feature(feature_stats, build_statistics)
        )._set(method=method)


class PowerTransformModel(VectorizedModel):
    """Fitted model storing each feature's ``power``, log-scale ``centre``, and transformed ``mean`` and ``std``."""

    method = declare_param("method", "yeo-johnson or box-cox")

    @property
    def rejected(self) -> dict[str, str]:
        """Map each feature whose output is entirely null to the reason it was rejected."""
        reasons = {
            name: stats.get("rejected") if stats else "no finite values"
            for name, stats in self.statistics.items()
        }
        return {name: reason for name, reason in reasons.items() if reason}

    def _column_function(self) -> Callable[[np.ndarray, dict], np.ndarray]:
        return partial(_apply_power, method=self.getOrDefault(self.method))
