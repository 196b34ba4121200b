"""Feature transforms as ``pyspark.ml`` stages that can be fitted on training events, saved, and applied to new data.

Fitting uses only each feature's finite values. Transforming replaces the feature columns in place. Null, NaN and
infinite inputs become null, as do all values of a feature that had no finite values during fitting.
"""

import math
from collections.abc import Callable, Sequence
from functools import cache, partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, log1p, when, zip_with

from sigsift.functions.arrays import to_list_array, list_matrix
from sigsift.functions.columns import MAX_DOUBLE, array_literal, quoted
from sigsift.functions.features import feature_array, require_columns
from sigsift.operators.correlation import (
    STUDY_THRESHOLD,
    correlations,
    prune_correlated,
)
from sigsift.operators.moments import moments_by_position
from sigsift.operators.quantiles import N_KNOTS, even_knots
from sigsift.runtime import ship_package
from sigsift.schema import FEATURES

# Probabilities are clipped this far from 0 and 1, which bounds the normal output at +/-5.1993.
NORMAL_TAIL_PROB = 1e-7


def declare_param(name: str, doc: str, converter=None) -> Param:
    """Declare a class-level ``Param`` for a pipeline stage."""
    return Param(Params._dummy(), name, doc, converter)


class FeatureEstimator(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for estimators that fit per-feature statistics. ``inputCols`` defaults to all features."""

    def __init__(self, inputCols: Sequence[str] = FEATURES, **settings):
        super().__init__()
        self._set(inputCols=list(inputCols), **settings)

    def _by_feature(self, rows, extract_stats) -> dict:
        """Convert rows keyed by ``position`` to statistics keyed by feature name. Missing features map to None."""
        stats_by_position = {row.position: extract_stats(row) for row in rows}
        return {
            name: stats_by_position.get(position)
            for position, name in enumerate(self.getInputCols())
        }


class FeatureModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for fitted transforms. ``statistics`` maps each feature to its fitted statistics, or to None."""

    fitted = declare_param("fitted", "statistics by feature name")

    def __init__(self, statistics: dict | None = None):
        super().__init__()
        self._set(fitted=statistics or {})

    @property
    def statistics(self) -> dict:
        return self.getOrDefault(self.fitted)

    def _mapped(self, values: Column) -> Column:
        """Transform an array column of feature values, ordered as in ``statistics``."""
        raise NotImplementedError

    def _each_finite(
        self,
        values: Column,
        stats_schema: str,
        func: Callable[[Column, Column], Column],
    ) -> Column:
        """Apply ``func(value, stats)`` to each finite value, and return null for the others.

        ``stats`` is a struct of the feature's statistics with the fields in ``stats_schema``. A single loop over an
        array is several times faster than one expression per column, whose generated method is too large for the JVM
        to compile.
        """
        statistics = array_literal(self.statistics.values(), f"struct<{stats_schema}>")
        return zip_with(
            values,
            statistics,
            lambda x, stats: when(F.abs(x) <= MAX_DOUBLE, func(x, stats)),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = list(self.statistics)
        require_columns(dataset, features)
        mapped_df = dataset.withColumn("_mapped", self._mapped(feature_array(features)))
        feature_exprs = {
            name: f"_mapped[{idx}] AS {quoted(name)}"
            for idx, name in enumerate(features)
        }
        return mapped_df.selectExpr(
            *(feature_exprs.get(name, quoted(name)) for name in dataset.columns)
        )


class VectorizedModel(FeatureModel):
    """Base class for fitted transforms that run as an Arrow UDF because a column expression would be too expensive."""

    def _column_function(self) -> Callable[[np.ndarray, dict], np.ndarray]:
        """Return a function that transforms one feature's values given its statistics. NaN marks missing values."""
        raise NotImplementedError

    def _mapped(self, values: Column) -> Column:
        func = self._column_function()
        statistics = list(self.statistics.values())

        @arrow_udf("array<double>")
        def transform_batch(batch: pa.Array) -> pa.Array:
            columns = list_matrix(batch, len(statistics)).T.copy()
            for column, stats in zip(columns, statistics):
                column[:] = func(column, stats) if stats else np.nan
            return to_list_array(columns.T)

        return transform_batch(values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        return super()._transform(dataset)


class Standardizer(FeatureEstimator):
    """Scale features to mean 0 and population standard deviation 1. Constant features are only centred."""

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        def extract_stats(row):
            return {
                "n": row.n,
                "mean": row.mean_value,
                "std": math.sqrt(row.feature_variance),
                "skew": row.skew,
            }

        moments = moments_by_position(dataset, self.getInputCols())
        return StandardizerModel(self._by_feature(moments.collect(), extract_stats))


class StandardizerModel(FeatureModel):
    def _mapped(self, values: Column) -> Column:
        def standardize(x, stats):
            return (x - stats["mean"]) / when(stats["std"] > 0, stats["std"]).otherwise(
                1.0
            )

        return self._each_finite(values, "mean: double, std: double", standardize)


class LogTransform(FeatureEstimator):
    """Apply ``ln(1 + x)``, first shifting any feature with a negative minimum so that its minimum is ``offset``.

    If ``minSkew`` is set, only features whose absolute skewness exceeds it are transformed. New values so far below
    the fitted minimum that the logarithm is undefined become null.
    """

    offset = declare_param(
        "offset", "where a negative minimum is moved to", TypeConverters.toFloat
    )
    minSkew = declare_param(
        "minSkew",
        "leave features with at most this skewness as they are",
        TypeConverters.toFloat,
    )

    def __init__(
        self,
        inputCols: Sequence[str] = FEATURES,
        offset: float = 1.0,
        minSkew: float | None = None,
    ):
        super().__init__(inputCols, offset=offset, minSkew=minSkew)

    def _fit(self, dataset: DataFrame) -> "LogTransformModel":
        offset = self.getOrDefault(self.offset)
        min_skew = self.getOrDefault(self.minSkew)

        def extract_stats(row):
            should_log = min_skew is None or abs(row.skew or 0) > min_skew
            return {
                "min": row.min_value,
                "offset": offset,
                "skew": row.skew,
                "logged": should_log,
            }

        moments = moments_by_position(dataset, self.getInputCols())
        return LogTransformModel(self._by_feature(moments.collect(), extract_stats))


class LogTransformModel(FeatureModel):
    def _mapped(self, values: Column) -> Column:
        def apply_log(x, stats):
            shifted = when(
                stats["min"] < 0, x - stats["min"] + stats["offset"]
            ).otherwise(x)
            return when(stats["logged"], log1p(shifted)).when(~stats["logged"], x)

        return self._each_finite(
            values, "min: double, offset: double, logged: boolean", apply_log
        )


class QuantileTransform(FeatureEstimator):
    """Map values to a ``uniform`` or standard ``normal`` distribution using their fitted quantiles."""

    shape = declare_param("shape", "uniform or normal", TypeConverters.toString)
    numKnots = declare_param(
        "numKnots", "number of quantiles to interpolate between", TypeConverters.toInt
    )

    def __init__(
        self,
        inputCols: Sequence[str] = FEATURES,
        shape: str = "normal",
        numKnots: int = N_KNOTS,
    ):
        super().__init__(inputCols, shape=shape, numKnots=numKnots)

    def _fit(self, dataset: DataFrame) -> "QuantileTransformModel":
        shape = self.getOrDefault(self.shape)
        n_knots = self.getOrDefault(self.numKnots)
        if shape not in ("uniform", "normal"):
            raise ValueError(f"Unknown shape {shape!r}; choose uniform or normal")

        def extract_stats(row):
            if row.n >= n_knots:
                return {"knots": row.knots}
            # With fewer values than knots, each value spans a run of knots. One knot per run recovers the sorted data.
            inner_knots = (
                row.knots[int((rank + 0.5) * (n_knots - 1) / row.n + 0.5)]
                for rank in range(1, row.n - 1)
            )
            return {"knots": [row.low, *inner_knots, row.high]}

        sketches = even_knots(dataset, self.getInputCols(), n_knots).collect()
        return QuantileTransformModel(self._by_feature(sketches, extract_stats))._set(
            shape=shape
        )


def _interpolate_cdf(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Interpolate the empirical CDF between knots. A value equal to several interior knots gets their midpoint."""
    probs = np.linspace(0, 1, len(knots))
    forward = np.interp(values, knots, probs)
    backward = np.interp(-values, -knots[::-1], probs[::-1])
    return np.select(
        [values <= knots[0], values >= knots[-1]], [0.0, 1.0], (forward + backward) / 2
    )


@cache
def _build_normal_quantile_table() -> tuple[np.ndarray, np.ndarray]:
    """Build a lookup table of probabilities and their normal quantiles, dense enough to interpolate to within 1e-7."""
    normal = NormalDist()
    quantiles = np.linspace(-1, 1, 40_001) * -normal.inv_cdf(NORMAL_TAIL_PROB)
    return (
        np.array([normal.cdf(quantile) for quantile in quantiles.tolist()]),
        quantiles,
    )


def _apply_quantile_transform(
    values: np.ndarray, statistics: dict, normal: bool
) -> np.ndarray:
    # Interpolation is much faster on sorted input.
    order = values.argsort()
    probs = _interpolate_cdf(values[order], np.array(statistics["knots"]))
    result = np.empty(len(values))
    result[order] = (
        np.interp(probs, *_build_normal_quantile_table()) if normal else probs
    )
    return result


class QuantileTransformModel(VectorizedModel):
    shape = declare_param("shape", "uniform or normal", TypeConverters.toString)

    def _column_function(self) -> Callable[[np.ndarray, dict], np.ndarray]:
        return partial(
            _apply_quantile_transform, normal=self.getOrDefault(self.shape) == "normal"
        )


class CorrelationPruner(FeatureEstimator):
    """Drop each feature whose absolute correlation with any earlier feature exceeds ``threshold``."""

    threshold = declare_param(
        "threshold", "largest tolerated absolute correlation", TypeConverters.toFloat
    )

    def __init__(
        self, inputCols: Sequence[str] = FEATURES, threshold: float = STUDY_THRESHOLD
    ):
        super().__init__(inputCols, threshold=threshold)

    def _fit(self, dataset: DataFrame) -> "CorrelationPrunerModel":
        pruning_df = prune_correlated(
            correlations(dataset, self.getInputCols()),
            self.getOrDefault(self.threshold),
        )
        return CorrelationPrunerModel(
            self._by_feature(
                pruning_df.collect(),
                lambda row: {"max_abs_r": row.max_abs_r, "kept": row.kept},
            )
        )


class CorrelationPrunerModel(FeatureModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(
            *(name for name, stats in self.statistics.items() if not stats["kept"])
        )
