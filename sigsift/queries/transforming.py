"""Queries that fit a transform on ``collisions``, publish it, and apply it to that table and ``collision_feed``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sigsift.functions.features import feature_array
from sigsift.operators.power import BOX_COX, YEO_JOHNSON, PowerTransform
from sigsift.operators.transforms import (
    FeatureEstimator,
    LogTransform,
    QuantileTransform,
    Standardizer,
)
from sigsift.plans.preparation import deskew_features, save_transform
from sigsift.queries.fragments import (
    FEATURE_ARRAY_SQL,
    FEATURE_NAMES_SQL,
    unpivot_finite_features_sql,
    moments,
)
from sigsift.queries.inputs import collisions
from sigsift.runtime import resolve_output_dir
from sigsift.schema import EVENT_ID, FEATURES
from sigsift.sources.tables import read_table

_FITTED = moments(unpivot_finite_features_sql("collisions"))
_LOGARITHM = "ln(nullif(greatest(if(min_value < 0, 2 + x - min_value, 1 + x), 0), 0))"


def _fit_and_transform(
    spark: SparkSession, data_dir: str, estimator: FeatureEstimator, out: str | None
) -> DataFrame:
    """Return the ``origin`` (train or new), ``row_id`` and transformed features for every row of both tables."""
    train_df = collisions(spark, data_dir)
    feed_df = read_table(spark, data_dir, "collision_feed")
    transformer = estimator.fit(train_df)
    save_transform(spark, transformer, resolve_output_dir(spark, out))
    combined_df = train_df.selectExpr(
        "'train' AS origin", f"{EVENT_ID} AS row_id", *FEATURES
    ).union(feed_df.selectExpr("'new'", "delivery_id", *FEATURES))
    return transformer.transform(combined_df).select(
        "origin", "row_id", feature_array(FEATURES).alias("feature_values")
    )


def _build_transform_sql(expression: str) -> str:
    return f"""
WITH numbered AS (
    SELECT row_number() OVER () AS row_no, * FROM (
        SELECT 'train' AS origin, event_id AS row_id, {FEATURE_ARRAY_SQL} AS xs FROM collisions
        UNION ALL SELECT 'new', delivery_id, {FEATURE_ARRAY_SQL} FROM collision_feed
    )
)
SELECT origin, row_id, list(CASE WHEN isfinite(x) AND n > 0 THEN {expression} END ORDER BY feature_no) AS feature_values
FROM (SELECT row_no, origin, row_id, unnest({FEATURE_NAMES_SQL}) AS feature, unnest(xs) AS x FROM numbered)
JOIN ({_FITTED}) USING (feature) GROUP BY row_no, origin, row_id
"""


def standardize_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Scale the features to zero mean and unit population standard deviation."""
    return _fit_and_transform(spark, data_dir, Standardizer(), out)


STANDARDIZE_FEATURES_SQL = _build_transform_sql(
    "(x - mean_value) / if(feature_variance = 0, 1, sqrt(feature_variance))"
)


def log_transform(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    features: Sequence[str] = FEATURES,
    offset: float = 1.0,
) -> DataFrame:
    """Log-transform the features, first shifting any with a negative minimum."""
    return _fit_and_transform(spark, data_dir, LogTransform(features, offset), out)


LOG_TRANSFORM_SQL = _build_transform_sql(_LOGARITHM)


def quantile_uniform(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quantile-transform each feature to a uniform distribution on [0, 1]."""
    return _fit_and_transform(spark, data_dir, QuantileTransform(shape="uniform"), out)


def quantile_normal(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quantile-transform each feature to a standard normal distribution."""
    return _fit_and_transform(spark, data_dir, QuantileTransform(shape="normal"), out)


def yeo_johnson(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply a Yeo-Johnson power transform to features of any sign, then standardize them."""
    return _fit_and_transform(spark, data_dir, PowerTransform(method=YEO_JOHNSON), out)


def box_cox(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply a Box-Cox power transform to strictly positive features, then standardize them.

    Other features become null, and the saved transform records the reason.
    """
    return _fit_and_transform(spark, data_dir, PowerTransform(method=BOX_COX), out)


def deskew_and_standardize(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Log-transform skewed features, standardize all features, publish the events and return per-feature statistics."""
    return deskew_features(collisions(spark, data_dir), resolve_output_dir(spark, out))


DESKEW_AND_STANDARDIZE_SQL = f"""
WITH plain AS (
    SELECT *, coalesce(abs(skew) > 1, false) AS logged FROM ({_FITTED})
), deskewed AS (
    SELECT feature, if(logged, {_LOGARITHM}, x) AS x FROM ({unpivot_finite_features_sql("collisions")}) JOIN plain USING (feature)
)
SELECT feature, plain.n, plain.skew AS skew_before, logged, later.mean_value AS mean_after,
    sqrt(later.feature_variance) AS std_after, later.skew AS skew_after
FROM plain JOIN ({moments("FROM deskewed")}) later USING (feature)
"""
