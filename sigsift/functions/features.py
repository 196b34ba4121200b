"""Helpers for reshaping features between wide (column per feature), array and long (row per value) formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from sigsift.functions.columns import array_literal, is_finite, quoted
from sigsift.runtime import create_small_df


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    existing_cols = set(df.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"The events lack these columns: {', '.join(missing_cols)}")


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by their literal names, ignoring duplicate names."""
    return df.selectExpr(*map(quoted, dict.fromkeys(names)))


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an ``array<double>``, in the given order."""
    elements_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in features)
    return expr(
        f"array({elements_sql})" if features else "CAST(array() AS ARRAY<DOUBLE>)"
    )


def build_feature_table(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Build a lookup table with one row per feature: its zero-based ``position`` and ``feature`` name."""
    return create_small_df(spark, enumerate(features), "position int, feature string")


def feature_name(features: Sequence[str], position_col: str = "position") -> Column:
    """Look up the feature name for the index in ``position_col``."""
    return array_literal(features, "string")[col(position_col)]


def explode_finite_values(
    events: DataFrame, features: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot to one row per finite feature value, with ``keep_cols``, the feature's ``position`` and its ``value``.

    Grouping the result by position compiles to one short loop with map-side aggregation, whereas one aggregate per
    column is too wide for whole-stage code generation.
    """
    exploded_df = events.select(
        *keep_cols, posexplode(feature_array(features)).alias("position", "value")
    )
    return exploded_df.filter(is_finite("value"))
