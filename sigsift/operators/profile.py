"""Data profiling for event tables: missing values, duplicate rows and class balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

from sigsift.functions.columns import quoted
from sigsift.runtime import create_small_df
from sigsift.schema import BACKGROUND_TYPES, EVENT_TYPE, SIGNAL_TYPES


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count null or NaN values per column, returning ``column_name`` and ``n``."""
    count_exprs = []
    for field in df.schema:
        name = quoted(field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        count_exprs.append(
            f"count(*) - count({f'nanvl({name}, NULL)' if is_float else name}) AS {name}"
        )
    return df.selectExpr(*count_exprs).unpivot([], None, "column_name", "n")


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with ``n``, the number of exact duplicate rows. Null equals null and NaN equals NaN.

    Rows are compared by a 128-bit hash, so only 16 bytes per row are shuffled instead of the full table. For a
    trillion rows, the probability of any hash collision is below 1e-14.
    """
    # xxhash64 skips nulls, so include null flags to distinguish rows such as (x, NULL) and (NULL, x).
    hash_inputs = ", ".join(
        f"isnull({name}), {name}" for name in map(quoted, df.columns)
    )
    hashes_df = df.selectExpr(
        f"xxhash64(1, {hash_inputs}) AS high", f"xxhash64(2, {hash_inputs}) AS low"
    )
    return (
        hashes_df.groupBy("high", "low")
        .count()
        .agg(coalesce(F.sum(col("count") - 1), lit(0)).alias("n"))
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Count values in non-numeric, non-boolean columns, returning ``column_name``, ``value_text`` and ``n``."""
    categorical_cols = [
        quoted(field.name)
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    if not categorical_cols:
        return create_small_df(
            df.sparkSession, [], "column_name string, value_text string, n bigint"
        )
    return (
        df.selectExpr(
            *(f"CAST({name} AS STRING) AS {name}" for name in categorical_cols)
        )
        .unpivot([], None, "column_name", "value_text")
        .filter(col("value_text").isNotNull())
        .groupBy("column_name", "value_text")
        .agg(count("*").alias("n"))
    )


def build_data_quality_report(df: DataFrame) -> DataFrame:
    """Combine missing, duplicate and value counts into one report, with '' where a column does not apply."""
    sections = (
        count_missing_values(df).selectExpr(
            "'missing' AS check_name", "column_name", "'' AS value_text", "n"
        ),
        count_duplicates(df).selectExpr("'duplicates'", "''", "''", "n"),
        value_counts(df).selectExpr("'value_count'", "column_name", "value_text", "n"),
    )
    return sections[0].union(sections[1]).union(sections[2])


def count_classes(events: DataFrame) -> DataFrame:
    """Count rows per event type, plus signal and background totals. Unknown types are excluded from both totals."""
    event_type = col(EVENT_TYPE)
    event_class = when(event_type.isin(*SIGNAL_TYPES), "signal").when(
        event_type.isin(*BACKGROUND_TYPES), "background"
    )
    zero_counts_df = create_small_df(
        events.sparkSession,
        [("signal", 0), ("background", 0)],
        "category string, n bigint",
    )
    return (
        events.groupBy(EVENT_TYPE)
        .agg(count("*").alias("n"))
        .select(
            explode(array(event_type.cast("string"), event_class)).alias("category"),
            "n",
        )
        .filter(col("category").isNotNull())
        .union(zero_counts_df)
        .groupBy("category")
        .agg(F.sum("n").alias("n"))
    )
