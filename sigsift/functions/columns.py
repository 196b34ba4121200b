"""Scalar column expressions for conventions shared by all jobs: missing values, signal labels and UTC dates."""

import json
import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    from_json,
    lit,
    log,
    pmod,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from sigsift.schema import EVENT_TYPE, SIGNAL_TYPES

MAX_DOUBLE = sys.float_info.max
DECISION_THRESHOLD = 0.5


def quoted(name: str) -> str:
    """Backtick-quote a column name so that it is safe in SQL, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array of any length and nesting depth, sent to Spark in a single call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def quantile_levels_literal(levels: Iterable[float]) -> Column:
    """Build the plain array literal of quantile levels that ``percentile_approx`` requires."""
    return expr("array({})".format(", ".join(f"{float(level)!r}D" for level in levels)))


def is_finite(name: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so a range predicate excludes both and can be pushed down to Parquet.
    return expr(
        f"{quoted(name)} >= {-MAX_DOUBLE!r}D AND {quoted(name)} <= {MAX_DOUBLE!r}D"
    )


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities in the column with null."""
    return when(is_finite(name), col(quoted(name)))


def signal_label(event_type_col: str = EVENT_TYPE) -> Column:
    """Return 1 for signal event types and 0 otherwise, including for unknown codes and null."""
    return when(col(event_type_col).isin(*SIGNAL_TYPES), 1).otherwise(0)


def predicted_label(score_col: str = "score") -> Column:
    """Return 1 if the score is strictly above ``DECISION_THRESHOLD``, otherwise 0."""
    return (col(score_col) > DECISION_THRESHOLD).cast("int")


def class_name(label: Column) -> Column:
    return when(label == 1, "Signal").otherwise("Background")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_for_ranking(value: Column | str, decimals: int = 9) -> Column:
    """Round a computed value before ranking, so that floating-point summation order cannot break ties."""
    return F.round(value, decimals)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros_per_day = 86_400_000_000
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )


def shuffle_key(key_col: str, seed: int, namespace: str) -> Column:
    """Return a deterministic pseudo-random sort key. The hash is collision-free on 64-bit keys, so they never tie."""
    return xxhash64(lit(f"{namespace}:{seed}"), col(key_col).cast("long"))


def digamma(value: Column) -> Column:
    """Approximate digamma for values >= 1 to about 1e-11, using eight recurrence steps and the asymptotic series."""
    steps = 8
    shifted = value.cast("double") + steps
    inverse_square = 1 / (shifted * shifted)
    series = inverse_square * (
        1 / 12
        - inverse_square * (1 / 120 - inverse_square * (1 / 252 - inverse_square / 240))
    )
    return (
        log(shifted)
        - 0.5 / shifted
        - series
        - sum(1 / (value + step) for step in range(steps))
    )
