"""Column expressions for splitting CSV lines into fields and validating their values.

Spark's CSV reader applies one schema to all files by position. Exports vary in their columns and column order, and
rejected lines must retain their line number and raw text, so lines are read as text and parsed here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substr,
    transform,
    when,
)

# Case-sensitive tokens that represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "NaN", "nan", "null", "NULL")

_BYTE_ORDER_MARK = "\ufeff"
_PADDING = " \t"
_FIELD_AND_COMMA_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|-?inf"


def _trim_padding(text: Column) -> Column:
    return btrim(text, lit(_PADDING))


def clean_line(line: Column | str) -> Column:
    """Strip byte order marks, trailing carriage returns and surrounding spaces and tabs. Blank lines become ''."""
    return _trim_padding(rtrim(replace(line, lit(_BYTE_ORDER_MARK)), lit("\r")))


def strip_bom_and_cr(line: Column | str) -> Column:
    """Strip a leading byte order mark and a trailing carriage return, leaving the rest of the line unchanged."""
    return regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}|\r\z", "")


def has_unclosed_quote(line: Column) -> Column:
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def split_fields(line: Column) -> Column:
    """Split a line into trimmed, unquoted fields."""

    def unquote(field):
        inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(
            field.startswith('"') & field.endswith('"'), _trim_padding(inner)
        ).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN)
    )
    is_simple = ~(line.contains('"') | line.contains(" ") | line.contains("\t"))
    return when(is_simple, split(line, ",")).otherwise(
        transform(transform(raw_fields, _trim_padding), unquote)
    )


def is_missing(field: Column) -> Column:
    return field.isin(*MISSING_TOKENS)


def as_integer(field: Column, integer_type: str) -> Column:
    """Cast the field to ``int`` or ``bigint``, returning null if it is not an integer or is out of range."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast(integer_type))


def is_number(field: Column) -> Column:
    """Check whether a field is a decimal number with an optional exponent, ``inf`` or ``-inf``."""
    return field.rlike(rf"\A(?:{_NUMBER_PATTERN})\z")


def all_numbers_or_missing(fields: Column) -> Column:
    """Check whether every non-null field in an array is a number or a missing token, using a single regex match."""
    value_pattern = "|".join([_NUMBER_PATTERN, *MISSING_TOKENS])
    return concat(array_join(fields, "\n"), lit("\n")).rlike(
        rf"\A(?:(?:{value_pattern})\n)*+\z"
    )
