"""Column expressions that parse raw CSV lines into fields and strictly typed values.

Spark's CSV reader assumes one column order for all files in a read and does not expose the raw
line. Neither suits the trip files, so they are read as text and parsed with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

# Matches a comma and the next field. Possessive quantifiers keep matching linear on long fields.
# An unterminated quoted field extends to the end of the line.
_FIELD = r',((?: *+"[^"]*+(?:""[^"]*+)*+"?)?[^,]*+)'
_ENCLOSING_QUOTES = r'\A"|"\z'

_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def split_fields(line: Column) -> Column:
    """Split a line on unquoted commas, preserving each field's quotes and whitespace."""
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Unquoted fields keep their whitespace."""
    trimmed = trim(field)
    unquoted = replace(
        regexp_replace(trimmed, _ENCLOSING_QUOTES, ""), lit('""'), lit('"')
    )
    return when(trimmed.startswith('"'), unquoted).otherwise(field)


def field_value(field: Column) -> Column:
    """Unquote a field and trim surrounding spaces."""
    return trim(unquote(field))


def header_names(header: Column) -> Column:
    """Parse a header line into unquoted, trimmed, lowercase column names."""
    return transform(split_fields(header), lambda field: lower(field_value(field)))


def is_integer(value: Column) -> Column:
    """Check whether a value is an optional sign followed by digits."""
    return value.rlike(_INTEGER)


def is_decimal(value: Column) -> Column:
    """Check for a decimal number with an optional exponent, rejecting ``NaN``, ``1d``, etc."""
    return value.rlike(_DECIMAL)


def to_number(value: Column) -> Column:
    """Parse a value as a double, returning null if it is not a decimal number."""
    return when(is_decimal(value), value.try_cast("double"))


def to_time(value: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return when(value.rlike(_TIME), value.try_cast("timestamp_ntz"))
