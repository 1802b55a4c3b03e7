"""Strict parsing of strings into typed values. Invalid input becomes null.

Spark's casts are too lenient for validation (padding, `12.0`, `yes`, `2024-1-1`), so each
conversion checks the format first. Conversions never raise, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The pattern a string must match to be parsed as each type.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
    "decimal": _NUMBER_PATTERN,
    "boolean": r"(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Smaller magnitudes round to zero in every decimal type. Casting them can throw, e.g. 1e-999999999.
_NEAR_ZERO_THRESHOLD = 1e-40


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def matches_type_pattern(text: Column, kind: str) -> Column:
    """Check whether the entire string matches the pattern for the Spark type `kind`."""
    return text.rlike(rf"\A{_TYPE_PATTERNS[kind.partition('(')[0]]}\z")


def parse(text: Column, kind: str) -> Column:
    """Parse a string as the Spark type `kind`, or return null. Decimals are rounded half up."""
    if kind == "string":
        return text
    value = text.try_cast(kind)
    if kind == "double":
        value = F.when(is_finite(value), value)
    elif kind.startswith("decimal"):
        is_near_zero = F.abs(text.try_cast("double")) < _NEAR_ZERO_THRESHOLD
        value = F.when(is_near_zero, F.lit(0).cast(kind)).otherwise(value)
    return F.when(matches_type_pattern(text, kind), value)


def is_malformed(text: Column, kind: str) -> Column:
    """Check whether a string is non-null but cannot be parsed as `kind`."""
    return text.isNotNull() & parse(text, kind).isNull()
