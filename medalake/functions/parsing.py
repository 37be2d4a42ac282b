"""Parse strings into typed values. Invalid input becomes null regardless of ANSI mode.

Casts are guarded by a regex because a plain cast is too permissive:
it accepts ``70d`` and ``0x1p3`` as doubles and ``1972`` as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from medalake.functions.names import column

_DECIMAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:e[+-]?\d++)?"
_INTEGER = r"[+-]?\d++"
_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": rf"\s*+(?:{_DECIMAL}|[+-]?inf(?:inity)?|[+-]?nan)\s*+",
    "boolean": "true|false",
    "date": r"\d{4}-\d\d-\d\d",
}


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches the regex."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def parse_as_type(text: Column | str, data_type: str) -> Column:
    """Parse a string as the given Spark SQL type."""
    value = column(text).try_cast(data_type)
    if data_type not in _PATTERNS:
        return value
    return F.when(matches(text, f"(?i){_PATTERNS[data_type]}"), value)


def to_double(text: Column | str) -> Column:
    """Parse a decimal number, NaN or infinity, ignoring surrounding ASCII whitespace."""
    return parse_as_type(text, "double")


def is_finite(number: Column) -> Column:
    """Return whether a number is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def to_finite_double(text: Column | str) -> Column:
    """Parse a decimal number as a double, returning null if it is invalid or overflows."""
    value = column(text).try_cast("double")
    return F.when(matches(text, rf"(?i)\s*+{_DECIMAL}\s*+"), finite_or_null(value))


def evaluate_once(expr: Column) -> Column:
    """Wrap a costly expression in a one-row generator so Spark won't inline it in later filters."""
    return F.explode(F.array(expr))
