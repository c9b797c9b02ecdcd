"""Parse numbers from dirty strings without raising errors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric formats. Matching before casting also avoids the cost of an exception for each invalid value.
_DECIMAL_PATTERN = r"^\s*[+-]?\d+(\.\d*)?\s*\z"
_FRACTION_ONLY_PATTERN = r"^\s*[+-]?\.\d+\s*\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DOUBLE_PATTERN = (
    r"(?i)^\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*\z"
)


def lenient_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction. Return null for exponents, separators, invalid input or overflow."""
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(_DECIMAL_PATTERN), integer_part).when(
        text.rlike(_FRACTION_ONLY_PATTERN), 0
    )


def lenient_double(text: Column) -> Column:
    """Parse a double, including NaN and +/-Infinity. Return null for invalid input."""
    return F.when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def strict_long(text: Column) -> Column:
    """Parse a 64-bit integer from digits with an optional sign and surrounding spaces. Return null otherwise."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def has_fraction(text: Column) -> Column:
    """Return true if a numeric string has a non-zero fractional part."""
    return text.rlike(r"\.0*[1-9]")


def is_finite(number: Column) -> Column:
    """Return false for NaN and +/-Infinity. Spark sorts NaN above infinity, so one comparison covers both."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and +/-Infinity with null."""
    return F.when(is_finite(number), number)


def percent(part: Column, total: Column, scale: int = 4) -> Column:
    """Return ``part`` as a percentage of ``total`` using half-even rounding, or null if ``total`` is zero."""
    return F.bround(F.try_divide(part * 100, total), scale)
