"""Lenient number parsing: malformed values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fast path: nearly all values match these patterns and need no truncation or rounding.
_PLAIN_INT = r"^\d{1,9}\z"
_PLAIN_AMOUNT = r"^\d+\.\d\d\z"

_DECIMAL = r"^\s*+([+-]?+)(?=\.?+\d)(\d*+)\.?+\d*+\s*+\z"
# Stricter than Spark's cast, which also accepts hexadecimal numbers and control characters.
_FLOATING_POINT = r"(?i)^\s*+(?:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?\d++)?+[df]?+|inf(?:inity)?)|nan)\s*+\z"


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction; null on exponents, overflow or bad input."""
    # Keep the sign and integer digits, adding a leading zero for values such as ".5".
    integer_part = F.regexp_replace(text, _DECIMAL, r"$1\0$2").try_cast("int")
    fast_path = F.when(text.rlike(_PLAIN_INT), text.try_cast("int"))
    return fast_path.when(text.rlike(_DECIMAL), integer_part)


def parse_double(text: Column) -> Column:
    """Parse a decimal number with an optional exponent, NaN or infinity; null for anything else."""
    return F.when(text.rlike(_FLOATING_POINT), text.try_cast("double"))


def parse_amount(text: Column) -> Column:
    """Parse a number and round to two decimal places, half away from zero: 1.005 becomes 1.01."""
    rounded = F.round(parse_double(text), 2)
    return F.when(text.rlike(_PLAIN_AMOUNT), text.try_cast("double")).otherwise(rounded)


def is_negative_number(text: Column) -> Column:
    """Return true if the text parses to a negative number, before any rounding; never null."""
    # Check for a minus sign first so that nearly all rows skip parsing.
    return F.coalesce(text.contains("-") & (parse_double(text) < 0), F.lit(False))


def is_finite(number: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(number) < math.inf
