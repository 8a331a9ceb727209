"""Numeric coercion and the three rounding rules the pipeline needs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import strip

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent.  Applied after stripping white space.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An optionally signed run of digits.
INTEGER_NUMBER = r"^[+-]?[0-9]+\z"


def nan_to_null(c: Column) -> Column:
    """Floating NaN becomes NULL, so that every comparison treats it as missing."""
    return F.when(~F.isnan(c), c)


def is_missing(c: Column, is_floating: bool) -> Column:
    """NULL, or NaN for floating columns."""
    if is_floating:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def coerce_number(c: Column) -> Column:
    """Parse text as a double: surrounding white space is ignored; anything that
    is not a decimal number (including the text ``NaN``) becomes NULL."""
    s = strip(c.cast("string"))
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double")).otherwise(F.lit(None).cast("double"))


def round_half_even(c: Column, digits: int) -> Column:
    """Scale, round half to even, unscale, as array rounding does: 0.25 -> 0.2.

    Adding 0.0 turns a negative zero into 0.0.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_exact_binary(c: Column, digits: int) -> Column:
    """Round the exact binary value of a double, as Python's ``round`` does:
    2.675 is stored just below 2.675, so it gives 2.67.

    ``format_number`` with a pattern formats the exact binary value with
    half-even rounding, which is the same rule.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", c, F.lit(pattern)).try_cast("double")


def safe_ratio(numerator: Column, denominator: Column, default: float | None = 0.0) -> Column:
    """``numerator / denominator`` as double; ``default`` when the denominator is 0 or NULL."""
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(default))
