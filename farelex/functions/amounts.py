"""Exact fixed-point arithmetic on meter readings.

Amounts and distances arrive as doubles representing two-decimal values. Floating-point sums depend
on row order, so every job sums them as 64-bit integers (cents and centimiles) and divides once at
the end. Results are independent of partitioning, and equal ratios produce identical doubles.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    when,
)

Number = int | float | str | Decimal | Fraction

MAX_DENOMINATOR = 1_000_000


def exact(number: Number) -> Fraction:
    """Parse a number's string form as an exact fraction: ``0.02`` becomes ``1/50``."""
    value = Fraction(str(number))
    if value.denominator > MAX_DENOMINATOR:
        raise ValueError(
            f"{number} has too many decimal places for exact 64-bit arithmetic"
        )
    return value


def to_hundredths(col_name: str) -> Column:
    """Convert a column to integer hundredths. NaN and infinity become null."""
    return rint(col(col_name) * 100).try_cast("long")


def from_hundredths(value: Column | str) -> Column:
    """Convert integer hundredths back to the nearest double."""
    return (col(value) if isinstance(value, str) else value) / 100


def earnings_per_mile(
    cents: Column | str = "cents", centimiles: Column | str = "centimiles"
) -> Column:
    """Return earnings per mile, or null if the distance is zero or either input is null."""
    return try_divide(cents, centimiles)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def scale_and_round(cents: Column, numerator: Column | int, denominator: int) -> Column:
    """Compute ``cents * numerator / denominator`` in integer cents, rounding half away from zero."""
    scaled = cents * numerator
    half = denominator // 2
    return integer_divide(scaled + when(scaled < 0, -half).otherwise(half), denominator)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
