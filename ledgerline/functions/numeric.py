"""Exact rounding of ratios and safe division, as column expressions.

Money stays decimal until the last step. A ratio such as a margin is rounded
with integer arithmetic on the exact operands, so a value that sits exactly
on a rounding tie is rounded the same way a decimal calculator would, not
after an intermediate rounding of the quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(
    numerator: Column | str,
    denominator: Column | str,
    places: int,
    mode: str = "half_up",
) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, as a double.

    ``mode`` is ``half_up`` (ties away from zero, the SQL ``ROUND`` rule) or
    ``half_even`` (ties to even, the rule of Python's formatting). Null when
    either operand is null or the denominator is zero.
    """
    num = _col(numerator)
    den = _col(denominator)
    scale = 10**places
    a = F.abs(num) * F.lit(scale)
    b = F.when(den != 0, F.abs(den))
    rem = a % b
    quot = (a - rem) / b  # an exact integer: a - rem is a multiple of b
    twice = rem * 2
    if mode == "half_up":
        rounded = F.when(twice >= b, quot + 1).otherwise(quot)
    elif mode == "half_even":
        rounded = (
            F.when(twice > b, quot + 1)
            .when((twice == b) & (quot % 2 == 1), quot + 1)
            .otherwise(quot)
        )
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (rounded != 0), -rounded).otherwise(rounded)
    return (signed.cast("decimal(38,0)") / F.lit(scale)).cast("double")


def percent(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """100 × numerator / denominator, rounded half away from zero; null on a zero divisor."""
    return round_ratio(_col(numerator) * 100, denominator, places, "half_up")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that yields null instead of failing on a zero divisor."""
    return F.try_divide(_col(numerator), _col(denominator))
