"""Numeric column expressions: strict parsing, safe ratios, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from specmart.functions.text import col_of, strip_space
from specmart.schema import NUMBER_CHARS


def parse_number(c: Column | str) -> Column:
    """Text to double, or null when the text is not a plain decimal number.

    Plain decimal means ``NUMBER_PATTERN`` after removing outer white space.
    The test is done without a regular expression: the text may hold only
    digits, signs, points and exponent letters, and the double cast must
    accept it.  Over that alphabet the cast accepts exactly the pattern's
    strings, so forms the cast alone would take (``12d``, ``inf``, ``NaN``,
    hexadecimal) stay missing; an exponent beyond the double range gives
    null rather than infinity.
    """
    stripped = strip_space(c)
    plain = F.translate(stripped, NUMBER_CHARS, "") == F.lit("")
    value = F.when(plain, stripped.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den, null when either is null or the divisor is zero."""
    num, den = col_of(num), col_of(den)
    return F.when(den != 0, num / den)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, ties to even, as NumPy and pandas do.

    ``F.round`` rounds ties up; scaling, ``rint`` and unscaling reproduces the
    array libraries' results, which round the scaled binary value.
    """
    scale = float(10 ** digits)
    return F.rint(col_of(c) * scale) / scale


def format_fixed(c: Column | str, digits: int) -> Column:
    """Fixed-point text with ``digits`` decimals, ties to even, no grouping."""
    return F.regexp_replace(F.format_number(col_of(c), digits), ",", "")


# Decimal places kept when figures are summed exactly.
EXACT_SCALE = 6
# Larger figures are averaged as doubles: their exact sums might not fit a decimal.
LARGEST_EXACT = 1e15


def rounded_quotient(total: Column, n: Column, digits: int, scale: int = EXACT_SCALE) -> Column:
    """``total / n`` rounded half to even to ``digits`` places, exactly.

    ``total`` is a decimal with ``scale`` places; integer arithmetic on the
    scaled numerator and denominator decides the rounding, so a quotient on
    an exact half never depends on floating-point summation order.
    """
    whole = (F.abs(total) * F.lit(10**scale)).cast("decimal(38,0)")
    num = whole * F.lit(10**digits).cast("decimal(38,0)")
    den = (n * F.lit(10**scale)).cast("decimal(38,0)")
    rem = num % den
    quo = ((num - rem) / den).cast("decimal(38,0)")
    up = (rem * 2 > den) | ((rem * 2 == den) & (quo % 2 == 1))
    rounded = (F.when(up, quo + 1).otherwise(quo)).cast("double") / F.lit(float(10**digits))
    return F.when(n > 0, F.when(total < 0, -rounded).otherwise(rounded))


def exact_figure(c: str, scale: int = EXACT_SCALE) -> Column:
    """A figure as a decimal for exact sums; null where sums could overflow."""
    return F.when(F.abs(F.col(c)) < LARGEST_EXACT, F.col(c).try_cast(f"decimal(38,{scale})"))


def exact_rounded_mean(c: str, digits: int, scale: int = EXACT_SCALE) -> Column:
    """Aggregate: mean of a column rounded half to even, independent of row order.

    Values are summed as decimals (``scale`` places), so the sum is exact and
    does not depend on partitioning.  A group whose values do not fit the
    decimal type falls back to the double mean rounded with ``rint``.
    """
    dec = exact_figure(c, scale)
    overflow = F.count_if(F.col(c).isNotNull() & dec.isNull()) > 0
    fallback = round_half_even(F.avg(c), digits)
    return F.when(overflow, fallback).otherwise(rounded_quotient(F.sum(dec), F.count(c), digits, scale))
