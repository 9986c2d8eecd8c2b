"""Text column expressions: missing tokens, white space, segment codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from specmart.schema import NA_TOKENS, SEGMENT_SEPARATOR, WHITESPACE_CHARS


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str) -> Column:
    """Null for a value exactly equal to a missing-value token, else the value."""
    c = col_of(c)
    return F.when(c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: Column | str) -> Column:
    """Remove outer Unicode white space (tabs and no-break spaces included).

    ``trim`` alone only removes the ASCII space; trimming the listed white
    space characters does the same as a pattern, without a regular
    expression per value.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for null text or text made only of white space."""
    c = col_of(c)
    return c.isNull() | (strip_space(c) == F.lit(""))


def segment_category(c: Column | str) -> Column:
    """The segment code: text before the first ' - ', or all of it."""
    return F.substring_index(col_of(c), SEGMENT_SEPARATOR, 1)


def fold_case(c: Column | str) -> Column:
    """Unicode lower case, nothing else normalised."""
    return F.lower(col_of(c))
