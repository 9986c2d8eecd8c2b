"""Row predicates of the catalogue explorer.

Two list semantics exist side by side and must not be confused: a *strict*
list keeps nothing when empty (nothing chosen), an *optional* list is no
filter when empty (nothing restricted).  A null value never matches a list
or a bound.  Predicates are plain column expressions: on a prepared table they
reach the Parquet scan, on a raw feed they run right after the cleaning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_strict(col: str, values: Iterable[str]) -> Column:
    values = list(dict.fromkeys(values))
    return F.col(col).isin(values) if values else F.lit(False)


def in_optional(col: str, values: Iterable[str] | None) -> Column:
    values = list(dict.fromkeys(values or []))
    return F.col(col).isin(values) if values else F.lit(True)


def between(col: str, lo: float | None, hi: float | None) -> Column:
    """Closed interval; a missing end is open.  A null value fails."""
    pred = F.col(col).isNotNull()
    if lo is not None:
        pred = pred & (F.col(col) >= F.lit(float(lo)))
    if hi is not None:
        pred = pred & (F.col(col) <= F.lit(float(hi)))
    return pred


def thresholds(at_least: dict[str, float], at_most: dict[str, float]) -> Column:
    """Inclusive floors and ceilings; a null value fails even a floor of 0."""
    pred = F.lit(True)
    for col, lo in at_least.items():
        pred = pred & (F.col(col) >= F.lit(float(lo)))
    for col, hi in at_most.items():
        pred = pred & (F.col(col) <= F.lit(float(hi)))
    return pred


def keep(df: DataFrame, pred: Column) -> DataFrame:
    """Rows where the predicate is true; a null one drops the row like a false one."""
    return df.where(pred)


def filter_in_strict(df: DataFrame, selections: dict[str, Iterable[str]]) -> DataFrame:
    """AND of strict IN-lists: an empty list matches nothing."""
    pred = F.lit(True)
    for col, values in selections.items():
        pred = pred & in_strict(col, values)
    return keep(df, pred)


def filter_in_optional(df: DataFrame, selections: dict[str, Iterable[str] | None]) -> DataFrame:
    """AND of optional IN-lists: an empty or missing list is no filter."""
    pred = F.lit(True)
    for col, values in selections.items():
        pred = pred & in_optional(col, values)
    return keep(df, pred)


def filter_between(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    pred = F.lit(True)
    for col, (lo, hi) in bounds.items():
        pred = pred & between(col, lo, hi)
    return keep(df, pred)


def filter_threshold(
    df: DataFrame, at_least: dict[str, float], at_most: dict[str, float]
) -> DataFrame:
    return keep(df, thresholds(at_least, at_most))


def equals(col: str, value: str, ignore_case: bool = False) -> Column:
    if ignore_case:
        return F.lower(F.col(col)) == F.lower(F.lit(value))
    return F.col(col) == F.lit(value)


def filter_equals(df: DataFrame, col: str, value: str, ignore_case: bool = False) -> DataFrame:
    """Rows whose column equals a value (optionally ignoring Unicode case)."""
    return keep(df, equals(col, value, ignore_case))
