"""Aggregations: indicators, grouped means, category counts and shares.

Every grouping drops null keys first (a missing brand is not a brand), means
skip nulls, and grouped work relies on Spark's partial (map-side)
aggregation, so a key holding a large share of the rows is combined on each
executor before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specmart.functions.numeric import exact_rounded_mean


def count_all() -> Column:
    return F.count(F.lit(1))


def mean_columns(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """One row of means, ``{alias: column}``; nulls skipped, empty gives null."""
    return df.agg(*[F.avg(c).alias(a) for a, c in measures.items()])


def grouped_stats(
    df: DataFrame,
    key: str,
    measures: list[tuple[str, str, str]],
    digits: int | None = None,
) -> DataFrame:
    """Per non-null key, aggregates ``(alias, function, column)``.

    ``function`` is ``avg``, ``count`` (non-null values), ``min``, ``max`` or
    ``sum``.  With ``digits``, averages are rounded half to even from exact
    decimal sums, so the rounding never depends on summation order.
    """
    fns = {"avg": F.avg, "count": F.count, "min": F.min, "max": F.max, "sum": F.sum}
    aggs = []
    for alias, fn, col in measures:
        if fn == "avg" and digits is not None:
            expr = exact_rounded_mean(col, digits)
        else:
            expr = fns[fn](col)
        aggs.append(expr.alias(alias))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def group_mean_leaders(
    df: DataFrame, key: str, value: str, min_count: int = 2, n: int = 15, digits: int = 2
) -> DataFrame:
    """Groups with at least ``min_count`` non-null values, by mean descending.

    Ranked by the unrounded mean, ties by key; the top ``n`` come back with
    the mean rounded to ``digits`` places.
    """
    stats = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.avg(value).alias("_mean"),
            exact_rounded_mean(value, digits).alias("_rounded"),
            F.count(value).alias("n_models"),
        )
        .where(F.col("n_models") >= min_count)
    )
    top = stats.orderBy(F.desc("_mean"), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc("_mean"), F.asc(key))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        key,
        F.col("_rounded").alias(f"avg_{value}"),
        "n_models",
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value: ``(value, n)``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(count_all().alias("n"))
    )


def unpivot_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value)`` rows for several text columns, nulls dropped."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    )
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def category_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per value of each column, ranked within the column.

    Rank is 1-based by count descending, ties by value ascending.  The window
    runs over the aggregated counts (one row per distinct value), not over
    vehicles.
    """
    counts = unpivot_text(df, cols).groupBy("column_name", "value").agg(count_all().alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def category_share(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each value as a percent of the column's non-null rows."""
    counts = unpivot_text(df, cols).groupBy("column_name", "value").agg(count_all().alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.withColumn("pct", F.col("n") * 100.0 / total)


def top_categories(df: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` most frequent non-null values: ``(rank, col, n)``."""
    top = (
        value_counts(df, col)
        .orderBy(F.desc("n"), F.asc("value"))
        .limit(n)
    )
    w = Window.orderBy(F.desc("n"), F.asc("value"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), F.col("value").alias(col), "n"
    )


def top_n_share(df: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` most frequent values, each as a percent of those ``n`` only."""
    top = top_categories(df, col, n)
    return top.withColumn("pct", F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy()))


def dominant_category(df: DataFrame, col: str) -> DataFrame:
    """The most frequent non-null value and its count; ties to the smallest."""
    return top_categories(df, col, 1).drop("rank")


def count_where(df: DataFrame, pred: Column) -> DataFrame:
    """Rows matching a predicate, and all rows."""
    return df.agg(
        F.count_if(F.coalesce(pred, F.lit(False))).alias("n_vehicles"),
        count_all().alias("n_rows"),
    )


def share_where(df: DataFrame, pred: Column) -> DataFrame:
    """Rows matching a predicate as a percent of all rows (nulls included)."""
    return (
        df.agg(
            F.count_if(F.coalesce(pred, F.lit(False))).alias("n_match"),
            count_all().alias("n_rows"),
        )
        .withColumn("pct", F.when(F.col("n_rows") > 0, F.col("n_match") * 100.0 / F.col("n_rows")))
    )


def arg_max_struct(value: str, payload: list[str], smallest_id: str = "row_id") -> Column:
    """The payload of the row with the largest non-null value; earliest id wins ties."""
    order = F.when(F.col(value).isNotNull(), F.struct(F.col(value), -F.col(smallest_id)))
    return F.max_by(F.struct(*[F.col(c) for c in payload]), order)


def arg_min_struct(value: str, payload: list[str], smallest_id: str = "row_id") -> Column:
    """The payload of the row with the smallest non-null value; earliest id wins ties."""
    order = F.when(F.col(value).isNotNull(), F.struct(F.col(value), F.col(smallest_id)))
    return F.min_by(F.struct(*[F.col(c) for c in payload]), order)


def rank_groups(
    df: DataFrame, key: str, value: str, ascending: bool = False, n: int = 5
) -> DataFrame:
    """Top or bottom ``n`` groups by mean value, null means last, ties by key."""
    means = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias("mean_value"))
    order = [
        F.asc_nulls_last("mean_value") if ascending else F.desc_nulls_last("mean_value"),
        F.asc(key),
    ]
    top = means.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "mean_value"
    )


def radar_layout(stats: DataFrame, key: str, metrics: list[str]) -> DataFrame:
    """Group means as ``(key, metric, value, axis_max)``, one shared axis max.

    ``stats`` holds one row per group with a column per metric; it is small
    (one row per group), so the shared maximum is a window over all of it.
    """
    long = stats.select(
        key,
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ),
    )
    return long.withColumn("axis_max", F.max("value").over(Window.partitionBy()))
