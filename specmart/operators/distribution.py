"""Distributions: exact and approximate quantiles, box statistics,
histograms and correlations.

Exact quantiles avoid per-group collections.  Values are first counted per
(group, value), then range-partitioned and sorted by (group, value) so that
even a group holding a third of all rows is split across many tasks; each
partition's per-group totals give the offsets that turn local running
counts into global positions.  A quantile then is a lookup of the values at
two positions, with a join against a target table of a few rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specmart.functions.numeric import safe_divide
from specmart.session import checkpoint_root, materialize

def unpivot_numeric(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "x") -> DataFrame:
    """``(name, value)`` rows for several numeric columns, nulls dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(F.inline(pairs)).where(F.col(value).isNotNull())


def _keys(group: str | list[str]) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


def _not_null(cols: list[str]):
    pred = F.lit(True)
    for c in cols:
        pred = pred & F.col(c).isNotNull()
    return pred


def value_positions(counts: DataFrame, group: str | list[str], value: str) -> DataFrame:
    """For ``(group..., value, n)`` counts, add ``start``: values before it in its group.

    The copies of a value occupy 0-based sorted positions ``start`` to
    ``start + n - 1`` of its group.  Also adds the group's total ``n_group``.
    """
    keys = _keys(group)
    checkpoint_root(counts.sparkSession)
    parts = (
        counts.repartitionByRange(*keys, value)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = parts.withColumn("_local", F.sum("n").over(local_w))
    part_tot = parts.groupBy("_pid", *keys).agg(F.sum("n").alias("_ptot"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_tot.select(
        "_pid",
        *keys,
        F.coalesce(F.sum("_ptot").over(before), F.lit(0)).alias("_off"),
        F.sum("_ptot").over(Window.partitionBy(*keys)).alias("n_group"),
    )
    placed = local.join(offsets, ["_pid", *keys])
    return placed.select(
        *keys,
        value,
        "n",
        (F.col("_off") + F.col("_local") - F.col("n")).alias("start"),
        "n_group",
    )


def value_counts_by(df: DataFrame, group: str | list[str], value: str) -> DataFrame:
    """``(group..., value, n)``: rows per non-null value of each non-null group."""
    keys = _keys(group)
    return (
        df.where(_not_null(keys) & F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def exact_quantiles(
    df: DataFrame, group: str | list[str], value: str, probs: list[float], method: str = "linear"
) -> DataFrame:
    """Exact quantiles per group over non-null values.

    ``linear``: 0-based position ``p * (n - 1)`` of the sorted values,
    interpolated (pandas and NumPy default).  ``hazen``: position
    ``p * n - 0.5`` clamped to ``[0, n - 1]`` (the midpoint rule of box-plot
    libraries).  Returns ``(group..., n, p, q)``.
    """
    return quantiles_from_counts(value_counts_by(df, group, value), group, value, probs, method)


def quantiles_from_counts(
    counts: DataFrame, group: str | list[str], value: str, probs: list[float], method: str = "linear"
) -> DataFrame:
    """Exact quantiles from ``(group..., value, n)`` value counts."""
    keys = _keys(group)
    pos = value_positions(counts, keys, value)
    groups = pos.select(*keys, "n_group").distinct()
    n = F.col("n_group").cast("double")
    targets = groups.select(
        *keys, "n_group", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    )
    if method == "linear":
        h = F.col("p") * (n - 1)
    elif method == "hazen":
        h = F.least(F.greatest(F.col("p") * n - 0.5, F.lit(0.0)), n - 1)
    else:
        raise ValueError(f"unknown quantile method: {method}")
    targets = targets.select(
        *keys,
        "n_group",
        "p",
        h.alias("h"),
        F.floor(h).cast("long").alias("lo"),
        F.ceil(h).cast("long").alias("hi"),
    )
    # A few target positions per group.  Adaptive execution broadcasts this
    # side when its measured size is small and otherwise joins by group,
    # splitting a skewed group's partition of value runs.
    renamed = [F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)]
    wanted = targets.select(*renamed, F.explode(F.array("lo", "hi")).alias("at")).distinct()
    cond = (F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + F.col("n"))
    for i, k in enumerate(keys):
        cond = cond & (F.col(k) == F.col(f"_g{i}"))
    found = pos.join(wanted, cond).select(*keys, F.col("at"), F.col(value).alias("_v"))
    lo_v = found.select(*keys, F.col("at").alias("lo"), F.col("_v").alias("v_lo"))
    hi_v = found.select(*keys, F.col("at").alias("hi"), F.col("_v").alias("v_hi"))
    out = targets.join(lo_v, [*keys, "lo"]).join(hi_v, [*keys, "hi"])
    t = F.col("h") - F.col("lo")
    diff = F.col("v_hi") - F.col("v_lo")
    # NumPy's two-sided interpolation, exact at both ends.
    q = F.when(t >= 0.5, F.col("v_hi") - diff * (1 - t)).otherwise(F.col("v_lo") + diff * t)
    return out.select(*keys, F.col("n_group").alias("n"), "p", q.alias("q"))


def box_stats(df: DataFrame, group: str | list[str], value: str, method: str = "linear") -> DataFrame:
    """Quartiles, IQR fences and whiskers of ``value`` per group.

    Whiskers are the farthest values inside the fences ``q1 - 1.5 iqr`` and
    ``q3 + 1.5 iqr``.  Returns ``(group..., n, q1, median, q3,
    lower_whisker, upper_whisker, low_fence, high_fence)``.
    """
    keys = _keys(group)
    # The value counts feed both the quartiles and the whiskers: computed
    # (and the input parsed) once, then read from the checkpoint.
    vals = materialize(value_counts_by(df, keys, value))
    qs = quantiles_from_counts(vals, keys, value, [0.25, 0.5, 0.75], method)
    wide = qs.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = wide.withColumns(
        {"low_fence": F.col("q1") - 1.5 * iqr, "high_fence": F.col("q3") + 1.5 * iqr}
    )
    whiskers = (
        vals.join(fences.select(*keys, "low_fence", "high_fence"), keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col(value) >= F.col("low_fence"), F.col(value))).alias("lower_whisker"),
            F.max(F.when(F.col(value) <= F.col("high_fence"), F.col(value))).alias("upper_whisker"),
        )
    )
    return fences.join(whiskers, keys).select(
        *keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "low_fence", "high_fence"
    )


def box_outliers(df: DataFrame, fences: DataFrame, group: str, value: str, id_col: str = "row_id") -> DataFrame:
    """Rows strictly beyond their group's fences, with the side they fall on."""
    joined = df.where(F.col(value).isNotNull()).join(
        fences.select(group, "low_fence", "high_fence"), group
    )
    side = (
        F.when(F.col(value) < F.col("low_fence"), F.lit("low"))
        .when(F.col(value) > F.col("high_fence"), F.lit("high"))
    )
    return joined.select(id_col, group, value, side.alias("side")).where(F.col("side").isNotNull())


def approx_quantiles(
    df: DataFrame, group: str | list[str], value: str, probs: list[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per group with a bounded-memory sketch.

    The rank error is at most ``1 / accuracy`` of the group size, and every
    answer is one of the group's values.  Returns ``(group..., p, value)``.
    """
    keys = [group] if isinstance(group, str) else group
    arr = F.percentile_approx(value, [float(p) for p in probs], accuracy)
    agg = (
        df.dropna(subset=[*keys, value])
        .groupBy(*keys)
        .agg(arr.alias("_qs"))
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(
        *keys, F.inline(F.arrays_zip(ps.alias("p"), F.col("_qs").alias("value")))
    ).select(*keys, F.col("p"), F.col("value"))


# --- histograms -----------------------------------------------------------

def _nice_width(raw: Column) -> Column:
    """Smallest 1, 2 or 5 times a power of ten that is at least ``raw``."""
    e = F.floor(F.log10(raw))
    base = F.when(e >= 0, F.pow(F.lit(10.0), e)).otherwise(F.lit(1.0) / F.pow(F.lit(10.0), -e))
    cands = [F.lit(float(m)) * base for m in (1, 2, 5, 10)]
    out = cands[-1]
    for c in reversed(cands[:-1]):
        out = F.when(c >= raw, c).otherwise(out)
    return out


def equal_width_histogram(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Exactly ``k`` equal bins from each column's minimum to maximum.

    Edge ``i`` is ``lo + i * (hi - lo) / k``; bin ``i`` is ``[edge i, edge
    i+1)`` except the last, which also holds the maximum.  A constant column
    is widened by 0.5 each way.  Empty bins are kept.  Returns
    ``(column_name, bin, bin_start, bin_end, n)``.
    """
    cols = list(bins)
    long = unpivot_numeric(df, cols)
    k_of = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(int(bins[c])))])
    bounds = long.groupBy("column_name").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    bounds = bounds.select(
        "column_name",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
        k_of[F.col("column_name")].alias("k"),
    )
    # One row per histogram column: bounded by the column list, so broadcast.
    joined = long.join(F.broadcast(bounds), "column_name")
    lo, hi, k = F.col("lo"), F.col("hi"), F.col("k")

    def edge(i: Column) -> Column:
        return lo + i * (hi - lo) / k

    i0 = F.least(F.greatest(F.floor((F.col("x") - lo) / (hi - lo) * k), F.lit(0)), k - 1)
    i1 = F.when(F.col("x") < edge(i0), i0 - 1).otherwise(i0)
    i2 = F.when((F.col("x") >= edge(i1 + 1)) & (i1 < k - 1), i1 + 1).otherwise(i1)
    counts = joined.groupBy("column_name", i2.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(
        "column_name", "lo", "hi", "k", F.explode(F.sequence(F.lit(0), k - 1)).alias("bin")
    )
    b = F.col("bin")
    return (
        grid.join(counts, ["column_name", "bin"], "left")
        .select(
            "column_name",
            b.cast("int").alias("bin"),
            edge(b).alias("bin_start"),
            F.when(b == k - 1, hi).otherwise(edge(b + 1)).alias("bin_end"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def _round_width_histogram(long: DataFrame, widths: DataFrame) -> DataFrame:
    """Bins ``[j*w, (j+1)*w)`` from ``floor(lo/w)`` to ``floor(hi/w)``."""
    joined = long.join(F.broadcast(widths), "column_name")
    w = F.col("w")

    def bin_of(value: str):
        """The bin whose computed edges hold the value, whatever the division rounds to."""
        x = F.col(value)
        j0 = F.floor(x / w)
        j1 = F.when(x < j0 * w, j0 - 1).otherwise(j0)
        return F.when(x >= (j1 + 1) * w, j1 + 1).otherwise(j1).cast("long")

    counts = joined.groupBy("column_name", bin_of("x").alias("j")).agg(F.count(F.lit(1)).alias("n"))
    grid = widths.select(
        "column_name",
        "w",
        F.explode(F.sequence(bin_of("lo"), bin_of("hi"))).alias("j"),
    )
    j = F.col("j")
    return grid.join(counts, ["column_name", "j"], "left").select(
        "column_name",
        (j * w).alias("bin_start"),
        ((j + 1) * w).alias("bin_end"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def nice_histogram(df: DataFrame, targets: dict[str, int]) -> DataFrame:
    """Round-width bins aiming at ``targets[col]`` bins over each column's span.

    The width is the smallest 1, 2 or 5 times a power of ten at least
    ``(hi - lo) / target``; a constant column uses width 1.  Returns
    ``(column_name, bin_start, bin_end, n)``.
    """
    cols = list(targets)
    long = unpivot_numeric(df, cols)
    t_of = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(float(targets[c])))])
    bounds = long.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    raw = (F.col("hi") - F.col("lo")) / t_of[F.col("column_name")]
    widths = bounds.select(
        "column_name", "lo", "hi", F.when(raw > 0, _nice_width(raw)).otherwise(F.lit(1.0)).alias("w")
    )
    return _round_width_histogram(long, widths)


def auto_histogram(df: DataFrame, cols: list[str]) -> DataFrame:
    """Round-width bins from a normal-reference rule, per column.

    The width is the smallest 1, 2 or 5 times a power of ten at least
    ``2 * s / n ** 0.4`` (``s`` the sample standard deviation, ``n`` the
    column's non-null count); width 1 when ``s`` is 0 or undefined.
    """
    long = unpivot_numeric(df, cols)
    stats = long.groupBy("column_name").agg(
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.stddev_samp("x").alias("s"),
        F.count("x").alias("n"),
    )
    raw = 2.0 * F.col("s") / F.pow(F.col("n").cast("double"), 0.4)
    widths = stats.select(
        "column_name",
        "lo",
        "hi",
        F.when(F.col("s").isNotNull() & (F.col("s") > 0), _nice_width(raw)).otherwise(F.lit(1.0)).alias("w"),
    )
    return _round_width_histogram(long, widths)


# --- correlation ----------------------------------------------------------

def _pearson(x: str, y: str) -> Column:
    """Pearson r over rows where both are non-null; null if undefined.

    Built from the regression moments, which skip incomplete pairs and never
    divide by zero; ``corr`` itself raises on a constant column under ANSI.
    """
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    r = safe_divide(sxy, F.sqrt(sxx * syy))
    defined = (sxx > 0) & (syy > 0) & (F.regr_count(y, x) >= 2)
    # Rounding can carry |r| a hair past 1; clamp, keeping undefined as null.
    return F.when(defined, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def corr_pair(df: DataFrame, x: str, y: str) -> DataFrame:
    """``(r, n_pairs, n_rows)``: r over complete pairs, and all rows."""
    return df.agg(
        _pearson(x, y).alias("r"),
        F.regr_count(y, x).alias("n_pairs"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """All ordered pairs ``(col_x, col_y, r, n_pairs)``, nulls dropped per pair.

    One aggregation computes every unordered pair; the diagonal is 1 where
    defined.
    """
    aggs = []
    pairs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            tag = f"{i}_{cols.index(y)}"
            if x == y:
                var = F.var_pop(x)
                r = F.when((F.count(x) >= 2) & (var > 0), F.lit(1.0))
            else:
                r = _pearson(x, y)
            aggs += [r.alias(f"r_{tag}"), F.regr_count(y, x).alias(f"n_{tag}")]
            pairs.append((x, y, tag))
    wide = df.agg(*aggs)
    rows = []
    for x, y, tag in pairs:
        rows.append(F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), F.col(f"r_{tag}").alias("r"), F.col(f"n_{tag}").alias("n_pairs")))
        if x != y:
            rows.append(F.struct(F.lit(y).alias("col_x"), F.lit(x).alias("col_y"), F.col(f"r_{tag}").alias("r"), F.col(f"n_{tag}").alias("n_pairs")))
    return wide.select(F.inline(F.array(*rows)))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: n, mean, sample std, min, linear quartiles, max.

    Moments come from one aggregation over the unpivoted values, quartiles
    from the exact distributed quantile operator.
    """
    long = unpivot_numeric(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    qs = exact_quantiles(long, "column_name", "x", [0.25, 0.5, 0.75], "linear")
    q_wide = qs.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(a) for p, a in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(moments, "column_name", "left")
        .join(q_wide, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )
