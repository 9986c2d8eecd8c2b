"""Distribution jobs: histograms, value counts, box statistics, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.operators import distribution as dist
from specmart.plans.common import load_vehicles, with_vehicles
from specmart.schema import ACCELERATION, BATTERY, CHARGING, EFFICIENCY, RANGE, SPEED

EQUAL_WIDTH_BINS = {BATTERY: 30, RANGE: 30, EFFICIENCY: 30, ACCELERATION: 30, CHARGING: 20}
NICE_TARGETS = {BATTERY: 30, RANGE: 30, CHARGING: 20, ACCELERATION: 20}
PANEL_COLUMNS = [RANGE, SPEED, BATTERY, EFFICIENCY, ACCELERATION]


def histogram_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-count equal-width histograms: 30 bins for four figures, 20 for charging."""
    return dist.equal_width_histogram(load_vehicles(spark, data_dir), EQUAL_WIDTH_BINS)


HISTOGRAM_EQUAL_WIDTH_SQL = with_vehicles(
    ", l AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, \"{c}\" AS x, {k} AS k FROM vehicles WHERE \"{c}\" IS NOT NULL"
        for c, k in EQUAL_WIDTH_BINS.items()
    )
    + """),
b0 AS (SELECT column_name, min(x) AS lo0, max(x) AS hi0, any_value(k) AS k FROM l GROUP BY column_name),
b AS (SELECT column_name, k,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
i0 AS (SELECT l.column_name, l.x, b.lo, b.hi, b.k,
              least(greatest(floor((l.x - b.lo) / (b.hi - b.lo) * b.k), 0), b.k - 1) AS i FROM l JOIN b USING (column_name)),
i1 AS (SELECT *, CASE WHEN x < lo + i * (hi - lo) / k THEN i - 1 ELSE i END AS j FROM i0),
i2 AS (SELECT column_name, CASE WHEN x >= lo + (j + 1) * (hi - lo) / k AND j < k - 1 THEN j + 1 ELSE j END AS bin FROM i1),
c AS (SELECT column_name, bin, count(*) AS n FROM i2 GROUP BY ALL),
g AS (SELECT column_name, lo, hi, k, unnest(range(0, k)) AS bin FROM b)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * (g.hi - g.lo) / g.k AS bin_start,
       CASE WHEN g.bin = g.k - 1 THEN g.hi ELSE g.lo + (g.bin + 1) * (g.hi - g.lo) / g.k END AS bin_end,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
"""
)


def histogram_nice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-width histograms aiming at 30 bins (battery, range) or 20 (charging, 0-100)."""
    return dist.nice_histogram(load_vehicles(spark, data_dir), NICE_TARGETS)


def histogram_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatically binned histograms of five figures, each over its own values."""
    return dist.auto_histogram(load_vehicles(spark, data_dir), PANEL_COLUMNS)


def _round_width_sql(width_expr: str, stats: str, targets: dict[str, int] | None) -> str:
    src = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, \"{c}\" AS x{', ' + str(t) + '.0 AS t' if targets else ''} "
        f"FROM vehicles WHERE \"{c}\" IS NOT NULL"
        for c, t in (targets.items() if targets else [(c, None) for c in PANEL_COLUMNS])
    )
    return with_vehicles(
        ", l AS (" + src + "), s AS (SELECT column_name, " + stats + " FROM l GROUP BY column_name),"
        + " r AS (SELECT *, " + width_expr + " AS raw FROM s),"
        + """ e AS (SELECT *, floor(log10(raw)) AS ex FROM r),
w AS (SELECT column_name, lo, hi, CASE WHEN raw IS NULL OR NOT raw > 0 THEN 1.0 ELSE
        CASE WHEN 1.0 * (CASE WHEN ex >= 0 THEN pow(10.0, ex) ELSE 1.0 / pow(10.0, -ex) END) >= raw
             THEN 1.0 * (CASE WHEN ex >= 0 THEN pow(10.0, ex) ELSE 1.0 / pow(10.0, -ex) END)
             WHEN 2.0 * (CASE WHEN ex >= 0 THEN pow(10.0, ex) ELSE 1.0 / pow(10.0, -ex) END) >= raw
             THEN 2.0 * (CASE WHEN ex >= 0 THEN pow(10.0, ex) ELSE 1.0 / pow(10.0, -ex) END)
             WHEN 5.0 * (CASE WHEN ex >= 0 THEN pow(10.0, ex) ELSE 1.0 / pow(10.0, -ex) END) >= raw
             THEN 5.0 * (CASE WHEN ex >= 0 THEN pow(10.0, ex) ELSE 1.0 / pow(10.0, -ex) END)
             ELSE 10.0 * (CASE WHEN ex >= 0 THEN pow(10.0, ex) ELSE 1.0 / pow(10.0, -ex) END) END END AS w
      FROM e),
j0 AS (SELECT l.column_name, l.x, w.w, floor(l.x / w.w) AS j FROM l JOIN w USING (column_name)),
j1 AS (SELECT *, CASE WHEN x < j * w THEN j - 1 ELSE j END AS j1 FROM j0),
j2 AS (SELECT column_name, CASE WHEN x >= (j1 + 1) * w THEN j1 + 1 ELSE j1 END AS j FROM j1),
c AS (SELECT column_name, j, count(*) AS n FROM j2 GROUP BY ALL),
ends AS (SELECT column_name, CAST(min(j) AS BIGINT) AS a, CAST(max(j) AS BIGINT) AS z FROM c GROUP BY column_name),
g AS (SELECT column_name, w, unnest(range(a, z + 1)) AS j FROM w JOIN ends USING (column_name))
SELECT g.column_name, g.j * g.w AS bin_start, (g.j + 1) * g.w AS bin_end, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.j = c.j
"""
    )


HISTOGRAM_NICE_SQL = _round_width_sql("(hi - lo) / t", "min(x) AS lo, max(x) AS hi, any_value(t) AS t", NICE_TARGETS)
HISTOGRAM_PANEL_SQL = _round_width_sql(
    "CASE WHEN s > 0 THEN 2.0 * s / pow(CAST(n AS DOUBLE), 0.4) END",
    "min(x) AS lo, max(x) AS hi, stddev_samp(x) AS s, count(x) AS n",
    None,
)


def segment_battery_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery values per segment category as value counts (null battery kept)."""
    v = load_vehicles(spark, data_dir)
    return (
        v.where(F.col("segment_category").isNotNull())
        .groupBy("segment_category", BATTERY)
        .agg(F.count(F.lit(1)).alias("n"))
    )


SEGMENT_BATTERY_VALUES_SQL = with_vehicles("""
SELECT segment_category, battery_capacity_kWh, count(*) AS n FROM vehicles
WHERE segment_category IS NOT NULL GROUP BY ALL
""")

BOX_COLUMNS = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker"]


def box_stats_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery box statistics per segment category, linear quartiles."""
    stats = dist.box_stats(load_vehicles(spark, data_dir), "segment_category", BATTERY, "linear")
    return stats.select("segment_category", *BOX_COLUMNS)


BOX_STATS_LINEAR_SQL = with_vehicles("""
, q AS (SELECT segment_category, count(*) AS n,
               quantile_cont(battery_capacity_kWh, 0.25) AS q1, quantile_cont(battery_capacity_kWh, 0.5) AS median,
               quantile_cont(battery_capacity_kWh, 0.75) AS q3
        FROM vehicles WHERE segment_category IS NOT NULL AND battery_capacity_kWh IS NOT NULL GROUP BY 1)
SELECT q.segment_category, q.n, q.q1, q.median, q.q3,
       min(v.battery_capacity_kWh) FILTER (WHERE v.battery_capacity_kWh >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.battery_capacity_kWh) FILTER (WHERE v.battery_capacity_kWh <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM q JOIN vehicles v ON v.segment_category = q.segment_category AND v.battery_capacity_kWh IS NOT NULL
GROUP BY q.segment_category, q.n, q.q1, q.median, q.q3
""")

HAZEN_PRESETS = [(RANGE, "segment_category"), ("range_per_kwh", "segment_category"), (CHARGING, "brand")]


def box_stats_hazen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midpoint-rule box statistics: range and km/kWh by segment, charging by brand.

    The three presets are stacked into one long table keyed by (value
    column, group column, group value), so a single distributed quantile
    pass serves all of them.
    """
    presets = [
        F.struct(
            F.lit(value).alias("value_column"),
            F.lit(group).alias("group_column"),
            F.col(group).cast("string").alias("group_value"),
            F.col(value).cast("double").alias("x"),
        )
        for value, group in HAZEN_PRESETS
    ]
    long = load_vehicles(spark, data_dir).select(F.inline(F.array(*presets)))
    keys = ["value_column", "group_column", "group_value"]
    return dist.box_stats(long, keys, "x", "hazen").select(*keys, *BOX_COLUMNS)


def _hazen_sql(value: str, group: str) -> str:
    return f"""
SELECT '{value}' AS value_column, '{group}' AS group_column, g AS group_value, n, q1, median, q3,
       (SELECT min(x) FROM s2 WHERE s2.g = qq.g AND s2.x >= qq.q1 - 1.5 * (qq.q3 - qq.q1)) AS lower_whisker,
       (SELECT max(x) FROM s2 WHERE s2.g = qq.g AND s2.x <= qq.q3 + 1.5 * (qq.q3 - qq.q1)) AS upper_whisker
FROM (
  SELECT g, n,
    max(CASE WHEN p = 0.25 THEN q END) AS q1, max(CASE WHEN p = 0.5 THEN q END) AS median,
    max(CASE WHEN p = 0.75 THEN q END) AS q3
  FROM (
    SELECT t.g, t.n, t.p,
      CASE WHEN t.h - floor(t.h) >= 0.5
           THEN vh.x - (vh.x - vl.x) * (1 - (t.h - floor(t.h)))
           ELSE vl.x + (vh.x - vl.x) * (t.h - floor(t.h)) END AS q
    FROM (SELECT g, n, p, least(greatest(p * n - 0.5, 0), n - 1) AS h
          FROM (SELECT g, count(*) AS n FROM s2 GROUP BY g), (VALUES (0.25), (0.5), (0.75)) ps(p)) t
    JOIN s2 vl ON vl.g = t.g AND vl.pos = floor(t.h)
    JOIN s2 vh ON vh.g = t.g AND vh.pos = ceil(t.h)
  ) GROUP BY g, n
) qq
"""


BOX_STATS_HAZEN_SQL = with_vehicles(
    ", "
    + ", ".join(
        f"s{i} AS (SELECT \"{g}\" AS g, \"{v}\" AS x, row_number() OVER (PARTITION BY \"{g}\" ORDER BY \"{v}\") - 1 AS pos "
        f"FROM vehicles WHERE \"{g}\" IS NOT NULL AND \"{v}\" IS NOT NULL)"
        for i, (v, g) in enumerate(HAZEN_PRESETS)
    )
    + " "
    + " UNION ALL ".join(
        "(" + _hazen_sql(v, g).replace("s2", f"s{i}") + ")" for i, (v, g) in enumerate(HAZEN_PRESETS)
    )
)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose battery lies beyond their segment's linear box fences."""
    v = load_vehicles(spark, data_dir)
    fences = dist.box_stats(v, "segment_category", BATTERY, "linear")
    return dist.box_outliers(v, fences, "segment_category", BATTERY)


BOX_OUTLIERS_SQL = with_vehicles("""
, q AS (SELECT segment_category, quantile_cont(battery_capacity_kWh, 0.25) AS q1,
               quantile_cont(battery_capacity_kWh, 0.75) AS q3
        FROM vehicles WHERE segment_category IS NOT NULL AND battery_capacity_kWh IS NOT NULL GROUP BY 1)
SELECT v.row_id, v.segment_category, v.battery_capacity_kWh,
       CASE WHEN v.battery_capacity_kWh < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM vehicles v JOIN q USING (segment_category)
WHERE v.battery_capacity_kWh < q.q1 - 1.5 * (q.q3 - q.q1) OR v.battery_capacity_kWh > q.q3 + 1.5 * (q.q3 - q.q1)
""")


def range_battery_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of range and battery over vehicles having both."""
    return dist.corr_pair(load_vehicles(spark, data_dir), RANGE, BATTERY)


RANGE_BATTERY_CORR_SQL = with_vehicles("""
SELECT CASE WHEN regr_count(range_km, battery_capacity_kWh) >= 2 AND regr_sxx(range_km, battery_capacity_kWh) > 0
             AND regr_syy(range_km, battery_capacity_kWh) > 0
            THEN regr_sxy(range_km, battery_capacity_kWh)
                 / sqrt(regr_sxx(range_km, battery_capacity_kWh) * regr_syy(range_km, battery_capacity_kWh)) END AS r,
       regr_count(range_km, battery_capacity_kWh) AS n_pairs, count(*) AS n_rows
FROM vehicles
""")

CORR_COLUMNS = [SPEED, RANGE, ACCELERATION, BATTERY, EFFICIENCY]


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 25 ordered pairs of five figures: Pearson r, nulls dropped pair by pair."""
    return dist.corr_matrix(load_vehicles(spark, data_dir), CORR_COLUMNS)


CORR_MATRIX_SQL = with_vehicles(
    " SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{x}' AS col_x, '{y}' AS col_y, "
        + (
            f"CASE WHEN count(\"{x}\") >= 2 AND var_pop(\"{x}\") > 0 THEN 1.0 END AS r, "
            if x == y
            else f"CASE WHEN regr_count(\"{y}\", \"{x}\") >= 2 AND regr_sxx(\"{y}\", \"{x}\") > 0 AND regr_syy(\"{y}\", \"{x}\") > 0 "
            f"THEN regr_sxy(\"{y}\", \"{x}\") / sqrt(regr_sxx(\"{y}\", \"{x}\") * regr_syy(\"{y}\", \"{x}\")) END AS r, "
        )
        + f"regr_count(\"{y}\", \"{x}\") AS n_pairs FROM vehicles"
        for x in CORR_COLUMNS
        for y in CORR_COLUMNS
    )
    + ")"
)


def approx_ratio_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the two ratios per segment (sketch, bounded memory)."""
    ratios = [
        F.struct(F.lit(ratio).alias("value_column"), F.col(ratio).alias("x"))
        for ratio in ("range_per_kwh", "power_to_weight_ratio")
    ]
    long = load_vehicles(spark, data_dir).select("segment_category", F.inline(F.array(*ratios)))
    return dist.approx_quantiles(long, ["value_column", "segment_category"], "x", [0.25, 0.5, 0.75], accuracy)


DESCRIBE_COLUMNS = [SPEED, BATTERY, RANGE, ACCELERATION, EFFICIENCY]


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, linear quartiles and max of five key figures."""
    return dist.describe(load_vehicles(spark, data_dir), DESCRIBE_COLUMNS)


DESCRIBE_COLUMNS_SQL = with_vehicles(
    " SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(\"{c}\") AS n, avg(\"{c}\") AS mean, stddev_samp(\"{c}\") AS std, "
        f"min(\"{c}\") AS min, quantile_cont(\"{c}\", 0.25) AS q25, quantile_cont(\"{c}\", 0.5) AS q50, "
        f"quantile_cont(\"{c}\", 0.75) AS q75, max(\"{c}\") AS max FROM vehicles"
        for c in DESCRIBE_COLUMNS
    )
    + ")"
)
