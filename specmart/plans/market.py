"""Market-level jobs: indicators, brand and segment statistics, rankings.

Each job is a function ``(spark, data_dir) -> DataFrame`` over the prepared
vehicles of a data folder.  Repeated sheets count each time.  The ``*_SQL``
constants state the same results in DuckDB SQL over a ``spec_sheets`` view;
the tests compare both engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.operators import aggregate as agg
from specmart.operators import rank
from specmart.plans.common import exact_mean_sql, load_vehicles, with_vehicles
from specmart.session import materialize
from specmart.schema import ACCELERATION, BATTERY, CHARGING, EFFICIENCY, RANGE, SPEED, TORQUE

# --- headline indicators ----------------------------------------------------


def flagship_brand_range_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands with at least two parsed ranges, by mean range: the top fifteen."""
    return agg.group_mean_leaders(load_vehicles(spark, data_dir), "brand", RANGE, 2, 15, 2)


FLAGSHIP_BRAND_RANGE_LEADERS_SQL = with_vehicles("""
, g AS (
  SELECT brand, avg(range_km) AS m, """ + exact_mean_sql("range_km", 2) + """ AS r, count(range_km) AS n_models
  FROM vehicles WHERE brand IS NOT NULL GROUP BY brand HAVING count(range_km) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY m DESC, brand) AS INTEGER) AS rank,
       brand, r AS avg_range_km, n_models
FROM g ORDER BY m DESC, brand LIMIT 15
""")


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models, distinct brands and the five headline means in one row."""
    v = load_vehicles(spark, data_dir)
    return v.agg(
        agg.count_all().alias("n_models"),
        F.count_distinct("brand").alias("n_brands"),
        F.avg(RANGE).alias("avg_range_km"),
        F.avg(BATTERY).alias("avg_battery_kwh"),
        F.avg(SPEED).alias("avg_top_speed_kmh"),
        F.avg(ACCELERATION).alias("avg_acceleration_s"),
        F.avg(EFFICIENCY).alias("avg_efficiency_wh_per_km"),
    )


MARKET_KPIS_SQL = with_vehicles("""
SELECT count(*) AS n_models, count(DISTINCT brand) AS n_brands,
       avg(range_km) AS avg_range_km, avg(battery_capacity_kWh) AS avg_battery_kwh,
       avg(top_speed_kmh) AS avg_top_speed_kmh, avg(acceleration_0_100_s) AS avg_acceleration_s,
       avg(efficiency_wh_per_km) AS avg_efficiency_wh_per_km
FROM vehicles
""")


def performance_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 0-100 time, torque and torque per bounding-box volume."""
    return agg.mean_columns(
        load_vehicles(spark, data_dir),
        {
            "avg_acceleration_s": ACCELERATION,
            "avg_torque_nm": TORQUE,
            "avg_power_to_weight_ratio": "power_to_weight_ratio",
        },
    )


PERFORMANCE_KPIS_SQL = with_vehicles("""
SELECT avg(acceleration_0_100_s) AS avg_acceleration_s, avg(torque_nm) AS avg_torque_nm,
       avg(power_to_weight_ratio) AS avg_power_to_weight_ratio
FROM vehicles
""")


def battery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest battery, longest range and the mean of per-vehicle km per kWh."""
    return load_vehicles(spark, data_dir).agg(
        F.max(BATTERY).alias("max_battery_kwh"),
        F.max(RANGE).alias("max_range_km"),
        F.avg("range_per_kwh").alias("avg_range_per_kwh"),
    )


BATTERY_KPIS_SQL = with_vehicles("""
SELECT max(battery_capacity_kWh) AS max_battery_kwh, max(range_km) AS max_range_km,
       avg(range_per_kwh) AS avg_range_per_kwh
FROM vehicles
""")


def charging_kpis_of(v: DataFrame) -> DataFrame:
    holder = agg.arg_max_struct(CHARGING, ["row_id", "brand", "model"])
    return v.agg(
        F.min(CHARGING).alias("min_kw"),
        F.max(CHARGING).alias("max_kw"),
        F.avg(CHARGING).alias("avg_kw"),
        holder.alias("_h"),
    ).select(
        "min_kw",
        "max_kw",
        "avg_kw",
        F.col("_h.row_id").alias("max_row_id"),
        F.col("_h.brand").alias("max_brand"),
        F.col("_h.model").alias("max_model"),
    )


def charging_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and mean DC charging power, and the first vehicle at the max."""
    return charging_kpis_of(load_vehicles(spark, data_dir))


CHARGING_KPIS_SQL = with_vehicles("""
, s AS (SELECT min(fast_charging_power_kw_dc) AS min_kw, max(fast_charging_power_kw_dc) AS max_kw,
               avg(fast_charging_power_kw_dc) AS avg_kw FROM vehicles),
h AS (SELECT row_id, brand, model FROM vehicles WHERE fast_charging_power_kw_dc IS NOT NULL
      ORDER BY fast_charging_power_kw_dc DESC, row_id LIMIT 1)
SELECT s.min_kw, s.max_kw, s.avg_kw, h.row_id AS max_row_id, h.brand AS max_brand, h.model AS max_model
FROM s LEFT JOIN h ON TRUE
""")


def fast_charging_count(spark: SparkSession, data_dir: str, threshold: float = 100.0) -> DataFrame:
    """Vehicles charging strictly faster than ``threshold`` kW, and all rows."""
    return agg.count_where(load_vehicles(spark, data_dir), F.col(CHARGING) > F.lit(float(threshold)))


FAST_CHARGING_COUNT_SQL = with_vehicles("""
SELECT count_if(fast_charging_power_kw_dc > 100) AS n_vehicles, count(*) AS n_rows FROM vehicles
""")


def ccs_share_of(v: DataFrame) -> DataFrame:
    return agg.share_where(v, F.col("fast_charge_port") == F.lit("CCS")).select(
        F.col("n_match").alias("n_ccs"), "n_rows", F.col("pct").alias("ccs_pct")
    )


def ccs_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of all vehicles whose port is exactly ``CCS``."""
    return ccs_share_of(load_vehicles(spark, data_dir))


CCS_SHARE_SQL = with_vehicles("""
SELECT count_if(fast_charge_port = 'CCS') AS n_ccs, count(*) AS n_rows,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(fast_charge_port = 'CCS') / count(*) END AS ccs_pct
FROM vehicles
""")


# --- categories ---------------------------------------------------------------


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per segment category and per port, ranked within each column."""
    return agg.category_counts(load_vehicles(spark, data_dir), ["segment_category", "fast_charge_port"])


CATEGORY_COUNTS_SQL = with_vehicles("""
, u AS (
  SELECT 'segment_category' AS column_name, segment_category AS value FROM vehicles WHERE segment_category IS NOT NULL
  UNION ALL
  SELECT 'fast_charge_port', fast_charge_port FROM vehicles WHERE fast_charge_port IS NOT NULL
), c AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY ALL)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c
""")


def top_brands_by_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten brands with the most vehicles."""
    return agg.top_categories(load_vehicles(spark, data_dir), "brand", 10)


TOP_BRANDS_BY_MODELS_SQL = with_vehicles("""
, c AS (SELECT brand, count(*) AS n FROM vehicles WHERE brand IS NOT NULL GROUP BY brand)
SELECT CAST(row_number() OVER (ORDER BY n DESC, brand) AS INTEGER) AS rank, brand, n
FROM c ORDER BY n DESC, brand LIMIT 10
""")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each port, segment category and brand as a percent of its non-null rows."""
    return agg.category_share(
        load_vehicles(spark, data_dir), ["fast_charge_port", "segment_category", "brand"]
    )


CATEGORY_SHARE_SQL = with_vehicles("""
, u AS (
  SELECT 'fast_charge_port' AS column_name, fast_charge_port AS value FROM vehicles WHERE fast_charge_port IS NOT NULL
  UNION ALL SELECT 'segment_category', segment_category FROM vehicles WHERE segment_category IS NOT NULL
  UNION ALL SELECT 'brand', brand FROM vehicles WHERE brand IS NOT NULL
), c AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY ALL)
SELECT column_name, value, n, n * 100.0 / sum(n) OVER (PARTITION BY column_name) AS pct FROM c
""")


def top_ten_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest brands as percents of those ten brands' vehicles."""
    return agg.top_n_share(load_vehicles(spark, data_dir), "brand", 10)


TOP_TEN_BRAND_SHARE_SQL = with_vehicles("""
, c AS (SELECT brand, count(*) AS n FROM vehicles WHERE brand IS NOT NULL GROUP BY brand),
t AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, brand) AS INTEGER) AS rank, brand, n
      FROM c ORDER BY n DESC, brand LIMIT 10)
SELECT rank, brand, n, n * 100.0 / sum(n) OVER () AS pct FROM t
""")


def dominant_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent segment category and its count."""
    return agg.dominant_category(load_vehicles(spark, data_dir), "segment_category")


DOMINANT_SEGMENT_SQL = with_vehicles("""
SELECT segment_category, count(*) AS n FROM vehicles WHERE segment_category IS NOT NULL
GROUP BY segment_category ORDER BY n DESC, segment_category LIMIT 1
""")


# --- grouped statistics -------------------------------------------------------


def brand_stats_of(v: DataFrame) -> DataFrame:
    return agg.grouped_stats(
        v,
        "brand",
        [
            ("avg_range_km", "avg", RANGE),
            ("n_range", "count", RANGE),
            ("avg_battery_kwh", "avg", BATTERY),
            ("avg_top_speed_kmh", "avg", SPEED),
            ("avg_efficiency_wh_per_km", "avg", EFFICIENCY),
        ],
        digits=2,
    )


def brand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: mean and count of range, mean battery, speed, efficiency (2 places)."""
    return brand_stats_of(load_vehicles(spark, data_dir))


BRAND_STATS_SQL = with_vehicles("""
SELECT brand, """ + exact_mean_sql("range_km", 2) + """ AS avg_range_km, count(range_km) AS n_range,
       """ + exact_mean_sql("battery_capacity_kWh", 2) + """ AS avg_battery_kwh,
       """ + exact_mean_sql("top_speed_kmh", 2) + """ AS avg_top_speed_kmh,
       """ + exact_mean_sql("efficiency_wh_per_km", 2) + """ AS avg_efficiency_wh_per_km
FROM vehicles WHERE brand IS NOT NULL GROUP BY brand
""")


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: mean and count of range, mean battery, speed, charging (2 places)."""
    return agg.grouped_stats(
        load_vehicles(spark, data_dir),
        "segment_category",
        [
            ("avg_range_km", "avg", RANGE),
            ("n_range", "count", RANGE),
            ("avg_battery_kwh", "avg", BATTERY),
            ("avg_top_speed_kmh", "avg", SPEED),
            ("avg_charging_kw", "avg", CHARGING),
        ],
        digits=2,
    )


SEGMENT_STATS_SQL = with_vehicles("""
SELECT segment_category, """ + exact_mean_sql("range_km", 2) + """ AS avg_range_km, count(range_km) AS n_range,
       """ + exact_mean_sql("battery_capacity_kWh", 2) + """ AS avg_battery_kwh,
       """ + exact_mean_sql("top_speed_kmh", 2) + """ AS avg_top_speed_kmh,
       """ + exact_mean_sql("fast_charging_power_kw_dc", 2) + """ AS avg_charging_kw
FROM vehicles WHERE segment_category IS NOT NULL GROUP BY segment_category
""")


def brand_comparison_of(v: DataFrame, brands: list[str]) -> DataFrame:
    chosen = v.where(F.col("brand").isin(list(dict.fromkeys(brands)))) if brands else v.where(F.lit(False))
    return agg.grouped_stats(
        chosen,
        "brand",
        [
            ("avg_range_km", "avg", RANGE),
            ("avg_top_speed_kmh", "avg", SPEED),
            ("avg_battery_kwh", "avg", BATTERY),
            ("avg_acceleration_s", "avg", ACCELERATION),
            ("avg_efficiency_wh_per_km", "avg", EFFICIENCY),
        ],
        digits=1,
    )


def most_common_brands(v: DataFrame, n: int) -> list[str]:
    """Names of the ``n`` brands with the most rows (a small parameter list)."""
    return [r["brand"] for r in agg.top_categories(v, "brand", n).collect()]


def brand_comparison(spark: SparkSession, data_dir: str, brands: list[str] | None = None) -> DataFrame:
    """Means of five figures for chosen brands (default: the five largest), 1 place."""
    v = load_vehicles(spark, data_dir)
    if brands is None:
        brands = most_common_brands(v, 5)
    return brand_comparison_of(v, brands)


BRAND_COMPARISON_SQL = with_vehicles("""
, top AS (SELECT brand FROM vehicles WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 5)
SELECT brand, """ + exact_mean_sql("range_km", 1) + """ AS avg_range_km,
       """ + exact_mean_sql("top_speed_kmh", 1) + """ AS avg_top_speed_kmh,
       """ + exact_mean_sql("battery_capacity_kWh", 1) + """ AS avg_battery_kwh,
       """ + exact_mean_sql("acceleration_0_100_s", 1) + """ AS avg_acceleration_s,
       """ + exact_mean_sql("efficiency_wh_per_km", 1) + """ AS avg_efficiency_wh_per_km
FROM vehicles WHERE brand IN (SELECT brand FROM top) GROUP BY brand
""")


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: mean speed, range, battery and 0-100 time, 1 place."""
    return agg.grouped_stats(
        load_vehicles(spark, data_dir),
        "segment_category",
        [
            ("avg_top_speed_kmh", "avg", SPEED),
            ("avg_range_km", "avg", RANGE),
            ("avg_battery_kwh", "avg", BATTERY),
            ("avg_acceleration_s", "avg", ACCELERATION),
        ],
        digits=1,
    )


SEGMENT_PERFORMANCE_SQL = with_vehicles("""
SELECT segment_category, """ + exact_mean_sql("top_speed_kmh", 1) + """ AS avg_top_speed_kmh,
       """ + exact_mean_sql("range_km", 1) + """ AS avg_range_km,
       """ + exact_mean_sql("battery_capacity_kWh", 1) + """ AS avg_battery_kwh,
       """ + exact_mean_sql("acceleration_0_100_s", 1) + """ AS avg_acceleration_s
FROM vehicles WHERE segment_category IS NOT NULL GROUP BY segment_category
""")


def segment_ranking_of(v: DataFrame) -> DataFrame:
    stats = agg.grouped_stats(
        v,
        "segment_category",
        [("avg_range_km", "avg", RANGE), ("avg_battery_kwh", "avg", BATTERY), ("avg_top_speed_kmh", "avg", SPEED)],
        digits=1,
    )
    # Gap-free ranks over the per-category rows without an unpartitioned window.
    ranked = rank.global_positions(stats, [F.desc_nulls_last("avg_range_km"), F.asc("segment_category")], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), *stats.columns)


def segment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments by mean range rounded to 1 place (rounded before ranking)."""
    return segment_ranking_of(load_vehicles(spark, data_dir))


SEGMENT_RANKING_SQL = with_vehicles("""
, s AS (
  SELECT segment_category, """ + exact_mean_sql("range_km", 1) + """ AS avg_range_km,
         """ + exact_mean_sql("battery_capacity_kWh", 1) + """ AS avg_battery_kwh,
         """ + exact_mean_sql("top_speed_kmh", 1) + """ AS avg_top_speed_kmh
  FROM vehicles WHERE segment_category IS NOT NULL GROUP BY segment_category
)
SELECT CAST(row_number() OVER (ORDER BY avg_range_km DESC NULLS LAST, segment_category) AS INTEGER) AS rank, *
FROM s
""")


def brand_profile_of(v: DataFrame) -> DataFrame:
    """One row per lower-cased brand: spelling, count, means, best model."""
    best = agg.arg_max_struct(RANGE, ["model", RANGE])
    return (
        v.where(F.col("brand").isNotNull())
        .groupBy(F.lower("brand").alias("brand_key"))
        .agg(
            F.min_by("brand", "row_id").alias("display_brand"),
            agg.count_all().alias("n_models"),
            F.avg(RANGE).alias("avg_range_km"),
            F.avg(SPEED).alias("avg_top_speed_kmh"),
            F.avg(BATTERY).alias("avg_battery_kwh"),
            F.avg(EFFICIENCY).alias("avg_efficiency_wh_per_km"),
            best.alias("_best"),
        )
        .select(
            "brand_key",
            "display_brand",
            "n_models",
            "avg_range_km",
            "avg_top_speed_kmh",
            "avg_battery_kwh",
            "avg_efficiency_wh_per_km",
            F.col("_best.model").alias("best_model"),
            F.col(f"_best.{RANGE}").alias("best_range_km"),
        )
    )


def brand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand ignoring case: first spelling, model count, means, best model."""
    return brand_profile_of(load_vehicles(spark, data_dir))


# Common table expression ``prof``: the brand profiles (to continue a WITH).
BRAND_PROFILE_CTE = """
, bp_b AS (SELECT lower(brand) AS brand_key, * FROM vehicles WHERE brand IS NOT NULL),
bp_best AS (
  SELECT brand_key, model AS best_model, range_km AS best_range_km FROM (
    SELECT brand_key, model, range_km,
           row_number() OVER (PARTITION BY brand_key ORDER BY range_km DESC, row_id) AS rn
    FROM bp_b WHERE range_km IS NOT NULL) WHERE rn = 1
),
prof AS (
  SELECT bp_b.brand_key, arg_min(brand, row_id) AS display_brand, count(*) AS n_models,
         avg(range_km) AS avg_range_km, avg(top_speed_kmh) AS avg_top_speed_kmh,
         avg(battery_capacity_kWh) AS avg_battery_kwh, avg(efficiency_wh_per_km) AS avg_efficiency_wh_per_km,
         any_value(bp_best.best_model) AS best_model, any_value(bp_best.best_range_km) AS best_range_km
  FROM bp_b LEFT JOIN bp_best USING (brand_key) GROUP BY bp_b.brand_key
)
"""

BRAND_PROFILE_SQL = with_vehicles(BRAND_PROFILE_CTE + "SELECT * FROM prof")

RADAR_METRICS = [RANGE, SPEED, BATTERY, ACCELERATION, EFFICIENCY]


def radar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of the five largest brands laid out for a radar chart."""
    v = load_vehicles(spark, data_dir)
    top = agg.top_categories(v, "brand", 5).select("brand")
    # Five brands: the semi-join side is tiny and broadcast.
    stats = (
        v.join(F.broadcast(top), "brand", "left_semi")
        .groupBy("brand")
        .agg(*[F.avg(m).alias(m) for m in RADAR_METRICS])
    )
    return agg.radar_layout(stats, "brand", RADAR_METRICS)


RADAR_PROFILE_SQL = with_vehicles("""
, top AS (SELECT brand FROM vehicles WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 5),
s AS (SELECT brand, avg(range_km) AS range_km, avg(top_speed_kmh) AS top_speed_kmh,
             avg(battery_capacity_kWh) AS battery_capacity_kWh, avg(acceleration_0_100_s) AS acceleration_0_100_s,
             avg(efficiency_wh_per_km) AS efficiency_wh_per_km
      FROM vehicles WHERE brand IN (SELECT brand FROM top) GROUP BY brand),
l AS (UNPIVOT s ON range_km, top_speed_kmh, battery_capacity_kWh, acceleration_0_100_s, efficiency_wh_per_km
      INTO NAME metric VALUE value)
SELECT brand, metric, value, max(value) OVER () AS axis_max FROM l
""")


def rank_brands_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and bottom five brands by mean range, speed and battery."""
    v = load_vehicles(spark, data_dir)
    means = (
        v.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.avg(RANGE).alias(RANGE), F.avg(SPEED).alias(SPEED), F.avg(BATTERY).alias(BATTERY))
    )
    # The per-brand means are written once; each ranking is a top-5 of them.
    means = materialize(means, "brand-means")
    parts = []
    for metric in (RANGE, SPEED, BATTERY):
        for direction, ascending in (("top", False), ("bottom", True)):
            ranked = agg.rank_groups(means.select("brand", F.col(metric)), "brand", metric, ascending, 5)
            parts.append(
                ranked.select(
                    F.lit(metric).alias("metric"), F.lit(direction).alias("direction"), "rank", "brand", "mean_value"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RANK_BRANDS_BY_MEAN_SQL = with_vehicles("""
, m AS (SELECT brand, avg(range_km) AS range_km, avg(top_speed_kmh) AS top_speed_kmh,
               avg(battery_capacity_kWh) AS battery_capacity_kWh
        FROM vehicles WHERE brand IS NOT NULL GROUP BY brand),
l AS (SELECT 'range_km' AS metric, brand, range_km AS mean_value FROM m
      UNION ALL SELECT 'top_speed_kmh', brand, top_speed_kmh FROM m
      UNION ALL SELECT 'battery_capacity_kWh', brand, battery_capacity_kWh FROM m),
r AS (
  SELECT metric, 'top' AS direction, brand, mean_value,
         row_number() OVER (PARTITION BY metric ORDER BY mean_value DESC NULLS LAST, brand) AS rank FROM l
  UNION ALL
  SELECT metric, 'bottom', brand, mean_value,
         row_number() OVER (PARTITION BY metric ORDER BY mean_value ASC NULLS LAST, brand) FROM l
)
SELECT metric, direction, CAST(rank AS INTEGER) AS rank, brand, mean_value FROM r WHERE rank <= 5
""")


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing findings in one row: counts, means, spans, top segment, CCS share."""
    v = load_vehicles(spark, data_dir)
    wide = v.agg(
        agg.count_all().alias("n_models"),
        F.count_distinct("brand").alias("n_brands"),
        F.avg(RANGE).alias("avg_range_km"),
        F.avg(BATTERY).alias("avg_battery_kwh"),
        F.avg(CHARGING).alias("avg_charging_kw"),
        F.avg(EFFICIENCY).alias("avg_efficiency_wh_per_km"),
        F.min(SPEED).alias("min_top_speed_kmh"),
        F.max(SPEED).alias("max_top_speed_kmh"),
        F.min(RANGE).alias("min_range_km"),
        F.max(RANGE).alias("max_range_km"),
        F.min(ACCELERATION).alias("min_acceleration_s"),
        F.max(ACCELERATION).alias("max_acceleration_s"),
        F.count_if(F.col("fast_charge_port") == "CCS").alias("_n_ccs"),
    )
    # The dominant segment is a one-value scalar subquery (null when no
    # segment is known), so the report needs no join.
    dom = agg.dominant_category(v, "segment_category").select("segment_category")
    return wide.select(
        *[c for c in wide.columns if c != "_n_ccs"],
        dom.scalar().alias("dominant_segment"),
        F.when(F.col("n_models") > 0, F.col("_n_ccs") * 100.0 / F.col("n_models")).alias("ccs_pct"),
    )


MARKET_REPORT_SQL = with_vehicles("""
, d AS (SELECT segment_category FROM vehicles WHERE segment_category IS NOT NULL
        GROUP BY segment_category ORDER BY count(*) DESC, segment_category LIMIT 1)
SELECT count(*) AS n_models, count(DISTINCT brand) AS n_brands, avg(range_km) AS avg_range_km,
       avg(battery_capacity_kWh) AS avg_battery_kwh, avg(fast_charging_power_kw_dc) AS avg_charging_kw,
       avg(efficiency_wh_per_km) AS avg_efficiency_wh_per_km,
       min(top_speed_kmh) AS min_top_speed_kmh, max(top_speed_kmh) AS max_top_speed_kmh,
       min(range_km) AS min_range_km, max(range_km) AS max_range_km,
       min(acceleration_0_100_s) AS min_acceleration_s, max(acceleration_0_100_s) AS max_acceleration_s,
       (SELECT segment_category FROM d) AS dominant_segment,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(fast_charge_port = 'CCS') / count(*) END AS ccs_pct
FROM vehicles
""")


# --- distinct values and bounds ---------------------------------------------


def brand_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct brands (as stored) and all rows."""
    return load_vehicles(spark, data_dir).agg(
        F.count_distinct("brand").alias("n_brands"), agg.count_all().alias("n_rows")
    )


BRAND_COUNT_DISTINCT_SQL = with_vehicles("""
SELECT count(DISTINCT brand) AS n_brands, count(*) AS n_rows FROM vehicles
""")


def approx_brand_count(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct brands (relative error about ``rsd``)."""
    return load_vehicles(spark, data_dir).agg(
        F.approx_count_distinct("brand", rsd).cast("double").alias("approx_n_brands")
    )


BOUND_COLUMNS = [RANGE, SPEED, BATTERY, EFFICIENCY, ACCELERATION, CHARGING, TORQUE]


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of the filter-limit figures; max truncated toward zero."""
    v = load_vehicles(spark, data_dir)
    wide = v.agg(*[x for c in BOUND_COLUMNS for x in (F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"))])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in BOUND_COLUMNS
        ]
    )
    return wide.select(F.inline(rows)).withColumn(
        "max_truncated", F.when(F.col("max_value").isNotNull(), F.col("max_value").try_cast("long"))
    )


COLUMN_BOUNDS_SQL = with_vehicles("""
, l AS (UNPIVOT (SELECT range_km, top_speed_kmh, battery_capacity_kWh, efficiency_wh_per_km,
                        acceleration_0_100_s, fast_charging_power_kw_dc, torque_nm FROM vehicles)
        ON COLUMNS(*) INTO NAME column_name VALUE x),
names AS (SELECT unnest(['range_km', 'top_speed_kmh', 'battery_capacity_kWh', 'efficiency_wh_per_km',
                         'acceleration_0_100_s', 'fast_charging_power_kw_dc', 'torque_nm']) AS column_name)
SELECT names.column_name, min(x) AS min_value, max(x) AS max_value, CAST(trunc(max(x)) AS BIGINT) AS max_truncated
FROM names LEFT JOIN l USING (column_name) GROUP BY names.column_name
""")


def distinct_facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct brands, segment categories and body types with positions."""
    from pyspark.sql import Window

    v = load_vehicles(spark, data_dir)
    vals = agg.unpivot_text(v, ["brand", "segment_category", "car_body_type"]).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return vals.withColumn("position", F.row_number().over(w).cast("int"))


DISTINCT_FACET_VALUES_SQL = with_vehicles("""
, u AS (
  SELECT DISTINCT 'brand' AS column_name, brand AS value FROM vehicles WHERE brand IS NOT NULL
  UNION ALL SELECT DISTINCT 'segment_category', segment_category FROM vehicles WHERE segment_category IS NOT NULL
  UNION ALL SELECT DISTINCT 'car_body_type', car_body_type FROM vehicles WHERE car_body_type IS NOT NULL
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS position
FROM u
""")

