"""Feed jobs: scanning, cleaning, validation, labels, previews and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specmart.functions.numeric import format_fixed
from specmart.operators import prepare as prep
from specmart.operators import rank
from specmart.plans.common import VEHICLES_CTE, load_vehicles, with_vehicles
from specmart.schema import (
    ACCELERATION,
    BATTERY,
    CHARGING,
    EFFICIENCY,
    FEED_COLUMNS,
    FIGURE_COLUMNS,
    NA_TOKENS,
    RANGE,
    SPEED,
)
from specmart.sources.feed import read_spec_sheets


def spec_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with every field as text and missing tokens as null."""
    return read_spec_sheets(spark, data_dir)


def _na_sql(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return f'CASE WHEN "{c}" IN ({tokens}) THEN NULL ELSE "{c}" END AS "{c}"'


SPEC_SHEET_SCAN_SQL = "SELECT " + ", ".join(
    f'"{c}"' if c in ("row_id", "scraped_at") else _na_sql(c) for c in FEED_COLUMNS
) + " FROM spec_sheets"


def prepare_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned vehicles table: figures as numbers plus derived columns."""
    return load_vehicles(spark, data_dir)


PREPARE_VEHICLES_SQL = "WITH " + VEHICLES_CTE + "SELECT * FROM vehicles"


def numeric_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per figure column: rows, missing, unparsable and parsed values."""
    return prep.numeric_parse_failures(read_spec_sheets(spark, data_dir))


NUMERIC_PARSE_FAILURES_SQL = (
    "WITH raw AS (" + SPEC_SHEET_SCAN_SQL + "), " + VEHICLES_CTE.replace("FROM spec_sheets", "FROM raw")
    + "SELECT column_name, n_rows, n_missing, n_rows - n_missing - n_parsed AS n_unparsable, n_parsed FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT count(*) FROM raw) AS n_rows, "
        f"(SELECT count(*) FROM raw WHERE \"{c}\" IS NULL) AS n_missing, "
        f"(SELECT count(\"{c}\") FROM vehicles) AS n_parsed"
        for c in FIGURE_COLUMNS
    )
    + ")"
)


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column (after the token rule), non-zero only."""
    return prep.null_counts(read_spec_sheets(spark, data_dir))


RAW_NULL_COUNTS_SQL = (
    "WITH raw AS (" + SPEC_SHEET_SCAN_SQL + ") SELECT column_name, n_null FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) - count(\"{c}\") AS n_null FROM raw" for c in FEED_COLUMNS
    )
    + ") WHERE n_null > 0"
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and each raw column's name, position and type."""
    return prep.table_profile(read_spec_sheets(spark, data_dir))


def vehicle_labels_of(v: DataFrame) -> DataFrame:
    short = F.when(
        F.col("brand").isNotNull() & F.col("model").isNotNull(), F.concat_ws(" ", "brand", "model")
    )
    long = F.concat(
        short,
        F.lit(": "),
        format_fixed(RANGE, 0),
        F.lit(" km range, "),
        format_fixed(SPEED, 0),
        F.lit(" km/h top speed, "),
        format_fixed(BATTERY, 1),
        F.lit(" kWh battery, "),
        format_fixed(EFFICIENCY, 0),
        F.lit(" Wh/km efficiency"),
    )
    return v.select("row_id", short.alias("short_label"), long.alias("long_label"))


def vehicle_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short (brand model) and long (with key figures) labels per vehicle."""
    return vehicle_labels_of(load_vehicles(spark, data_dir))


VEHICLE_LABELS_SQL = with_vehicles("""
SELECT row_id, brand || ' ' || model AS short_label,
       brand || ' ' || model || ': ' || printf('%.0f', range_km) || ' km range, '
       || printf('%.0f', top_speed_kmh) || ' km/h top speed, '
       || printf('%.1f', battery_capacity_kWh) || ' kWh battery, '
       || printf('%.0f', efficiency_wh_per_km) || ' Wh/km efficiency' AS long_label
FROM vehicles
""")


def scatter_point_series(
    spark: SparkSession,
    data_dir: str,
    x: str = RANGE,
    y: str = SPEED,
    color: str = "brand",
    size: str = BATTERY,
) -> DataFrame:
    """Per vehicle: the chosen axes, colour and size, unaggregated."""
    return load_vehicles(spark, data_dir).select(
        "row_id",
        F.col(x).alias("x"),
        F.col(y).alias("y"),
        F.col(color).cast("string").alias("color"),
        F.col(size).alias("size"),
    )


SCATTER_POINT_SERIES_SQL = with_vehicles("""
SELECT row_id, range_km AS x, top_speed_kmh AS y, brand AS color, battery_capacity_kWh AS size FROM vehicles
""")


def head_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` vehicles in feed order."""
    return rank.head_rows(
        load_vehicles(spark, data_dir), n, ["row_id", "brand", "model", RANGE, SPEED, BATTERY]
    )


HEAD_ROWS_SQL = with_vehicles("""
SELECT row_id, brand, model, range_km, top_speed_kmh, battery_capacity_kWh FROM vehicles ORDER BY row_id LIMIT 20
""")


def sort_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle by range, longest first, nulls last, with its position."""
    v = load_vehicles(spark, data_dir).select("row_id", RANGE)
    placed = rank.global_positions(v, rank.order_desc(RANGE))
    return placed.select("position", "row_id", RANGE)


SORT_BY_RANGE_SQL = with_vehicles("""
SELECT row_number() OVER (ORDER BY range_km DESC NULLS LAST, row_id) AS position, row_id, range_km FROM vehicles
""")

TOP_K_PRESETS = [(SPEED, 10), ("range_per_kwh", 10), (CHARGING, 10), (RANGE, 5)]


def top_k_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest vehicles by speed, km per kWh and charging (10 each), range (5)."""
    figures = [
        F.struct(F.lit(metric).alias("metric"), F.lit(k).alias("k"), F.col(metric).alias("value"))
        for metric, k in TOP_K_PRESETS
    ]
    long = load_vehicles(spark, data_dir).select("row_id", "brand", "model", F.inline(F.array(*figures)))
    order = Window.partitionBy("metric").orderBy(F.desc_nulls_last("value"), "row_id")
    # The fixed bound lets every task drop all but its first rows before the shuffle.
    most = max(k for _, k in TOP_K_PRESETS)
    top = long.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return top.where("rank <= k").select("metric", "rank", "row_id", "brand", "model", "value")


TOP_K_MODELS_SQL = with_vehicles(
    ", r AS ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS metric, row_number() OVER (ORDER BY \"{m}\" DESC NULLS LAST, row_id) AS rank, "
        f"row_id, brand, model, \"{m}\" AS value, {k} AS k FROM vehicles"
        for m, k in TOP_K_PRESETS
    )
    + ") SELECT metric, CAST(rank AS INTEGER) AS rank, row_id, brand, model, value FROM r WHERE rank <= k"
)


def quickest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vehicles with the shortest 0-100 time."""
    return rank.top_k(
        load_vehicles(spark, data_dir), ACCELERATION, 10, ["row_id", "brand", "model", ACCELERATION], ascending=True
    )


QUICKEST_MODELS_SQL = with_vehicles("""
SELECT CAST(row_number() OVER (ORDER BY acceleration_0_100_s ASC NULLS LAST, row_id) AS INTEGER) AS rank,
       row_id, brand, model, acceleration_0_100_s
FROM vehicles ORDER BY acceleration_0_100_s ASC NULLS LAST, row_id LIMIT 10
""")

RECORD_SPECS = [
    ("max_range_km", "max", RANGE),
    ("max_top_speed_kmh", "max", SPEED),
    ("max_battery_capacity_kWh", "max", BATTERY),
    ("max_efficiency_wh_per_km", "max", EFFICIENCY),
    ("max_fast_charging_power_kw_dc", "max", CHARGING),
    ("min_acceleration_0_100_s", "min", ACCELERATION),
    ("min_range_km", "min", RANGE),
    ("min_battery_capacity_kWh", "min", BATTERY),
    ("min_efficiency_wh_per_km", "min", EFFICIENCY),
]


def record_holders_of(v: DataFrame, figures: list[str] = ()) -> DataFrame:
    """The holder of each record, with further ``figures`` of that vehicle."""
    return rank.extreme_rows(v, RECORD_SPECS, ["row_id", "brand", "model", *figures])


def record_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first vehicle holding each record (max or min of a figure)."""
    return record_holders_of(load_vehicles(spark, data_dir))


RECORD_HOLDERS_SQL = with_vehicles(
    ", names AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{n}')" for n, _, _ in RECORD_SPECS)
    + ") t(record)), r AS ("
    + " UNION ALL ".join(
        f"(SELECT '{n}' AS record, row_id, brand, model, \"{c}\" AS value FROM vehicles "
        f"WHERE \"{c}\" IS NOT NULL ORDER BY \"{c}\" {'DESC' if k == 'max' else 'ASC'}, row_id LIMIT 1)"
        for n, k, c in RECORD_SPECS
    )
    + ") SELECT names.record, r.row_id, r.brand, r.model, r.value FROM names LEFT JOIN r USING (record)"
)
