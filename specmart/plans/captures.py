"""Capture history: changed figures, late captures and the market month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specmart.functions.numeric import parse_number
from specmart.operators.catalogue import KEYS, with_keys
from specmart.operators.rank import with_neighbours
from specmart.plans.common import load_vehicles, with_vehicles
from specmart.schema import BATTERY, CHARGING, EFFICIENCY, FEED_COLUMNS, RANGE, SPEED, WHITESPACE_CLASS
from specmart.session import materialize
from specmart.sources.feed import FEED_TYPED, read_table, spread

DAY_MICROS = 86_400_000_000


def utc_day(timestamp: str) -> Column:
    """The UTC calendar date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(DAY_MICROS)).cast("int"))


def recapture_changes_of(sheets: DataFrame) -> DataFrame:
    """Captures whose range or charging figure differs from the capture before.

    Captures of one sheet are equal in every text but these two, so vehicles that share
    brand and model names are not mixed.  A digest of those texts stands for them, which
    keeps long texts out of the shuffle.
    """
    same = [c for c in sheets.columns if c not in (*FEED_TYPED, RANGE, CHARGING)]
    captures = sheets.select(
        F.sha2(F.to_json(F.struct(*same)), 256).alias("sheet"),
        "scraped_at", "row_id", "brand", "model", parse_number(RANGE).alias(RANGE), parse_number(CHARGING).alias(CHARGING),
    )
    ordered = with_neighbours(captures, ["sheet", "scraped_at", "row_id"]).where("before.sheet = sheet")
    return ordered.where(
        ~F.col(f"before.{RANGE}").eqNullSafe(F.col(RANGE)) | ~F.col(f"before.{CHARGING}").eqNullSafe(F.col(CHARGING))
    ).select(
        "row_id",
        "brand",
        "model",
        F.col(f"before.{RANGE}").alias("old_range_km"),
        F.col(RANGE).alias("new_range_km"),
        F.col(f"before.{CHARGING}").alias("old_charging_kw"),
        F.col(CHARGING).alias("new_charging_kw"),
        F.col("before.scraped_at").alias("old_scraped_at"),
        F.col("scraped_at").alias("new_scraped_at"),
    )


def recapture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-captured sheets whose range or charging changed, with old and new values."""
    return recapture_changes_of(spread(read_table(spark, data_dir, "spec_sheets")))


RECAPTURE_CHANGES_SQL = with_vehicles(
    """, c AS (SELECT s.row_id, s.brand, s.model, v.range_km AS new_range_km, v.fast_charging_power_kw_dc AS new_charging_kw,
       s.scraped_at AS new_scraped_at, lag(s.row_id) OVER o AS old_id, lag(v.range_km) OVER o AS old_range_km,
       lag(v.fast_charging_power_kw_dc) OVER o AS old_charging_kw, lag(s.scraped_at) OVER o AS old_scraped_at
FROM spec_sheets s JOIN vehicles v USING (row_id) WINDOW o AS (PARTITION BY """
    + ", ".join(f's."{c}"' for c in FEED_COLUMNS if c not in (*FEED_TYPED, RANGE, CHARGING))
    + """ ORDER BY s.scraped_at, s.row_id))
SELECT row_id, brand, model, old_range_km, new_range_km, old_charging_kw, new_charging_kw, old_scraped_at, new_scraped_at
FROM c WHERE old_id IS NOT NULL
  AND (old_range_km IS DISTINCT FROM new_range_km OR old_charging_kw IS DISTINCT FROM new_charging_kw)"""
)


def late_captures_of(sheets: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per day of capture: sheets, those captured well before both neighbours in the feed, the latest of them."""
    near = with_neighbours(sheets.select("row_id", "scraped_at"), ["row_id"])
    lateness = F.unix_micros(F.least("before.scraped_at", "after.scraped_at")) - F.unix_micros("scraped_at")
    late = F.when(lateness > late_after_hours * DAY_MICROS / 24, lateness)
    return near.groupBy(utc_day("scraped_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sheets"),
        F.count(late).alias("n_late"),
        (F.max(late) / F.lit(float(DAY_MICROS))).alias("max_late_days"),
    )


def late_capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sheets of each capture day entered the feed over a day late."""
    return late_captures_of(read_table(spark, data_dir, "spec_sheets"))


LATE_CAPTURE_REPORT_SQL = """
WITH n AS (SELECT scraped_at, least(lag(scraped_at) OVER o, lead(scraped_at) OVER o) AS near
           FROM spec_sheets WINDOW o AS (ORDER BY row_id)),
l AS (SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day, epoch_us(near) - epoch_us(scraped_at) AS late FROM n)
SELECT day, count(*) AS n_sheets, count_if(late > 86400000000) AS n_late,
       max(CASE WHEN late > 86400000000 THEN late END) / 86400000000.0 AS max_late_days FROM l GROUP BY day
"""

TREND_MEANS = {
    "avg_range_km": RANGE,
    "avg_battery_kwh": BATTERY,
    "avg_charging_kw": CHARGING,
    "avg_top_speed_kmh": SPEED,
    "avg_efficiency_wh_per_km": EFFICIENCY,
}


def market_trend_of(vehicles: DataFrame) -> DataFrame:
    """Market figures over the sheets current at each month's end.

    Each model's newest sheet of a month stays current until the month of its next one.
    Sheets are reduced to one per model and month before they are spread over the months
    they hold for, so the work grows with models, not with captures.
    """
    month = F.trunc(utc_day("scraped_at"), "month")
    figures = F.struct(*TREND_MEANS.values())
    newest = with_keys(vehicles).groupBy(*KEYS, month.alias("since")).agg(
        F.max_by(figures, F.struct("scraped_at", "row_id")).alias("sheet")
    )
    newest = materialize(newest, "monthly-sheets")
    last = newest.agg(F.max("since")).scalar()
    step = F.expr("INTERVAL 1 MONTH")
    following = F.lead("since").over(Window.partitionBy(*KEYS).orderBy("since"))
    until = F.coalesce(F.add_months(following, -1), last)
    current = newest.withColumn("until", until).select("sheet.*", F.explode(F.sequence("since", "until", step)).alias("month"))
    means = current.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_models"), *[F.avg(c).alias(name) for name, c in TREND_MEANS.items()]
    )
    brands = newest.groupBy("brand_key").agg(F.min("since").alias("since")).withColumn("until", last)
    known = brands.select(F.explode(F.sequence("since", "until", step)).alias("month")).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_brands")
    )
    return means.join(known, "month").select("month", "n_models", "n_brands", *TREND_MEANS)


def market_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether batteries, charging and range grow: the market at the end of each month."""
    return market_trend_of(load_vehicles(spark, data_dir))


MARKET_TREND_MONTHLY_SQL = with_vehicles(
    """, k AS (SELECT lower(regexp_replace(brand, '^{ws}+|{ws}+$', '', 'g')) AS brand_key,
         lower(regexp_replace(model, '^{ws}+|{ws}+$', '', 'g')) AS model_key, timezone('UTC', scraped_at) AS utc, *
       FROM vehicles WHERE brand IS NOT NULL AND model IS NOT NULL),
m AS (SELECT unnest(generate_series(date_trunc('month', min(utc)), date_trunc('month', max(utc)), INTERVAL 1 MONTH)) AS month FROM k),
c AS (SELECT month, k.* FROM m JOIN k ON utc < month + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY month, brand_key, model_key ORDER BY utc DESC, row_id DESC) = 1)
SELECT CAST(month AS DATE) AS month, count(*) AS n_models, count(DISTINCT brand_key) AS n_brands,
       avg(range_km) AS avg_range_km, avg(battery_capacity_kWh) AS avg_battery_kwh,
       avg(fast_charging_power_kw_dc) AS avg_charging_kw, avg(top_speed_kmh) AS avg_top_speed_kmh,
       avg(efficiency_wh_per_km) AS avg_efficiency_wh_per_km FROM c GROUP BY month
""".replace("{ws}", WHITESPACE_CLASS)
)
