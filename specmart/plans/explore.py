"""Explorer jobs: facet filters, threshold filters, summaries and previews.

Default choices that depend on the data (the first five brands in sort
order, the largest brands) are small DataFrames joined with a broadcast
semi-join, so a default never pulls the catalogue through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specmart.operators import aggregate as agg
from specmart.operators import filters as flt
from specmart.operators import rank
from specmart.operators.range_index import RangeIndex, build_range_index, count_in_boxes
from specmart.plans.common import load_vehicles, with_vehicles
from specmart.schema import ACCELERATION, BATTERY, CHARGING, EFFICIENCY, RANGE, SPEED, TORQUE
from specmart.session import materialize


def first_brands(v: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest distinct non-null brands in code-point order."""
    return v.where(F.col("brand").isNotNull()).select("brand").distinct().orderBy("brand").limit(n)


def largest_brands(v: DataFrame, n: int) -> DataFrame:
    """The ``n`` brands with the most rows, ties by brand."""
    return agg.top_categories(v, "brand", n).select("brand")


def _semi(v: DataFrame, chosen: DataFrame, col: str) -> DataFrame:
    # ``chosen`` holds at most a handful of values (a limit), so it is broadcast.
    keys = F.broadcast(chosen.select(F.col(col).alias("_chosen")))
    return v.join(keys, F.col(col) == F.col("_chosen"), "left_semi")


# --- filters ----------------------------------------------------------------


def filter_brand_segment_strict(
    spark: SparkSession, data_dir: str, brands: list[str] | None = None, segments: list[str] | None = None
) -> DataFrame:
    """Vehicles of chosen brands and segment categories; empty lists match nothing.

    Default brands: the five smallest in sort order; default segments: JC, B, F.
    """
    v = load_vehicles(spark, data_dir)
    segments = ["JC", "B", "F"] if segments is None else segments
    if brands is None:
        return flt.filter_in_strict(_semi(v, first_brands(v), "brand"), {"segment_category": segments})
    return flt.filter_in_strict(v, {"brand": brands, "segment_category": segments})


FILTER_BRAND_SEGMENT_STRICT_SQL = with_vehicles("""
, b AS (SELECT DISTINCT brand FROM vehicles WHERE brand IS NOT NULL ORDER BY brand LIMIT 5)
SELECT * FROM vehicles WHERE brand IN (SELECT brand FROM b) AND segment_category IN ('JC', 'B', 'F')
""")


def filter_facets_optional(
    spark: SparkSession,
    data_dir: str,
    brands: list[str] | None = None,
    segments: list[str] | None = None,
    body_types: list[str] | None = None,
) -> DataFrame:
    """Vehicles matching optional facet lists; an empty list is no filter.

    Defaults: the three largest brands, any segment, SUV or Hatchback bodies.
    """
    v = load_vehicles(spark, data_dir)
    body_types = ["SUV", "Hatchback"] if body_types is None else body_types
    rest = {"segment_category": segments or [], "car_body_type": body_types}
    if brands is None:
        return flt.filter_in_optional(_semi(v, largest_brands(v, 3), "brand"), rest)
    return flt.filter_in_optional(v, {"brand": brands, **rest})


FILTER_FACETS_OPTIONAL_SQL = with_vehicles("""
, b AS (SELECT brand FROM vehicles WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 3)
SELECT * FROM vehicles WHERE brand IN (SELECT brand FROM b) AND car_body_type IN ('SUV', 'Hatchback')
""")


def filter_range_speed_between(
    spark: SparkSession,
    data_dir: str,
    range_bounds: tuple[float, float] = (300.0, 450.0),
    speed_bounds: tuple[float, float] = (150.0, 200.0),
) -> DataFrame:
    """Vehicles whose range and top speed lie in closed intervals."""
    return flt.filter_between(load_vehicles(spark, data_dir), {RANGE: range_bounds, SPEED: speed_bounds})


FILTER_RANGE_SPEED_BETWEEN_SQL = with_vehicles("""
SELECT * FROM vehicles WHERE range_km BETWEEN 300 AND 450 AND top_speed_kmh BETWEEN 150 AND 200
""")


def filter_thresholds(
    spark: SparkSession,
    data_dir: str,
    min_range: float = 400.0,
    min_speed: float = 180.0,
    min_charging: float = 100.0,
    min_torque: float = 0.0,
    max_acceleration: float = 20.0,
) -> DataFrame:
    """Vehicles meeting floors on range, speed, charging, torque and a 0-100 ceiling."""
    return flt.filter_threshold(
        load_vehicles(spark, data_dir),
        {RANGE: min_range, SPEED: min_speed, CHARGING: min_charging, TORQUE: min_torque},
        {ACCELERATION: max_acceleration},
    )


FILTER_THRESHOLDS_SQL = with_vehicles("""
SELECT * FROM vehicles WHERE range_km >= 400 AND top_speed_kmh >= 180 AND fast_charging_power_kw_dc >= 100
  AND torque_nm >= 0 AND acceleration_0_100_s <= 20
""")


def filter_brand_ignore_case(
    spark: SparkSession, data_dir: str, brand: str | None = None, segment: str = "JC"
) -> DataFrame:
    """Vehicles of one brand ignoring case, and of one exact segment category.

    Default brand: the brand with the most rows.
    """
    v = load_vehicles(spark, data_dir)
    seg = v.where(F.col("segment_category") == F.lit(segment)).select(F.lit("segment").alias("matched_on"), "row_id")
    if brand is None:
        # One row: the largest brand's lower-cased name, joined by equality.
        target = largest_brands(v, 1).select(F.lower("brand").alias("_key"))
        by_brand = v.join(F.broadcast(target), F.lower(F.col("brand")) == F.col("_key"), "left_semi")
    else:
        by_brand = v.where(flt.equals("brand", brand, ignore_case=True))
    return by_brand.select(F.lit("brand").alias("matched_on"), "row_id").unionByName(seg)


FILTER_BRAND_IGNORE_CASE_SQL = with_vehicles("""
, b AS (SELECT lower(brand) AS k FROM vehicles WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1)
SELECT 'brand' AS matched_on, row_id FROM vehicles WHERE lower(brand) = (SELECT k FROM b)
UNION ALL
SELECT 'segment', row_id FROM vehicles WHERE segment_category = 'JC'
""")

# --- explorer views -----------------------------------------------------------

OVERVIEW_COLUMNS = ["row_id", "brand", "model", SPEED, RANGE, BATTERY, "segment_category"]


def overview_stage(
    v: DataFrame, brands: list[str] | None, segments: list[str] | None, min_range: float | None = 0.0
) -> DataFrame:
    """Strict brand and segment lists (defaults: first five brands, all segments)."""
    chosen = _semi(v, first_brands(v), "brand") if brands is None else flt.keep(v, flt.in_strict("brand", brands))
    seg = F.col("segment_category").isNotNull() if segments is None else flt.in_strict("segment_category", segments)
    pred = seg if min_range is None else seg & (F.col(RANGE) >= F.lit(float(min_range)))
    return flt.keep(chosen, pred)


def explore_overview(
    spark: SparkSession,
    data_dir: str,
    brands: list[str] | None = None,
    segments: list[str] | None = None,
    min_range: float = 0.0,
) -> DataFrame:
    """Scatter rows of chosen brands and segments at or above a range floor."""
    v = load_vehicles(spark, data_dir)
    return overview_stage(v, brands, segments, min_range).select(*OVERVIEW_COLUMNS)


EXPLORE_OVERVIEW_SQL = with_vehicles("""
, b AS (SELECT DISTINCT brand FROM vehicles WHERE brand IS NOT NULL ORDER BY brand LIMIT 5)
SELECT row_id, brand, model, top_speed_kmh, range_km, battery_capacity_kWh, segment_category FROM vehicles
WHERE brand IN (SELECT brand FROM b) AND segment_category IS NOT NULL AND range_km >= 0
""")


def sidebar_stage_one(
    v: DataFrame,
    brands: list[str] | None = None,
    segments: list[str] | None = None,
    range_bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """The sidebar's global filter: strict facets and a closed range interval.

    Without explicit bounds the interval runs from 0 to the longest range of all
    vehicles with its decimals cut off, as a slider of whole kilometres offers it.
    """
    staged = overview_stage(v, brands, segments, None)
    if range_bounds is not None:
        return flt.keep(staged, flt.between(RANGE, *range_bounds))
    longest = v.agg(F.max(RANGE).alias("longest")).select(F.col("longest") - F.col("longest") % 1).scalar()
    return flt.keep(staged, (F.col(RANGE) >= 0) & (F.col(RANGE) <= longest))


TWO_STAGE_COLUMNS = ["row_id", "brand", "model", RANGE, BATTERY, SPEED, ACCELERATION, CHARGING]


def sidebar_stage_two(
    stage_one: DataFrame,
    min_speed: float = 0.0,
    max_acceleration: float = 20.0,
    min_charging: float = 0.0,
    min_torque: float = 0.0,
) -> DataFrame:
    """Performance thresholds on the stage-one rows, ranked by range."""
    kept = flt.filter_threshold(
        stage_one,
        {SPEED: min_speed, CHARGING: min_charging, TORQUE: min_torque},
        {ACCELERATION: max_acceleration},
    ).select(*TWO_STAGE_COLUMNS)
    return rank.global_positions(kept, rank.order_desc(RANGE)).select("position", *TWO_STAGE_COLUMNS)


def explore_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sidebar explorer: facets and range, then thresholds; longest range first."""
    return sidebar_stage_two(sidebar_stage_one(load_vehicles(spark, data_dir)))


EXPLORE_TWO_STAGE_SQL = with_vehicles("""
, b AS (SELECT DISTINCT brand FROM vehicles WHERE brand IS NOT NULL ORDER BY brand LIMIT 5),
s AS (SELECT * FROM vehicles WHERE brand IN (SELECT brand FROM b) AND segment_category IS NOT NULL
        AND range_km BETWEEN 0 AND (SELECT trunc(max(range_km)) FROM vehicles)
        AND top_speed_kmh >= 0 AND acceleration_0_100_s <= 20 AND fast_charging_power_kw_dc >= 0 AND torque_nm >= 0)
SELECT row_number() OVER (ORDER BY range_km DESC, row_id) AS position, row_id, brand, model, range_km,
       battery_capacity_kWh, top_speed_kmh, acceleration_0_100_s, fast_charging_power_kw_dc
FROM s
""")

SUMMARY_MEANS = {
    "avg_range_km": RANGE,
    "avg_top_speed_kmh": SPEED,
    "avg_battery_kwh": BATTERY,
    "avg_efficiency_wh_per_km": EFFICIENCY,
}


def match_summary(matches: DataFrame) -> DataFrame:
    return matches.agg(
        agg.count_all().alias("n_matches"), *[F.avg(c).alias(a) for a, c in SUMMARY_MEANS.items()]
    )


def faceted_matches(
    v: DataFrame,
    brands: list[str] | None,
    segments: list[str] | None,
    body_types: list[str] | None,
    range_bounds: tuple[float | None, float | None] | None,
    speed_bounds: tuple[float | None, float | None] | None,
) -> DataFrame:
    """Optional facets and closed bounds (no bounds: any non-null value)."""
    pred = (
        flt.in_optional("brand", brands)
        & flt.in_optional("segment_category", segments)
        & flt.in_optional("car_body_type", body_types)
        & flt.between(RANGE, *(range_bounds or (None, None)))
        & flt.between(SPEED, *(speed_bounds or (None, None)))
    )
    return flt.keep(v, pred)


def explore_faceted(
    spark: SparkSession,
    data_dir: str,
    brands: list[str] | None = None,
    segments: list[str] | None = ("JC", "JD"),
    body_types: list[str] | None = ("SUV",),
    range_bounds: tuple[float, float] | None = None,
    speed_bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Data explorer summary: match count and mean figures."""
    v = load_vehicles(spark, data_dir)
    return match_summary(faceted_matches(v, brands, list(segments or []), list(body_types or []), range_bounds, speed_bounds))


EXPLORE_FACETED_SQL = with_vehicles("""
SELECT count(*) AS n_matches, avg(range_km) AS avg_range_km, avg(top_speed_kmh) AS avg_top_speed_kmh,
       avg(battery_capacity_kWh) AS avg_battery_kwh, avg(efficiency_wh_per_km) AS avg_efficiency_wh_per_km
FROM vehicles WHERE segment_category IN ('JC', 'JD') AND car_body_type = 'SUV'
  AND range_km IS NOT NULL AND top_speed_kmh IS NOT NULL
""")


def floor_matches(
    v: DataFrame, brands: list[str] | None, segments: list[str] | None, min_range: float, min_speed: float
) -> DataFrame:
    pred = (
        flt.in_optional("brand", brands)
        & flt.in_optional("segment_category", segments)
        & (F.col(RANGE) >= F.lit(float(min_range)))
        & (F.col(SPEED) >= F.lit(float(min_speed)))
    )
    return flt.keep(v, pred)


def explore_top(
    spark: SparkSession,
    data_dir: str,
    brands: list[str] | None = None,
    segments: list[str] | None = None,
    min_range: float = 0.0,
    min_speed: float = 0.0,
) -> DataFrame:
    """The five longest-range matches, each with the summary of all matches."""
    m = floor_matches(load_vehicles(spark, data_dir), brands, segments, min_range, min_speed)
    top = rank.top_k(m, RANGE, 5, ["row_id", "brand", "model", RANGE, SPEED, BATTERY])
    summary = m.agg(
        F.struct(
            agg.count_all().alias("n_matches"),
            F.avg(RANGE).alias("avg_range_km"),
            F.avg(BATTERY).alias("avg_battery_kwh"),
            F.avg(SPEED).alias("avg_top_speed_kmh"),
        ).alias("_s")
    )
    # The summary of all matches is one scalar subquery attached to the top rows.
    with_summary = top.withColumn("_s", summary.scalar())
    return with_summary.select(
        *top.columns, *[F.col(f"_s.{c}").alias(c) for c in ("n_matches", "avg_range_km", "avg_battery_kwh", "avg_top_speed_kmh")]
    )


EXPLORE_TOP_SQL = with_vehicles("""
, m AS (SELECT * FROM vehicles WHERE range_km >= 0 AND top_speed_kmh >= 0),
s AS (SELECT count(*) AS n_matches, avg(range_km) AS avg_range_km, avg(battery_capacity_kWh) AS avg_battery_kwh,
             avg(top_speed_kmh) AS avg_top_speed_kmh FROM m),
t AS (SELECT CAST(row_number() OVER (ORDER BY range_km DESC, row_id) AS INTEGER) AS rank, row_id, brand, model,
             range_km, top_speed_kmh, battery_capacity_kWh FROM m ORDER BY range_km DESC, row_id LIMIT 5)
SELECT t.*, s.* FROM t, s
""")


def explore_preview(
    spark: SparkSession,
    data_dir: str,
    brands: list[str] | None = None,
    segments: list[str] | None = ("JC",),
    min_range: float = 250.0,
    min_speed: float = 0.0,
    n: int = 20,
) -> DataFrame:
    """The first ``n`` matches in feed order, with the total match count."""
    m = floor_matches(load_vehicles(spark, data_dir), brands, list(segments or []), min_range, min_speed)
    first = m.select("row_id", "brand", "model", RANGE, SPEED, BATTERY).orderBy("row_id").limit(n)
    ranked = first.select(F.row_number().over(Window.orderBy("row_id")).cast("int").alias("rank"), *first.columns)
    count = m.agg(agg.count_all().alias("n_matches"))
    return ranked.withColumn("n_matches", count.scalar())


EXPLORE_PREVIEW_SQL = with_vehicles("""
, m AS (SELECT * FROM vehicles WHERE segment_category = 'JC' AND range_km >= 250 AND top_speed_kmh >= 0),
t AS (SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS rank, row_id, brand, model, range_km,
             top_speed_kmh, battery_capacity_kWh FROM m ORDER BY row_id LIMIT 20)
SELECT t.*, (SELECT count(*) FROM m) AS n_matches FROM t
""")


# --- saved explorer requests ---------------------------------------------------

REQUEST_BOUNDS = [
    ("min_range_km", RANGE, ">="),
    ("max_range_km", RANGE, "<="),
    ("min_speed_kmh", SPEED, ">="),
    ("max_speed_kmh", SPEED, "<="),
    ("max_acceleration_s", ACCELERATION, "<="),
    ("min_charging_kw", CHARGING, ">="),
    ("min_torque_nm", TORQUE, ">="),
]
REQUEST_LISTS = [("brands", "brand"), ("segments", "segment_category"), ("body_types", "car_body_type")]
FILTERS = [lst for lst, _ in REQUEST_LISTS] + [bound for bound, _, _ in REQUEST_BOUNDS]


def index_vehicles(vehicles: DataFrame, measures: list[str]) -> RangeIndex:
    """The vehicles, ready to answer any number of explorer requests with means of ``measures``."""
    axes = list(dict.fromkeys(column for _, column, _ in REQUEST_BOUNDS))
    return build_range_index(vehicles, "brand", axes, ["segment_category", "car_body_type"], measures)


def _as_boxes(requests: DataFrame, axes: list[str]) -> DataFrame:
    """Requests as the index takes them: bounds per axis, and lists that are null when not set."""
    ends = {(column, op): F.col(bound).cast("double") for bound, column, op in REQUEST_BOUNDS}
    none = F.lit(None).cast("double")
    low = [ends.get((a, ">="), none) for a in axes]
    high = [ends.get((a, "<="), none) for a in axes]
    brands, *others = [F.when(F.size(lst) > 0, F.col(lst)) for lst, _ in REQUEST_LISTS]
    return requests.select(
        "request",
        F.array(*[F.coalesce(c, F.lit(float("-inf"))) for c in low]).alias("lows"),
        F.array(*[F.coalesce(c, F.lit(float("inf"))) for c in high]).alias("highs"),
        F.array(*[x.isNotNull() | y.isNotNull() for x, y in zip(low, high)]).alias("bounded"),
        F.array(*others).alias("chosen"),
        brands.alias("keys"),
    )


def answer_explorer_requests(index: RangeIndex, requests: DataFrame, ids: list[str]) -> DataFrame:
    """Match count and the index's mean figures of every saved explorer request, in one job.

    ``ids`` are the columns that tell requests apart.  No request meets all vehicles that
    match it: the index adds up whole blocks and reads only those on the request's border.
    """
    asked = requests.withColumn("request", F.concat_ws(" ", *[F.col(c).cast("string") for c in ids]))
    found = count_in_boxes(index, _as_boxes(asked, index.axes))
    return asked.select(*ids, "request").join(found, "request", "left").select(
        *ids, F.coalesce("n", F.lit(0)).cast("long").alias("n_matches"), *[F.col(c).alias(a) for a, c in SUMMARY_MEANS.items() if c in index.measures]
    )


def explorer_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every saved explorer request: match count and mean figures."""
    from specmart.sources.feed import read_explorer_requests

    requests = read_explorer_requests(spark, data_dir)
    index = index_vehicles(load_vehicles(spark, data_dir), list(SUMMARY_MEANS.values()))
    return answer_explorer_requests(index, requests, ["request_id"])


EXPLORER_REQUESTS_BATCH_SQL = with_vehicles("""
, r AS (SELECT * FROM explorer_requests),
m AS (
  SELECT r.request_id, v.range_km, v.top_speed_kmh, v.battery_capacity_kWh, v.efficiency_wh_per_km
  FROM r JOIN vehicles v ON
    (r.brands IS NULL OR len(r.brands) = 0 OR coalesce(list_contains(r.brands, v.brand), false))
    AND (r.segments IS NULL OR len(r.segments) = 0 OR coalesce(list_contains(r.segments, v.segment_category), false))
    AND (r.body_types IS NULL OR len(r.body_types) = 0 OR coalesce(list_contains(r.body_types, v.car_body_type), false))
    AND (r.min_range_km IS NULL OR v.range_km >= r.min_range_km)
    AND (r.max_range_km IS NULL OR v.range_km <= r.max_range_km)
    AND (r.min_speed_kmh IS NULL OR v.top_speed_kmh >= r.min_speed_kmh)
    AND (r.max_speed_kmh IS NULL OR v.top_speed_kmh <= r.max_speed_kmh)
    AND (r.max_acceleration_s IS NULL OR v.acceleration_0_100_s <= r.max_acceleration_s)
    AND (r.min_charging_kw IS NULL OR v.fast_charging_power_kw_dc >= r.min_charging_kw)
    AND (r.min_torque_nm IS NULL OR v.torque_nm >= r.min_torque_nm)
)
SELECT r.request_id, count(m.request_id) AS n_matches, avg(m.range_km) AS avg_range_km,
       avg(m.top_speed_kmh) AS avg_top_speed_kmh, avg(m.battery_capacity_kWh) AS avg_battery_kwh,
       avg(m.efficiency_wh_per_km) AS avg_efficiency_wh_per_km
FROM r LEFT JOIN m USING (request_id) GROUP BY r.request_id
""")


def dead_ends_of(vehicles: DataFrame, requests: DataFrame) -> DataFrame:
    """For requests without a match: the matches that leaving out each set filter brings.

    Every such request is asked again once per filter it sets, without that filter, and
    the same index answers both times.  Only counts are asked for, so it keeps no figures.
    """
    index = index_vehicles(vehicles, measures=[])
    answers = answer_explorer_requests(index, requests, ["request_id"])
    dead = requests.join(answers.where("n_matches = 0").select("request_id"), "request_id", "left_semi")
    lists, types = {lst for lst, _ in REQUEST_LISTS}, dict(requests.dtypes)
    again = [
        F.struct(
            (F.coalesce(F.size(f) > 0, F.lit(False)) if f in lists else F.col(f).isNotNull()).alias("is_set"),
            F.lit(f).alias("filter"),
            *[(F.lit(None).cast(types[c]) if c == f else F.col(c)).alias(c) for c in FILTERS],
        )
        for f in FILTERS
    ]
    asked = materialize(dead.select("request_id", F.inline(F.array(*again))).where("is_set"), "relaxed-requests")
    relaxed = answer_explorer_requests(index, asked, ["request_id", "filter"])
    return relaxed.select("request_id", "filter", F.col("n_matches").alias("n_matches_without"))


def explorer_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved explorer requests that match nothing, and which single filter to blame."""
    from specmart.sources.feed import read_explorer_requests

    return dead_ends_of(load_vehicles(spark, data_dir), read_explorer_requests(spark, data_dir))


def _dead_ends_sql() -> str:
    fails = {
        lst: f"(len(r.{lst}) > 0 AND NOT coalesce(list_contains(r.{lst}, v.{col}), false))" for lst, col in REQUEST_LISTS
    }
    fails |= {b: f"(r.{b} IS NOT NULL AND NOT coalesce(v.{col} {op} r.{b}, false))" for b, col, op in REQUEST_BOUNDS}
    flags = ", ".join(f"CAST(coalesce({test}, false) AS INTEGER) AS {f}" for f, test in fails.items())
    total = " + ".join(fails)
    counts = ", ".join(f"count_if({total} = p.{f}) AS {f}" for f in fails)
    is_set = {f: f"len(r.{f}) > 0" if f in dict(REQUEST_LISTS) else f"r.{f} IS NOT NULL" for f in fails}
    rows = " UNION ALL ".join(
        f"SELECT c.request_id, '{f}' AS filter, c.{f} AS n_matches_without FROM c JOIN explorer_requests r "
        f"USING (request_id) WHERE c.n = 0 AND {is_set[f]}"
        for f in fails
    )
    return with_vehicles(
        f", p AS (SELECT r.request_id, {flags} FROM explorer_requests r, vehicles v), "
        f"c AS (SELECT request_id, count_if({total} = 0) AS n, {counts} FROM p GROUP BY request_id) {rows}"
    )


EXPLORER_DEAD_ENDS_SQL = _dead_ends_sql()


def explorer_request_hot_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each brand is chosen in saved explorer requests, against the catalogue.

    Per brand as typed in the requests (exact text, a request counted once
    even if it repeats the brand): the requests choosing it and their share
    of requests that choose any brand, beside the brand's vehicles in the
    catalogue (exact match, 0 when none) and their share of all vehicles.
    """
    from specmart.sources.feed import read_explorer_requests

    req = read_explorer_requests(spark, data_dir)
    chosen = req.select("request_id", F.explode(F.array_distinct("brands")).alias("brand")).where(
        F.col("brand").isNotNull()
    )
    n_req = req.where(F.coalesce(F.size("brands") > 0, F.lit(False))).agg(agg.count_all().alias("n"))
    picks = chosen.groupBy("brand").agg(F.count_distinct("request_id").alias("n_requests"))
    v = load_vehicles(spark, data_dir)
    fleet = v.where(F.col("brand").isNotNull()).groupBy("brand").agg(agg.count_all().alias("n_vehicles"))
    n_all = v.agg(agg.count_all().alias("n"))
    return picks.join(fleet, "brand", "left").select(
        "brand",
        "n_requests",
        (F.col("n_requests") * 100.0 / n_req.scalar()).alias("request_pct"),
        F.coalesce(F.col("n_vehicles"), F.lit(0)).alias("n_vehicles"),
        (F.coalesce(F.col("n_vehicles"), F.lit(0)) * 100.0 / n_all.scalar()).alias("catalogue_pct"),
    )


EXPLORER_REQUEST_HOT_BRANDS_SQL = with_vehicles("""
, c AS (SELECT DISTINCT request_id, unnest(brands) AS brand FROM explorer_requests),
p AS (SELECT brand, count(DISTINCT request_id) AS n_requests FROM c WHERE brand IS NOT NULL GROUP BY brand),
nr AS (SELECT count(*) AS n FROM explorer_requests WHERE coalesce(len(brands) > 0, false)),
f AS (SELECT brand, count(*) AS n_vehicles FROM vehicles WHERE brand IS NOT NULL GROUP BY brand)
SELECT p.brand, p.n_requests, p.n_requests * 100.0 / (SELECT n FROM nr) AS request_pct,
       coalesce(f.n_vehicles, 0) AS n_vehicles,
       coalesce(f.n_vehicles, 0) * 100.0 / (SELECT count(*) FROM vehicles) AS catalogue_pct
FROM p LEFT JOIN f USING (brand)
""")
