"""Dashboard refresh jobs: every panel's numbers in one long table.

A refresh computes what the catalogue's dashboards show, as rows
``(section, item, key, metric, value)``: ``section`` is the tab or page,
``item`` the chart or indicator, ``key`` the group (brand, segment, bin,
cluster, rank) where there is one.  The vehicles (and, for the sidebar, the
globally filtered vehicles) are materialized once and shared by all panels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.operators import aggregate as agg
from specmart.operators import distribution as dist
from specmart.operators import ml
from specmart.operators import rank
from specmart.plans import explore, feed, market
from specmart.plans.charts import cell_start
from specmart.plans.common import load_vehicles
from specmart.plans.exports import export_filtered_to
from specmart.schema import ACCELERATION, BATTERY, CHARGING, CLUSTER_FEATURES, EFFICIENCY, RANGE, SPEED, TORQUE
from specmart.session import materialize, run_folder
from specmart.sources.feed import read_range_requests


def long_rows(df: DataFrame, section: str, item: str, key: Column | None, metrics: dict[str, str]) -> DataFrame:
    """Rows ``(section, item, key, metric, value)`` from named numeric columns."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in metrics.items()])
    return df.select(
        F.lit(section).alias("section"),
        F.lit(item).alias("item"),
        (key if key is not None else F.lit(None)).cast("string").alias("key"),
        F.inline(pairs),
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _kpis(v: DataFrame) -> DataFrame:
    return v.agg(
        agg.count_all().alias("n_models"),
        F.count_distinct("brand").alias("n_brands"),
        F.avg(RANGE).alias("avg_range_km"),
        F.avg(BATTERY).alias("avg_battery_kwh"),
        F.avg(SPEED).alias("avg_top_speed_kmh"),
        F.avg(ACCELERATION).alias("avg_acceleration_s"),
        F.avg(EFFICIENCY).alias("avg_efficiency_wh_per_km"),
    )


def _same(cols: list[str]) -> dict[str, str]:
    return {c: c for c in cols}


def point_density(df: DataFrame, x: str, y: str, widths: dict[str, float]) -> DataFrame:
    """Points of a scatter chart as counts per cell of the given widths."""
    cells = [cell_start(c, widths[c]).alias(f"{c}_from") for c in (x, y)]
    return df.dropna(subset=[x, y]).groupBy(*cells).agg(agg.count_all().alias("n"))


# Scatter charts of the sidebar dashboard, and the cell width of each axis.
SCATTER_CHARTS = [("overview", RANGE, SPEED), ("performance", ACCELERATION, SPEED), ("battery", BATTERY, RANGE)]
CELL_WIDTHS = {RANGE: 25.0, SPEED: 10.0, ACCELERATION: 0.5, BATTERY: 5.0}


# --- sidebar dashboard ----------------------------------------------------------


def sidebar_refresh_of(
    v: DataFrame,
    brands: list[str] | None = None,
    segments: list[str] | None = None,
    range_bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Eight tabs over one global filter (strict brand and segment lists, range)."""
    stage = materialize(explore.sidebar_stage_one(v, brands, segments, range_bounds))
    parts = []
    kp = _kpis(stage)
    parts.append(long_rows(kp, "overview", "indicators", None, _same(["n_models", "n_brands", "avg_range_km", "avg_battery_kwh", "avg_top_speed_kmh"])))
    for column, item in (("segment_category", "segment_share"), ("brand", "brand_share")):
        shares = agg.category_share(stage, [column])
        parts.append(long_rows(shares, "overview", item, F.col("value"), {"n": "n", "pct": "pct"}))
    for section, x, y in SCATTER_CHARTS:
        cells = point_density(stage, x, y, CELL_WIDTHS)
        parts.append(long_rows(cells, section, f"{x}|{y}", F.concat_ws("|", f"{x}_from", f"{y}_from"), {"n": "n"}))
    scatter = stage.groupBy("brand").agg(agg.count_all().alias("n_points"))
    parts.append(long_rows(scatter, "overview", "range_speed_points", F.col("brand"), {"n_points": "n_points"}))
    bs = market.brand_stats_of(stage)
    parts.append(long_rows(bs, "brands", "brand_stats", F.col("brand"), _same(["avg_range_km", "n_range", "avg_battery_kwh", "avg_top_speed_kmh", "avg_efficiency_wh_per_km"])))
    perf = stage.agg(
        F.avg(ACCELERATION).alias("avg_acceleration_s"),
        F.avg(TORQUE).alias("avg_torque_nm"),
        F.avg("power_to_weight_ratio").alias("avg_power_to_weight_ratio"),
    )
    parts.append(long_rows(perf, "performance", "indicators", None, _same(["avg_acceleration_s", "avg_torque_nm", "avg_power_to_weight_ratio"])))
    parts.append(long_rows(dist.nice_histogram(stage, {ACCELERATION: 20}), "performance", "acceleration_histogram", F.col("bin_start"), {"n": "n"}))
    batt = stage.agg(F.max(BATTERY).alias("max_battery_kwh"), F.max(RANGE).alias("max_range_km"), F.avg("range_per_kwh").alias("avg_range_per_kwh"))
    parts.append(long_rows(batt, "battery", "indicators", None, _same(["max_battery_kwh", "max_range_km", "avg_range_per_kwh"])))
    parts.append(long_rows(dist.nice_histogram(stage, {BATTERY: 30}), "battery", "battery_histogram", F.col("bin_start"), {"n": "n"}))
    hz = dist.box_stats(stage.select("segment_category", "range_per_kwh"), "segment_category", "range_per_kwh", "hazen")
    parts.append(long_rows(hz, "battery", "range_per_kwh_box", F.col("segment_category"), _same(["q1", "median", "q3", "lower_whisker", "upper_whisker"])))
    ch = stage.agg(
        F.avg(CHARGING).alias("avg_charging_kw"),
        F.max(CHARGING).alias("max_charging_kw"),
        F.count_if(F.col(CHARGING) > 100).alias("n_over_100_kw"),
    )
    parts.append(long_rows(ch, "charging", "indicators", None, _same(["avg_charging_kw", "max_charging_kw", "n_over_100_kw"])))
    parts.append(long_rows(dist.nice_histogram(stage, {CHARGING: 20}), "charging", "charging_histogram", F.col("bin_start"), {"n": "n"}))
    power = dist.box_stats(stage.select("brand", CHARGING), "brand", CHARGING, "hazen")
    parts.append(long_rows(power, "charging", "power_box", F.col("brand"), _same(["q1", "median", "q3", "lower_whisker", "upper_whisker"])))
    ss = agg.grouped_stats(
        stage,
        "segment_category",
        [("avg_range_km", "avg", RANGE), ("n_range", "count", RANGE), ("avg_battery_kwh", "avg", BATTERY),
         ("avg_top_speed_kmh", "avg", SPEED), ("avg_charging_kw", "avg", CHARGING)],
        digits=2,
    )
    parts.append(long_rows(ss, "segments", "segment_stats", F.col("segment_category"), _same(["avg_range_km", "n_range", "avg_battery_kwh", "avg_top_speed_kmh", "avg_charging_kw"])))
    corr = dist.corr_matrix(stage, [BATTERY, RANGE, SPEED, EFFICIENCY, "range_per_kwh"])
    parts.append(long_rows(corr, "trends", "correlations", F.concat_ws("|", "col_x", "col_y"), {"r": "r", "n_pairs": "n_pairs"}))
    stage_two = explore.sidebar_stage_two(stage)
    parts.append(long_rows(stage_two.agg(agg.count_all().alias("n_matches")), "explorer", "matches", None, {"n_matches": "n_matches"}))
    top = stage_two.where(F.col("position") <= 20)
    parts.append(long_rows(top, "explorer", "longest_range_rows", F.col("row_id"), {"position": "position", "range_km": RANGE}))
    return union_all(parts)


def sidebar_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sidebar dashboard: one global filter, eight tabs of numbers."""
    return sidebar_refresh_of(load_vehicles(spark, data_dir))


# --- classic dashboard -----------------------------------------------------------


def classic_pages_of(v: DataFrame, export_dir: str) -> DataFrame:
    """The eight pages of the classic dashboard, and the explorer's export."""
    v = materialize(v)
    parts = []
    kp = _kpis(v)
    parts.append(long_rows(kp, "overview", "indicators", None, _same(["n_models", "n_brands", "avg_range_km", "avg_battery_kwh", "avg_top_speed_kmh"])))
    recs = feed.record_holders_of(v)
    parts.append(long_rows(recs, "overview", "records", F.concat_ws(":", "record", F.col("row_id").cast("string")), {"value": "value"}))
    first = explore.overview_stage(v, None, None, 0.0)
    parts.append(long_rows(first.groupBy("segment_category").agg(agg.count_all().alias("n")), "overview", "chosen_points", F.col("segment_category"), {"n": "n"}))
    fastest = rank.top_k(v, SPEED, 10, ["row_id", SPEED])
    parts.append(long_rows(fastest, "performance", "fastest", F.col("row_id"), {"rank": "rank", "value": SPEED}))
    quickest = rank.top_k(v, ACCELERATION, 10, ["row_id", ACCELERATION], ascending=True)
    parts.append(long_rows(quickest, "performance", "quickest", F.col("row_id"), {"rank": "rank", "value": ACCELERATION}))
    parts.append(long_rows(dist.corr_matrix(v, [SPEED, RANGE, ACCELERATION, BATTERY, EFFICIENCY]), "performance", "correlations", F.concat_ws("|", "col_x", "col_y"), {"r": "r"}))
    leaders = agg.group_mean_leaders(v, "brand", RANGE, 2, 15, 2)
    parts.append(long_rows(leaders, "brands", "range_leaders", F.col("brand"), {"rank": "rank", "avg_range_km": "avg_range_km", "n_models": "n_models"}))
    top_brands = agg.top_categories(v, "brand", 10)
    parts.append(long_rows(top_brands, "brands", "model_counts", F.col("brand"), {"rank": "rank", "n": "n"}))
    chosen = explore.first_brands(v).select(F.col("brand").alias("_b"))
    comp = v.join(F.broadcast(chosen), F.col("brand") == F.col("_b"), "left_semi")
    cmp_stats = agg.grouped_stats(
        comp,
        "brand",
        [("avg_range_km", "avg", RANGE), ("avg_top_speed_kmh", "avg", SPEED), ("avg_battery_kwh", "avg", BATTERY),
         ("avg_acceleration_s", "avg", ACCELERATION), ("avg_efficiency_wh_per_km", "avg", EFFICIENCY)],
        digits=1,
    )
    parts.append(long_rows(cmp_stats, "brands", "comparison", F.col("brand"), _same(["avg_range_km", "avg_top_speed_kmh", "avg_battery_kwh", "avg_acceleration_s", "avg_efficiency_wh_per_km"])))
    parts.append(long_rows(dist.nice_histogram(v, {RANGE: 30, BATTERY: 30}), "range", "histograms", F.concat_ws("|", "column_name", F.col("bin_start").cast("string")), {"n": "n"}))
    eff = rank.top_k(v, "range_per_kwh", 10, ["row_id", "range_per_kwh"])
    parts.append(long_rows(eff, "range", "most_km_per_kwh", F.col("row_id"), {"rank": "rank", "value": "range_per_kwh"}))
    top_ch = rank.top_k(v, CHARGING, 10, ["row_id", CHARGING])
    parts.append(long_rows(top_ch, "charging", "fastest_charging", F.col("row_id"), {"rank": "rank", "value": CHARGING}))
    ports = agg.category_share(v, ["fast_charge_port"])
    parts.append(long_rows(ports, "charging", "port_share", F.col("value"), {"n": "n", "pct": "pct"}))
    parts.append(long_rows(dist.nice_histogram(v, {CHARGING: 20}), "charging", "charging_histogram", F.col("bin_start"), {"n": "n"}))
    segments = agg.category_share(v, ["segment_category"])
    parts.append(long_rows(segments, "segments", "segment_share", F.col("value"), {"n": "n", "pct": "pct"}))
    perf = agg.grouped_stats(
        v,
        "segment_category",
        [("avg_top_speed_kmh", "avg", SPEED), ("avg_range_km", "avg", RANGE), ("avg_battery_kwh", "avg", BATTERY),
         ("avg_acceleration_s", "avg", ACCELERATION)],
        digits=1,
    )
    parts.append(long_rows(perf, "segments", "segment_performance", F.col("segment_category"), _same(["avg_top_speed_kmh", "avg_range_km", "avg_battery_kwh", "avg_acceleration_s"])))
    bodies = agg.top_categories(v, "car_body_type", 10)
    parts.append(long_rows(bodies, "segments", "body_types", F.col("car_body_type"), {"rank": "rank", "n": "n"}))
    trend = v.agg(
        agg.count_all().alias("n_models"),
        F.count_distinct("brand").alias("n_brands"),
        F.avg(RANGE).alias("avg_range_km"),
        F.avg(EFFICIENCY).alias("avg_efficiency_wh_per_km"),
    )
    parts.append(long_rows(trend, "trends", "market_summary", None, _same(["n_models", "n_brands", "avg_range_km", "avg_efficiency_wh_per_km"])))
    parts.append(long_rows(dist.auto_histogram(v, [RANGE, EFFICIENCY, ACCELERATION]), "trends", "histograms", F.concat_ws("|", "column_name", F.col("bin_start").cast("string")), {"n": "n"}))
    matches = explore.faceted_matches(v, None, None, None, None, None)
    parts.append(long_rows(explore.match_summary(matches), "explorer", "summary", None, _same(["n_matches", "avg_range_km", "avg_top_speed_kmh", "avg_battery_kwh", "avg_efficiency_wh_per_km"])))
    export_filtered_to(v, export_dir)
    return union_all(parts)


def classic_dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classic dashboard's eight pages and write the explorer export."""
    return classic_pages_of(load_vehicles(spark, data_dir), run_folder(spark, "classic_export"))


# --- model dashboard ---------------------------------------------------------------


def model_refresh_of(v: DataFrame, requests: DataFrame, k: int = 4, battery: float = 75.0, efficiency: float = 200.0) -> DataFrame:
    """Cluster for ``k``, profile the clusters, fit the range model, score."""
    spark = v.sparkSession
    v = materialize(v.select("row_id", *CLUSTER_FEATURES))
    assigned, model = ml.kmeans_repeatable(v, CLUSTER_FEATURES, k, 10)
    parts = []
    prof = assigned.groupBy("cluster").agg(
        agg.count_all().alias("size"), *[F.avg(f).alias(f"avg_{f}") for f in CLUSTER_FEATURES]
    )
    parts.append(long_rows(prof, "clusters", "profile", F.col("cluster"), _same(["size", *[f"avg_{f}" for f in CLUSTER_FEATURES]])))
    centroids = ml.centroid_table(spark, model)
    parts.append(long_rows(centroids, "clusters", "centroids", F.col("cluster"), _same([c for c in centroids.columns if c != "cluster"])))
    lm = ml.ols_fit(v, [BATTERY, EFFICIENCY], RANGE)
    fit = spark.createDataFrame(
        [(lm.intercept, lm.coefficients[0], lm.coefficients[1], lm.r2, float(lm.n_rows))],
        "intercept double, coef_battery double, coef_efficiency double, r2 double, n_rows double",
    )
    parts.append(long_rows(fit, "regression", "fit", None, _same(fit.columns)))
    scenario = spark.createDataFrame([(float(battery), float(efficiency))], f"{BATTERY} double, {EFFICIENCY} double")
    parts.append(long_rows(ml.predict(scenario, lm), "regression", "scenario", F.lit(f"{battery}|{efficiency}"), {"predicted_range_km": "predicted_range_km"}))
    grid = ml.predict(ml.grid_points(spark, BATTERY, (30.0, 150.0), EFFICIENCY, (100.0, 300.0), 20), lm)
    parts.append(long_rows(grid, "regression", "surface", F.concat_ws("|", F.col("i").cast("string"), F.col("j").cast("string")), {"predicted_range_km": "predicted_range_km"}))
    scored = ml.predict(requests.select("request_id", BATTERY, EFFICIENCY), lm)
    summary = scored.agg(
        agg.count_all().alias("n_requests"),
        F.count("predicted_range_km").alias("n_scored"),
        F.avg("predicted_range_km").alias("avg_predicted_range_km"),
    )
    parts.append(long_rows(summary, "regression", "requests", None, _same(["n_requests", "n_scored", "avg_predicted_range_km"])))
    return union_all(parts)


def dash_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the model dashboard: k = 4 segmentation, range model, scoring."""
    return model_refresh_of(load_vehicles(spark, data_dir), read_range_requests(spark, data_dir))
