"""Operators on a ten-row table with known answers (pandas-style semantics)."""

from __future__ import annotations

from compare import canon

import math

import pytest
from pyspark.sql import functions as F

from edge_rows import EDGE_CSV
from specmart.operators import aggregate as agg
from specmart.operators import distribution as dist
from specmart.operators import filters as flt
from specmart.operators import ml
from specmart.operators import prepare as prep
from specmart.operators import rank
from specmart.plans import feed as feed_plans
from specmart.plans import market
from specmart.sources.feed import spec_sheet_scan


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "edge.csv"
    path.write_text(EDGE_CSV)
    return spec_sheet_scan(spark, str(path), fmt="csv").cache()


@pytest.fixture(scope="module")
def vehicles(raw):
    return prep.prepare_vehicles(raw).cache()


def by_id(df, col):
    return {r["row_id"]: r[col] for r in df.select("row_id", col).collect()}


def test_csv_scan_keeps_quotes_and_nulls_tokens(raw):
    rows = by_id(raw, "model")
    assert rows[1] == 'Tour "L", 4x4'
    assert by_id(raw, "number_of_cells")[4] is None
    assert by_id(raw, "segment")[1] == " JC - Medium "


def test_null_counts_before_parsing(raw):
    counts = {r["column_name"]: r["n_null"] for r in prep.null_counts(raw).collect()}
    assert counts["number_of_cells"] == 3
    assert counts["towing_capacity_kg"] == 2
    for c in ("brand", "torque_nm", "range_km", "fast_charging_power_kw_dc", "fast_charge_port", "segment"):
        assert counts[c] == 1
    assert "cargo_volume_l" not in counts


def test_segment_category_and_ratios(vehicles):
    cats = by_id(vehicles, "segment_category")
    assert [cats[i] for i in range(10)] == ["B", "JC", "F", "B", "JC", "F", "N", "JC", "B-Compact", None]
    assert by_id(vehicles, "range_per_kwh")[8] is None
    assert by_id(vehicles, "power_to_weight_ratio")[8] is None
    assert by_id(vehicles, "cargo_volume_l")[3] is None


def test_parse_rules(spark):
    df = spark.createDataFrame(
        [(s,) for s in ["+5", ".5", "5.", "1e3", "-0", " 7 ", "\t8 ", "1,234", "74,5", "12d", "1_000", "inf", "NaN", "410 km", "1e400"]],
        "t string",
    )
    from specmart.functions.numeric import parse_number

    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got[:7] == [5.0, 0.5, 5.0, 1000.0, -0.0, 7.0, 8.0]
    assert got[7:] == [None] * 8


def test_thresholds_drop_rows_with_missing_figures(vehicles):
    kept = flt.filter_threshold(vehicles, {"top_speed_kmh": 0, "fast_charging_power_kw_dc": 0, "torque_nm": 0}, {"acceleration_0_100_s": 20})
    ids = {r["row_id"] for r in kept.collect()}
    assert 3 not in ids and 4 not in ids
    # Range is not among the thresholds, so row 6 (no range) stays.
    assert 6 in ids


def test_describe_range(vehicles):
    row = dist.describe(vehicles, ["range_km"]).first()
    assert row["n"] == 9
    assert row["mean"] == pytest.approx(366.111111, abs=1e-6)
    assert row["std"] == pytest.approx(108.506272, abs=1e-6)
    assert (row["min"], row["q25"], row["q50"], row["q75"], row["max"]) == (200, 300, 350, 450, 500)


def test_charging_counts_and_shares(vehicles):
    ch = market.charging_kpis_of(vehicles).first()
    assert (ch["min_kw"], ch["max_kw"]) == (50, 250)
    assert ch["avg_kw"] == pytest.approx(126.777778, abs=1e-6)
    assert ch["max_row_id"] == 2
    assert agg.count_where(vehicles, F.col("fast_charging_power_kw_dc") > 100).first()["n_vehicles"] == 5
    ccs = market.ccs_share_of(vehicles).first()
    assert ccs["ccs_pct"] == pytest.approx(70.0)
    shares = {r["value"]: r["pct"] for r in agg.category_share(vehicles, ["fast_charge_port"]).collect()}
    assert shares["CCS"] == pytest.approx(77.777778, abs=1e-6)


def test_value_counts_of_segments(vehicles):
    got = {(r["value"], r["n"], r["rank"]) for r in agg.category_counts(vehicles, ["segment_category"]).collect()}
    assert got == {("JC", 3, 1), ("B", 2, 2), ("F", 2, 3), ("B-Compact", 1, 4), ("N", 1, 5)}


def test_flagship_leaders(vehicles):
    rows = agg.group_mean_leaders(vehicles, "brand", "range_km", 2, 15, 6).collect()
    assert [(r["brand"], r["n_models"]) for r in rows] == [("Volta", 3), ("Ion", 2)]
    assert rows[0]["avg_range_km"] == pytest.approx(416.666667)
    assert rows[1]["avg_range_km"] == 275


def test_equal_width_histogram(vehicles):
    rows = dist.equal_width_histogram(vehicles, {"range_km": 3}).orderBy("bin").collect()
    assert [r["bin_start"] for r in rows] == [200, 300, 400]
    assert rows[-1]["bin_end"] == 500
    assert [r["n"] for r in rows] == [2, 3, 4]


def test_hazen_quartiles(vehicles):
    one = vehicles.withColumn("g", F.lit("all"))
    q = {r["p"]: r["q"] for r in dist.exact_quantiles(one, "g", "range_km", [0.25, 0.5, 0.75], "hazen").collect()}
    assert (q[0.25], q[0.5], q[0.75]) == (287.5, 350, 462.5)


def test_correlations_drop_nulls_pair_by_pair(vehicles):
    assert dist.corr_pair(vehicles, "range_km", "battery_capacity_kWh").first()["r"] == pytest.approx(0.838728, abs=1e-6)
    m = {(r["col_x"], r["col_y"]): r["r"] for r in dist.corr_matrix(vehicles, ["top_speed_kmh", "battery_capacity_kWh"]).collect()}
    assert m[("top_speed_kmh", "battery_capacity_kWh")] == pytest.approx(0.677698, abs=1e-6)
    assert m[("battery_capacity_kWh", "top_speed_kmh")] == m[("top_speed_kmh", "battery_capacity_kWh")]
    assert m[("top_speed_kmh", "top_speed_kmh")] == 1.0


def test_top_k_and_records(vehicles):
    top = rank.top_k(vehicles, "range_km", 3, ["row_id"]).orderBy("rank").collect()
    assert [r["row_id"] for r in top] == [1, 2, 5]
    rec = {r["record"]: r["row_id"] for r in feed_plans.record_holders_of(vehicles).collect()}
    assert rec["max_top_speed_kmh"] == 2
    assert rec["min_acceleration_0_100_s"] == 2


def test_top_k_pads_with_null_rows(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, None)], "row_id long, v double")
    got = [r["row_id"] for r in rank.top_k(df, "v", 3, ["row_id"]).orderBy("rank").collect()]
    assert got == [1, 2, 3]


def test_population_std_of_range(vehicles):
    scaler = ml.fit_scaler(vehicles, ["range_km", "top_speed_kmh", "battery_capacity_kWh", "efficiency_wh_per_km"])
    assert scaler.scales[0] == pytest.approx(102.300695, abs=1e-6)


def test_linear_model(vehicles):
    m = ml.ols_fit(vehicles, ["battery_capacity_kWh", "efficiency_wh_per_km"], "range_km")
    assert m.n_rows == 9
    assert m.intercept == pytest.approx(-128.730768, abs=1e-5)
    assert m.coefficients[0] == pytest.approx(1.510069, abs=1e-6)
    assert m.coefficients[1] == pytest.approx(2.578022, abs=1e-6)
    assert m.r2 == pytest.approx(0.843486, abs=1e-6)
    scen = vehicles.sparkSession.createDataFrame([(75.0, 200.0), (None, 1.0), (float("nan"), 1.0)], "battery_capacity_kWh double, efficiency_wh_per_km double")
    preds = [r["predicted_range_km"] for r in ml.predict(scen, m).collect()]
    assert preds[0] == pytest.approx(500.128729, abs=1e-5)
    assert preds[1] is None and preds[2] is None


def test_linear_model_refuses_too_few_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 3.0, 5.0)], "a double, b double, y double")
    with pytest.raises(ValueError):
        ml.ols_fit(df, ["a", "b"], "y")


def test_linear_model_refuses_collinear_features(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, 3.0 * i + 1) for i in range(10)], "a double, b double, y double")
    with pytest.raises(ValueError):
        ml.ols_fit(df, ["a", "b"], "y")


def test_empty_table_gives_zero_counts_and_null_means(vehicles):
    empty = vehicles.where(F.lit(False))
    row = market.charging_kpis_of(empty).first()
    assert row["max_kw"] is None and row["max_row_id"] is None
    k = empty.agg(agg.count_all().alias("n"), F.avg("range_km").alias("m")).first()
    assert (k["n"], k["m"]) == (0, None)
    assert dist.describe(empty, ["range_km"]).first()["n"] == 0
    assert dist.equal_width_histogram(empty, {"range_km": 3}).count() == 0


def test_constant_and_single_value_columns(spark):
    df = spark.createDataFrame([(i, 5.0, 1.0 * i) for i in range(4)], "row_id long, c double, x double")
    assert dist.corr_pair(df, "c", "x").first()["r"] is None
    h = dist.equal_width_histogram(df, {"c": 2}).orderBy("bin").collect()
    assert [(r["bin_start"], r["bin_end"], r["n"]) for r in h] == [(4.5, 5.0, 0), (5.0, 5.5, 4)]
    nice = dist.nice_histogram(df, {"c": 10}).collect()
    assert [(r["bin_start"], r["bin_end"], r["n"]) for r in nice] == [(5.0, 6.0, 4)]
    one = df.where("row_id = 0")
    assert dist.describe(one, ["x"]).first()["std"] is None


def test_absent_column_raises_unless_skipped(spark):
    df = spark.createDataFrame([("1",)], "range_km string")
    with pytest.raises(ValueError):
        prep.coerce_numeric(df, ["range_km", "seats"])
    out = prep.coerce_numeric(df, ["range_km", "seats"], skip_missing=True)
    assert out.first()["range_km"] == 1.0


def test_extra_columns_pass_through(spark):
    raw = spark.createDataFrame([(1, "x", 42)], "row_id long, brand string, extra int").withColumn(
        "scraped_at", F.current_timestamp()
    )
    from specmart.sources.feed import conform_feed

    scanned = conform_feed(raw)
    assert dict(scanned.dtypes)["extra"] == "string"
    assert scanned.first()["extra"] == "42"


def test_brands_differing_in_case(spark):
    df = spark.createDataFrame(
        [(1, "Abc", "m1", 100.0), (2, "ABC", "m2", 300.0), (3, "abc ", "m3", 50.0)],
        "row_id long, brand string, model string, range_km double",
    ).withColumns({c: F.lit(None).cast("double") for c in ("top_speed_kmh", "battery_capacity_kWh", "efficiency_wh_per_km")})
    prof = {r["brand_key"]: r for r in market.brand_profile_of(df).collect()}
    assert set(prof) == {"abc", "abc "}
    assert prof["abc"]["display_brand"] == "Abc"
    assert prof["abc"]["n_models"] == 2
    assert prof["abc"]["best_model"] == "m2"
    assert df.agg(F.count_distinct("brand")).first()[0] == 3


def test_strict_and_optional_lists(vehicles):
    assert flt.filter_in_strict(vehicles, {"brand": []}).count() == 0
    assert flt.filter_in_optional(vehicles, {"brand": []}).count() == 10
    assert flt.filter_in_optional(vehicles, {"brand": ["Volta"], "segment_category": []}).count() == 3


def test_results_survive_repartitioning(vehicles):
    a = canon(market.brand_stats_of(vehicles).collect())
    b = canon(market.brand_stats_of(vehicles.repartition(7)).collect())
    assert a == b
    q1 = canon(dist.box_stats(vehicles, "segment_category", "range_km", "hazen").collect())
    q2 = canon(dist.box_stats(vehicles.repartition(5), "segment_category", "range_km", "hazen").collect())
    assert q1 == q2


def test_rounding_is_half_to_even(spark):
    from specmart.functions.numeric import format_fixed, round_half_even

    df = spark.createDataFrame([(0.125,), (2.5,), (3.5,), (-0.4,), (1234567.5,)], "x double")
    rounded = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert rounded[0] == 0.12
    texts = [r[0] for r in df.select(format_fixed("x", 0)).collect()]
    assert texts == [f"{v:.0f}" for v in (0.125, 2.5, 3.5, -0.4, 1234567.5)]


def test_global_positions_are_gap_free(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("row_id"), (F.col("id") % 37).cast("double").alias("v")).repartition(9)
    placed = rank.global_positions(df, rank.order_desc("v")).orderBy("position").collect()
    assert [r["position"] for r in placed] == list(range(1, 1001))
    keys = [(-r["v"], r["row_id"]) for r in placed]
    assert keys == sorted(keys)


def test_sort_rows_orders_by_range_then_row(vehicles):
    order = [r["row_id"] for r in rank.sort_rows(vehicles, "range_km").collect()]
    assert order == [1, 2, 5, 7, 4, 9, 8, 0, 3, 6]
    low = rank.bottom_k(vehicles, "acceleration_0_100_s", 2, ["row_id"]).orderBy("rank").collect()
    assert [r["row_id"] for r in low] == [2, 5]


def test_filter_equals_ignoring_case(vehicles):
    assert flt.filter_equals(vehicles, "brand", "VOLTA", ignore_case=True).count() == 3
    assert flt.filter_equals(vehicles, "brand", "VOLTA").count() == 0
    assert prep.select_columns(vehicles).columns[0] == "brand"
