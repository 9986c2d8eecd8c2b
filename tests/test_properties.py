"""Laws of the approximate and non-deterministic jobs, and plan checks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from specmart.operators import distribution as dist
from specmart.operators import ml
from specmart.plans import distributions, market, models
from specmart.plans.common import load_vehicles


def test_histograms_count_every_value(spark, small_dir):
    v = load_vehicles(spark, small_dir)
    for job in (distributions.histogram_equal_width, distributions.histogram_nice, distributions.histogram_panel):
        sums = {r["column_name"]: r["s"] for r in job(spark, small_dir).groupBy("column_name").agg(F.sum("n").alias("s")).collect()}
        for col, s in sums.items():
            assert s == v.where(F.col(col).isNotNull()).count()


def test_shares_sum_to_hundred(spark, small_dir):
    for r in market.category_share(spark, small_dir).groupBy("column_name").agg(F.sum("pct").alias("s")).collect():
        assert r["s"] == pytest.approx(100.0)
    assert market.top_ten_brand_share(spark, small_dir).agg(F.sum("pct")).first()[0] == pytest.approx(100.0)


def test_approx_quantiles_within_rank_error(spark, small_dir):
    v = load_vehicles(spark, small_dir)
    got = distributions.approx_ratio_quantiles(spark, small_dir).collect()
    assert got
    pdf = v.select("segment_category", "range_per_kwh", "power_to_weight_ratio").toPandas()
    for r in got:
        vals = pdf.loc[pdf.segment_category == r["segment_category"], r["value_column"]].dropna().to_numpy()
        n = len(vals)
        assert r["value"] in set(vals)
        assert (vals <= r["value"]).sum() >= (r["p"] - 0.01) * n
        assert (vals < r["value"]).sum() <= (r["p"] + 0.01) * n


def test_approx_brand_count_close(spark, small_dir):
    exact = market.brand_count_distinct(spark, small_dir).first()["n_brands"]
    approx = market.approx_brand_count(spark, small_dir).first()["approx_n_brands"]
    assert abs(approx - exact) <= 0.05 * exact


def test_kmeans_fit_laws(spark, small_dir):
    v = load_vehicles(spark, small_dir)
    fit = models.kmeans_fit(spark, small_dir).orderBy("cluster").collect()
    assert [r["cluster"] for r in fit] == [0, 1, 2, 3]
    cents = [[r["c_range_km"], r["c_top_speed_kmh"], r["c_battery_capacity_kwh"], r["c_efficiency_wh_per_km"]] for r in fit]
    assert cents == sorted(cents)
    z = models.standardize_features(spark, small_dir).toPandas()
    pts = z[[c for c in z.columns if c.startswith("z_")]].to_numpy()
    assert sum(r["size"] for r in fit) == len(pts)
    assign = np.argmin(((pts[:, None, :] - np.array(cents)[None, :, :]) ** 2).sum(axis=2), axis=1)
    for i, r in enumerate(fit):
        assert r["size"] > 0
        assert (assign == i).sum() == r["size"]
        np.testing.assert_allclose(pts[assign == i].mean(axis=0), cents[i], atol=1e-9)
    assert v.count() >= len(pts)


def test_kmeans_separates_blobs(spark):
    rng = np.random.default_rng(7)
    centres = [(0, 0, 0, 0), (50, 50, 50, 50), (-50, 50, 0, 0), (0, -50, 50, -50)]
    # Row i belongs to blob i % 4, so the first four rows start one centroid per blob.
    rows = [tuple(float(x) for x in (np.array(centres[i % 4]) + rng.normal(0, 1, 4))) for i in range(160)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id long, a double, b double, c double, d double")
    for assigned, _ in (ml.kmeans_repeatable(df, ["a", "b", "c", "d"], 4, 10), ml.kmeans_mllib(df, ["a", "b", "c", "d"], 4)):
        labels = {r["row_id"]: r["cluster"] for r in assigned.collect()}
        assert len(set(labels.values())) == 4
        for b in range(4):
            assert len({labels[i] for i in range(b, 160, 4)}) == 1


def test_no_python_udfs_in_plans(spark, small_dir):
    jobs = [market.brand_stats, market.brand_profile, distributions.box_stats_hazen, distributions.corr_matrix]
    for job in jobs:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = market.market_kpis(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [ln for ln in plan.splitlines() if "ReadSchema" in ln or "FileScan" in ln]
    text = " ".join(scan)
    assert "source_url" not in text and "towing_capacity_kg" not in text


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(50, 20, 500), 1)
    groups = rng.integers(0, 3, 500)
    df = spark.createDataFrame([(int(g), float(x)) for g, x in zip(groups, vals)], "g int, x double")
    got = {(r["g"], r["p"]): r["q"] for r in dist.exact_quantiles(df.repartition(6), "g", "x", [0.1, 0.25, 0.5, 0.9], "linear").collect()}
    hz = {(r["g"], r["p"]): r["q"] for r in dist.exact_quantiles(df, "g", "x", [0.25, 0.5, 0.75], "hazen").collect()}
    for g in range(3):
        sub = vals[groups == g]
        for p in (0.1, 0.25, 0.5, 0.9):
            assert got[(g, p)] == pytest.approx(np.quantile(sub, p), abs=1e-9)
        for p in (0.25, 0.5, 0.75):
            assert hz[(g, p)] == pytest.approx(np.quantile(sub, p, method="hazen"), abs=1e-9)


def test_scoring_current_sheets_uses_nearest_stored_centroid(spark, small_dir):
    from specmart.plans import exports

    scored = exports.kmeans_score_latest(spark, small_dir).toPandas()
    assert not scored.duplicated(["brand_key", "model_key"]).any()
    v = load_vehicles(spark, small_dir)
    _, model = ml.kmeans_repeatable(v, ["range_km", "top_speed_kmh", "battery_capacity_kWh", "efficiency_wh_per_km"], 4, 10)
    feats = v.select("row_id", "range_km", "top_speed_kmh", "battery_capacity_kWh", "efficiency_wh_per_km").toPandas().set_index("row_id")
    x = feats.loc[scored["row_id"]].to_numpy()
    z = (x - np.array(model.scaler.means)) / np.array(model.scaler.scales)
    d = ((z[:, None, :] - np.array(model.centroids)[None, :, :]) ** 2).sum(axis=2)
    assert (np.argmin(d, axis=1) == scored["cluster"].to_numpy()).all()


def test_no_pairwise_joins_in_plans(spark, small_dir):
    from specmart.plans import assistant, explore

    jobs = [
        market.market_report,
        explore.explore_top,
        explore.explore_preview,
        explore.explorer_requests_batch,
        assistant.question_brand_mentions,
        distributions.box_stats_hazen,
    ]
    for job in jobs:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
