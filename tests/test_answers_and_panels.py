"""Answers, dashboard panels, records and stored models with values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edge_rows import EDGE_CSV
from specmart.operators import ml, rank
from specmart.operators import prepare as prep
from specmart.plans import assistant, dashboards, exports
from specmart.sources.feed import csv_scan
from specmart.sources.sinks import read_csv, write_csv


@pytest.fixture(scope="module")
def vehicles(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "edge.csv"
    path.write_text(EDGE_CSV)
    return prep.prepare_vehicles(csv_scan(spark, str(path))).cache()


def test_record_answer_describes_the_vehicle(vehicles):
    rows = assistant.catalogue_answers(vehicles).where("answer_key = 'max_range'").collect()
    assert {r.subject for r in rows} == {'Volta Tour "L", 4x4'}
    assert {r.metric: r.value for r in rows} == {
        "max_range_km": 500, "row_id": 1, "range_km": 500, "top_speed_kmh": 200,
        "battery_capacity_kWh": 80, "efficiency_wh_per_km": 160,
    }


def test_records_need_one_pass(vehicles):
    found = rank.extreme_rows(vehicles, [("most", "max", "range_km"), ("least", "min", "range_km")], ["row_id", "model"])
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("most", 1, 'Tour "L", 4x4', 500.0), ("least", 3, "One", 200.0)]


def test_sidebar_panels(vehicles):
    panels = dashboards.sidebar_refresh_of(vehicles).cache()
    share = panels.where("item = 'brand_share' AND metric = 'n'")
    # Orion's van has no range and falls to the filter on range.
    assert {r.key: r.value for r in share.collect()} == {"Volta": 3, "Ion": 2, "Orion": 1, "Nord": 1, "Zed": 1}
    cells = panels.where("item = 'range_km|top_speed_kmh'")
    assert {r.key: r.value for r in cells.collect()}["500.0|200.0"] == 1
    # The vehicle without a brand is not among the chosen brands.
    assert cells.agg(F.sum("value")).first()[0] == 8
    box = panels.where("item = 'power_box' AND metric = 'median' AND key = 'Volta'")
    assert box.first().value == 150


def test_scoring_uses_the_stored_segmentation(spark, small_dir, tmp_path, monkeypatch):
    features = ["range_km", "top_speed_kmh", "battery_capacity_kWh", "efficiency_wh_per_km"]
    # A made-up model: the second centre lies nearer to every vehicle of long range.
    scaler = ml.Scaler(features, [300.0, 0.0, 0.0, 0.0], [1.0, 1e9, 1e9, 1e9])
    model = ml.KMeansResult(scaler, [[-100.0, 0.0, 0.0, 0.0], [100.0, 0.0, 0.0, 0.0]])
    ml.save_segmentation(spark, model, str(tmp_path / "model"))
    assert ml.load_segmentation(spark, str(tmp_path / "model")) == model
    monkeypatch.setattr(ml, "kmeans_repeatable", lambda *a, **k: pytest.fail("refitted"))
    scored = exports.kmeans_score_latest(spark, small_dir, str(tmp_path / "model"))
    assert {r.cluster for r in scored.select("cluster").distinct().collect()} == {0, 1}


def test_reordered_csv_header_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("row_id,brand,model,scraped_at\n1,Ion,One,2025-01-01T00:00:00Z\n")
    assert csv_scan(spark, str(tmp_path)).count() == 1
    (tmp_path / "b.csv").write_text("row_id,model,brand,scraped_at\n2,Two,Ion,2025-01-01T00:00:00Z\n")
    with pytest.raises(Exception, match="CSV header"):
        csv_scan(spark, str(tmp_path)).collect()


def test_blank_text_is_not_null(spark, tmp_path):
    rows = spark.createDataFrame([("", None, 1.5), (None, "x", None)], "a string, b string, c double")
    write_csv(rows, str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), rows.schema)
    assert sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)
