"""Capture history and chart values worked out by hand, on made-up sheets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edge_rows import EDGE_CSV
from specmart.operators import prepare as prep
from specmart.operators.rank import with_neighbours
from specmart.plans import captures, charts
from specmart.sources.feed import csv_scan


@pytest.fixture(scope="module")
def vehicles(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "edge.csv"
    path.write_text(EDGE_CSV)
    return prep.prepare_vehicles(csv_scan(spark, str(path))).cache()


def _sheets(spark, rows):
    schema = "row_id long, brand string, model string, range_km string, fast_charging_power_kw_dc string, day string"
    return spark.createDataFrame(rows, schema).withColumn("scraped_at", F.to_timestamp("day")).drop("day")


def test_neighbours_cross_partitions(spark):
    rows = with_neighbours(spark.range(100).repartition(7), ["id"]).collect()
    assert len(rows) == 100
    assert all((r.before.id if r.before else -1) == r.id - 1 for r in rows)
    assert all((r.after.id if r.after else 100) == r.id + 1 for r in rows)


def test_only_changed_captures_are_reported(spark):
    sheets = _sheets(spark, [
        (1, "Ion", "One", "200", None, "2025-01-01"),
        (2, "Ion", "One", "210", None, "2025-01-03"),
        (3, "Ion", "One", "200.0", "bad", "2025-01-02"),  # late, and equal as numbers
        (4, "ion", "One", "999", None, "2025-01-04"),  # another sheet: case matters
        (5, "Ion", "One", None, None, "2025-01-05"),
    ])
    rows = captures.recapture_changes_of(sheets).orderBy("row_id").collect()
    assert [(r.row_id, r.old_range_km, r.new_range_km) for r in rows] == [(2, 200, 210), (5, 210, None)]


def test_late_sheets(spark):
    sheets = _sheets(spark, [(i, "a", "b", None, None, d) for i, d in enumerate(
        ["2025-01-05", "2025-01-02", "2025-01-06", "2025-01-05", "2025-01-07"]
    )])
    rows = {r.day.day: tuple(r)[1:] for r in captures.late_captures_of(sheets).collect()}
    # The fourth is exactly a day behind its neighbours, which is not late.
    assert rows == {5: (2, 0, None), 2: (1, 1, 3.0), 6: (1, 0, None), 7: (1, 0, None)}


def test_months_without_captures_keep_their_models(spark):
    figures = "double(range_km) range_km, 1d battery_capacity_kWh, 1d fast_charging_power_kw_dc, 1d top_speed_kmh, 1d efficiency_wh_per_km"
    sheets = _sheets(spark, [
        (1, "Ion", "One", "100", None, "2025-01-31"),
        (2, " ION", "one", "200", None, "2025-04-01"),
        (3, "Volta", "City", "400", None, "2025-03-05"),
    ]).selectExpr("row_id", "brand", "model", "scraped_at", *figures.split(", "))
    rows = captures.market_trend_of(sheets).orderBy("month").collect()
    assert [(r.month, r.n_models, r.n_brands, r.avg_range_km) for r in rows] == [
        (dt.date(2025, 1, 1), 1, 1, 100), (dt.date(2025, 2, 1), 1, 1, 100),
        (dt.date(2025, 3, 1), 2, 2, 250), (dt.date(2025, 4, 1), 2, 2, 300),
    ]


def test_cells_below_zero_and_beyond_whole_numbers(spark):
    starts = spark.createDataFrame([(-0.1,), (-10.0,), (9.99,), (1e27,)], "x double").select(charts.cell_start("x", 10.0))
    assert [r[0] for r in starts.collect()] == [-10, -10, 0, pytest.approx(1e27)]


def test_dashboard_panels(vehicles):
    rows = {tuple(r)[1:4]: r.value for r in charts.panel_values_of(vehicles).collect()}
    # Volta has 3 of the 8 vehicles with a brand and a range.
    assert rows["brand_share", "Volta", "pct"] == 37.5
    assert rows["charging_by_brand", "Volta", "median"] == 150
    # Nine vehicles have a segment, three of them JC.
    assert rows["segment_share", "JC", "pct"] == pytest.approx(100 / 3)
    assert sum(v for (panel, _, m), v in rows.items() if (panel, m) == ("charging_histogram", "n")) == 9
    radar = {k[1:]: v for k, v in rows.items() if k[0] == "cluster_radar"}
    assert {v for (_, m), v in radar.items() if m == "axis_max"} == {max(v for (_, m), v in radar.items() if m != "axis_max")}
