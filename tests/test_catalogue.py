"""The catalogue merge: order-free, repeat-safe, latest capture wins."""

from __future__ import annotations

from compare import canon

import datetime as dt

from pyspark.sql import functions as F

from specmart.operators import catalogue as cat
from specmart.plans.common import load_vehicles


def _sheet(spark, rows):
    # Made-up captures: (row_id, brand, model, scraped day, range).
    data = [(rid, b, m, dt.datetime(2025, 1, day), r) for rid, b, m, day, r in rows]
    return spark.createDataFrame(data, "row_id long, brand string, model string, scraped_at timestamp, range_km double")


def test_latest_capture_wins_and_counts(spark, tmp_path):
    first = _sheet(spark, [(1, "Volta", "City", 3, 250.0), (2, " volta", "CITY ", 5, 260.0), (3, "Ion", "One", 1, 200.0)])
    late_but_old = _sheet(spark, [(4, "VOLTA", "City", 2, 240.0), (5, None, "Ghost", 9, 1.0)])
    root = str(tmp_path / "cat")
    cat.merge_into_catalogue(spark, root, first)
    cat.merge_into_catalogue(spark, root, late_but_old)
    again = cat.merge_into_catalogue(spark, root, late_but_old)
    rows = {(r["brand_key"], r["model_key"]): r for r in again.collect()}
    assert set(rows) == {("volta", "city"), ("ion", "one")}
    assert rows[("volta", "city")]["row_id"] == 2
    assert rows[("volta", "city")]["n_captures"] == 3


def test_merge_in_parts_equals_one_pass(spark, tmp_path, small_dir):
    v = load_vehicles(spark, small_dir)
    whole = cat.merge_into_catalogue(spark, str(tmp_path / "one"), v)
    a, b = v.where(F.col("row_id") % 2 == 0), v.where(F.col("row_id") % 2 == 1)
    root = str(tmp_path / "parts")
    cat.merge_into_catalogue(spark, root, b)
    cat.merge_into_catalogue(spark, root, a)
    parts = cat.merge_into_catalogue(spark, root, b)
    assert canon(parts.collect()) == canon(whole.collect())


def test_small_merge_leaves_other_buckets_alone(spark, tmp_path):
    root = tmp_path / "cat"
    files = lambda: {p for p in root.rglob("*.parquet")}
    used = lambda: set(cat.read_catalogue(spark, str(root))[0].inputFiles())
    assert cat.merge_into_catalogue(spark, str(root), _sheet(spark, [])).count() == 0
    cat.merge_into_catalogue(spark, str(root), _sheet(spark, [(i, "Volta", f"M{i}", 3, 250.0) for i in range(100)]))
    before, written = used(), files()
    one = _sheet(spark, [(200, "Volta", "M7", 4, 260.0)])
    merged = cat.merge_into_catalogue(spark, str(root), one)
    assert merged.where("model_key = 'm7'").first().range_km == 260.0 and merged.count() == 100
    assert len(before - used()) == 1 and written < files()
    written = files()
    cat.merge_into_catalogue(spark, str(root), one)
    assert files() == written
