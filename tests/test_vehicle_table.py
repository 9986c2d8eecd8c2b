"""CSV feeds with awkward fields, and the stored table that later jobs read."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from compare import canon
from specmart.plans.common import load_vehicles
from specmart.plans.explore import filter_brand_segment_strict
from specmart.sources.feed import csv_scan, read_spec_sheets
from specmart.sources.sinks import write_csv
from specmart.sources.vehicles import along_curve, load_csv_feed, write_vehicles


def test_export_with_awkward_fields_scans_back(spark, small_dir, tmp_path):
    # Made-up model names with everything that a CSV field can hold.
    names = ["Tour\nLong", "a\r\nb", '"', 'say ""hi""', ",", "\\", 'x\\"', "\t tab ", " outer ", "#1", "é ü", "\n"]
    sheets = read_spec_sheets(spark, small_dir).limit(len(names)).toPandas()
    sheets["model"] = names
    feed = spark.createDataFrame(sheets, read_spec_sheets(spark, small_dir).schema)
    write_csv(feed, str(tmp_path / "feed"))
    assert canon(csv_scan(spark, str(tmp_path / "feed")).collect()) == canon(feed.collect())


def test_record_with_surplus_field_fails(spark, small_dir, tmp_path):
    write_csv(read_spec_sheets(spark, small_dir).limit(3), str(tmp_path / "feed"), single_file=True)
    (file,) = glob.glob(f"{tmp_path}/feed/*.csv")
    lines = open(file, encoding="utf-8").read().rstrip("\n")
    (tmp_path / "torn.csv").write_text(lines + ",surplus\n", encoding="utf-8")
    with pytest.raises(Exception, match="(?i)malformed"):
        load_csv_feed(spark, str(tmp_path / "torn.csv"), str(tmp_path / "vehicles.parquet"))


def test_stored_table_is_read_and_skips_what_filters_rule_out(spark, small_dir, tmp_path):
    vehicles = load_vehicles(spark, small_dir)
    write_vehicles(vehicles, str(tmp_path / "vehicles.parquet"), files=16)
    stored = load_vehicles(spark, str(tmp_path))  # the folder holds no raw feed
    assert canon(stored.collect()) == canon(vehicles.collect())

    brand = stored.groupBy("brand").count().orderBy("count", ascending=False).first()["brand"]
    chosen = filter_brand_segment_strict(spark, str(tmp_path), [brand], ["JC", "B"])
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(brand,{brand})" in plan.split("PushedFilters")[1]

    bounds = []
    for file in glob.glob(f"{tmp_path}/vehicles.parquet/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        column = meta.schema.names.index("range_km")
        bounds += [meta.row_group(i).column(column).statistics for i in range(meta.num_row_groups)]
    met = [s for s in bounds if s.has_min_max and s.min <= 260 and s.max >= 250]
    assert len(met) <= len(bounds) / 2, (len(met), len(bounds))


def test_place_on_the_curve_takes_one_search_per_column(spark):
    rows = [("a", 1.0, None), ("b", 2.0, 5.0), (None, None, None), ("z", 900.0, 300.0)]
    vehicles = spark.createDataFrame(rows, "brand string, range_km double, top_speed_kmh double")
    placed = vehicles.select("brand", along_curve(vehicles).alias("place"))
    places = {r.brand: r.place for r in placed.collect()}
    assert places[None] == 0 and max(places, key=places.get) == "z"
    assert "lambda" not in placed._jdf.queryExecution().toString()
