"""Exports read back to the rows that were written."""

from __future__ import annotations

from compare import canon

import glob
import os

from pyspark.sql import functions as F

from edge_rows import EDGE_CSV
from specmart.operators import prepare as prep
from specmart.plans.exports import export_enriched_to, export_filtered_to, notebook_analysis_export, summary_table
from specmart.sources.feed import spec_sheet_scan
from specmart.sources.sinks import read_csv, write_csv


def _vehicles(spark, tmp_path):
    path = tmp_path / "edge.csv"
    path.write_text(EDGE_CSV)
    return prep.prepare_vehicles(spec_sheet_scan(spark, str(path), fmt="csv"))


def test_enriched_export_round_trip(spark, tmp_path):
    v = _vehicles(spark, tmp_path)
    written = export_enriched_to(v, str(tmp_path / "enriched"))
    back = read_csv(spark, str(tmp_path / "enriched"), written.schema)
    assert canon(back.collect()) == canon(written.collect())
    assert "row_id" not in back.columns
    models = {r["model"] for r in back.collect()}
    assert 'Tour "L", 4x4' in models


def test_round_trip_keeps_spaces_and_long_text(spark, tmp_path):
    # Made-up values with outer spaces, tabs, quotes, commas and a line break.
    rows = [(" CCS", "a,b", 'x "y"', "tab\there", "line\nbreak", "z" * 5000)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    write_csv(df, str(tmp_path / "t"))
    assert read_csv(spark, str(tmp_path / "t"), df.schema).collect() == df.collect()


def test_filtered_export_writes_nothing_for_no_match(spark, tmp_path):
    v = _vehicles(spark, tmp_path)
    out = str(tmp_path / "none")
    got = export_filtered_to(v, out, brands=["No Such Brand"])
    assert got.count() == 0
    assert not os.path.exists(out)
    some = export_filtered_to(v, str(tmp_path / "some"), brands=["Volta"])
    back = read_csv(spark, str(tmp_path / "some"), some.schema)
    assert canon(back.collect()) == canon(some.collect())


def test_summary_is_one_headed_file(spark, tmp_path):
    v = _vehicles(spark, tmp_path)
    s = summary_table(v)
    write_csv(s, str(tmp_path / "summary"), single_file=True)
    parts = glob.glob(str(tmp_path / "summary" / "part-*"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0].startswith("statistic,top_speed_kmh,")
    assert [ln.split(",")[0] for ln in lines[1:]] == ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    rng = {r["statistic"]: r["range_km"] for r in s.collect()}
    assert rng["count"] == 9 and rng["50%"] == 350
    assert s.where(F.col("statistic") == "std").first()["range_km"] > 100


def test_batch_summary_is_read_from_its_stored_result(spark, small_dir):
    files = notebook_analysis_export(spark, small_dir).inputFiles()
    assert files and not any("spec_sheets" in f for f in files)
