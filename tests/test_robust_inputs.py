"""Figures at bin edges, absurdly large figures, and tables stored as folders."""

from __future__ import annotations

import pytest
from compare import canon
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from specmart.functions.numeric import exact_rounded_mean
from specmart.operators.catalogue import read_catalogue
from specmart.operators.distribution import nice_histogram
from specmart.plans import market
from specmart.session import materialize, temporary_stages
from specmart.sources.feed import conform_feed
from specmart.streaming.feed import brand_stats_stream


def test_histogram_keeps_values_at_the_ends(spark):
    values = spark.createDataFrame([(1.7,), (2.5,), (4.3,)], "x double")
    assert nice_histogram(values, {"x": 30}).agg(F.sum("n")).first()[0] == 3


def test_rounded_mean_of_huge_figures(spark):
    rows = spark.createDataFrame([("a", 1e27), ("a", 1e27), ("b", 1.0), ("b", 2.0), ("c", 1e31)], "g string, x double")
    means = {r.g: r.m for r in rows.groupBy("g").agg(exact_rounded_mean("x", 2).alias("m")).collect()}
    assert means == {"a": pytest.approx(1e27), "b": 1.5, "c": pytest.approx(1e31)}


def test_unknown_column_keeps_its_place(spark):
    raw = spark.sql("SELECT 1L AS row_id, 'x' AS colour, 'b' AS brand, timestamp'2025-01-01' AS scraped_at")
    assert conform_feed(raw).columns == ["row_id", "colour", "brand", "scraped_at"]


def test_stream_reads_a_table_stored_as_folder(spark, small_dir, tmp_path):
    sheets = spark.read.parquet(f"{small_dir}/spec_sheets.parquet")
    sheets.repartition(3).write.parquet(str(tmp_path / "spec_sheets.parquet"))
    streamed = brand_stats_stream(spark, str(tmp_path)).collect()
    assert canon(streamed) == canon(market.brand_stats(spark, small_dir).collect())


def test_unreadable_version_list_is_an_error(spark, tmp_path):
    (tmp_path / "_versions").mkdir()
    with pytest.raises(AnalysisException):
        read_catalogue(spark, str(tmp_path))
    assert read_catalogue(spark, str(tmp_path / "new")) is None


def test_temporary_stages_leave_only_the_result(spark):
    with temporary_stages(spark) as keep:
        stage = materialize(spark.range(5))
        result = keep(stage.where("id > 2"))
    assert result.count() == 2
    with pytest.raises(Exception, match="does not exist|FileNotFound|FILE_NOT_EXIST"):
        stage.collect()
