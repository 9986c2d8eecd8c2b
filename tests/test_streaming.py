"""Streams stopped and restarted part-way end with the batch results."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from compare import assert_same, canon
from specmart.operators import questions as qa
from specmart.plans import assistant, market
from specmart.plans.common import load_vehicles
from specmart.sources.feed import read_spec_sheets
from specmart.streaming import feed as streams


def split_table(src: str, dest: str, parts: int) -> list[str]:
    """Write a table as several Parquet files (the arrival order of a feed)."""
    table = pq.read_table(src)
    n = table.num_rows
    names = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), name)
        names.append(name)
    return names


@pytest.fixture()
def arrivals(tmp_path, small_dir):
    staged = tmp_path / "staged"
    staged.mkdir()
    return staged, split_table(os.path.join(small_dir, "spec_sheets.parquet"), str(staged), 3)


def _drip(files: list[str], inbox: str, upto: int) -> None:
    for f in files[:upto]:
        target = os.path.join(inbox, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


def test_prepared_feed_resumes(spark, tmp_path, small_dir, arrivals):
    _, files = arrivals
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _drip(files, inbox, 2)
    streams.start_prepared_feed(spark, inbox, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() < load_vehicles(spark, small_dir).count()
    _drip(files, inbox, 3)
    streams.start_prepared_feed(spark, inbox, out, ckpt).awaitTermination()
    # A third run with nothing new must not repeat rows.
    streams.start_prepared_feed(spark, inbox, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = load_vehicles(spark, small_dir)
    assert got.count() == want.count() == got.select("row_id").distinct().count()
    assert canon(got.collect()) == canon(want.select(*got.columns).collect())


def test_brand_stats_stream_resumes(spark, tmp_path, small_dir, arrivals):
    _, files = arrivals
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    root = str(tmp_path / "stats")
    _drip(files, inbox, 1)
    streams.start_brand_stats(spark, inbox, root).awaitTermination()
    _drip(files, inbox, 3)
    streams.start_brand_stats(spark, inbox, root).awaitTermination()
    got = streams.read_running_brand_stats(spark, root).toPandas()
    want = market.brand_stats(spark, small_dir).toPandas()
    assert_same(got, want, rel=0, abs_tol=0.0100001)


def test_question_stream_tags_each_question_once(spark, tmp_path, small_dir):
    table = pq.read_table(os.path.join(small_dir, "questions.parquet"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), str(inbox / "a.parquet"))
    brands = qa.known_brands(read_spec_sheets(spark, small_dir))
    root = str(tmp_path / "tagged")
    streams.start_question_tagging(spark, str(inbox), root, brands).awaitTermination()
    # The rest arrives later, and with it the first rows again (a replayed log).
    pq.write_table(table.slice(half), str(inbox / "b.parquet"))
    pq.write_table(table.slice(0, 50), str(inbox / "c.parquet"))
    streams.start_question_tagging(spark, str(inbox), root, brands).awaitTermination()
    got = streams.read_tagged_questions(spark, root)
    assert got.count() == got.select("question_id").distinct().count()
    want = assistant.question_intents(spark, small_dir)
    assert canon(got.collect()) == canon(want.collect())
