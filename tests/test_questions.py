"""The assistant's rules on made-up questions over the ten-row table."""

from __future__ import annotations

import pytest

from edge_rows import EDGE_CSV, EDGE_QUESTIONS
from specmart.operators import prepare as prep
from specmart.operators import questions as qa
from specmart.plans import assistant
from specmart.sources.feed import spec_sheet_scan


@pytest.fixture(scope="module")
def vehicles(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge_q") / "edge.csv"
    path.write_text(EDGE_CSV)
    return prep.prepare_vehicles(spec_sheet_scan(spark, str(path), fmt="csv")).cache()


@pytest.fixture(scope="module")
def questions(spark):
    rows = [(qid, text) for qid, text, _ in EDGE_QUESTIONS] + [(99, None)]
    return spark.createDataFrame(rows, "question_id long, text string")


def test_every_rule_and_its_surprises(vehicles, questions):
    mentions = qa.brand_mentions(questions, qa.known_brands(vehicles))
    got = {r["question_id"]: r["intent"] for r in qa.question_intents(questions, mentions).collect()}
    for qid, _, intent in EDGE_QUESTIONS:
        assert got[qid] == intent, (qid, got[qid], intent)
    assert got[99] == "help"


def test_mentions_are_substrings_longest_first(vehicles, questions):
    mentions = qa.brand_mentions(questions, qa.known_brands(vehicles))
    by_q = {}
    for r in mentions.collect():
        by_q.setdefault(r["question_id"], []).append((r["mention_rank"], r["brand_key"]))
    # "Orion" also contains "ion": the longer brand ranks first.
    assert sorted(by_q[23]) == [(1, "orion"), (2, "ion")]
    assert sorted(by_q[1]) == [(1, "volta"), (2, "nord")]
    assert 0 not in by_q and 99 not in by_q


def test_mentions_match_brute_force(spark, vehicles):
    # Made-up texts with brands at the start, the end, inside words and twice.
    texts = ["voltaion", "ion", "x volta", "VOLTA volta", "nordorion zed", "", "io", "zedzed"]
    qs = spark.createDataFrame(list(enumerate(texts)), "question_id long, text string")
    brands = qa.known_brands(vehicles)
    got = {(r["question_id"], r["brand_key"]) for r in qa.brand_mentions(qs, brands).collect()}
    keys = [r["brand_key"] for r in brands.collect()]
    want = {(i, b) for i, t in enumerate(texts) if t.strip() for b in keys if b in t.lower()}
    assert got == want


def test_short_brand_names_are_found(spark):
    brands = spark.createDataFrame([("x", 1), ("ab", 2), ("abcd", 3)], "brand_key string, first_row_id long")
    qs = spark.createDataFrame([(1, "an x-ray of abcd"), (2, "b")], "question_id long, text string")
    got = {(r["question_id"], r["brand_key"], r["mention_rank"]) for r in qa.brand_mentions(qs, brands).collect()}
    assert got == {(1, "abcd", 1), (1, "ab", 2), (1, "x", 3)}


def test_answers_cover_every_question(vehicles, questions):
    mentions = qa.brand_mentions(questions, qa.known_brands(vehicles))
    answers = assistant.answer_questions_of(questions, mentions, vehicles)
    ids = {r["question_id"] for r in answers.select("question_id").distinct().collect()}
    assert ids == {qid for qid, _, _ in EDGE_QUESTIONS} | {99}
    rows = answers.collect()
    top = [r for r in rows if r["question_id"] == 3 and r["metric"] == "mean_range_km"]
    # "shortest range" ranks brands ascending by mean range.
    assert [r["subject"] for r in sorted(top, key=lambda r: r["rank"])][:2] == ["Ion", "Zed"]
    compare = {r["subject"] for r in rows if r["question_id"] == 1}
    # Both brands, and the longest-range model of each.
    assert compare == {"Volta", "Nord", 'Volta Tour "L", 4x4', "Nord Solo"}
    help_rows = [r for r in rows if r["question_id"] == 0]
    assert len(help_rows) == 1 and help_rows[0]["metric"] is None
