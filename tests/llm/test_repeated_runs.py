"""Runs of repeated words against a plain search, on words made up for the tests."""

from __future__ import annotations

import random

from specmart.llm.repeated_runs import REPEATS, SHORTEST_RUN, collapse_runs


def plain_runs(words):
    """Every run by trying each period at each place."""
    found = []
    for period in range(1, len(words) // REPEATS + 1):
        alike = [a == b for a, b in zip(words, words[period:])]
        start = 0
        while start < len(alike):
            end = start
            while end < len(alike) and alike[end]:
                end += 1
            length = end - start + period
            run = words[start : start + length]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if length >= max(SHORTEST_RUN, REPEATS * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def some_text(seed):
    draw = random.Random(seed)
    words = []
    for _ in range(draw.randint(0, 7)):
        unit = draw.choices("abcde"[: draw.randint(1, 5)], k=draw.randint(1, 6))
        words += unit * draw.choice([1, 4, 5, 9]) + unit[: draw.randint(0, len(unit))]
    return draw.choice([" ", "\n", " \t\x0b"]).join(words)


ODD = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "           ", "ja " * 50_000, "é ß " * 9]


def test_runs_equal_plain_search(spark):
    texts = ODD + [some_text(seed) for seed in range(400)]
    rows = [(i % 50, text, "old", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, place int").repartition(3)
    got = {r.place: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 50_000, 1)] if len(words) == 50_000 else plain_runs(words)
        assert [tuple(run) for run in got[i].runs] == runs, text
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert got[i].collapsed_text == " ".join(w for at, w in enumerate(words) if at not in dropped)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
