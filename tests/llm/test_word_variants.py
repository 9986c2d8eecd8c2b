"""Near words, forms and roots against all pairs, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from specmart.llm import word_variants
from specmart.llm.word_variants import Acceptor, group_variants, words_of


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root))
    return rows


def test_acceptor_lists_each_pair_once():
    draw = random.Random(5)
    for _ in range(300):
        words = sorted({"".join(draw.choices("abc", k=draw.randint(0, 6))) for _ in range(draw.randint(1, 25))})
        acceptor = Acceptor()
        acceptor.add(["ab", "b"])  # other words share its states
        pairs = Counter(tuple(sorted(p)) for p in acceptor.near_pairs(acceptor.add(words)))
        assert pairs == {(a, b): 1 for a in words for b in words if a < b and one_edit_apart(a, b)}


@pytest.mark.parametrize("letters", [word_variants.ACCEPTOR_LETTERS, 12])
def test_variants_equal_all_pairs(spark, monkeypatch, letters):
    # With few letters to an acceptor, windows are halved down to single letters.
    monkeypatch.setattr(word_variants, "ACCEPTOR_LETTERS", letters)
    draw = random.Random(8)
    words = ["".join(draw.choices("aéb", k=draw.choice([6, 7, 8, 9]))) for _ in range(900)]
    words += ["chained"] * 200 + ["chainid"] * 20 + ["chainiid"] * 2 + [None, "", "short", "alone ones"] * 2
    words += ["x" * 2000] * 2 + ["x" * 1999] * 2 + ["x" * 999 + "y" + "x" * 1000] * 30
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    got = [tuple(r) for r in group_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()]
    assert len(got) == len(set(got)) and set(got) == plain_variants(words)


def test_words_of_texts_and_empty_table(spark):
    texts = [None, "", "Ab-CDEFGHI jklmnoÉ; 1234567 étéétéé", "x" * 20_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.word for r in words_of(docs).collect()) == ["cdefghi", "jklmnoÉ", "x" * 20_000, "étéétéé"]
    assert group_variants(words_of(docs.limit(0))).collect() == []
