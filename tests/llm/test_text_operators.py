"""Text operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from specmart.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_texts, token_digests
from specmart.llm.common import tokenizer_file
from specmart.llm.compression_quality import fit_quality, score_quality
from specmart.llm.license_scan import TEMPLATES, TemplateAutomaton, scan_licenses, scan_text
from specmart.llm.passage_dedup import WordCodes, remove_repeated_passages, repeated_passages, uncovered_runs
from specmart.llm.personal_data import find_personal_data
from specmart.llm.secret_ledger import RULES, redact, scan_into_ledger, scan_versions
from specmart.llm.sequence_packing import pack_documents, plan_sequences
from specmart.llm.shingle_join import similar_groups
from specmart.llm.spot_signatures import compare_with_edits

DOCS = "doc_id long, text string, part int, kind string"
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sta", "bo", "vi") for c in ("", "d", "ns", "ly")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, texts):
    """Documents with further columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.tiktoken")


ODD = [None, "", " \n\t ", "a", "x" * 3000, "日本語 🙂 ß <|endoftext|>", prose(1, 900), prose(1, 900)]


def test_encoding_equals_library_and_decodes(spark, vocabulary):
    bpe = ByteBpe(vocabulary)
    library = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rows = encode_texts(docs(spark, ODD), vocabulary).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = ODD[row.doc_id] or ""
        assert list(row.ids) == library.encode_ordinary(text)
        assert bpe.decode(row.ids) == text.encode()


def test_packing_is_gapless_and_holds_every_token(spark, vocabulary):
    texts = ODD + [prose(i, 20 + 13 * i) for i in range(60)]
    rows = pack_documents(docs(spark, texts), vocabulary).toPandas()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    sizes = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    assert rows.groupby("doc_id").length.sum().to_dict() == sizes
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    used = ordered.groupby("sequence_id").length.sum()
    assert used.max() <= 1024 and len(used) <= -(-sum(sizes.values()) // 1024) + 1


def test_plan_covers_each_length_once():
    lengths = {600: 5, 424: 5, 1024: 2, 30: 7, 1: 3}
    plan = plan_sequences(lengths)
    held = {s: sum(sizes.count(s) * times for sizes, times in plan) for s in lengths}
    assert held == lengths and sum(times for _, times in plan) == 8


def components(texts, words, percent):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        grams = [tuple(w[i : i + words]) for i in range(len(w) - words + 1)] or ([tuple(w)] if w else [])
        sets.append(set(grams))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), group[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_equal_all_pairs(spark, words, percent):
    rng, texts = random.Random(4), list(ODD)
    for base in range(6):
        original = prose(base + 10, 60 + 40 * base).split()
        for _ in range(12):
            copy = list(original)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    got = similar_groups(docs(spark, texts), words, percent).collect()
    assert sorted(map(tuple, got)) == components(texts, words, percent)


def test_passages_are_found_through_edits_and_cut(spark):
    passage = prose(50, 80).split()
    edited = passage[:40] + ["changed"] + passage[41:]
    own = [prose(60 + i, 100) for i in range(3)]
    texts = [f"{own[0]} {' '.join(passage)}", f"{own[1]} {' '.join(edited)} {own[2]}", None, "", prose(70, 300)]
    found = repeated_passages(docs(spark, texts)).collect()
    assert [(r.doc_id, r.source_doc_id) for r in found] == [(1, 0)]
    assert abs(found[0].first_word - 100) <= 1 and abs(found[0].end_word - 180) <= 1
    kept = {r.doc_id: r.text for r in remove_repeated_passages(docs(spark, texts)).collect()}
    assert len(kept) == 5 and kept[0] == texts[0] and kept[4] == texts[4]
    assert abs(len(kept[1].split()) - 200) <= 2


def test_passage_whose_parts_occur_earlier_elsewhere(spark):
    texts = []
    for seed in range(1000, 3000, 100):
        # Each line alone is too short to be a passage; together they are one.
        lines = [prose(seed + i, 26) for i in range(2)]
        for i, part in enumerate([*lines, " ".join(lines), " ".join(lines)]):
            texts.append(f"{prose(seed + 10 + i, 60)} {part} {prose(seed + 20 + i, 60)}")
    found = repeated_passages(docs(spark, texts)).collect()
    assert sorted((r.doc_id, r.source_doc_id) for r in found) == [(i + 3, i + 2) for i in range(0, len(texts), 4)]
    assert all(r.first_word <= 60 and r.end_word >= 112 for r in found)


def test_word_codes_are_equal_for_equal_words():
    texts = ["", " \n", "A b\ta  B\x0bab ba", "x" * 3000 + " é É 日本 a\x00 a", prose(1, 500)]
    coder, code_of = WordCodes(), {}
    for text in texts:
        words = text.encode().lower().split()
        codes = coder(text).tolist()
        assert len(codes) == len(words)
        assert all(code_of.setdefault(word, code) == code for word, code in zip(words, codes))
    assert len(set(code_of.values())) == len(code_of)


def test_every_repeated_window_lies_in_passages(spark):
    rng = random.Random(5)
    lines = [prose(5000 + i, rng.choice([20, 30, 55])) for i in range(12)]
    texts = [" ".join([prose(6000 + i, 15), *rng.choices(lines, k=4), prose(7000 + i, 15)]) for i in range(60)]
    covered = {}
    for r in repeated_passages(docs(spark, texts)).collect():
        covered.setdefault(r.doc_id, set()).update(range(r.first_word, r.end_word))
    earlier, repeated = set(), 0
    for doc_id, text in enumerate(texts):
        words = text.split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        for i, window in enumerate(windows):
            if window in earlier:
                repeated += 1
                assert covered[doc_id].issuperset(range(i, i + 50))
        earlier.update(windows)
    assert repeated > 100


def test_long_sequences_left_by_other_passages():
    places, sources = np.array([0, 1, 2, 30, 31, 90]), np.array([5, 6, 7, 0, 1, 8])
    source_ids = np.array([1, 1, 1, 2, 2, 1])
    assert uncovered_runs(places, source_ids, sources, [(0, 140)], 50) == []
    assert uncovered_runs(places, source_ids, sources, [], 50) == [(0, 52), (4, 50), (5, 50)]


def test_license_phrases_and_templates(spark):
    notice = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    )
    texts = ["Used under the MIT License; under the mit license", notice, notice.replace("free of", "out of"), None]
    rows = {r.doc_id: r for r in scan_licenses(docs(spark, texts)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (2, 1, 5, "mit")
    assert (rows[1].n_base, rows[1].labels, rows[1].first_word) == (0, "mit", None)
    assert rows[2].labels == "" and rows[3].n_words == 0
    automaton = TemplateAutomaton("a b [[c d]] {{2}} e")
    accepted = [automaton.accepts(f" {t} ".encode()) for t in ("a b e", "a b c d x e", "a b x y e", "a b x y z e", "a c e")]
    assert accepted == [True, True, True, False, False]


NOTICES = {
    "apache-2": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
    "your option) any later version.",
    "gpl-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "all-rights-reserved": "Copyright (c) 2020, The Example Authors. All rights reserved.",
}


def test_every_template_finds_its_published_notice():
    assert set(NOTICES) == set(TEMPLATES)
    assert {label: scan_text(notice)[5] for label, notice in NOTICES.items()} == {
        label: label for label in NOTICES
    }


def test_personal_data_seeds_and_contexts(spark):
    # Made-up addresses and numbers.
    texts = [f"contact: user{i}@mail.example.com and 4465758382889437 or 10.0.{i}.255" for i in range(8)]
    texts += ["contact: user9(at)mail", "call +1 (555) 010-4477 now 300.1.1.1", None, ""]
    rows = {r.doc_id: r for r in find_personal_data(docs(spark, texts)).collect()}
    assert [s.kind for s in rows[0].seeds] == ["email", "ip"] + (["card"] if luhn("4465758382889437") else [])
    assert [(s.kind, s.start, s.end) for s in rows[8].discovered] == [("like_email", 9, 22)]
    assert [s.kind for s in rows[9].seeds] == ["phone"] and not rows[10].seeds


def luhn(digits: str) -> bool:
    doubled = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def test_ledger_scans_only_new_contents(spark, tmp_path):
    # Made-up credentials.
    first = docs(spark, ["password = hunter22", "nothing", "password = hunter22", None])
    ledger = str(tmp_path / "ledger")
    found = {r.doc_id: r.findings for r in scan_into_ledger(first, ledger, first_run=True).collect()}
    assert [(f.kind, f.start, f.end) for f in found[2]] == [("assign", 0, 19)] and not found[3]
    assert spark.read.parquet(ledger).count() == 3
    more = first.unionByName(spark.createDataFrame([(9, "AKIA" + "X" * 16, 7, "x")], DOCS))
    _, new = scan_versions(more, spark.read.parquet(ledger))
    assert new.count() == 1
    clean = {r.doc_id: r.text for r in redact(more).collect()}
    assert clean == {0: "[assign]", 1: "nothing", 2: "[assign]", 3: None, 9: "[access]"}


def test_no_key_material_is_left(spark):
    # Made-up keys.
    lines = [hashlib.sha512(bytes([i])).hexdigest()[:64].replace("0", "+").replace("a", "Q") for i in range(5)] + ["Zk9+x3A="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""]
    texts = [
        "\n".join(["before", begin, *lines, end, "after it"]),
        "\r\n".join(["before", begin, *headers, *lines, end, "after it"]),
        "\n".join(["before", begin, *headers, *lines, "after it"]),
        "\\n".join(["before", begin, *lines, end, "after it"]),
        " ".join(["before", begin, *lines, end, "after it"]),
        "\n".join(["before", begin.replace("RSA", "PGP").replace("KEY", "KEY BLOCK"), "", *lines, "after it"]),
        f"before {begin} after it",
        "\n".join(["before", begin, *lines * 4000, end, "after it"]),
    ]
    for row in redact(docs(spark, texts)).collect():
        assert re.fullmatch(r"before(\s|\\n)+\[private_key\](\s|\\n)+after it", row.text), row.doc_id


def test_findings_of_a_former_rule_do_not_count(spark, monkeypatch):
    # A made-up access key.
    table = docs(spark, ["AKIA" + "X" * 20])
    monkeypatch.setitem(RULES, "access", "AKIA[A-Z0-9]{16}")
    _, ledger = scan_versions(table)
    monkeypatch.undo()
    found, _ = scan_versions(table, ledger)
    assert [(f.kind, f.start, f.end) for f in found.first().findings] == [("access", 0, 24)]


def test_pipeline_drops_what_the_classifier_rejects(spark, monkeypatch):
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: labels)
    monkeypatch.setattr(corpus_pipeline, "fit_quality", lambda _: None)
    monkeypatch.setattr(corpus_pipeline, "score_quality", lambda d, _: d.withColumn("quality_score", d.doc_id / 10))
    kept = corpus_pipeline.keep_good_quality(spark, docs(spark, ["text"] * 10), "").collect()
    assert sorted(r.doc_id for r in kept) == [5, 6, 7, 8, 9]


def test_quality_learns_from_the_end_of_long_texts(spark):
    # All texts start alike; only what follows after many thousand characters tells them apart.
    start = prose(3, 2000)
    rows = [(i, start + " " + (prose(i, 1500) if i % 2 else "".join(random.Random(i).choices("#$%&0123456789=?", k=9000))), i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = score_quality(table.where("doc_id >= 40"), fit_quality(table.where("doc_id < 40"))).toPandas()
    assert ((scored.quality_score >= 0.5) == (scored.quality == 1)).mean() > 0.95


def test_quality_on_held_out_rows(spark):
    good = [prose(i, 150) + "." for i in range(80)]
    bad = [" ".join(f"{w.upper()}!!" for w in prose(i + 500, 150).split()) for i in range(80)]
    rows = [(i, t, i % 2) for i, t in enumerate(t for pair in zip(bad, good) for t in pair)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(table.where("doc_id % 4 < 2"))
    scored = score_quality(table.where("doc_id % 4 >= 2"), model).toPandas()
    assert ((scored.quality_score >= 0.5) == (scored.quality == 1)).mean() > 0.95
    odd = score_quality(docs(spark, ODD), model).toPandas()
    assert len(odd) == len(ODD) and odd.quality_score.between(0, 1).all()


def test_fingerprints_of_edited_texts(spark):
    texts = ["The cat of the old house and the green garden was in a small town.", None, "", "no anchors", prose(3, 40)]
    rows = {r.doc_id: r for r in compare_with_edits(docs(spark, texts).select("doc_id", "text").fillna(""), 3).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        after, half = plain[i - 1], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert re.fullmatch("([0-9a-f]{8})+", rows[i].fingerprint)
    assert rows[1].fingerprint == rows[2].fingerprint and rows[2].near_next == 1.0
    assert rows[0].near_next == 0.0


def test_empty_tables(spark, vocabulary):
    none = docs(spark, [])
    for result in (
        token_digests(none, vocabulary),
        pack_documents(none, vocabulary),
        similar_groups(none, 3, 90),
        repeated_passages(none),
        scan_licenses(none),
        find_personal_data(none),
        scan_versions(none)[0],
        compare_with_edits(none.select("doc_id", "text"), 3),
    ):
        assert result.count() == 0
    model = fit_quality(spark.createDataFrame([], "doc_id long, text string, quality int"))
    assert np.allclose(score_quality(docs(spark, ["a"]), model).toPandas().quality_score, 0.5)
    assert os.path.exists(vocabulary)
