"""Address rules and the two character models, on addresses made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from specmart.llm.url_filter import (
    ALPHABET,
    END,
    ORDER,
    PRIOR,
    SITE_RULES,
    START,
    _grams,
    _log_ratios,
    judge_addresses,
)

GOOD = [f"https://{name}.example.com/en/{n}" for n, name in enumerate(["garden", "harbour", "museum", "village", "orchard"] * 8)]
BAD = [f"http://{name}.example.com/en/{n}" for n, name in enumerate(["mega-casino", "free-poker", "casino-win", "top-slots", "big-casino"] * 8)]
# Each kind over many hosts, so that some are kept out for the threshold.
MANY = [u.replace("://", f"://{chr(97 + i // 26)}{chr(97 + i % 26)}.") for i, u in enumerate(GOOD + BAD)]


def judged(spark, urls):
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, score string")
    return {r.page_id: r for r in judge_addresses(rows, SITE_RULES).collect()}


def brute_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = re.split("[?#]", url.split("://", 1)[1], maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]", lambda m: m.group().lower(), host), slash + path


def brute_rule(host, path):
    fits = [r for r in SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_parts_and_rules_equal_plain_search(spark):
    urls = [
        None, "", "no address", "://", "http://", "HTTP://A.Example.NET/EN/x", "http://example.net/en/", "http://example.net/en",
        "http://badexample.net/en/a", "http://net", "http://net/", "http://x.org/fr/1?u=http://a.net/", "http://x.org?/fr/",
        "http://example.com/de/#top", "http://ÉCOLE.example.org/fr/", "line\nbreak://a.org/fr/\n1", "http://x.org/fr/" + "y" * 50_000,
        "http://x.org/fr/1", "http://x.org/fr/1",
    ]
    rows = judged(spark, urls)
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        assert (rows[i].host, rows[i].path) == brute_parts(url), url
        rule = brute_rule(rows[i].host, rows[i].path)
        assert rows[i].rule == (rule and rule.host + rule.path), url
        assert rows[i].verdict == (rule.verdict if rule else "allow"), url


def test_verdicts_follow_the_spelling(spark):
    # Written as one word, "megacasino" is no unwanted word; only its spelling tells.
    urls = [*MANY, "http://ob.megacasino.example.com/en/7", "https://oa.museumgarden.example.com/en/9"]
    rows = judged(spark, urls)
    assert [rows[i].verdict for i in range(len(MANY))] == ["allow"] * len(GOOD) + ["block"] * len(BAD)
    assert rows[len(MANY)].score < min(rows[i].score for i in range(len(GOOD))) < rows[len(MANY) + 1].score


def test_without_examples_of_one_kind_all_is_allowed(spark):
    assert {r.verdict for r in judged(spark, GOOD).values()} == {"allow"}
    empty = judge_addresses(spark.createDataFrame([], "page_id int, url string"), SITE_RULES)
    assert empty.columns == ["page_id", "url", "host", "path", "rule", "score", "verdict"] and empty.count() == 0


def test_ratios_equal_recursive_smoothing(spark):
    texts = {"wanted": ["ab/0", "abc", "aab"], "unwanted": ["bbc", "cab/00"]}
    seen = {kind: defaultdict(Counter) for kind in texts}
    for kind, shapes in texts.items():
        for text in (START * ORDER + s + END for s in shapes):
            for at in range(ORDER, len(text)):
                for order in range(ORDER + 1):
                    seen[kind][text[at - order : at]][text[at]] += 1

    def estimate(kind, context, char):
        rest = estimate(kind, context[1:], char) if context else 1 / ALPHABET
        after = seen[kind][context]
        return (after[char] + PRIOR * rest) / (after.total() + PRIOR)

    rows = [(s, kind == "unwanted") for kind, shapes in texts.items() for s in shapes]
    grams = _grams(spark.createDataFrame(rows, "shape string, is_unwanted boolean")).groupBy("gram")
    got = _log_ratios(grams.agg(F.count_if(~F.col("is_unwanted")).alias("wanted"), F.count_if("is_unwanted").alias("unwanted"))).collect()
    assert len(got) > 10
    for row in got:
        want = math.log(estimate("wanted", row.gram[:-1], row.gram[-1]) / estimate("unwanted", row.gram[:-1], row.gram[-1]))
        assert math.isclose(row.ratio, want, rel_tol=1e-9), row.gram
