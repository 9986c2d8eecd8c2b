"""Web addresses judged by site rules and by two character language models.

Rules decide the addresses they fit.  All others are judged by how they are spelled:
one variable-order Markov model is learned from addresses of wanted sites and one from
those whose host holds an unwanted word.  The mean log-likelihood ratio per character
is the score, and a threshold calibrated on hosts kept out of both models turns it into
a verdict.  An address is reduced to its shape (host and path, digit runs as one zero),
and each shape counts once, so that a site's size does not sway the models.  Counts,
ratios and scores are all joined tables, and what is learned grows with the input.

Defined results: an address that is null or has no ``://`` has an empty host and path,
scores null and is allowed, as is every address while examples of one kind are missing.
Repeated rows are judged alike, and other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.session import materialize, temporary_stages
from specmart.sources.feed import read_table

# Characters of context that the models look back on.
ORDER = 4
# Characters that the lowest order falls back on, all alike.
ALPHABET = 64
# Observations that a lower order's estimate weighs as much as.
PRIOR = 8
# One host in this many is kept out of the models to calibrate the threshold.
CALIBRATION_SHARE = 4
START, END = "\x02", "\x03"

# Words that mark a host as unwanted, as its parts between dots and hyphens.
UNWANTED_WORDS = [
    "ads", "adult", "bet", "bets", "betting", "bingo", "casino", "dating", "escort", "gambling", "lottery", "payday",
    "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "viagra", "warez", "xxx",
]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str


SITE_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_address_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``, both empty without a ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(text, ADDRESS, 1), upper, upper.lower()),
            "path": F.regexp_extract(text, ADDRESS, 2),
        }
    )


def fitting_rule(rules: list[Rule], host: str = "host", path: str = "path") -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), F.col(host)).endswith("." + rule.host) & F.col(path).startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def _grams(shapes: DataFrame) -> DataFrame:
    """Every character of a shape with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit(START * ORDER), F.col("shape"), F.lit(END))
    starts = F.sequence(F.lit(1), F.length("shape") + 1)
    return shapes.withColumn("padded", padded).withColumn("at", F.explode(starts)).select(
        *shapes.columns, F.substring("padded", F.col("at"), F.lit(ORDER + 1)).alias("gram")
    )


def _log_ratios(counts: DataFrame) -> DataFrame:
    """``gram, ratio``: log-likelihood under wanted less that under unwanted addresses.

    Each order adds what followed its context to the next lower order's estimate, which
    weighs like ``PRIOR`` observations, so that rare contexts lean on shorter ones.
    """
    kinds = ["wanted", "unwanted"]
    lower = None
    for order in range(ORDER + 1):
        level = (
            counts.groupBy(F.substring("gram", ORDER + 1 - order, order + 1).alias("gram"))
            .agg(*[F.sum(k).alias(k) for k in kinds])
            .withColumn("context", F.substring("gram", 1, order))
        )
        seen = level.groupBy("context").agg(*[F.sum(k).alias(f"{k}_seen") for k in kinds])
        level = level.join(seen, "context")
        if lower is None:
            rest = {k: F.lit(1.0 / ALPHABET) for k in kinds}
        else:
            level = level.withColumn("tail", F.substring("gram", 2, order)).join(lower, "tail")
            rest = {k: F.col(f"{k}_p") for k in kinds}
        estimates = [((F.col(k) + PRIOR * rest[k]) / (F.col(f"{k}_seen") + PRIOR)).alias(f"{k}_p") for k in kinds]
        lower = level.select(F.col("gram").alias("tail"), *estimates)
    return lower.select(F.col("tail").alias("gram"), F.log(F.col("wanted_p") / F.col("unwanted_p")).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score that best parts the kept-out examples, each kind weighing the same.

    Scores are counted in steps of 0.01 between -20 and 20, so few rows come back.
    """
    step = F.round(F.greatest(F.least("score", F.lit(20.0)), F.lit(-20.0)) * 100).cast("int")
    rows = (
        scored.where("kept_out")
        .groupBy(step.alias("step"))
        .agg(F.count_if(~F.col("is_unwanted")).alias("good"), F.count_if("is_unwanted").alias("bad"))
        .orderBy("step")
        .collect()
    )
    n_good, n_bad = sum(r.good for r in rows), sum(r.bad for r in rows)
    if not n_good or not n_bad:
        return 0.0
    best, threshold, good, bad = 0.0, 0.0, 0, 0
    for row, after in zip(rows, rows[1:]):
        good, bad = good + row.good, bad + row.bad
        parted = bad / n_bad - good / n_good
        if parted > best:
            best, threshold = parted, (row.step + after.step) / 200
    return threshold


def shape_scores(shapes: DataFrame) -> tuple[DataFrame, float]:
    """``shape, score`` of all shapes, and the least score of a wanted address.

    ``shapes`` holds distinct ``shape, host`` and whether the host ``is_unwanted``.
    """
    kept_out = F.pmod(F.xxhash64("host"), F.lit(CALIBRATION_SHARE)) == 0
    shapes = materialize(shapes.withColumn("kept_out", kept_out), "address-shapes")
    learn = {"wanted": ~F.col("is_unwanted") & ~F.col("kept_out"), "unwanted": F.col("is_unwanted") & ~F.col("kept_out")}
    # Grams that only kept-out addresses hold count 0, so that they get a ratio too.
    counts = _grams(shapes).groupBy("gram").agg(*[F.count_if(test).alias(kind) for kind, test in learn.items()])
    ratios = materialize(_log_ratios(materialize(counts, "address-grams")), "address-ratios")
    scores = _grams(shapes).join(ratios, "gram").groupBy("shape", "is_unwanted", "kept_out").agg(F.avg("ratio").alias("score"))
    scored = materialize(scores, "address-scores")
    return scored.select("shape", "score"), _threshold(scored)


def judge_addresses(
    pages: DataFrame, rules: list[Rule], unwanted_words: list[str] = UNWANTED_WORDS, url: str = "url"
) -> DataFrame:
    """All columns of ``pages`` and ``host, path, rule, score, verdict``.

    Columns of these names in ``pages`` are replaced.
    """
    pages = pages.drop("host", "path", "rule", "score", "verdict")
    with temporary_stages(pages.sparkSession) as keep:
        parted = with_address_parts(pages, url).withColumns(
            {
                "_shape": F.regexp_replace(F.concat("host", "path"), "[0-9]+", "0"),
                "_unwanted": F.arrays_overlap(
                    F.split("host", "[.-]"), F.lit(unwanted_words).cast("array<string>")
                ),
                "_ruled": fitting_rule(rules),
            }
        )
        shapes = (
            parted.where("_shape <> ''")
            .groupBy(F.col("_shape").alias("shape"))
            .agg(F.min("host").alias("host"), F.max("_unwanted").alias("is_unwanted"))
        )
        scores, least = shape_scores(shapes)
        kinds = shapes.agg(F.count_distinct("is_unwanted")).first()[0]
        by_spelling = F.lit("allow") if kinds < 2 else F.when(F.col("score") < least, "block").otherwise("allow")
        judged = parted.join(keep(scores).withColumnRenamed("shape", "_shape"), "_shape", "left").select(
            *pages.columns,
            "host",
            "path",
            F.col("_ruled.rule").alias("rule"),
            "score",
            F.coalesce("_ruled.verdict", by_spelling).alias("verdict"),
        )
    return judged


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_addresses(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "score")
