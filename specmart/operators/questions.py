"""The catalogue assistant as a batch job over a whole question log.

Brand mentions are found with an equi-join instead of testing every
question against every brand: each brand is keyed by its first few
characters, each question contributes its distinct grams of that length,
and only the (rare) gram matches are verified against the full text.  The
work grows with total text length plus true candidates, never with
questions x brands, and no text is ever copied per position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specmart.functions.text import fold_case, is_blank

# Comparative words of the assistant's rules, as it spells them.
SUPERLATIVE_WORDS = ["most", "longest", "highest", "best", "biggest", "largest", "fastest", "quickest"]
INFERIOR_WORDS = ["least", "shortest", "lowest", "worst", "smallest", "slowest"]

# Length of the gram that keys a brand (shorter brands use their full length).
GRAM = 3


def distinct_questions(questions: DataFrame, id_col: str = "question_id") -> DataFrame:
    """One row per question id; the log is written at least once."""
    return questions.dropDuplicates([id_col])


def known_brands(vehicles: DataFrame) -> DataFrame:
    """``(brand_key, first_row_id)``: lower-cased catalogue brands, untrimmed."""
    return (
        vehicles.where(F.col("brand").isNotNull())
        .groupBy(fold_case("brand").alias("brand_key"))
        .agg(F.min("row_id").alias("first_row_id"))
    )


def brand_mentions(questions: DataFrame, brands: DataFrame, id_col: str = "question_id") -> DataFrame:
    """``(question_id, brand_key, mention_rank)`` for every brand in a question.

    A brand is mentioned when its key occurs anywhere in the lower-cased
    text, even inside a word or another brand.  Rank: longer keys first,
    then the brand's first appearance in the catalogue.  Blank text has no
    mentions.  ``questions`` must hold one row per id.
    """
    q = questions.where(~is_blank("text")).select(F.col(id_col).alias("_qid"), fold_case("text").alias("q"))
    keyed = brands.select(
        "brand_key",
        "first_row_id",
        F.length("brand_key").alias("_len"),
        F.least(F.length("brand_key"), F.lit(GRAM)).alias("_glen"),
    ).withColumn("_gram", F.substring("brand_key", 1, GRAM))
    keyed = keyed.where(F.col("_len") > 0)
    gram_lens = sorted({r["_glen"] for r in keyed.select("_glen").distinct().collect()})
    if not gram_lens:
        return questions.sparkSession.createDataFrame([], f"{id_col} bigint, brand_key string, mention_rank int")
    # The distinct grams of each question, one array per gram length in use
    # (at most GRAM): a zero-width look-ahead match at every position yields
    # every window in one linear pass, with no per-position substring.
    arrays = [F.regexp_extract_all("q", F.lit(f"(?s)(?=(.{{{g}}}))"), 1) for g in gram_lens]
    grams = q.select("_qid", F.explode(F.array_distinct(F.concat(*arrays) if len(arrays) > 1 else arrays[0])).alias("_gram"))
    candidates = grams.join(keyed, "_gram").select("_qid", "brand_key", "_len", "first_row_id").distinct()
    # Candidates share a brand's first characters; the full text decides.
    verified = candidates.join(q, "_qid").where(F.col("q").contains(F.col("brand_key"))).select(
        "_qid", "brand_key", "_len", "first_row_id"
    )
    w = Window.partitionBy("_qid").orderBy(F.desc("_len"), F.asc("first_row_id"), F.asc("brand_key"))
    return verified.select(
        F.col("_qid").alias(id_col),
        "brand_key",
        F.row_number().over(w).cast("int").alias("mention_rank"),
    )


def _has(q: Column, *words: str) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | q.contains(w)
    return out


def intent_flags(text: Column) -> dict[str, Column]:
    """The keyword tests of the rules, each evaluated once per question."""
    q = F.lower(text)
    return {
        "_blank": is_blank(text),
        "_sup": _has(q, *SUPERLATIVE_WORDS),
        "_inf": _has(q, *INFERIOR_WORDS),
        "_brand": q.contains("brand"),
        "_range": q.contains("range"),
        "_battery": q.contains("battery"),
        "_speed": q.contains("speed"),
        "_fastest": q.contains("fastest"),
        "_quickest": q.contains("quickest"),
        "_range_top": _has(q, "longest", "highest", "best", "most", "max"),
        "_accel": _has(q, "acceleration", "0-100", "0 to 100"),
        "_eff": _has(q, "efficien", "consumption"),
        "_rank": _has(q, "compare", "top", "best", "rank"),
        "_segment": q.contains("segment"),
        "_charge": _has(q, "charging", "charge"),
    }


def intent_from_flags(n_mentions: Column) -> Column:
    """The first matching rule, over the flag columns of ``intent_flags``.

    Rules, in order: help (blank), compare_brands (2+ mentions),
    brand_profile (1 mention), brands_by_range, max_range, min_range,
    brands_by_speed, brands_by_battery, max_speed, min_acceleration,
    max_battery, min_battery, least_efficient, most_efficient,
    range_battery_corr, top_brands, segments, charging, snapshot.
    """
    c = F.col
    polar = c("_sup") | c("_inf")
    return (
        F.when(c("_blank"), "help")
        .when(n_mentions >= 2, "compare_brands")
        .when(n_mentions == 1, "brand_profile")
        .when(c("_brand") & c("_range") & polar, "brands_by_range")
        .when(c("_range") & c("_range_top"), "max_range")
        .when(c("_range") & c("_inf"), "min_range")
        .when(c("_brand") & (c("_speed") | c("_fastest")) & polar, "brands_by_speed")
        .when(c("_brand") & c("_battery") & polar, "brands_by_battery")
        .when((c("_speed") | c("_fastest") | c("_quickest")) & (c("_sup") | c("_speed")), "max_speed")
        .when(c("_accel"), "min_acceleration")
        .when(c("_battery") & c("_sup"), "max_battery")
        .when(c("_battery") & c("_inf"), "min_battery")
        .when(c("_eff") & c("_inf"), "least_efficient")
        .when(c("_eff"), "most_efficient")
        .when(c("_range") & c("_battery"), "range_battery_corr")
        .when(c("_brand") & c("_rank"), "top_brands")
        .when(c("_segment"), "segments")
        .when(c("_charge"), "charging")
        .otherwise("snapshot")
    )


def question_intents(questions: DataFrame, mentions: DataFrame, id_col: str = "question_id") -> DataFrame:
    """``(question_id, intent, n_mentions, inferior, <other question columns>)``.

    ``inferior`` marks questions asking for the low end (shortest, slowest,
    ...), which turns brand rankings ascending.
    """
    counts = mentions.groupBy(id_col).agg(F.count(F.lit(1)).cast("int").alias("n_mentions"))
    tagged = questions.join(counts, id_col, "left").withColumn(
        "n_mentions", F.coalesce(F.col("n_mentions"), F.lit(0))
    )
    flags = intent_flags(F.col("text"))
    with_flags = tagged.withColumns(flags)
    return (
        with_flags.withColumn("intent", intent_from_flags(F.col("n_mentions")))
        .withColumn("inferior", F.coalesce(F.col("_inf"), F.lit(False)))
        .drop(*flags.keys())
    )
