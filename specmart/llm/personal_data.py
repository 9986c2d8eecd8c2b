"""Personal data found by patterns and by the contexts that such data stand in.

Seeds are e-mail and IP addresses, card and phone numbers of fixed form.  The word
before a seed is a lexical pattern.  Patterns and the identifiers they introduce form a
graph that is scored in rounds: a pattern is as reliable as the identifiers it
introduces, an identifier as its best pattern.  Identifiers of unknown form behind
reliable patterns are reported too.  Everything runs as SQL functions, grouping and joins.

Defined results: a null or empty text has no spans; equal texts have equal spans;
seeds of different kinds may overlap; identifiers that touch a seed are not repeated.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.llm.common import read_documents, text_or_empty
from specmart.llm.spans import as_spans, span_text, with_matches
from specmart.session import materialize

# Forms of the seeds.  Possessive parts and the checks before them only keep long runs
# of letters or digits from being tried again at every character.
SEEDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word that holds a digit, as identifiers do.
IDENTIFIER = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
ROUNDS = 3
# Seeds of different value that a pattern introduces at least, and its least score.
LEAST_SEEDS = 5
LEAST_SCORE = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Checksum of up to 19 digits: every second one from the right counts double."""
    padded = F.lpad(digits, 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    each = [F.substring(doubled if i % 2 else padded, i + 1, 1).cast("int") for i in range(19)]
    return reduce(add, each) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
    "card": lambda v: (F.length(_digits(v)) <= 19) & passes_luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _valid_matches(kind: str) -> Column:
    return F.filter(kind, lambda m: VALID[kind](m["value"]))


def seeds_and_identifiers(docs: DataFrame) -> DataFrame:
    """Per document its ``seeds`` and the ``identifiers`` with the word before each."""
    rows = docs.select("doc_id", text_or_empty("text").alias("text"))
    rows = with_matches(rows, "text", SEEDS | {"identifier": IDENTIFIER})
    rows = rows.withColumns({kind: _valid_matches(kind) for kind in SEEDS})
    seeds = F.concat(*(as_spans(F.col(kind), i, kind) for i, kind in enumerate(SEEDS)))
    rows = rows.select("doc_id", seeds.alias("seeds"), "identifier")

    def candidate(m: Column) -> Column:
        before = F.rtrim(F.translate(m["before"], "\t\n\r\f\x0b", "     "))
        seed = F.filter("seeds", lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"]))
        return F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            F.lower(F.substring_index(before, " ", -1)).alias("pattern"),
            F.xxhash64(m["value"]).alias("identifier"),
            F.get(seed, F.lit(0))["kind"].alias("kind"),
        )

    return rows.select("doc_id", "seeds", F.transform("identifier", candidate).alias("identifiers"))


def reliable_patterns(identifiers: DataFrame) -> DataFrame:
    """``pattern, like`` (a kind) of the contexts that introduce one kind of personal data.

    ``identifiers`` has one row per place: ``pattern, identifier, kind`` (null: no seed).
    A word that introduces all kinds alike, as common words do, has a low score for each.
    """
    edges = materialize(
        identifiers.where("pattern <> ''")
        .groupBy("pattern", "identifier")
        .agg(F.count("*").alias("n"), F.max("kind").alias("seed")),
        "pattern-graph",
    )
    weighted = edges.select("*", F.col("seed").alias("kind"), F.lit(1.0).alias("trust"))
    for turn in range(ROUNDS):
        share = [
            F.struct((F.sum(F.when(F.col("kind") == k, F.col("n") * F.col("trust")).otherwise(0.0)) / F.sum("n")).alias("score"), F.lit(k).alias("kind"))
            for k in SEEDS
        ]
        # Only patterns with enough different seeds stay in the graph.
        scores = materialize(
            weighted.groupBy("pattern")
            .agg(F.greatest(*share).alias("best"), F.count("seed").alias("seeds"))
            .where(F.col("seeds") >= LEAST_SEEDS)
            .select("pattern", "best.score", F.col("best.kind").alias("like")),
            "pattern-scores",
        )
        if turn < ROUNDS - 1:
            # Identifiers that are no seed get the kind and score of their best pattern.
            trusted = (
                edges.where("seed is null")
                .join(scores, "pattern")
                .groupBy("identifier")
                .agg(F.max(F.struct("score", "like")).alias("best"))
            )
            weighted = edges.join(trusted, "identifier", "left").select(
                *edges.columns,
                F.coalesce("seed", F.col("best.like")).alias("kind"),
                F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("best.score", F.lit(0.0))).alias("trust"),
            )
    return scores.where(F.col("score") >= LEAST_SCORE).select("pattern", "like")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``seeds`` and the ``discovered`` spans."""
    found = materialize(seeds_and_identifiers(docs), "personal-data")
    places = found.select("doc_id", F.inline("identifiers"))
    patterns = reliable_patterns(places)
    kinds = list(SEEDS)
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("like")).cast("int") + len(kinds)
    span = F.struct(rank.alias("place"), F.concat(F.lit("like_"), "like").alias("kind"), "start", "end")
    discovered = (
        places.where("kind is null").join(patterns, "pattern").groupBy("doc_id").agg(F.collect_set(span).alias("discovered"))
    )
    none = F.array().cast("array<struct<place:int,kind:string,start:int,end:int>>")
    return found.join(discovered, "doc_id", "left").select(
        "doc_id", "seeds", F.coalesce("discovered", none).alias("discovered")
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole corpus."""
    found = find_personal_data(read_documents(spark, data_dir))
    ordered = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["place"], s["start"], s["end"], s["kind"])))
    count = lambda kind: F.size(F.filter("seeds", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in SEEDS),
        F.sha2(span_text(ordered(F.col("seeds"))), 256).alias("base_sha256"),
        span_text(ordered(F.concat("seeds", "discovered"))).alias("spans"),
    )
