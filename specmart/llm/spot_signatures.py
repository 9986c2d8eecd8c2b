"""Document fingerprints from spots: content words that follow common words.

After each run of common words (the anchor), the next two content words form a chain.
Boilerplate such as lists and menus holds few anchors, so the chains describe the prose.
A fingerprint is the set of its chains' hashes.  Fingerprints are classed by their
length; two whose lengths are too far apart for the wanted likeness are not compared.
Everything runs as SQL functions.

Defined results: a text without any chain, the empty one included, has one signature of
all its words, so equal texts always have equal fingerprints; null counts as empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specmart.llm.common import read_documents

# Common words of English, French, German and Spanish.
ANCHORS = """
    a an and are as at be by for from has have in is it not of on or that the this to was were which with
    au aux ce dans des du en est et il la le les ne par pas pour que qui se sur un une
    als auch auf das dem den der die ein eine für ist mit nicht sich sie und von zu
    al como con de del el es la las lo los no para por su una y
""".split()


def signatures(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of a text's chains."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " "), F.lit(" "))
    # "|anchor:word word |anchor:word ..." with runs of anchors as their last one.
    anchors = "|".join(sorted(set(ANCHORS)))
    marked = F.regexp_replace(words, rf"(?<= )(?:({anchors}) )++", "|$1:")
    chains = F.regexp_extract_all(marked, F.lit(r"\|(?=([^ :]+:[^ |]+ (?:\|[^ :]+:)?[^ |]+) )"), F.lit(1))
    code = lambda chain: F.hash(F.regexp_replace(chain, r" \|[^:]+:", " ")).cast("long").bitwiseAND(0xFFFFFFFF)
    # A text without chains has this list empty; see `fingerprinted`.
    return F.array_sort(F.array_distinct(F.transform(chains, code)))


def fingerprinted(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the signatures of a text column as ``name``."""
    whole = F.array(F.hash(F.lower(text)).cast("long").bitwiseAND(0xFFFFFFFF))
    return rows.withColumn(name, signatures(F.col(text))).withColumn(
        name, F.when(F.size(name) == 0, whole).otherwise(F.col(name))
    )


def fingerprint_text(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def length_class(found: Column, least: float) -> Column:
    """Fingerprints of likeness ``least`` are in the same or in neighbouring classes."""
    return F.floor(F.log(F.size(found).cast("double")) / -math.log(least)).cast("int")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness; 0 without a comparison where lengths rule out ``least``."""
    n, m = F.size(a), F.size(b)
    both = F.size(F.array_intersect(a, b))
    exact = both / (n + m - both)
    return exact if not least else F.when(F.least(n, m) < F.greatest(n, m) * least, 0.0).otherwise(exact)


def with_next_text(docs: DataFrame, parts: int) -> DataFrame:
    """Add ``next_text``: the text of the next lower ``doc_id``; the lowest gets the highest's.

    Documents are sorted within ranges of ids.  Each range also holds a copy of the next
    range's first document, so no sort sees more than its range.
    """
    steps = [i / parts for i in range(1, parts)]
    bounds = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, steps)), 10_000).alias("b")).first().b or []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda b: b < F.col("doc_id")))
    rows = docs.withColumn("part", part if bounds else F.lit(0))
    # One id per range reaches the driver.
    tops = sorted(((r.part, r.top) for r in rows.groupBy("part").agg(F.max("doc_id").alias("top")).collect()), reverse=True)
    follows = {tops[i][1]: tops[i - 1][0] for i in range(len(tops)) if tops[i][1] is not None}
    copies = rows.where(F.col("doc_id").isin(*follows)) if follows else rows.limit(0)
    if follows:
        target = F.create_map(*(F.lit(x) for pair in follows.items() for x in pair))
        copies = copies.withColumn("part", target[F.col("doc_id")])
    both = rows.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)))
    order = Window.partitionBy("part").orderBy("copy", F.desc_nulls_last("doc_id"))
    return both.withColumn("next_text", F.lead("text").over(order)).where("not copy").drop("part", "copy")


def compare_with_edits(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprints of every text, of the text with its second half exchanged, and of the next."""
    rows = with_next_text(docs, parts).withColumn("n_chars", F.length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", edited)
    for text, name in (("text", "own"), ("edited", "changed"), ("next_text", "following")):
        rows = fingerprinted(rows, text, name)
    return rows.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
        length_class(F.col("own"), 0.8).alias("length_class"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole corpus beside those of edited and neighbouring texts."""
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_with_edits(read_documents(spark, data_dir), parts)
