"""Secrets in every version of every document, each content scanned once.

Contents are addressed by their SHA-256.  A ledger table remembers which content was
scanned under which version of which rule.  A run scans only pairs that the ledger
lacks, adds what it finds, and joins the findings back to all documents that hold the
content.  Scanning uses SQL functions only.

Defined results: a null or empty text has no findings; repeated contents are scanned
once and reported for every document; a changed rule is scanned again everywhere.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.llm.common import read_documents, text_or_empty
from specmart.llm.spans import as_spans, span_text, with_matches
from specmart.session import materialize, run_folder

# Assignments to secret-like names, cloud access keys, long hexadecimal strings.
BASE_RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
}
# A private key reaches from its first line to its last.  Without a last line it ends with
# its headers and long base64 words, and the shorter line that may follow them.
_KEY_LINE = r"[A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
_TO_LAST_LINE = rf"[^-]*+(?:-{{1,4}}+[^-]++)*+-----END {_KEY_LINE}"
_BREAKS = r"(?:\s|\\[nr])"
_KEY_WORDS = (
    rf"(?:{_BREAKS}++(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+)*+"
    rf"(?:{_BREAKS}++[A-Za-z0-9+/=]{{16,}}+)*+"
    r"(?:(?:\r?\n|\\n)[\x20\t]*+[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\\"']|$)))?+"
)
# Formats that name their issuer or content.
ISSUED_RULES = {
    "repository_token": r"(?<![A-Za-z0-9])gh[pousr]_[A-Za-z0-9]{36,}+",
    "signed_token": r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++",
    "private_key": rf"-----BEGIN {_KEY_LINE}(?:{_TO_LAST_LINE}|{_KEY_WORDS})",
}
RULES = BASE_RULES | ISSUED_RULES
# The assigned value is what follows name, sign and quote.
ASSIGNED_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
LEAST_VALUE = 6
LEDGER_SCHEMA = (
    "blob string, rules array<string>, findings array<struct<start:int,place:int,kind:string,end:int>>"
)


def rule_version(kind: str) -> str:
    """Name and checksum of a rule; a changed pattern is a new version."""
    text = RULES[kind] + (f"{ASSIGNED_VALUE}{LEAST_VALUE}" if kind == "assign" else "")
    return f"{kind}-{hashlib.sha256(text.encode()).hexdigest()[:12]}"


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """Ledger rows for ``blob, text, seen`` (versions of rules that are done)."""
    found = blobs
    for kind in RULES:
        # A rule that has seen the content gets no text to scan.
        due = ~F.array_contains("seen", rule_version(kind))
        found = found.withColumn(f"text_{kind}", F.when(due, F.col("text")))
        found = with_matches(found, f"text_{kind}", {kind: RULES[kind]})
    long_enough = lambda m: F.length(F.regexp_extract(m["value"], ASSIGNED_VALUE, 1)) >= LEAST_VALUE
    found = found.withColumn("assign", F.filter("assign", long_enough))
    spans = F.concat(*(as_spans(F.col(kind), i, kind) for i, kind in enumerate(RULES)))
    ordered = F.transform(spans, lambda s: F.struct(s["start"], s["place"], s["kind"], s["end"]))
    versions = F.array(*(F.lit(rule_version(kind)) for kind in RULES))
    return found.select(
        "blob", F.array_except(versions, "seen").alias("rules"), F.array_sort(ordered).alias("findings")
    )


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Findings for every row of ``doc_id, text`` and the new ledger rows.

    Append the second table to the ledger to make the next run incremental.
    """
    versions = versions.select("doc_id", text_or_empty("text").alias("text"))
    spark = versions.sparkSession
    ledger = spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger
    paths = materialize(versions.select("doc_id", F.sha2("text", 256).alias("blob")), "content-addresses")
    current = F.array(*(F.lit(rule_version(kind)) for kind in RULES))
    done = ledger.groupBy("blob").agg(F.array_intersect(F.flatten(F.collect_list("rules")), current).alias("seen"))
    due = (
        paths.groupBy("blob")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(done, "blob", "left")
        .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        .where(F.size("seen") < len(RULES))
    )
    # Repeated ids may hold other texts; the address says which one is meant.
    texts = versions.join(due, "doc_id").where(F.sha2("text", 256) == F.col("blob")).dropDuplicates(["blob"])
    new = materialize(scan_blobs(texts), "scanned-contents")
    # Findings of a rule's former versions no longer count.
    by_current = lambda f: reduce(
        or_, ((f["kind"] == kind) & F.array_contains("rules", rule_version(kind)) for kind in RULES)
    )
    known = ledger.unionByName(new).withColumn("findings", F.filter("findings", by_current)).where(F.size("findings") > 0)
    # A content has at most one row per run that added a rule version.
    live = F.flatten(F.collect_list("findings"))
    findings = known.groupBy("blob").agg(F.array_sort(F.array_distinct(live)).alias("findings"))
    nothing = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    found = paths.join(findings, "blob", "left").select(
        "doc_id", "blob", F.coalesce("findings", nothing).alias("findings")
    )
    return found, new


def scan_into_ledger(versions: DataFrame, ledger_path: str, first_run: bool = False) -> DataFrame:
    """Scan against the ledger stored at ``ledger_path`` and add to it."""
    spark = versions.sparkSession
    ledger = None if first_run else spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    found, new = scan_versions(versions, ledger)
    found = found if first_run else materialize(found, "findings")
    new.write.mode("append").parquet(ledger_path)
    return found


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret replaced by its kind in brackets."""
    found, _ = scan_versions(docs)
    secret = found.where(F.size("findings") > 0).groupBy("doc_id").agg(F.max("findings").alias("_findings"))
    joined = docs.join(secret, "doc_id", "left")

    def step(state, f):
        # Findings may overlap: text is kept from the furthest end so far.
        begins = F.greatest(f["start"], state["at"])
        kept = F.substring(F.col("text"), state["at"] + 1, begins - state["at"])
        mark = F.when(f["end"] > state["at"], F.concat(F.lit("["), f["kind"], F.lit("]"))).otherwise("")
        return F.struct(
            F.greatest(state["at"], f["end"]).alias("at"), F.concat(state["out"], kept, mark).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(
        "_findings",
        start,
        step,
        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))),
    )
    text = F.when(F.col("_findings").isNull(), F.col("text")).otherwise(clean)
    return joined.withColumn("text", text).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole corpus, through a new ledger."""
    ledger = f"{run_folder(spark, 'secrets')}/ledger"
    found = scan_into_ledger(read_documents(spark, data_dir), ledger, first_run=True)
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_RULES))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_RULES),
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("findings")).alias("spans"),
    )
