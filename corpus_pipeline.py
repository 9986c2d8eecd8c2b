"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before
kept.  All but the last return the columns of ``documents``; the last returns the packed
pieces.  Stages hand texts to Python in small batches (`bound_batches`).  ``run`` writes every stage as Parquet under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.llm.common import bound_batches, tokenizer_file
from specmart.llm.compression_quality import LEAST_GOOD, fit_quality, labelled_sample, score_quality
from specmart.llm.passage_dedup import remove_repeated_passages
from specmart.llm.secret_ledger import redact
from specmart.llm.sequence_packing import pack_documents
from specmart.llm.shingle_join import similar_groups
from specmart.session import materialize
from specmart.sources.feed import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier predicts to be bad."""
    bound_batches(spark)
    labelled = labelled_sample(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs, fit_quality(labelled))
    return scored.where(F.col("quality_score") >= LEAST_GOOD).drop("quality_score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document of smallest id."""
    bound_batches(spark)
    groups = similar_groups(docs, SHINGLE_WORDS, SIMILAR_PERCENT)
    others = materialize(groups.where("doc_id <> component_id").select("doc_id"), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    bound_batches(spark)
    return _with_length(remove_repeated_passages(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens by their kind in brackets."""
    bound_batches(spark)
    return _with_length(redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1024 tokens."""
    bound_batches(spark)
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
