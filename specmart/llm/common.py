"""Reading the corpus tables and small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.sources.feed import read_table

# Documents handled at once inside a Python task: bounds its memory whatever
# the size of the Arrow batches that Spark hands over.
DOCS_AT_ONCE = 500
# Documents that Spark hands to a Python task at once in long chains of text jobs.
BATCH_DOCS = 1_000


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and any further columns of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", text_or_empty("text").alias("text"), *columns)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand Python tasks at most ``BATCH_DOCS`` rows at once in this session.

    Spark's default of 10,000 whole texts takes hundreds of megabytes in each Python
    worker, and workers that wait for their next task keep much of it.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_DOCS:
        spark.conf.set(name, BATCH_DOCS)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_slices(convert: Callable[[pd.DataFrame], pd.DataFrame], size: int = DOCS_AT_ONCE):
    """A ``mapInPandas`` function that converts each batch in slices of rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), size):
                yield convert(batch.iloc[at : at + size])

    return run
