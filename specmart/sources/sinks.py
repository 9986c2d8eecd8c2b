"""Headed CSV exports that read back to the same values.

Spark's CSV writer trims outer spaces and keeps milliseconds only by
default; the options below keep every value byte for byte (quotes and
commas are quoted, doubled quotes escape a quote, nulls are empty fields,
timestamps keep microseconds), so an export can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a folder of headed CSV files (one file if asked).

    ``single_file`` is meant for small results such as summaries; large
    tables are written in parallel, one file per partition.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its schema (quoted newlines allowed).

    An empty field is null and a quoted empty one blank text, so the reader's mark
    for null must be a text that no field holds.
    """
    options = CSV_OPTIONS | {"nullValue": "\0", "multiLine": "true"}
    return spark.read.options(**options).schema(schema).csv(path)


def export_summary(summary: DataFrame, path: str) -> None:
    """Write a statistics summary (a few rows) as one headed CSV file."""
    write_csv(summary, path, single_file=True)
