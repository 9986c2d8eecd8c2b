"""Readers of the catalogue's inputs: the spec-sheet feed and request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specmart.functions.text import na_to_null
from specmart.schema import FEED_COLUMNS

# Typed columns of the feed; every other column is text.
FEED_TYPED = {"row_id": T.LongType(), "scraped_at": T.TimestampType()}


def table_path(data_dir: str, name: str) -> str:
    """Where a named table lives in a data folder (one Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def feed_schema(extra_columns: list[str] | None = None) -> T.StructType:
    """Declared schema of the feed: everything text but the id and capture time."""
    fields = [
        T.StructField(c, FEED_TYPED.get(c, T.StringType()), True) for c in FEED_COLUMNS
    ]
    fields += [T.StructField(c, T.StringType(), True) for c in extra_columns or []]
    return T.StructType(fields)


def conform_feed(raw: DataFrame) -> DataFrame:
    """Bind columns by name, hold every field as text, null the NA tokens.

    All columns keep file order; unknown ones pass through as text.  ``row_id`` and ``scraped_at`` keep their types.
    """
    present = set(raw.columns)
    cols = []
    for c in raw.columns:
        if c in FEED_TYPED:
            cols.append(F.col(c).cast(FEED_TYPED[c]).alias(c))
        else:
            cols.append(na_to_null(F.col(c).cast("string")).alias(c))
    missing = [c for c in ("row_id", "scraped_at") if c not in present]
    if missing:
        raise ValueError(f"feed lacks required columns: {missing}")
    return raw.select(*cols)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A feed delivered as one unsplittable file (a single Parquet row group)
    would otherwise be cleaned by one task; a round-robin repartition lets
    every core share the per-row parsing.  The target is the smaller of the
    core count and the shuffle partition count (which is sized to the data),
    and inputs already split into that many partitions are left as they are.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    want = min_partitions or min(spark.sparkContext.defaultParallelism, shuffle)
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def spec_sheet_scan(spark: SparkSession, path: str, fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    """Read the raw specification feed with every field as text.

    ``fmt`` is ``parquet`` or ``csv``.  CSV files must have a header, the same in
    every file: one with other or reordered columns is an error, since its
    values would land in the wrong columns, and so is a record with more or
    fewer fields than the header.  Doubled quotes inside a quoted field are an
    escaped quote.  Quoted fields may hold line breaks; a feed known to have none
    is read with ``line_breaks=False``, which lets Spark split large files.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("inferSchema", False)
            .option("enforceSchema", False)
            .option("multiLine", line_breaks)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported feed format: {fmt}")
    return conform_feed(raw)


def read_spec_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table of a data folder, scanned as text and spread over the cores."""
    return spread(spec_sheet_scan(spark, table_path(data_dir, "spec_sheets")))


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "questions"))


def read_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "range_requests"))


def read_explorer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "explorer_requests"))


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """A headed, comma-separated feed, every field as text, NA tokens as null."""
    return spec_sheet_scan(spark, path, fmt="csv")
