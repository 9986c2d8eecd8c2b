"""Feed-quality jobs: repeated sheets and brand spelling variants.

Both work on the feed as scanned (text as delivered), so they report what
the scraper sent.  Both are plain groupings with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specmart.functions.text import fold_case, strip_space
from specmart.plans.common import with_vehicles
from specmart.plans.feed import SPEC_SHEET_SCAN_SQL
from specmart.schema import FEED_COLUMNS, WHITESPACE_CLASS
from specmart.sources.feed import read_spec_sheets


def duplicate_sheet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand as stored: sheets, sheets repeating an earlier one, and their share.

    A sheet repeats another when every column but ``row_id`` is equal (nulls
    equal nulls).  Each group of equal sheets has one original; the others
    are repeats.  Null brands are reported under a null key.
    """
    scanned = read_spec_sheets(spark, data_dir)
    content = [c for c in scanned.columns if c != "row_id"]
    copies = scanned.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
    per_brand = copies.groupBy("brand").agg(
        F.sum("_n").alias("n_sheets"), F.sum(F.col("_n") - 1).alias("n_repeats")
    )
    return per_brand.select(
        "brand", "n_sheets", "n_repeats", (F.col("n_repeats") * 100.0 / F.col("n_sheets")).alias("repeat_pct")
    )


DUPLICATE_SHEET_REPORT_SQL = (
    "WITH s AS (" + SPEC_SHEET_SCAN_SQL + "), c AS (SELECT brand, count(*) AS n FROM s GROUP BY "
    + ", ".join(f'"{c}"' for c in FEED_COLUMNS if c != "row_id")
    + ") SELECT brand, sum(n) AS n_sheets, sum(n - 1) AS n_repeats, sum(n - 1) * 100.0 / sum(n) AS repeat_pct "
    "FROM c GROUP BY brand"
)


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands written several ways: each spelling of a brand key and its rows.

    The key is the brand with outer white space removed and lower-cased; a
    key is reported when it has more than one spelling as stored.  Rank
    orders a key's spellings by rows, then by spelling.
    """
    scanned = read_spec_sheets(spark, data_dir).where(F.col("brand").isNotNull())
    counts = scanned.groupBy(fold_case(strip_space("brand")).alias("brand_key"), "brand").agg(
        F.count(F.lit(1)).alias("n")
    )
    # One row per spelling: windows run over the aggregated spellings only.
    per_key = Window.partitionBy("brand_key")
    ranked = counts.withColumns(
        {
            "n_spellings": F.count(F.lit(1)).over(per_key),
            "rank": F.row_number().over(per_key.orderBy(F.desc("n"), F.asc("brand"))).cast("int"),
        }
    )
    return ranked.where(F.col("n_spellings") > 1).select("brand_key", "brand", "n", "rank", "n_spellings")


BRAND_SPELLING_VARIANTS_SQL = with_vehicles(
    """, c AS (SELECT lower(regexp_replace(brand, '^{ws}+|{ws}+$', '', 'g')) AS brand_key, brand, count(*) AS n
       FROM vehicles WHERE brand IS NOT NULL GROUP BY ALL),
r AS (SELECT *, count(*) OVER (PARTITION BY brand_key) AS n_spellings,
             CAST(row_number() OVER (PARTITION BY brand_key ORDER BY n DESC, brand) AS INTEGER) AS rank FROM c)
SELECT brand_key, brand, n, rank, n_spellings FROM r WHERE n_spellings > 1
""".replace("{ws}", WHITESPACE_CLASS)
)
