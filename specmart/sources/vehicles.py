"""The prepared vehicles table as stored files, laid out for the explorer's filters.

Rows lie along a space-filling curve over brand, range and top speed, so that each file
and row group covers a small box of the three.  Parquet keeps the bounds of every row
group, and a filter on any of them skips the groups that it can't match.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.operators.prepare import prepare_vehicles
from specmart.schema import RANGE, SPEED
from specmart.session import materialize, raise_unless_missing
from specmart.sources.feed import csv_scan

# Bits of the curve per column: each is cut into two to this power parts of equal share.
CURVE_BITS = 6


def _brand_number() -> Column:
    """A number that orders brands like their first six bytes do."""
    return F.conv(F.hex(F.rpad(F.substring(F.encode("brand", "UTF-8"), 1, 6), 6, F.lit(b"\\0"))), 16, 10).cast("double")


def along_curve(vehicles: DataFrame) -> Column:
    """Each vehicle's place on the curve; a missing value counts as the smallest."""
    columns = {"brand": _brand_number(), RANGE: F.col(RANGE), SPEED: F.col(SPEED)}
    parts = 2**CURVE_BITS
    numbers = vehicles.select(*[c.alias(name) for name, c in columns.items()])
    cuts = numbers.approxQuantile(list(columns), [i / parts for i in range(1, parts)], 0.25 / parts)
    # The bits of each part's number, set apart so that those of the other columns fit between.
    spaced = np.array([sum((part >> bit & 1) << bit * len(columns) for bit in range(CURVE_BITS)) for part in range(parts)])

    @F.pandas_udf("long")
    def place(*numbers: pd.Series) -> pd.Series:
        below = [np.searchsorted(edges, x.astype(float).fillna(-np.inf)) for x, edges in zip(numbers, cuts)]
        return pd.Series(sum(spaced[part] << i for i, part in enumerate(below)))

    return place(*columns.values())


def write_vehicles(vehicles: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Store prepared vehicles at a path that must not exist yet; returns the stored table.

    ``files`` defaults to the session's shuffle partitions, which are sized to the data.
    """
    spark = vehicles.sparkSession
    vehicles = materialize(vehicles, "prepared-vehicles")
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = vehicles.withColumn("_place", along_curve(vehicles))
    laid_out = placed.repartitionByRange(files, "_place", "row_id").sortWithinPartitions("_place", "row_id")
    laid_out.drop("_place").write.parquet(path)
    return spark.read.schema(vehicles.schema).parquet(path)


def read_vehicles(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None where there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise_unless_missing(error)
        return None


def load_csv_feed(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """Clean a headed CSV feed once and store it for all later jobs; returns the stored table."""
    return write_vehicles(prepare_vehicles(csv_scan(spark, feed)), path)
