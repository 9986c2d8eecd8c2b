"""Cleaning the scanned feed into the vehicles table, and feed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specmart.functions.numeric import parse_number, round_half_even, safe_divide
from specmart.functions.text import segment_category, strip_space
from specmart.schema import FIGURE_COLUMNS


def coerce_numeric(df: DataFrame, cols: list[str], skip_missing: bool = False) -> DataFrame:
    """Parse text figures to doubles in place; bad text becomes null, rows stay."""
    present = set(df.columns)
    absent = [c for c in cols if c not in present]
    if absent and not skip_missing:
        raise ValueError(f"columns to parse are absent: {absent}")
    return df.withColumns({c: parse_number(c) for c in cols if c in present})


def prepare_vehicles(scanned: DataFrame) -> DataFrame:
    """The vehicles table: figures as doubles, stripped segment, derived columns.

    Narrow transformations only (no shuffle); text columns other than
    ``segment`` and unknown extra columns pass through unchanged.
    """
    df = coerce_numeric(scanned, FIGURE_COLUMNS)
    df = df.withColumn("segment", strip_space("segment"))
    return df.withColumns(
        {
            "segment_category": segment_category("segment"),
            "range_per_kwh": safe_divide("range_km", "battery_capacity_kWh"),
            "power_to_weight_ratio": safe_divide(
                "torque_nm",
                F.col("length_mm") * F.col("width_mm") * F.col("height_mm") * F.lit(1e-9),
            ),
        }
    )


def numeric_parse_failures(scanned: DataFrame, cols: list[str] = FIGURE_COLUMNS) -> DataFrame:
    """Per figure column: rows, missing values, unparsable text and parsed values.

    One aggregation pass computes all counts, then the single result row is
    unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__missing"),
            F.count_if(F.col(c).isNotNull() & parse_number(c).isNull()).alias(f"{c}__bad"),
            F.count_if(parse_number(c).isNotNull()).alias(f"{c}__ok"),
        ]
    wide = scanned.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__missing").alias("n_missing"),
                F.col(f"{c}__bad").alias("n_unparsable"),
                F.col(f"{c}__ok").alias("n_parsed"),
            )
            for c in cols
        ]
    )
    return wide.select("n_rows", F.inline(rows)).select(
        "column_name", "n_rows", "n_missing", "n_unparsable", "n_parsed"
    )


def null_counts(df: DataFrame, only_nonzero: bool = True) -> DataFrame:
    """Missing values per column, one row per column (those with nulls only)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null"))
                    for c in df.columns
                ]
            )
        )
    )
    return long.where(F.col("n_null") > 0) if only_nonzero else long


def table_profile(df: DataFrame) -> DataFrame:
    """Row count plus each column's name, 1-based position and type name."""
    fields = df.schema.fields
    meta = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return (
        df.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.inline(meta), "n_rows", F.lit(len(fields)).alias("n_columns"))
        .select("column_name", "position", "data_type", "n_rows", "n_columns")
    )



# Columns the explorer shows when the caller picks none.
DEFAULT_VIEW = ["brand", "model", "range_km", "top_speed_kmh", "battery_capacity_kWh", "segment_category"]


def select_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Caller-chosen projection (default: the explorer's view)."""
    return df.select(*(cols or DEFAULT_VIEW))


def round_columns(df: DataFrame, cols: list[str], digits: int) -> DataFrame:
    """Round result columns half to even to ``digits`` places."""
    return df.withColumns({c: round_half_even(c, digits) for c in cols})
