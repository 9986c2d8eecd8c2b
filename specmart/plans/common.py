"""Shared inputs of the catalogue jobs, and the SQL statement of the cleaning.

``VEHICLES_SQL`` states the vehicles table in DuckDB SQL over a view named
``spec_sheets``.  The tests run it beside the Spark jobs, and every job's
own SQL statement starts from it, so the two engines are compared on the
same cleaning rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specmart.operators.prepare import prepare_vehicles
from specmart.schema import FEED_COLUMNS, FIGURE_COLUMNS, NA_TOKENS, NUMBER_PATTERN, WHITESPACE_CLASS
from specmart.sources.feed import read_spec_sheets, spread, table_path
from specmart.sources.vehicles import read_vehicles


def load_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared vehicles table of a data folder (lazy; nothing runs yet).

    A table that was stored there by `write_vehicles` is read as it is; without one,
    the raw feed is cleaned.
    """
    stored = read_vehicles(spark, table_path(data_dir, "vehicles"))
    return prepare_vehicles(read_spec_sheets(spark, data_dir)) if stored is None else spread(stored)


def _sql_text(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return f"CASE WHEN \"{c}\" IN ({tokens}) THEN NULL ELSE \"{c}\" END"


def _sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _sql_number(c: str) -> str:
    s = _sql_strip(_sql_text(c))
    v = f"CASE WHEN regexp_matches({s}, '{NUMBER_PATTERN}') THEN TRY_CAST({s} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _vehicles_sql() -> str:
    cols = []
    for c in FEED_COLUMNS:
        if c in ("row_id", "scraped_at"):
            cols.append(f'"{c}"')
        elif c in FIGURE_COLUMNS:
            cols.append(f'{_sql_number(c)} AS "{c}"')
        elif c == "segment":
            cols.append(f'{_sql_strip(_sql_text(c))} AS "{c}"')
        else:
            cols.append(f'{_sql_text(c)} AS "{c}"')
    base = ",\n    ".join(cols)
    return (
        "vehicles_base AS (\n  SELECT\n    " + base + "\n  FROM spec_sheets\n),\n"
        "vehicles AS (\n  SELECT *,\n"
        "    split_part(segment, ' - ', 1) AS segment_category,\n"
        "    CASE WHEN battery_capacity_kWh <> 0 THEN range_km / battery_capacity_kWh END AS range_per_kwh,\n"
        "    CASE WHEN length_mm * width_mm * height_mm * 1e-9 <> 0\n"
        "         THEN torque_nm / (length_mm * width_mm * height_mm * 1e-9) END AS power_to_weight_ratio\n"
        "  FROM vehicles_base\n)\n"
    )


# Common table expressions ``vehicles_base`` and ``vehicles``; a statement
# continues it with ``SELECT ...`` (or more ``, name AS (...)`` clauses).
VEHICLES_CTE = _vehicles_sql()

# The prepared vehicles table itself.
VEHICLES_SQL = "WITH " + VEHICLES_CTE + "SELECT * FROM vehicles"


def with_vehicles(select: str) -> str:
    """A statement over the prepared vehicles: ``WITH <vehicles> <select>``."""
    return "WITH " + VEHICLES_CTE + select


def exact_mean_sql(col: str, digits: int, scale: int = 6) -> str:
    """SQL of a mean rounded half to even from exact decimal sums.

    States the same computation as ``functions.numeric.exact_rounded_mean``.
    """
    dec = f"TRY_CAST({col} AS DECIMAL(38,{scale}))"
    whole = f"CAST(abs(sum({dec})) * {10 ** scale} AS HUGEINT)"
    num = f"({whole} * {10 ** digits})"
    den = f"(CAST(count({col}) AS HUGEINT) * {10 ** scale})"
    rem = f"({num} % {den})"
    quo = f"(({num} - {rem}) // {den})"
    up = f"(CASE WHEN 2 * {rem} > {den} OR (2 * {rem} = {den} AND {quo} % 2 = 1) THEN 1 ELSE 0 END)"
    val = f"(CAST({quo} + {up} AS DOUBLE) / {float(10 ** digits)})"
    return (
        f"(CASE WHEN count({col}) = 0 THEN NULL "
        f"WHEN count_if({col} IS NOT NULL AND {dec} IS NULL) > 0 "
        f"THEN round_even(avg({col}) * {10 ** digits}, 0) / {10 ** digits} "
        f"WHEN sum({dec}) < 0 THEN -{val} ELSE {val} END)"
    )
