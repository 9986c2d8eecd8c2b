"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["spec_sheets", "questions", "range_requests", "explorer_requests"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "item"):
        v = v.item()
    return v


def _close(a, b, rel: float, places_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if a == b:
            return True
        return abs(a - b) <= max(rel * max(abs(a), abs(b)), places_tol)
    return str(a) == str(b)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def sort_key(row: tuple):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 0.0,
                key: list[str] | None = None) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    cols = list(spark_pdf.columns)
    if key:
        a = spark_pdf.sort_values(key, kind="stable").reset_index(drop=True)
        b = duck_pdf.sort_values(key, kind="stable").reset_index(drop=True)
        ra, rb = rows_of(a), rows_of(b)
    else:
        ra = sorted(rows_of(spark_pdf), key=sort_key)
        rb = sorted(rows_of(duck_pdf), key=sort_key)
    bad = []
    for x, y in zip(ra, rb):
        for c, u, v in zip(cols, x, y):
            if not _close(u, v, rel, abs_tol):
                bad.append((c, u, v, x))
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"


def canon(rows) -> list:
    """Rows in a fixed order, whatever their nulls (for equality checks)."""
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))
