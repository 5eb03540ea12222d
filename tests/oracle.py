"""Run a reference SQL text in DuckDB over the landed tables and compare it
with a Spark result as a multiset of rows, doubles within a tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("workbook_files", "scan_lines", "workbook_rows", "commodity_tree")


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def assert_matches_sql(df: DataFrame, root: str, sql: str, places: int = 6) -> int:
    """Assert ``df`` equals the SQL result (same columns, same rows); returns the row count."""
    cols, expected = run_sql(root, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = Counter(tuple(_norm(v, places) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v, places) for v in r) for r in expected)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected;"
            f" missing {missing}; unexpected {extra}"
        )
    return sum(got.values())
