"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["news_articles", "stop_words", "csv_exports"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets, floats compared with tolerance."""
    left = normalise(spark_rows)
    right = normalise(duck_rows)
    only_left = left - right
    only_right = right - left
    if not only_left and not only_right:
        return []
    # pair up rows that differ only by floating-point noise
    rest_right = list(only_right.elements())
    unmatched = []
    for row in only_left.elements():
        hit = next(
            (i for i, r in enumerate(rest_right) if len(r) == len(row) and all(_close(x, y) for x, y in zip(row, r))),
            None,
        )
        if hit is None:
            unmatched.append(("spark", row))
        else:
            rest_right.pop(hit)
    unmatched += [("duckdb", r) for r in rest_right]
    return [f"{side}: {row}" for side, row in unmatched[:limit]] + (
        [f"... {len(unmatched)} rows differ"] if unmatched else []
    )
