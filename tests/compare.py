"""Multiset comparison of Spark results with expected results (floats by tolerance)."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

TABLES = ("item_week_facts", "landed_files", "workbook_files", "sales_snapshots")


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def duckdb_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def _sort_key(row):
    return tuple((v is None, str(_norm(v, 9))) for v in row)


def diff(spark_rows, ref_rows, rel: float = 1e-9, show: int = 5) -> str:
    """Empty when both are the same multiset of rows, floats equal within ``rel``."""
    a = sorted((tuple(_norm(v, 17) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v, 17) for v in r) for r in ref_rows), key=_sort_key)
    if len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)):
        return ""
    ca, cb = normalise(spark_rows, 6), normalise(ref_rows, 6)
    if ca == cb:
        return ""
    only_a = list((ca - cb).elements())[:show]
    only_b = list((cb - ca).elements())[:show]
    return f"rows {len(a)} vs {len(b)}; spark-only: {only_a}\nexpected-only: {only_b}"
