"""Helpers comparing Spark results with DuckDB results of the same SQL."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())


def same_rows(a: list[tuple], b: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    """Compare two results as multisets (or sequences); returns (ok, explanation)."""
    if ordered:
        if a == b:
            return True, ""
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return False, f"row {i}: spark={x} sql={y}"
        return False, f"lengths {len(a)} vs {len(b)}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return False, f"{len(a)} vs {len(b)} rows; spark only {only_a}; sql only {only_b}"
