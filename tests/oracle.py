"""Helpers that compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["model_publications", "request_begins", "request_ends", "predictions", "observations", "column_rules", "training_rows"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (bool, int, float)):
        return float(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "")
        return (2, float(f"{v:.6g}"))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    return (4, str(v))


def _same(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, columns: list[str] | None = None) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when they agree)."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    cols = columns or names
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    problems = []
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    gs = sorted(got, key=lambda r: tuple(_key(v) for v in r))
    es = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for g, e in zip(gs, es):
        if not all(_same(x, y) for x, y in zip(g, e)):
            problems.append(f"got {g!r}\n   expected {e!r}")
            if len(problems) > 5:
                break
    return problems
