"""Compare Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if isinstance(v, float):
        return (0, round(v, 4))
    if isinstance(v, tuple):
        return (1, tuple(_key(x) for x in v))
    if v is None:
        return (2, "")
    return (3, repr(v))


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def normalize(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_rows(got, exp, ordered=False, tol=1e-6):
    got, exp = normalize(got), normalize(exp)
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, tol)]
    if len(got) != len(exp) or bad:
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; first mismatches: {bad[:3]}")


def assert_same(df, data_dir, sql, ordered=False, tol=1e-6):
    """The Spark DataFrame equals the SQL result: same columns, same rows (as a multiset)."""
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    assert_rows([tuple(r) for r in df.collect()], expected, ordered, tol)
