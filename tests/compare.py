"""Comparing a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import duckdb

from skycatalog.sources.tables import SOURCE_NAMES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _plain(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _split(row) -> tuple[tuple, tuple]:
    exact = tuple(_plain(v) for v in row if not isinstance(v, float))
    close = tuple(v for v in row if isinstance(v, float))
    return exact, close


def _close(a: tuple, b: tuple, rel: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
            return False
    return True


def rows_match(got, expected, rel: float = 1e-6) -> tuple[bool, str]:
    """Multiset equality: exact on non-float values, relative tolerance on floats."""
    def grouped(rows):
        out = defaultdict(list)
        for r in rows:
            exact, close = _split(r)
            out[exact].append(close)
        return out

    g, e = grouped(got), grouped(expected)
    if set(g) != set(e):
        only_g = [k for k in g if k not in e][:3]
        only_e = [k for k in e if k not in g][:3]
        return False, f"keys only in result: {only_g}; only expected: {only_e}"
    for k in g:
        a, b = sorted(g[k]), sorted(e[k])
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"values differ for {k}: {a[:3]} vs {b[:3]}"
    return True, ""


def normalise(rows) -> Counter:
    return Counter(_split(r)[0] for r in rows)


def assert_rows_match(got, expected, rel: float = 1e-6) -> None:
    ok, why = rows_match([tuple(r) for r in got], [tuple(r) for r in expected], rel)
    assert ok, why


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert len(got) == len(expected)
        for a, b in zip(got, expected):
            assert_rows_match([a], [b])
        return
    assert_rows_match(got, expected)
