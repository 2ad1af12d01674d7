"""Comparing a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["staging_books", "book_pages", "scraped_fields", "landing_records", "crawl_attempts",
          "holidays", "quality_rules", "impute_pools"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_same(spark_df, data_dir: str, sql: str, ordered: bool | list[str] = False) -> int:
    """Same columns and rows; with ``ordered`` in the same order too, judged by all or the named columns."""
    cols, expected = duck_rows(data_dir, sql)
    assert [c for c in spark_df.columns] == cols, (spark_df.columns, cols)
    got = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        places = [cols.index(c) for c in (cols if ordered is True else ordered)]
        for g, w in zip(got, want):
            assert all(close(g[i], w[i]) for i in places), (g, w)
    for g, w in zip(sorted(got, key=sort_key), sorted(want, key=sort_key)):
        assert all(close(a, b) for a, b in zip(g, w)), (g, w)
    return len(got)
