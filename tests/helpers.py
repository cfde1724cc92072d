"""Comparison of Spark results with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb

RAW_TABLES = ["sales_raw", "legacy_sales_raw", "channel_raw", "landing_objects"]


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset().total_seconds() == 0 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, drop: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(r) for r in df.select(*cols).collect()]


def assert_matches_sql(df, sql: str, data_dir: str, drop: tuple[str, ...] = ()):
    cols, got = rows_of(df, drop)
    dcols, want = duck(sql, data_dir)
    want_idx = [dcols.index(c) for c in cols]
    got_n = Counter(tuple(_norm(v) for v in r) for r in got)
    want_n = Counter(tuple(_norm(r[i]) for i in want_idx) for r in want)
    missing = want_n - got_n
    extra = got_n - want_n
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}")
