"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["staging_feed", "snapshots", "fetch_requests", "channel_responses", "playlist_pages",
          "video_pages", "snapshot_files", "request_log", "core_videos", "video_history"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in cur.fetchall()]


def diff(df, con, sql, limit: int = 5):
    """Rows only in Spark and only in DuckDB, compared as multisets on Spark's columns."""
    cols = df.columns
    a = Counter(spark_rows(df, cols))
    b = Counter(duck_rows(con, sql, cols))
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    return cols, sum(a.values()), sum(b.values()), only_spark[:limit], only_duck[:limit], len(only_spark), len(only_duck)
