"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["trips", "trip_refresh", "weather_obs", "forecast_docs", "area_bounds"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 1e-9, digits) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, digits: int = 6):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[i], digits) for i in range(len(r))))
    return sorted(out, key=_key)


def rows_of_sql(con, sql: str, digits: int = 6):
    res = con.execute(sql)
    out = [tuple(_norm(v, digits) for v in row) for row in res.fetchall()]
    return sorted(out, key=_key), [d[0] for d in res.description]


def compare(df, con, sql: str, digits: int = 6) -> str | None:
    """None when equal as multisets of rows (doubles rounded), else a short description."""
    got = rows_of_spark(df, digits)
    want, cols = rows_of_sql(con, sql, digits)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    if got == want:
        return None
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    return f"{len(got)} spark rows vs {len(want)} sql rows; sql-only {missing}; spark-only {extra}"
