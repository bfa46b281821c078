"""Compare a Spark job's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

TABLES = ["raw_orders", "order_history", "mart_orders", "known_members", "dq_log"]


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return format(round(v, 6), ".6f")
    if isinstance(v, int):
        return format(decimal.Decimal(v), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, sf_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    """Assert equal column names and equal multisets of rows (ignoring the listed columns)."""
    cols, expected = duck_rows(sf_dir, sql)
    assert [c for c in df.columns] == cols, f"columns differ: {df.columns} vs {cols}"
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = collections.Counter(tuple(canon(r[i]) for i in keep) for r in df.collect())
    want = collections.Counter(tuple(canon(r[i]) for i in keep) for r in expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; unexpected {extra}; missing {missing}"
        )
