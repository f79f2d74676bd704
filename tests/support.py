"""Helpers for comparing a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table under ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(df, sql: str, base: str, places: int = 6) -> int:
    """The Spark DataFrame and the SQL return the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, base)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = Counter(tuple(_norm(v, places) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v, places) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}")
    return len(s_rows)


def assert_close_rows(df, sql: str, base: str, tol: float) -> int:
    """Like ``assert_same_rows`` but floats may differ by ``tol`` (rounding boundaries)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, base)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"

    def key(r):
        return tuple((0, "") if v is None else (1, str(v)) for v in r if not isinstance(v, float))

    s_sorted = sorted((tuple(_norm(v, 9) for v in r) for r in s_rows), key=lambda r: (key(r), str(r)))
    d_sorted = sorted((tuple(_norm(v, 9) for v in r) for r in d_rows), key=lambda r: (key(r), str(r)))
    for a, b in zip(s_sorted, d_sorted):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol, f"{a} vs {b}"
            else:
                assert x == y, f"{a} vs {b}"
    return len(s_rows)
