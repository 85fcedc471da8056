"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb

from tests.conftest import TABLES


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, data_dir: str, sql: str, rel: float = 1e-9):
    got = rows_of(df)
    want = sql_rows(data_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
