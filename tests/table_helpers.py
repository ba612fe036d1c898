"""Rows of a result in a comparable form, and what DuckDB returns for the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def duckdb_rows(sql: str, base_dir: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name)}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rel), key=repr)


def assert_same_as_sql(df, sql: str, base_dir: str):
    cols = df.columns
    got = rows_of(df, cols)
    want = duckdb_rows(sql, base_dir, cols)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    assert got == want
