"""Comparing Spark results with each other and with DuckDB SQL results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

TABLES = ("comment_messages", "comment_dumps", "stored_comments", "word_tallies",
          "lexicon", "modifiers", "watch_topics")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_normal(v) for v in rec))
    return out


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    return rows_of(sdf.select(*columns).toPandas(), columns)


def assert_same_rows(left: list[tuple], right: list[tuple], tol: float = 1e-9) -> None:
    def key(r):
        return tuple((0, "") if v is None else (1, str(v)) for v in r)

    a, b = sorted(left, key=key), sorted(right, key=key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol * max(1.0, abs(u), abs(v)), (x, y)
            else:
                assert u == v, (x, y)
