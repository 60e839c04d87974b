"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value, places: int):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places) + 0.0
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if hasattr(value, "item"):
        return _norm(value.item(), places)
    return value


def normalized_rows(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(spark_df, sql: str, tables_dir: str, places: int = 6) -> None:
    """Same columns and the same multiset of rows, doubles rounded to ``places``."""
    expected = duckdb_frame(sql, tables_dir)
    assert list(expected.columns) == spark_df.columns, (list(expected.columns), spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in expected.itertuples(index=False, name=None)]
    got_n, want_n = normalized_rows(got, places), normalized_rows(want, places)
    assert len(got_n) == len(want_n), (len(got_n), len(want_n))
    mismatches = [(g, w) for g, w in zip(got_n, want_n) if g != w]
    assert not mismatches, mismatches[:5]
