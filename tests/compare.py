"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["image_files", "feature_store", "model_scores", "model_runs", "run_vocab", "feature_versions", "feature_commits"]


def folder_label(path: str) -> str:
    """The class a path gives: the folder holding the file, if that is a .jpg or .jpeg file."""
    parts = path.split("/")
    return parts[-2] if path.endswith((".jpg", ".jpeg")) and len(parts) > 1 else ""


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "year") and hasattr(v, "hour"):
        return pd.Timestamp(v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]

    def key(r):
        return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in r)

    return sorted(out, key=key)


def assert_same(spark_df, tables_dir: str, sql: str, tol: float = 1e-9) -> int:
    got = spark_df.toPandas()
    want = duckdb_result(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got, list(got.columns)), rows_of(want, list(want.columns))
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y, tol), (x, y)
    return len(a)


def assert_same_rows(got, want, tol: float = 1e-9) -> None:
    """Both Spark results hold the same rows, in any order, in the columns of the first."""
    a, b = (rows_of(df.select(got.columns).toPandas(), got.columns) for df in (got, want))
    assert a and len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y, tol), (x, y)
