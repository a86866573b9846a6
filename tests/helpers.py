"""Compare a job's rows with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "loan_applications",
    "score_requests",
    "decision_log",
    "loan_outcomes",
    "training_runs",
    "model_versions",
    "model_aliases",
    "served_scores",
    "model_rules",
]


def duck_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].copy()
    for c in columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
    rows = []
    for rec in df.itertuples(index=False, name=None):
        out = []
        for v in rec:
            if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, pd.Timestamp):
                out.append(v.to_pydatetime().replace(tzinfo=None))
            elif hasattr(v, "item"):
                out.append(v.item())
            else:
                out.append(v)
        rows.append(tuple(out))
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    key = []
    for x in row:
        if x is None:
            key.append((2, 0.0, ""))
        elif isinstance(x, bool):
            key.append((0, float(x), ""))
        elif isinstance(x, (int, float)):
            key.append((0, float(x), ""))
        else:
            key.append((1, 0.0, str(x)))
    return tuple(key)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, tol: float = 1e-9) -> int:
    """The Spark result and the SQL give the same multiset of rows (floats within ``tol``)."""
    got = spark_df.toPandas()
    want = duck_rows(data_dir, sql)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g = _normalize(got, columns)
    w = _normalize(want, columns)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        assert all(_close(a, b, tol) for a, b in zip(rg, rw)), f"row {i}: {rg} != {rw}"
    return len(g)
