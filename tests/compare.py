"""Row-set comparison of a Spark result with a DuckDB result of the same SQL model."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("follows", "unfollows", "follow_lines", "ratings", "rating_lines", "rating_probes", "trust_seeds")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA:
        return math.nan
    if isinstance(v, (float, np.floating)):
        return float(v)
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _close(a, b, rel, abs_):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def sort_key(r):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, (str, tuple)) else (1, v) for v in r)


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected.columns), (list(got_pdf.columns), list(expected.columns))
    assert len(got_pdf) == len(expected), (len(got_pdf), len(expected))
    if key:
        got_pdf = got_pdf.sort_values(key, kind="mergesort")
        expected = expected.sort_values(key, kind="mergesort")
        got, exp = rows(got_pdf), rows(expected)
    else:
        got, exp = sorted(rows(got_pdf), key=sort_key), sorted(rows(expected), key=sort_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
