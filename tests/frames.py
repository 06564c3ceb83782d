"""Comparing Spark results with DuckDB results in tests."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "plants", "turbine_readings", "market_weeks", "bank_contacts", "star_catalog", "cluster_points",
    "upload_lines", "route_files", "route_tours",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]


def same_value(a, b, tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            same_value(x, y, tol) for x, y in zip(a, b)
        )
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str] | None, tol: float = 1e-9):
    cols = list(duck_pdf.columns)
    assert list(spark_pdf.columns) == cols, (list(spark_pdf.columns), cols)
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    order = key or cols

    def sort_key(r):
        return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in r)

    left = sorted(rows_of(spark_pdf, cols), key=lambda r: sort_key([r[cols.index(k)] for k in order]))
    right = sorted(rows_of(duck_pdf, cols), key=lambda r: sort_key([r[cols.index(k)] for k in order]))
    for a, b in zip(left, right):
        for c, x, y in zip(cols, a, b):
            assert same_value(x, y, tol), (c, a, b)
