"""Helpers shared by the tests: raw tables from rows, DuckDB over raw files,
and an order-insensitive comparison of results."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

from marketlake.schemas import RAW_TABLES, raw_schema


def write_raw(spark, raw_dir: str, table: str, rows: list[tuple]) -> None:
    """Write ``rows`` (in raw column order) as the raw table ``table``."""
    spark.createDataFrame(rows, raw_schema(table)).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(raw_dir, f"{table}.parquet"))


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(raw_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in pdf[list(columns)].itertuples(index=False, name=None)),
                  key=_key)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(got: pd.DataFrame, want: pd.DataFrame, ignore=()) -> None:
    cols = [c for c in got.columns if c not in ignore]
    assert set(cols) <= set(want.columns), f"missing columns {set(cols) - set(want.columns)}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(rows(got, cols), rows(want, cols))):
        bad = [(c, x, y) for c, x, y in zip(cols, a, b) if not _same(x, y)]
        assert not bad, f"row {i}: {bad}"
