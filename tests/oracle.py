"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["pairs", "quote_responses", "lake_bars", "hourly_history", "run_requests", "tracked_pairs", "service_answers"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return f"{v:.10g}"
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _cell(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> collections.Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return collections.Counter(tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False))


def spark_rows(df) -> tuple[list[str], collections.Counter]:
    columns = df.columns
    rows = collections.Counter(tuple(_cell(v) for v in r) for r in df.collect())
    return columns, rows


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        try:
            fx, fy = float(x), float(y)
        except (TypeError, ValueError):
            return False
        if not math.isclose(fx, fy, rel_tol=1e-9, abs_tol=1e-12):
            return False
    return True


def _fuzzy_pairs(missing: collections.Counter, extra: collections.Counter):
    """Drop pairs of rows that differ only by float rounding in the last digits."""
    missing, extra = collections.Counter(missing), collections.Counter(extra)
    for row in list(missing.elements()):
        for other in list(extra):
            if extra[other] and _close(row, other):
                missing[row] -= 1
                extra[other] -= 1
                break
    return +missing, +extra


def assert_matches(df, sql: str, root: str) -> None:
    columns, got = spark_rows(df)
    rel = duck(root).sql(sql)
    assert list(rel.columns) == columns, (list(rel.columns), columns)
    want = collections.Counter(tuple(_cell(v) for v in r) for r in rel.fetchall())
    missing, extra = _fuzzy_pairs(want - got, got - want)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
