"""Helpers shared by the tests: DuckDB reference runs and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["click_facts", "click_json", "signup_csv", "customer_dim", "feature_snapshots",
          "feature_registry", "run_log", "dq_log"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_reference(sql: str, tables_dir: str) -> list[dict]:
    """Rows of a reference query over the tables in ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return [dict(zip(names, row)) for row in cursor.fetchall()]


def _cell(value) -> str:
    if value is None or value is pd.NaT:
        return "NULL"
    if isinstance(value, float):
        if math.isnan(value):
            return "NULL"
        if value.is_integer() and abs(value) < 2 ** 53:
            return str(int(value))
        return f"{value:.9g}"
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return "NULL"
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(value).isoformat()
    if isinstance(value, dt.date):
        return pd.Timestamp(value).isoformat()
    if value is pd.NaT or (not isinstance(value, str) and pd.isna(value)):
        return "NULL"
    if isinstance(value, bool):
        return str(value)
    if hasattr(value, "item"):
        return _cell(value.item())
    return str(value)


def canonical_rows(rows: list[dict], columns: list[str]) -> Counter:
    return Counter(tuple(_cell(row[c]) for c in columns) for row in rows)


def spark_rows(df) -> list[dict]:
    """Rows of a Spark result through Arrow (keeps 64-bit integers exact)."""
    return df.toArrow().to_pylist()


def compare(actual: list[dict], expected: list[dict], columns: list[str]) -> list[str]:
    """Differences between two results as multisets of rows (empty when equal)."""
    missing = [c for c in columns if expected and c not in expected[0]]
    if missing:
        return [f"reference lacks columns {missing}"]
    a, e = canonical_rows(actual, columns), canonical_rows(expected, columns)
    if a == e:
        return []
    extra = list((a - e).items())[:5]
    lost = list((e - a).items())[:5]
    return [f"rows: actual={sum(a.values())} expected={sum(e.values())}",
            f"only in actual: {extra}", f"only in reference: {lost}"]
