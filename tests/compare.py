"""Compare a Spark result with the rows of a DuckDB query, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

# Raw and feed tables the check SQL reads, registered as DuckDB views.
TABLES = (
    "shop_orders", "order_updates", "order_items", "order_payments", "order_reviews", "customers", "sellers",
    "products", "category_translation", "geolocation", "doc_files", "questions", "embeddings",
)


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, np.floating)):
        return float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, con: duckdb.DuckDBPyConnection) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they agree)."""
    expected = con.sql(sql).df()
    actual = spark_df.toPandas()
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
        common = [c for c in expected.columns if c in actual.columns]
        actual, expected = actual[common], expected[common]
    a, e = sorted(_rows(actual), key=_key), sorted(_rows(expected), key=_key)
    if len(a) != len(e):
        problems.append(f"row counts differ: {len(a)} vs {len(e)}")
        return problems
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. spark={bad[0][0]} sql={bad[0][1]}")
    return problems
