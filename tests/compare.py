"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "yield_export", "monthly_weather", "centroids", "power_responses", "whatif_requests", "yield_forecasts",
    "orders", "customer", "nation", "lineitem", "supplier",
)


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", 0.0 if math.isnan(v) else round(v, 4))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if v is None:
        return ("n", "")
    return ("v", str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, ordered: bool = False) -> None:
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from DuckDB"
    if not ordered:
        left.sort(key=lambda r: tuple(_norm(v) for v in r))
        right.sort(key=lambda r: tuple(_norm(v) for v in r))
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
