"""Compare a Spark result with DuckDB reference SQL over the same Parquet
tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = (
    "store_feed", "order_extract", "item_extract", "product_catalog", "extract_csv_lines",
    "shop_posts", "shop_postmeta", "shop_order_items", "shop_order_itemmeta",
    "customer", "supplier", "part", "orders", "lineitem", "nation",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if not os.path.exists(f"{folder}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v == v.to_integral() or True else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v).normalize())
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, pd.Timestamp):
        return _norm(v.to_pydatetime())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df: DataFrame, folder: str, sql: str, ignore: tuple[str, ...] = (), float_tol: float = 1e-6) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    keep = [c for c in s_cols if c not in ignore]
    assert [c for c in d_cols if c not in ignore] == keep, f"columns differ: {s_cols} vs {d_cols}"
    si = [s_cols.index(c) for c in keep]
    di = [d_cols.index(c) for c in keep]
    s = sorted((tuple(_norm(r[i]) for i in si) for r in s_rows), key=_key)
    d = sorted((tuple(_norm(r[i]) for i in di) for r in d_rows), key=_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs duckdb {len(d)}"
    for a, b in zip(s, d):
        if a != b:
            for x, y in zip(a, b):
                if isinstance(x, tuple) and isinstance(y, tuple) and x[0] == y[0] == "f":
                    assert math.isclose(x[1], y[1], rel_tol=float_tol, abs_tol=float_tol), (a, b)
                else:
                    assert x == y, f"first differing row:\n spark  {a}\n duckdb {b}"
