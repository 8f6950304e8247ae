"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["raw_sales", "raw_customers", "landed_sales", "customer_arrivals",
          "customer_changes", "sale_corrections",
          "unnumbered_sales", "load_control", "daily_sales"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if hasattr(v, "item"):
        return _canon(v.item())
    if isinstance(v, float):
        return decimal.Decimal(repr(v)).normalize()
    if isinstance(v, int) and not isinstance(v, bool):
        return decimal.Decimal(v).normalize()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> Counter:
    pdf = pdf[list(columns)]
    return Counter(tuple(_canon(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(_canon(v) for v in r) for r in df.collect()), cols


def assert_same(df, data_dir: str, sql: str, columns=None):
    got, cols = spark_rows(df)
    if columns is not None:
        assert list(cols) == list(columns), f"columns {cols} != {columns}"
    want = rows_of(duck(data_dir, sql), cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
