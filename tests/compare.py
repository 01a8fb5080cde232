"""Comparing a Spark result with DuckDB's result of a reference statement."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

from wardscope.sources.schemas import TABLE_SCHEMAS
from wardscope.sources.tables import table_path


def duckdb_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the clinical tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(folder, name)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if isinstance(value, pd.Timestamp):
        return value.isoformat()
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).isoformat()
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def rows_of(df: pd.DataFrame, digits: int) -> Counter:
    out = Counter()
    for rec in df.astype(object).itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def assert_same_rows(spark_rows: pd.DataFrame, duck_rows: pd.DataFrame, digits: int = 9) -> None:
    """Equal as multisets of rows, floats rounded to ``digits`` decimals."""
    assert list(spark_rows.columns) == list(duck_rows.columns)
    left, right = rows_of(spark_rows, digits), rows_of(duck_rows, digits)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}")
