"""Compare a Spark query with the DuckDB statement of its result, run over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from starmart.plans.sql import load_sql
from starmart.sources.schemas import RAW_SOURCES


def data_dir(scale: str) -> str:
    """Folder of one data scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) below TEST_DATA_DIR.

    Skips the calling test when that folder is not present.
    """
    import pytest

    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables below TEST_DATA_DIR")
    return path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent >= -2 else str(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    return v


def rows_of_duck(con, sql: str, places: int) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v, places) for v in r) for r in cur.fetchall())


def rows_of_spark(df, places: int) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def diff(spark, query, name: str, root: str, places: int = 9) -> str | None:
    """None when the Spark query and the DuckDB statement give the same multiset of rows."""
    s_cols, s_rows = rows_of_spark(query(spark, root), places)
    d_cols, d_rows = rows_of_duck(duck(root), load_sql(name), places)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).elements())[:3]
        only_d = list((d_rows - s_rows).elements())[:3]
        return f"{sum(s_rows.values())} vs {sum(d_rows.values())} rows; spark only {only_s}; sql only {only_d}"
    return None
