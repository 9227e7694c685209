"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return float(f"{f:.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()[:10]
    return v


def rows_of_spark(df) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def rows_of_duckdb(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = [n.lower() for n in rel.columns]
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def register_tables(con, folder: str, names: list[str]) -> None:
    for n in names:
        con.execute(f"create or replace view {n} as select * from read_parquet('{folder}/{n}.parquet')")
