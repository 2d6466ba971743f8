"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["bar_messages", "quote_responses", "bar_store", "replica_store", "watchlist"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return repr(v + 0.0)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v else "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(records, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def diff(spark_df, con, sql, columns=None, limit=5):
    """Rows only in Spark and rows only in DuckDB (as multisets), at most ``limit`` each."""
    cols = columns or spark_df.columns
    left = rows_of([r.asDict() for r in spark_df.select(*cols).collect()], cols)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    right = rows_of([dict(zip(names, r)) for r in res.fetchall()], cols)
    only_spark = list((left - right).elements())
    only_duck = list((right - left).elements())
    return only_spark[:limit], only_duck[:limit], len(only_spark), len(only_duck)
