"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["transfer_log", "user_log", "user_lines", "transfer_lines", "raw_records",
          "schema_registry", "balance_requests", "instant_log", "bank_feed"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, int):
        return float(f"{v:.{digits}g}") + 0.0 if abs(v) >= 10 ** 15 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v


def rows_of(records, digits: int):
    return Counter(tuple(_norm(_num(x) if isinstance(x, (int, float)) and not isinstance(x, bool)
                               and not isinstance(x, dt.datetime) else x, digits) for x in r)
                   for r in records)


def assert_same(spark_df, con, sql: str, digits: int = 9) -> None:
    got_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    exp_rows = rel.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns], \
        (spark_df.columns, rel.columns)
    got, exp = rows_of(got_rows, digits), rows_of(exp_rows, digits)
    if got != exp:
        missing = list((exp - got).elements())[:5]
        extra = list((got - exp).elements())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(exp.values())} expected; "
                             f"missing {missing}; unexpected {extra}")
