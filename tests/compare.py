"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "txn_log", "line_log", "ledger_cdc", "ledger_rows", "merchant_agg", "offset_store", "card_feed", "core_feed",
    "app_feed", "account_holders", "loan_schedule", "offer_rules", "terminal_reads",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    """Empty when equal, else a short description of the difference."""
    if spark_rows == duck_rows:
        return ""
    a, b = set(spark_rows), set(duck_rows)
    only_s, only_d = sorted(a - b, key=_key)[:limit], sorted(b - a, key=_key)[:limit]
    return f"spark={len(spark_rows)} duck={len(duck_rows)}\nonly spark: {only_s}\nonly duck: {only_d}"
