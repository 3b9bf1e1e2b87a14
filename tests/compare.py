"""Helpers that compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

TABLES = ["flight_searches", "ticket_orders", "ticket_details", "air_routes", "fare_quote_lines",
          "profile_cells", "cell_mutations", "fare_watch_lines", "conversations"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, struct_dicts=False):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        if struct_dicts:
            return tuple(_norm(x, True) for x in v.values())
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, struct_dicts) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    """DuckDB returns structs as dicts; they compare as tuples of their values."""
    return [tuple(_norm(x, True) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return json.dumps(row, default=str, sort_keys=True)


def assert_same_rows(left, right, label=""):
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    if a != b:
        la, lb = set(map(_key, a)), set(map(_key, b))
        only_a = sorted(la - lb)[:5]
        only_b = sorted(lb - la)[:5]
        raise AssertionError(f"{label}: {len(a)} vs {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}")
