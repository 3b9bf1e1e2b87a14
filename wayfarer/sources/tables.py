"""Readers for the flight-search tables with their declared schemas.

Each table lives as Parquet under a root folder (``<root>/<name>.parquet``). The
readers pass an explicit schema so that a job never depends on inference and so
that Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "flight_searches": (
        "seq bigint, searchid string, userid string, dep string, arr string, searchcabincode string, "
        "pdate string, dt date, usecache int, search_ts timestamp"
    ),
    "ticket_orders": (
        "order_id bigint, user_id string, orderstatue string, create_time timestamp, total_price double, dt date"
    ),
    "ticket_details": (
        "detail_id bigint, order_id bigint, dep_code string, arr_code string, dep_time timestamp, cabin string, "
        "passenger_type string, fare double, create_time timestamp, dt date"
    ),
    "air_routes": "scode string, ecode string, daily_flights int",
    "fare_quote_lines": "line_id bigint, day date, hour int, kind string, line string",
    "fare_watch_lines": "line_id bigint, day date, hour int, kind string, line string",
    "profile_cells": "row_key string, family string, qualifier string, ts bigint, value string",
    "cell_mutations": (
        "seq bigint, batch_id int, op string, row_key string, family string, qualifier string, ts bigint, value string"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the flight-search workload from ``root``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The raw search log, every stored row and column unchanged."""
    return read_table(spark, root, "flight_searches")
