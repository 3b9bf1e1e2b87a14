"""Catalog tables for cell data.

A cell table is a Parquet catalog table ``(row_key, family, qualifier, ts, value)``
partitioned by ``family``, so that reading one family prunes the others at the
file level. Its declared families, version limit and split keys are table
properties; jobs check them before writing.
"""

from __future__ import annotations

import datetime as _dt
import itertools
import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

FAMILIES = "cells.families"
MAX_VERSIONS = "cells.max_versions"
SPLIT_KEYS = "cells.split_keys"
CELL_DDL = "row_key STRING, qualifier STRING, ts BIGINT, value STRING, family STRING"


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_cell_table(spark: SparkSession, name: str, families: Sequence[str], max_versions: int | None = None,
                      split_keys: Sequence[str] | None = None) -> None:
    """Create the cell table if it does not exist, declaring families, version limit and split keys."""
    if not families:
        raise ValueError("a cell table needs at least one family")
    props = {FAMILIES: json.dumps(list(families))}
    if max_versions is not None:
        props[MAX_VERSIONS] = str(int(max_versions))
    if split_keys:
        props[SPLIT_KEYS] = json.dumps(list(split_keys))
    prop_sql = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in props.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({CELL_DDL}) USING parquet PARTITIONED BY (family) "
              f"TBLPROPERTIES ({prop_sql})")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r["key"]: r["value"] for r in rows}


def declared_families(spark: SparkSession, name: str) -> list[str]:
    return json.loads(table_properties(spark, name).get(FAMILIES, "[]"))


def table_split_keys(spark: SparkSession, name: str) -> list[str]:
    return json.loads(table_properties(spark, name).get(SPLIT_KEYS, "[]"))


def table_max_versions(spark: SparkSession, name: str) -> int | None:
    value = table_properties(spark, name).get(MAX_VERSIONS)
    return int(value) if value is not None else None


def check_table(spark: SparkSession, name: str, families: Iterable[str]) -> bool:
    """False when the table is absent; True when it declares every family; an error naming a missing family."""
    if not table_exists(spark, name):
        return False
    declared = set(declared_families(spark, name))
    missing = [f for f in families if f not in declared]
    if missing:
        raise ValueError(f"table {name} does not declare famil{'y' if len(missing) == 1 else 'ies'} "
                         f"{', '.join(missing)}")
    return True


def write_cells(cells: DataFrame, name: str) -> None:
    """Append cells to an existing cell table (families must be declared)."""
    cells.select("row_key", "qualifier", "ts", "value", "family").write.insertInto(name)


def truncate_table(spark: SparkSession, name: str, preserve_splits: bool = True) -> None:
    """Remove every row, keeping families and version limit; drop the split keys unless preserved.

    An absent table is left alone.
    """
    if not table_exists(spark, name):
        return
    spark.sql(f"TRUNCATE TABLE {name}")
    if not preserve_splits and SPLIT_KEYS in table_properties(spark, name):
        spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES ({_quote(SPLIT_KEYS)})")


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop the table if it exists; returns whether it existed."""
    existed = table_exists(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return existed


def replace_table(result: DataFrame, name: str) -> DataFrame:
    """Replace the table's whole content with ``result`` (created if absent) and read it back."""
    result.write.mode("overwrite").format("parquet").saveAsTable(name)
    return result.sparkSession.table(name)


def snapshot_name(name: str, at: _dt.datetime | None = None) -> str:
    """``<table>_yyyyMMddHHmmss`` in UTC."""
    moment = at or _dt.datetime.now(_dt.timezone.utc)
    return f"{name}_{moment.astimezone(_dt.timezone.utc):%Y%m%d%H%M%S}"


def snapshot_table(spark: SparkSession, name: str, target: str | None = None,
                   at: _dt.datetime | None = None) -> str:
    """Copy the table under ``target`` (default: a time-stamped name, numbered from the second snapshot of a second on); later source changes do not reach it.

    The copy of a cell table is one itself, with the same families, version limit, split keys and partitions.
    """
    stamped = snapshot_name(name, at)
    later = (f"{stamped}_{n}" for n in itertools.count(2))
    snap = target or next(s for s in itertools.chain([stamped], later) if not table_exists(spark, s))
    writer = spark.table(name).write.format("parquet")
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    (writer.partitionBy(*partitions) if partitions else writer).saveAsTable(snap)
    settings = {k: v for k, v in table_properties(spark, name).items() if k in (FAMILIES, MAX_VERSIONS, SPLIT_KEYS)}
    if settings:
        listed = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in settings.items())
        spark.sql(f"ALTER TABLE {snap} SET TBLPROPERTIES ({listed})")
    return snap
