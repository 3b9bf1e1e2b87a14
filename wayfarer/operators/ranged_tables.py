"""Tables in key order whose versions share the files of key ranges that didn't change.

A table's keys are cut into a fixed, small number of ranges. A table version is a list that names, for each range, the folder holding its
rows, sorted by key. A change reads and writes the ranges that its keys fall in; the next version names their new folders and, for all other
ranges, the old ones. A read of a key range or of some keys opens the folders of the ranges they fall in and no other.

A version counts from the moment its list is written, as one small file and after its rows. What a stopped run left behind is never read, so it
can simply be repeated. One writer at a time may change a table. Nothing is deleted, and earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from wayfarer.operators.layout import approx_split_keys, range_number, split_list

RANGE = "range_no"


class Version(NamedTuple):
    """``folders`` has one entry for each range, None for an empty one. ``note`` is the caller's, for example how far a queue was applied."""

    number: int
    key: str
    columns: StructType
    splits: list[Any]
    folders: list[str | None]
    note: str | None


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The newest version of the table under ``path``, or None if there is none."""
    try:
        newest = spark.read.parquet(f"{path}/versions").orderBy(F.desc("version")).first()
    except AnalysisException:
        return None
    columns = StructType.fromJson(json.loads(newest["columns"]))
    return Version(newest["version"], newest["key"], columns, newest["splits"], newest["folders"], newest["note"])


def _publish(spark: SparkSession, path: str, version: Version) -> None:
    kind = version.columns[version.key].dataType.simpleString()

    def listed(values: Sequence, of: str) -> Column:
        return F.array(*[F.lit(v) for v in values]).cast(f"array<{of}>")

    row = spark.range(1, numPartitions=1).select(
        F.lit(version.number).cast("long").alias("version"), F.lit(version.key).alias("key"), F.lit(version.columns.json()).alias("columns"),
        listed(version.splits, kind).alias("splits"), listed(version.folders, "string").alias("folders"), F.lit(version.note).cast("string").alias("note"))
    row.write.mode("append").parquet(f"{path}/versions")


def _write_ranges(rows: DataFrame, path: str, key: str, splits: Sequence, order: Sequence[Column | str]) -> dict[int, str]:
    """Write rows by range and return the folder of every range that has any."""
    load = f"rows/load-{uuid.uuid4().hex[:16]}"
    # A range goes to as many tasks as the shuffle allows, dealt by whole rows, so that a key with very many rows is spread as well.
    tasks = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // (len(splits) + 1))
    plain = [f.name for f in rows.schema if isinstance(f.dataType, AtomicType)]
    ranged = rows.withColumn(RANGE, range_number(F.col(key), splits)).repartition(RANGE, F.pmod(F.xxhash64(*plain), F.lit(tasks)))
    ranged.sortWithinPartitions(RANGE, *order).write.partitionBy(RANGE).parquet(f"{path}/{load}")
    schema = StructType([*rows.schema.fields, StructField(RANGE, IntegerType())])
    filled = rows.sparkSession.read.schema(schema).parquet(f"{path}/{load}").select(RANGE).distinct().collect()
    return {r[0]: f"{load}/{RANGE}={r[0]}" for r in filled}


def create_table(rows: DataFrame, path: str, key: str, order: Sequence[Column | str] = (), ranges: int = 8, note: str | None = None,
                 like: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` as the first version of a table under ``path``, or as its next version with new ranges.

    ``order`` sorts the rows of a range; by default the key does. Rows without a key belong to the first range. Ranges are chosen from a
    sample of the keys of ``like``, a table with much the same keys, where ``rows`` would be dear to compute more than once.
    """
    spark = rows.sparkSession
    before = current_version(spark, path)
    splits = split_list(approx_split_keys(rows if like is None else like, ranges, key))
    found = _write_ranges(rows, path, key, splits, order or [key])
    folders = [found.get(n) for n in range(len(splits) + 1)]
    _publish(spark, path, Version(before.number + 1 if before else 1, key, rows.schema, list(splits), folders, note))
    return read_table(spark, path)


def _read(spark: SparkSession, path: str, version: Version, numbers: Sequence[int]) -> DataFrame:
    folders = [f"{path}/{version.folders[n]}" for n in numbers if version.folders[n]]
    if not folders:
        return spark.createDataFrame([], version.columns)
    return spark.read.schema(version.columns).parquet(*folders)


def _range_of(splits: Sequence, key: Any) -> int:
    return sum(_comparable(s) <= _comparable(key) for s in splits)


def _comparable(key: Any) -> Any:
    """Keys as Spark orders them: texts and binary values by their unsigned bytes."""
    return key.encode() if isinstance(key, str) else bytes(key) if isinstance(key, (bytes, bytearray)) else key


def read_table(spark: SparkSession, path: str, start: Any = None, stop: Any = None) -> DataFrame:
    """The table's rows, or those with ``start <= key < stop``; only files of ranges that can hold such keys are opened."""
    version = current_version(spark, path)
    if version is None:
        raise ValueError(f"no table under {path}")
    first = 0 if start is None else _range_of(version.splits, start)
    last = len(version.splits) if stop is None else _range_of(version.splits, stop)
    rows = _read(spark, path, version, range(first, last + 1))
    if start is not None:
        rows = rows.where(F.col(version.key) >= F.lit(start))
    return rows if stop is None else rows.where(F.col(version.key) < F.lit(stop))


def _touched(keys: DataFrame, version: Version) -> list[int]:
    """The ranges that the keys fall in; there are never more than the table has."""
    return sorted(r[0] for r in keys.select(range_number(F.col(version.key), version.splits).alias("n")).distinct().collect())


def read_keys(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """The rows of the given keys (a column named like the table's key), from the ranges that they fall in."""
    version = current_version(spark, path)
    if version is None:
        raise ValueError(f"no table under {path}")
    wanted = keys.select(version.key).where(F.col(version.key).isNotNull()).distinct()
    return _read(spark, path, version, _touched(wanted, version)).join(wanted, version.key, "left_semi")


def change_table(spark: SparkSession, path: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame], order: Sequence[Column | str] = (),
                 note: str | None = None) -> DataFrame:
    """Make the next version of the table by rewriting the ranges that ``keys`` fall in.

    ``change`` gets all rows of these ranges and returns what replaces them; its rows must not have keys of other ranges. Without keys only the note changes.
    Returns the whole new table.
    """
    version = current_version(spark, path)
    if version is None:
        raise ValueError(f"no table under {path}")
    touched = _touched(keys, version)
    folders = list(version.folders)
    if touched:
        rows = change(_read(spark, path, version, touched)).select(version.columns.names)
        found = _write_ranges(rows, path, version.key, version.splits, order or [version.key])
        if stray := set(found) - set(touched):
            raise ValueError(f"the change wrote keys of other ranges: {sorted(stray)}")
        for n in touched:
            folders[n] = found.get(n)
    _publish(spark, path, version._replace(number=version.number + 1, folders=folders, note=note))
    return read_table(spark, path)
