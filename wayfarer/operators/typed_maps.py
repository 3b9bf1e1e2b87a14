"""Bulk load of wide rows: one map per row key, its keys, qualifiers and values stored as the caller's byte formats."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.cells import CELL_COLUMNS
from wayfarer.operators.mutations import map_to_cells, merge_cells
from wayfarer.operators.ranged_tables import change_table, create_table, current_version

ORDER = ["family", "row_key", "qualifier", "ts"]


class Conversions(NamedTuple):
    """How keys, qualifiers and values turn into what is stored, or back: any column expressions."""

    key: Callable[[Column], Column]
    qualifier: Callable[[Column], Column]
    value: Callable[[Column], Column]


def _converted(cells: DataFrame, by: Conversions) -> DataFrame:
    return cells.select(
        by.key(F.col("row_key")).alias("row_key"), "family", by.qualifier(F.col("qualifier")).alias("qualifier"), "ts",
        by.value(F.col("value")).alias("value"))


def load_maps(maps: DataFrame, path: str, writers: Conversions, family: str = "basic", version: int | None = None, ranges: int = 8) -> DataFrame:
    """Load ``row_key, cells`` (a map from qualifier to value) into the cell table under ``path``, sorted within key ranges.

    Without ``version`` the map's values are structs ``value, ts`` with a version each. A row key may come in several rows, so that no map
    has to hold all cells of a very large row. Null values write no cell. If the table exists, only the ranges that the keys fall in are
    rewritten, and a value replaces the stored one of the same version. Returns the stored cells.
    """
    spark = maps.sparkSession
    cells = _converted(map_to_cells(maps, family, version), writers).where(F.col("value").isNotNull())
    if current_version(spark, path) is None:
        return create_table(cells, path, "row_key", ORDER, ranges)
    return change_table(spark, path, cells, lambda stored: merge_cells(stored, cells).select(*CELL_COLUMNS), ORDER)


def read_maps(cells: DataFrame, readers: Conversions) -> DataFrame:
    """Stored cells with their keys, qualifiers and values converted back."""
    return _converted(cells, readers)
