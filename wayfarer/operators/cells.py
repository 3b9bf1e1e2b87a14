"""Reads over a versioned cell table.

A cell table is a DataFrame ``(row_key, family, qualifier, ts, value)`` holding one
row per cell version, unique on the first four columns. A *cell* is
``(row_key, family, qualifier)``; its value is that of its greatest ``ts``. Rows
are sparse: a missing cell is simply absent.

Everything is expressed as filters, aggregations and windows so that family and
qualifier tests reach the Parquet scan and no operator needs more than one
shuffle on the row key. Keys, qualifiers and values compare as bytes, which is
Spark's default string order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
CELL_KEY = ["row_key", "family", "qualifier"]


def latest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell. Idempotent."""
    return cells.groupBy(*CELL_KEY).agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))


def by_row(cells: DataFrame) -> DataFrame:
    """Cells hash-partitioned by row key.

    Every per-cell and per-row aggregation downstream is then satisfied by
    this one shuffle, instead of one shuffle per grouping level.
    """
    return cells.repartition("row_key")


def retain_versions(cells: DataFrame, max_versions: int) -> DataFrame:
    """Keep the ``max_versions`` newest versions of every cell (a version limit)."""
    window = Window.partitionBy(*CELL_KEY).orderBy(F.col("ts").desc())
    return (cells.withColumn("_v", F.row_number().over(window))
            .where(F.col("_v") <= F.lit(max_versions)).drop("_v").select(*CELL_COLUMNS))


def cells_in_version_range(cells: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Versions with ``lo <= ts < hi``; either bound may be open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("ts") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("ts") < F.lit(hi))
    return cells.where(cond)


def scan_versions(cells: DataFrame, lo: int | None, hi: int | None, max_versions: int = 1) -> DataFrame:
    """The table as it stood inside a version range: per cell, its newest ``max_versions`` versions in ``[lo, hi)``.

    With one version (the default) this is an as-of read.
    """
    in_range = cells_in_version_range(cells, lo, hi)
    if max_versions == 1:
        return latest_cells(in_range).select(*CELL_COLUMNS)
    return retain_versions(in_range, max_versions)


def _requested(cells: DataFrame, columns: Mapping[str, Iterable[str]]) -> DataFrame:
    cond = F.lit(False)
    for family, qualifiers in columns.items():
        quals = list(qualifiers)
        if quals:
            cond = cond | ((F.col("family") == F.lit(family)) & F.col("qualifier").isin(quals))
    return cells.where(cond)


def read_columns(cells: DataFrame, columns: Mapping[str, Iterable[str]], with_ts: bool = False,
                 keep_empty_rows: bool = False) -> DataFrame:
    """Newest value of the requested ``family -> qualifiers`` per row, one map column per family.

    A requested family with none of its columns present is an empty map. Rows with
    no requested cell are absent unless ``keep_empty_rows`` is set, in which case
    every row key of ``cells`` appears.

    The columns are known, so each is one aggregate: only the newest version of each cell leaves the task that read it.
    """
    newest, maps = [], []
    for f, (family, qualifiers) in enumerate(columns.items()):
        entries = []
        for q, qualifier in enumerate(dict.fromkeys(qualifiers)):
            wanted = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
            newest.append(F.max_by(F.struct("value", "ts"), F.when(wanted, F.col("ts"))).alias(f"_{f}_{q}"))
            cell = F.col(f"_{f}_{q}")
            entries.append(F.when(cell.isNotNull(), F.struct(F.lit(qualifier).alias("qualifier"), (cell if with_ts else cell["value"]).alias("value"))))
        empty = F.create_map().cast(f"map<string,{'struct<value:string,ts:bigint>' if with_ts else 'string'}>")
        maps.append((F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull())) if entries else empty).alias(family))
    source = cells if keep_empty_rows else _requested(cells, columns)
    return source.groupBy("row_key").agg(*newest or [F.count("*")]).select("row_key", *maps)


def read_families(cells: DataFrame, families: Iterable[str], with_ts: bool = False) -> DataFrame:
    """All columns of the requested families per row: ``cells`` maps family -> qualifier -> newest value.

    A family without cells in a row is absent from that row's map.
    """
    fams = list(families)
    newest = latest_cells(by_row(cells.where(F.col("family").isin(fams))))
    value = F.struct(F.col("value").alias("value"), F.col("ts").alias("ts")) if with_ts else F.col("value")
    per_family = newest.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("qualifier"), value))).alias("qualifiers"))
    return per_family.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "qualifiers"))).alias("cells"))


def read_raw(cells: DataFrame) -> DataFrame:
    """Each row key with every version of every cell, in storage order (family, qualifier, ts descending)."""
    entry = F.struct(
        F.col("family"), F.col("qualifier"), (-F.col("ts")).alias("neg_ts"), F.col("ts"), F.col("value"))
    ordered = F.array_sort(F.collect_list(entry))
    return cells.groupBy("row_key").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.transform(ordered, lambda c: F.struct(c["family"].alias("family"), c["qualifier"].alias("qualifier"),
                                                c["ts"].alias("ts"), c["value"].alias("value"))).alias("cells"),
    )


def scan_range(cells: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Versions whose row key lies in ``[start, stop)``; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cells.where(cond)


def scan_filtered(cells: DataFrame, predicate: Column, family: str) -> DataFrame:
    """Whole rows (newest values of ``family``) whose newest cells satisfy ``predicate``.

    ``predicate`` is evaluated on the newest version of each cell; a row is kept
    when any of its cells match, decided in the same per-row aggregation that
    builds the row's map.
    """
    newest = latest_cells(by_row(cells.where(F.col("family") == F.lit(family))))
    rows = newest.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias(family),
        F.max(F.coalesce(predicate, F.lit(False)).cast("int")).alias("_match"))
    return rows.where(F.col("_match") == 1).drop("_match")


def read_wide(cells: DataFrame, family: str, qualifiers: Iterable[str]) -> DataFrame:
    """Chosen cells of one family as plain columns, null when absent; one row per key with a cell in ``family``."""
    quals = list(qualifiers)
    # One aggregation, reduced before its only shuffle: rows of other qualifiers have no version to compare.
    return cells.where(F.col("family") == F.lit(family)).groupBy("row_key").agg(
        *[F.max_by("value", F.when(F.col("qualifier") == F.lit(q), F.col("ts"))).alias(q) for q in quals])


def cell_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cells whose newest version or value differs between two states of a table: ``added``, ``removed`` or ``changed``."""
    old = latest_cells(before).select(*CELL_KEY, F.struct("ts", "value").alias("old"))
    new = latest_cells(after).select(*CELL_KEY, F.struct("ts", "value").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = old.join(new, CELL_KEY, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select(*CELL_KEY, change.alias("change"), F.col("old.ts").alias("old_ts"), F.col("old.value").alias("old_value"),
                            F.col("new.ts").alias("new_ts"), F.col("new.value").alias("new_value"))


def newest_value(cells: DataFrame, family: str, qualifier: str, alias: str = "value") -> DataFrame:
    """``row_key`` and the newest value of one column, for rows that have it."""
    one = cells.where((F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier)))
    return one.groupBy("row_key").agg(F.max_by("value", "ts").alias(alias))


def lookup_keys(keys: DataFrame, cells: DataFrame, family: str, qualifiers: Iterable[str],
                key_col: str = "row_key") -> DataFrame:
    """One row per key of ``keys`` with the newest value of each chosen cell; a miss yields nulls.

    Cells of other keys are left out before any are gathered.
    """
    wanted = cells.join(keys.select(F.col(key_col).alias("row_key")).distinct(), "row_key", "left_semi")
    wide = read_wide(wanted, family, qualifiers)
    return keys.join(wide.withColumnRenamed("row_key", key_col), key_col, "left")
