"""Writes and deletes on a versioned cell table, as whole-table DataFrame jobs.

The table is immutable Parquet, so a batch of mutations produces a new table.
The whole batch is applied in one set-based pass instead of one mutation at a
time. Every mutation carries an *order* (``batch_id``, ``seq``); the stored table
is older than any mutation. For each cell version the outcome is decided by the
latest event that touches it:

* the latest put of exactly that (row_key, family, qualifier, ts) sets its value;
* a delete covers it when it names its row (``delete_row``), its row and family
  (``delete_family``), its cell (``delete_column``: all versions) or exactly that
  version (``delete_version``);
* the version survives when its latest put (or, for a stored version, nothing)
  is later than every covering delete.

That equals applying the mutations one by one in order, so a put after a
delete is visible and reapplying the same batch changes nothing. Deletes are
pre-aggregated to one latest order per target before they are joined, so the
join inputs are as small as the set of distinct targets; adaptive execution
broadcasts them when they are measured to be small and otherwise uses a
sort-merge join with skew splitting.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.cells import CELL_COLUMNS, retain_versions

DECLARED_FAMILIES = ("basic", "extra")
MAX_VERSIONS = 3
DELETE_KINDS = {
    "delete_row": ["row_key"],
    "delete_family": ["row_key", "family"],
    "delete_column": ["row_key", "family", "qualifier"],
    "delete_version": ["row_key", "family", "qualifier", "ts"],
}


def order_of(batch: Column, seq: Column) -> Column:
    """The position of a mutation in the queue, comparable with ``<`` and ``greatest``."""
    return F.struct(batch.cast("long").alias("batch"), seq.cast("long").alias("seq"))


def stored_order() -> Column:
    """The order of cells already in the table: before every mutation."""
    return order_of(F.lit(-1), F.lit(-1))


def merge_cells(cells: DataFrame, writes: DataFrame | None = None, deletes: DataFrame | None = None,
                max_versions: int | None = None, limit_holds: bool = False) -> DataFrame:
    """Apply ``writes`` and ``deletes`` to ``cells``.

    ``writes``: ``row_key, family, qualifier, ts, value, _order``; a later order
    wins on the same version. ``deletes``: ``op, row_key, family, qualifier, ts,
    _order`` with ``op`` one of :data:`DELETE_KINDS`. Without an ``_order`` column
    every write and delete is newer than the stored table. ``max_versions``
    applies a version limit to the result.

    Only stored rows whose key the batch touches are regrouped and joined with
    the deletes; the others pass through (a semi and an anti join on the batch's
    distinct keys, broadcast by adaptive execution when they are small). With
    ``limit_holds`` the stored table is known to honour ``max_versions``, so
    untouched rows also skip the version limit and are never shuffled.
    """
    touched_keys = [df.select("row_key") for df in (writes, deletes) if df is not None]
    if not touched_keys:
        return retain_versions(cells, max_versions) if max_versions is not None else cells
    keys = touched_keys[0]
    for more in touched_keys[1:]:
        keys = keys.unionByName(more)
    keys = keys.where(F.col("row_key").isNotNull()).distinct()
    touched = cells.join(keys, "row_key", "left_semi")
    untouched = cells.join(keys, "row_key", "left_anti").select(*CELL_COLUMNS)

    base = touched.select(*CELL_COLUMNS, stored_order().alias("_order"))
    if writes is not None:
        if "_order" not in writes.columns:
            writes = writes.withColumn("_order", order_of(F.lit(0), F.lit(0)))
        base = base.unionByName(writes.select(*CELL_COLUMNS, "_order"))
        base = base.groupBy("row_key", "family", "qualifier", "ts").agg(
            F.max_by("value", "_order").alias("value"), F.max("_order").alias("_order"))
    if deletes is not None:
        if "_order" not in deletes.columns:
            deletes = deletes.withColumn("_order", order_of(F.lit(0), F.lit(0)))
        covering = []
        for i, (kind, kind_keys) in enumerate(sorted(DELETE_KINDS.items(), key=lambda kv: -len(kv[1]))):
            targets = (deletes.where((F.col("op") == F.lit(kind)) & _all_set(kind_keys))
                       .groupBy(*kind_keys).agg(F.max("_order").alias(f"_d{i}")))
            base = base.join(targets, kind_keys, "left")
            covering.append(F.col(f"_d{i}"))
        latest_delete = F.greatest(*covering)
        base = base.where(latest_delete.isNull() | (F.col("_order") > latest_delete))
    changed = base.select(*CELL_COLUMNS)
    if max_versions is None:
        return changed.unionByName(untouched)
    if limit_holds:
        return retain_versions(changed, max_versions).unionByName(untouched)
    return retain_versions(changed.unionByName(untouched), max_versions)


def _all_set(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


# --- row shapes to cells -----------------------------------------------------------

def map_to_cells(rows: DataFrame, family: str, version: int | None = None, key_col: str = "row_key",
                 map_col: str = "cells") -> DataFrame:
    """``(row_key, map<qualifier, value>)`` rows to cells of one family at one version.

    With ``version=None`` each map value is a ``struct<value, ts>`` carrying its
    own version. A null value writes no cell.
    """
    exploded = rows.select(F.col(key_col).alias("row_key"), F.explode(map_col).alias("qualifier", "_v"))
    if version is None:
        value, ts = F.col("_v.value"), F.col("_v.ts")
    else:
        value, ts = F.col("_v"), F.lit(version).cast("long")
    return exploded.select("row_key", F.lit(family).alias("family"), "qualifier", ts.alias("ts"),
                           value.alias("value")).where(F.col("value").isNotNull() & F.col("ts").isNotNull())


def fixed_to_cells(rows: DataFrame, family: str, headers: Sequence[str], version: int | None,
                   key_col: str = "row_key", values_col: str = "values") -> DataFrame:
    """Positional ``(row_key, array<value>)`` rows to cells under ``headers``.

    Values pair with headers by position and the longer list is cut. A header
    named twice keeps the later position's value; a null value writes no cell.
    With ``version=None`` each element is a ``struct<value, ts>`` carrying its
    own version.
    """
    hdr = F.array(*[F.lit(h) for h in headers])
    n = len(headers)
    exploded = rows.select(F.col(key_col).alias("row_key"),
                           F.posexplode(F.slice(F.col(values_col), 1, n)).alias("pos", "_v"))
    if version is None:
        value, ts = F.col("_v.value"), F.col("_v.ts").cast("long")
    else:
        value, ts = F.col("_v"), F.lit(version).cast("long")
    cells = exploded.select("row_key", F.lit(family).alias("family"),
                            F.element_at(hdr, F.col("pos") + 1).alias("qualifier"),
                            ts.alias("ts"), value.alias("value"),
                            order_of(F.lit(0), F.col("pos")).alias("_order"))
    return cells.where(F.col("value").isNotNull() & F.col("ts").isNotNull())


def columns_to_cells(rows: DataFrame, family: str, columns: Sequence[str], version: int,
                     key_col: str = "row_key") -> DataFrame:
    """Named columns to cells: each column name is the qualifier, its text the value; nulls write no cell."""
    stacked = rows.select(F.col(key_col).alias("row_key"), *[F.col(c).cast("string").alias(c) for c in columns])
    long_form = stacked.unpivot("row_key", list(columns), "qualifier", "value")
    return long_form.select("row_key", F.lit(family).alias("family"), "qualifier",
                            F.lit(version).cast("long").alias("ts"), "value").where(F.col("value").isNotNull())


def nested_to_cells(rows: DataFrame, declared: Iterable[str] = DECLARED_FAMILIES, version: int | None = None,
                    key_col: str = "row_key", map_col: str = "families") -> tuple[DataFrame, DataFrame]:
    """``(row_key, map<family, map<qualifier, value>>)`` rows to cells, across families.

    Returns ``(cells, rejected)``: entries for families the table does not declare
    are rejected and write nothing. With ``version=None`` values are
    ``struct<value, ts>``.
    """
    fams = rows.select(F.col(key_col).alias("row_key"), F.explode(map_col).alias("family", "_q"))
    cells = fams.select("row_key", "family", F.explode("_q").alias("qualifier", "_v"))
    if version is None:
        cells = cells.select("row_key", "family", "qualifier", F.col("_v.ts").alias("ts"),
                             F.col("_v.value").alias("value"))
    else:
        cells = cells.select("row_key", "family", "qualifier", F.lit(version).cast("long").alias("ts"),
                             F.col("_v").alias("value"))
    declared_list = list(declared)
    ok = F.col("family").isin(declared_list)
    return cells.where(ok & F.col("value").isNotNull()), cells.where(~ok)


# --- the mutation queue ------------------------------------------------------------

def classify_mutations(mutations: DataFrame, declared: Iterable[str] = DECLARED_FAMILIES) -> DataFrame:
    """Add ``reason``: null for an applicable mutation, else why it is rejected."""
    declared_list = list(declared)
    op, fam, qual, ts, value = (F.col(c) for c in ["op", "family", "qualifier", "ts", "value"])
    reason = (
        F.when(op == "put",
               F.when(value.isNull(), F.lit("put without value"))
               .when(qual.isNull(), F.lit("put without qualifier"))
               .when(ts.isNull(), F.lit("put without version"))
               .when(fam.isNull() | ~fam.isin(declared_list), F.lit("undeclared family")))
        .when(op == "delete_row", F.lit(None))
        .when(op == "delete_family", F.when(fam.isNull(), F.lit("delete_family without family")))
        .when(op == "delete_column", F.when(fam.isNull() | qual.isNull(), F.lit("delete_column without cell")))
        .when(op == "delete_version",
              F.when(fam.isNull() | qual.isNull() | ts.isNull(), F.lit("delete_version without version")))
        .otherwise(F.concat(F.lit("unknown op "), F.coalesce(op, F.lit("null"))))
    )
    return mutations.withColumn("reason", reason.cast("string"))


def apply_queue(cells: DataFrame, mutations: DataFrame, declared: Iterable[str] = DECLARED_FAMILIES,
                max_versions: int | None = MAX_VERSIONS) -> tuple[DataFrame, DataFrame]:
    """Apply a queue ``(seq, batch_id, op, row_key, family, qualifier, ts, value)`` in (batch_id, seq) order.

    Returns ``(new_cells, rejected)`` where ``rejected`` holds ``seq``, ``batch_id``,
    ``op``, ``row_key`` and ``reason`` of every mutation that changed nothing because
    it was invalid.
    """
    tagged = classify_mutations(mutations, declared).withColumn(
        "_order", order_of(F.col("batch_id"), F.col("seq")))
    valid = tagged.where(F.col("reason").isNull())
    puts = valid.where(F.col("op") == "put").select(*CELL_COLUMNS, "_order")
    deletes = valid.where(F.col("op") != "put").select("op", "row_key", "family", "qualifier", "ts", "_order")
    new_cells = merge_cells(cells, puts, deletes, max_versions)
    rejected = tagged.where(F.col("reason").isNotNull()).select("seq", "batch_id", "op", "row_key", "reason")
    return new_cells, rejected


def upsert(cells: DataFrame, mutations: DataFrame, declared: Iterable[str] = DECLARED_FAMILIES,
           max_versions: int | None = MAX_VERSIONS) -> DataFrame:
    """Merge every valid put of the queue (deletes ignored); the latest put of a version wins."""
    puts = classify_mutations(mutations.where(F.col("op") == "put"), declared)
    puts = puts.where(F.col("reason").isNull()).withColumn("_order", order_of(F.col("batch_id"), F.col("seq")))
    return merge_cells(cells, puts.select(*CELL_COLUMNS, "_order"), None, max_versions)


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove every version of every cell of the given row keys."""
    return cells.join(keys.select("row_key").where(F.col("row_key").isNotNull()).distinct(), "row_key", "left_anti")


def delete_families(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove the given (row_key, family) pairs; a null family removes nothing."""
    t = targets.select("row_key", "family").where(F.col("family").isNotNull()).distinct()
    return cells.join(t, ["row_key", "family"], "left_anti")


def delete_columns(cells: DataFrame, keys: DataFrame, columns: dict[str, Iterable[str]]) -> DataFrame:
    """Remove the same ``family -> qualifiers`` from every listed row, all versions. An empty list does nothing."""
    pairs = [(f, q) for f, qs in columns.items() for q in qs]
    if not pairs:
        return cells
    in_columns = F.lit(False)
    for f, q in pairs:
        in_columns = in_columns | ((F.col("family") == F.lit(f)) & (F.col("qualifier") == F.lit(q)))
    # Only the listed columns need the key list; every other cell passes untouched.
    kept = cells.where(in_columns).join(keys.select("row_key").distinct(), "row_key", "left_anti")
    return cells.where(~in_columns).unionByName(kept)


def delete_cells(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove, per row, its own set of (family, qualifier) cells, all versions."""
    t = targets.select("row_key", "family", "qualifier").where(
        F.col("family").isNotNull() & F.col("qualifier").isNotNull()).distinct()
    return cells.join(t, ["row_key", "family", "qualifier"], "left_anti")


def delete_versions(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove exact versions; older and newer versions of the same cell stay."""
    t = targets.select("row_key", "family", "qualifier", "ts").where(
        F.col("family").isNotNull() & F.col("qualifier").isNotNull() & F.col("ts").isNotNull()).distinct()
    return cells.join(t, ["row_key", "family", "qualifier", "ts"], "left_anti")
