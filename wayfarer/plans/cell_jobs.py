"""Jobs that change the profile cell table.

Each job returns the new table as a DataFrame. The two long-running jobs also
persist their work under a state folder so that they can stop and resume:

* :func:`apply_mutation_queue` applies a queue of puts and deletes batch by
  batch, records the last fully applied batch and resumes after it;
* :func:`bulk_load` writes a table as sorted, range-split files.

The state folder must be shared storage on a cluster (for example a folder under
``spark.checkpoint.dir``). Nothing is ever deleted from it: a run writes the key
ranges it changes to new folders, and the newest table version names the current ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.operators.cells import CELL_COLUMNS, CELL_KEY, retain_versions
from wayfarer.operators.layout import approx_split_keys, compute_splits, storage_order, split_list, write_sorted_cells
from wayfarer.operators.mutations import (DECLARED_FAMILIES, MAX_VERSIONS, apply_queue, classify_mutations,
                                          delete_cells, delete_columns, delete_families, delete_rows, delete_versions,
                                          fixed_to_cells, map_to_cells, merge_cells, upsert)
from wayfarer.operators.ranged_tables import change_table, create_table, current_version, read_table

RUN_VERSION = 1775001600000  # 2026-04-01 00:00 UTC in epoch ms: the version of a run for 2026-03-31


def _puts(mutations: DataFrame) -> DataFrame:
    return mutations.where(F.col("op") == F.lit("put"))


def batch_qualifier_maps(mutations: DataFrame, batch_id: int, family: str) -> DataFrame:
    """Per row key, a map qualifier -> value of one batch's puts to ``family`` (greatest seq wins)."""
    puts = _puts(mutations).where((F.col("batch_id") == batch_id) & (F.col("family") == F.lit(family))
                                  & F.col("qualifier").isNotNull())
    latest = puts.groupBy("row_key", "qualifier").agg(F.max_by("value", "seq").alias("value"))
    return latest.groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"))


def put_map(cells: DataFrame, maps: DataFrame, family: str, version: int,
            max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Write ``(row_key, cells: map<qualifier, value>)`` rows into ``family`` at one version."""
    return merge_cells(cells, map_to_cells(maps, family, version), None, max_versions)


def put_entries(cells: DataFrame, rows: DataFrame, family: str, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Write ``(row_key, entries: array<struct<qualifier, value, ts>>)`` rows, each value at its own version."""
    flat = rows.select("row_key", F.explode("entries").alias("e")).select(
        "row_key", F.lit(family).alias("family"), F.col("e.qualifier").alias("qualifier"),
        F.col("e.ts").cast("long").alias("ts"), F.col("e.value").alias("value"))
    flat = flat.where(F.col("value").isNotNull() & F.col("qualifier").isNotNull() & F.col("ts").isNotNull())
    return merge_cells(cells, flat, None, max_versions)


def batch_entries(mutations: DataFrame, batch_id: int, family: str) -> DataFrame:
    """Per row key, the entries ``(qualifier, value, ts)`` of one batch's puts to ``family``."""
    puts = _puts(mutations).where((F.col("batch_id") == batch_id) & (F.col("family") == F.lit(family)))
    latest = puts.groupBy("row_key", "qualifier", "ts").agg(F.max_by("value", "seq").alias("value"))
    return latest.groupBy("row_key").agg(F.collect_list(F.struct("qualifier", "value", "ts")).alias("entries"))


def put_fixed(cells: DataFrame, rows: DataFrame, family: str, headers: list[str], version: int,
              max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Write positional ``(row_key, values: array)`` rows under ``headers``; the longer list is cut."""
    return merge_cells(cells, fixed_to_cells(rows, family, headers, version), None, max_versions)


def latest_search_values(searches: DataFrame, day) -> DataFrame:
    """Each user's greatest-seq search of ``day`` as ``[dep, arr, pdate, searchcabincode]``."""
    today = searches.where(F.col("dt") == F.lit(day))
    latest = today.groupBy("userid").agg(
        F.max_by(F.struct("dep", "arr", "pdate", "searchcabincode"), "seq").alias("s"))
    return latest.select(F.col("userid").alias("row_key"),
                         F.array("s.dep", "s.arr", "s.pdate", "s.searchcabincode").alias("values"))


def batch_nested_rows(mutations: DataFrame, batch_id: int) -> DataFrame:
    """Per row key, ``families: map<family, array<struct<qualifier, value, ts, seq>>>`` of one batch's puts."""
    puts = _puts(mutations).where(F.col("batch_id") == batch_id)
    # A map has no null key: a put without a family is kept under the empty name, which no table declares.
    per_family = puts.withColumn("family", F.coalesce("family", F.lit(""))).groupBy("row_key", "family").agg(
        F.collect_list(F.struct("qualifier", "value", "ts", "seq")).alias("entries"))
    return per_family.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "entries"))).alias("families"))


def put_nested(cells: DataFrame, rows: DataFrame, declared: Iterable[str] = DECLARED_FAMILIES,
               max_versions: int = MAX_VERSIONS) -> tuple[DataFrame, DataFrame]:
    """Write rows carrying several families at once; returns ``(new_cells, rejected)``.

    Among repeats of a version the greatest ``seq`` wins; a null value writes no
    cell; entries for undeclared families are rejected with their ``seq``.
    """
    declared_list = list(declared)
    flat = rows.select("row_key", F.explode("families").alias("family", "entries")).select(
        "row_key", "family", F.explode("entries").alias("e")).select(
        "row_key", "family", F.col("e.qualifier").alias("qualifier"), F.col("e.ts").alias("ts"),
        F.col("e.value").alias("value"), F.col("e.seq").alias("seq"))
    ok = F.col("family").isin(declared_list)
    rejected = flat.where(~ok).select("seq", "row_key", F.nullif("family", F.lit("")).alias("family"), "qualifier", "ts",
                                      F.lit("undeclared family").alias("reason"))
    valid = flat.where(ok & F.col("qualifier").isNotNull() & F.col("ts").isNotNull())
    latest = valid.groupBy("row_key", "family", "qualifier", "ts").agg(F.max_by("value", "seq").alias("value"))
    writes = latest.where(F.col("value").isNotNull())
    return merge_cells(cells, writes, None, max_versions), rejected


# --- deletes driven by the queue ---------------------------------------------------

def _ops(mutations: DataFrame, op: str) -> DataFrame:
    return mutations.where(F.col("op") == F.lit(op))


def delete_rows_job(cells, mutations, max_versions=MAX_VERSIONS):
    return retain_versions(delete_rows(cells, _ops(mutations, "delete_row")), max_versions)


def delete_families_job(cells, mutations, max_versions=MAX_VERSIONS):
    return retain_versions(delete_families(cells, _ops(mutations, "delete_family")), max_versions)


def delete_columns_job(cells, mutations, columns=None, max_versions=MAX_VERSIONS):
    cols = {"basic": ["data", "offline"]} if columns is None else columns
    return retain_versions(delete_columns(cells, _ops(mutations, "delete_column"), cols), max_versions)


def delete_cells_job(cells, mutations, max_versions=MAX_VERSIONS):
    return retain_versions(delete_cells(cells, _ops(mutations, "delete_column")), max_versions)


def delete_versions_job(cells, mutations, max_versions=MAX_VERSIONS):
    return retain_versions(delete_versions(cells, _ops(mutations, "delete_version")), max_versions)


# --- the resumable queue job -------------------------------------------------------

def _with_version_numbers(cells: DataFrame) -> DataFrame:
    """Cells with the number of each version, the newest one of its cell being 1."""
    newest = Window.partitionBy(*CELL_KEY).orderBy(F.desc("ts"))
    return cells.select(*CELL_COLUMNS, F.row_number().over(newest).alias("version_no"))


def last_applied(spark: SparkSession, state_dir: str) -> tuple[int | None, str | None]:
    """The last fully applied batch and the folder of the table it is in."""
    version = current_version(spark, f"{state_dir}/cells")
    return (None, None) if version is None else (int(version.note), f"{state_dir}/cells")


def rejected_mutations(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected mutations with their reason, each once, also if a run was repeated after a stop."""
    return spark.read.parquet(f"{state_dir}/rejected").dropDuplicates(["batch_id", "seq"])


def apply_mutation_queue(spark: SparkSession, cells: DataFrame, mutations: DataFrame, state_dir: str,
                         declared: Iterable[str] = DECLARED_FAMILIES, max_versions: int = MAX_VERSIONS,
                         through_batch: int | None = None) -> DataFrame:
    """Apply every batch after the last applied one (up to ``through_batch``) and return the new table.

    ``cells`` is the table before the first batch. The table under ``state_dir`` keeps every version, so that a later delete can
    uncover an older one exactly as in a single pass; the result has the ``max_versions`` newest ones. It is split into key
    ranges, sorted by family, key, qualifier and version descending, and a run rewrites only the ranges that its mutations fall in.

    The last applied batch is recorded with the table version that holds it, in one step. So a restart resumes with the first batch
    not fully applied, and an applied batch is never applied again. Rejected mutations are written with their seq and reason.
    """
    done, table = last_applied(spark, state_dir)
    pending = mutations if done is None else mutations.where(F.col("batch_id") > F.lit(done))
    if through_batch is not None:
        pending = pending.where(F.col("batch_id") <= F.lit(through_batch))
    pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        top = pending.agg(F.max("batch_id").alias("b")).collect()[0]["b"]
        if top is None:
            return retain_versions(cells, max_versions) if table is None else _newest(read_table(spark, table), max_versions)
        rejected = classify_mutations(pending, declared).where(F.col("reason").isNotNull())
        rejected.select("seq", "batch_id", "op", "row_key", "reason").write.mode("append").parquet(f"{state_dir}/rejected")

        def change(stored: DataFrame) -> DataFrame:
            return _with_version_numbers(apply_queue(stored.select(*CELL_COLUMNS), pending, declared, max_versions=None)[0])

        if table is None:
            new = create_table(change(cells), f"{state_dir}/cells", "row_key", storage_order(), note=str(top), like=cells)
        else:
            new = change_table(spark, table, pending.select("row_key"), change, storage_order(), note=str(top))
    finally:
        pending.unpersist()
    return _newest(new, max_versions)


def _newest(numbered: DataFrame, max_versions: int) -> DataFrame:
    return numbered.where(F.col("version_no") <= max_versions).select(*CELL_COLUMNS)


def with_open_batches(spark: SparkSession, cells: DataFrame, mutations: DataFrame, state_dir: str,
                      declared: Iterable[str] = DECLARED_FAMILIES, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """The table with the batches after the last applied one on top, which may still grow.

    Nothing is recorded, so rows of these batches that arrive later are applied in their order.
    """
    done, table = last_applied(spark, state_dir)
    base = cells if table is None else read_table(spark, table).select(*CELL_COLUMNS)
    pending = mutations if done is None else mutations.where(F.col("batch_id") > F.lit(done))
    return apply_queue(base, pending, declared, max_versions)[0]


def bulk_write(spark: SparkSession, cells: DataFrame, writes: DataFrame, path: str, split_keys: list[str],
               declared: Iterable[str] = DECLARED_FAMILIES, max_versions: int = MAX_VERSIONS,
               files_per_range: int = 1) -> DataFrame:
    """Merge cells of any write shape into ``cells`` and write the result as sorted, range-split files.

    ``writes`` comes from :func:`map_to_cells`, :func:`fixed_to_cells` or
    :func:`nested_to_cells` (with or without per-value versions); families the
    table does not declare are dropped. Returns the written table.
    """
    kept = writes.where(F.col("family").isin(list(declared)))
    write_sorted_cells(merge_cells(cells, kept, None, max_versions), path, split_keys, files_per_range)
    return spark.read.parquet(path).select(*CELL_COLUMNS)


LIVE_HEADERS = ["userid", "dep", "arr", "date", "searchCabinCode"]


def live_search_cells(searches: DataFrame) -> DataFrame:
    """Every search (copies once) as cells of the live search table, keyed by user, day and request number."""
    at = F.unix_millis("search_ts")
    fields = F.array("userid", "dep", "arr", "pdate", "searchcabincode")
    rows = searches.dropDuplicates(["seq"]).select(
        F.concat("userid", F.lit("_"), F.date_format("dt", "MMdd"), F.lit("_"), F.col("seq").cast("string")).alias("row_key"),
        F.transform(fields, lambda value: F.struct(value.alias("value"), at.alias("ts"))).alias("values"))
    return fixed_to_cells(rows, "basic", LIVE_HEADERS, version=None)


def load_live_searches(spark: SparkSession, searches: DataFrame, path: str, stored: DataFrame | None = None,
                       ranges: int = 8) -> DataFrame:
    """Bulk-load the search log, on top of the ``stored`` live search table if there is one, as sorted files of
    ``ranges`` key ranges under the new folder ``path``. Loading a log again changes nothing. Returns the written table."""
    writes = live_search_cells(searches)
    cells = writes.select(*CELL_COLUMNS) if stored is None else merge_cells(stored, writes)
    write_sorted_cells(cells, path, split_list(approx_split_keys(cells, ranges)))
    return spark.read.parquet(path).select(*CELL_COLUMNS)


def bulk_load(spark: SparkSession, cells: DataFrame, mutations: DataFrame, path: str, ranges: int = 8,
              declared: Iterable[str] = DECLARED_FAMILIES, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Bulk-load all valid puts into ``cells`` and write the result as sorted, range-split files.

    Families the table does not declare are dropped. The split keys are those of
    :func:`compute_splits` over the stored row keys. Returns the written table.
    """
    merged = upsert(cells, mutations, declared, max_versions)
    splits = split_list(compute_splits(cells, ranges))
    write_sorted_cells(merged, path, splits)
    return spark.read.parquet(path).select(*CELL_COLUMNS)
