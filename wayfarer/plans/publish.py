"""Publishing route profiles, and reading them back.

The daily job ranks each user's routes and publishes them twice: as a plain
profile table (one row per user) and as cells of the profile cell table, so
that online lookups read one row key. A separate best-route cell table stores
the rate as an 8-byte double, as readers of that table expect.

Publishing is an upsert at the run's version: users without a new profile keep
their old cells, and a rerun with the same parameters rewrites the same
versions with the same values.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from pyspark.sql.utils import AnalysisException

from wayfarer.functions import binary
from wayfarer.functions.dates import as_date, day_text, parse_day, utc_day
from wayfarer.functions.packing import NUMBER_PATTERN, route_item, route_object, unpack_items, with_rate_text
from wayfarer.operators.catalog import replace_table
from wayfarer.operators.cells import read_wide
from wayfarer.operators.layout import storage_order
from wayfarer.operators.mutations import MAX_VERSIONS, merge_cells
from wayfarer.operators.ranged_tables import create_table
from wayfarer.plans.blend import unpack_routes
from wayfarer.plans.profiles import DECAY, best_route, profile_routes_exact

PROFILE_QUALIFIERS = ["dep", "arr", "depdate", "cabin", "rate", "data", "offline"]


def profile_rows(routes: DataFrame) -> DataFrame:
    """One row per user: the best route's fields, the packed list and the JSON list (best last)."""
    routes = with_rate_text(routes)
    rate_text = F.col("rate_text")
    item = route_item(F.col("dep"), F.col("arr"), F.col("depdate"), F.col("cabin"), rate_text)
    obj = route_object(F.col("dep"), F.col("arr"), F.col("depdate"), F.col("cabin"), rate_text)
    entry = F.struct(F.col("rank").alias("r"), item.alias("item"), obj.alias("obj"), rate_text.alias("text"),
                     F.struct("dep", "arr", "depdate", "cabin", "rate").alias("route"))
    per_user = routes.groupBy("userid").agg(F.sort_array(F.collect_list(entry), asc=False).alias("e"))
    best = F.element_at("e", -1)["route"]
    return per_user.select(
        "userid", best["dep"].alias("dep"), best["arr"].alias("arr"), day_text(best["depdate"]).alias("depdate"),
        F.coalesce(best["cabin"], F.lit("null")).alias("cabin"), best["rate"].cast("double").alias("rate"),
        F.array_join(F.transform("e", lambda x: x["item"]), "#").alias("data"),
        F.concat(F.lit("["), F.array_join(F.transform("e", lambda x: x["obj"]), ","), F.lit("]")).alias("offline"),
        F.element_at("e", -1)["text"].alias("_rate_text"))


def profile_cells_of(rows: DataFrame, version: int) -> DataFrame:
    """The basic cells of each published profile at ``version``."""
    values = {q: F.col(q) for q in ["dep", "arr", "depdate", "cabin", "data", "offline"]}
    values["rate"] = F.col("_rate_text")
    stacked = F.array(*[F.struct(F.lit(q).alias("qualifier"), v.alias("value")) for q, v in values.items()])
    return rows.select(F.col("userid").alias("row_key"), F.explode(stacked).alias("c")).select(
        "row_key", F.lit("basic").alias("family"), F.col("c.qualifier").alias("qualifier"),
        F.lit(version).cast("long").alias("ts"), F.col("c.value").alias("value")).where(F.col("value").isNotNull())


def best_route_cells(rows: DataFrame, version: int) -> DataFrame:
    """Best-route cells in storage bytes: text fields as UTF-8, rate as an 8-byte big-endian double."""
    fields = [(c, binary.encode_string(F.col(c))) for c in ("dep", "arr", "depdate", "cabin")]
    fields.append(("rate", binary.encode_double(F.col("rate"))))
    stacked = F.array(*[F.struct(F.lit(q).alias("qualifier"), v.alias("value")) for q, v in fields])
    return rows.select(F.col("userid").alias("row_key"), F.explode(stacked).alias("c")).select(
        "row_key", F.lit("basic").alias("family"), F.col("c.qualifier").alias("qualifier"),
        F.lit(version).cast("long").alias("ts"), F.col("c.value").alias("value")).where(F.col("value").isNotNull())


PUBLISHED_SCHEMA = "folder string, published_at timestamp"


def published(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """The newest complete ``profile_cells`` or ``best_route_cells`` under ``out_dir``; None before the first run."""
    try:
        runs = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{out_dir}/published")
    except AnalysisException:
        return None
    newest = runs.agg(F.max_by("folder", "published_at")).first()[0]
    return None if newest is None else spark.read.parquet(f"{newest}/{name}")


def train_publish_profiles(spark: SparkSession, searches: DataFrame, cells: DataFrame, as_of, version: int,
                           profile_table: str, out_dir: str, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Daily entry point: rank, then replace ``profile_table`` and publish the cell tables under ``out_dir``.

    Both cell tables are written sorted by family, key, qualifier and version descending,
    to a new folder for each attempt, which is named as the published one only when
    both are complete (see :func:`published`). So a run can be repeated, and ``cells`` may be the table
    published before. Best routes are merged into the published ones: users without a
    new route keep theirs. Returns the profile table as stored.
    """
    ranked = profile_rows(profile_routes_exact(searches, as_of)).persist(StorageLevel.MEMORY_AND_DISK)
    folder = f"{out_dir}/runs/{version}-{uuid.uuid4().hex[:12]}"
    try:
        stored = replace_table(ranked.drop("_rate_text"), profile_table)
        new_cells = merge_cells(cells, profile_cells_of(ranked, version), None, max_versions)
        new_cells.orderBy(*storage_order()).write.parquet(f"{folder}/profile_cells")
        best = best_route_cells(ranked, version)
        before = published(spark, out_dir, "best_route_cells")
        merged = best if before is None else merge_cells(before, best, None, max_versions)
        merged.orderBy(*storage_order()).write.parquet(f"{folder}/best_route_cells")
        now = spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("published_at"))
        now.write.mode("append").parquet(f"{out_dir}/published")
    finally:
        ranked.unpersist()
    return stored


def stored_best_routes(cells: DataFrame) -> DataFrame:
    """Each stored user's newest best-route fields, typed; what isn't a date or a finite number is null.

    Reads text cells, or those in storage bytes that :func:`best_route_cells` makes.
    """
    fields = ["dep", "arr", "depdate", "cabin", "rate"]
    wide = read_wide(cells.where((F.col("family") == "basic") & F.col("qualifier").isin(fields)), "basic", fields)
    if isinstance(cells.schema["value"].dataType, BinaryType):
        rate = binary.decode_double(F.col("rate"))
        wide = wide.withColumns({c: binary.decode_string(F.col(c)) for c in fields if c != "rate"})
    else:
        rate = parse_rate(F.col("rate"))
    return wide.select(F.col("row_key").alias("userid"), "dep", "arr", parse_day(F.col("depdate")).alias("depdate"),
                       F.when(F.col("cabin") != "null", F.col("cabin")).alias("cabin"),
                       F.when(F.abs(rate) < F.lit(float("inf")), rate).alias("rate"))


def merge_best_routes(new_routes: DataFrame, cells: DataFrame) -> DataFrame:
    """Every user's best route: the new one if there is one, else the stored one.

    A new route replaces all fields of the stored one, nulls included. ``updated`` tells which.
    """
    new = new_routes.select("userid", "dep", "arr", "depdate", "cabin", F.col("rate").cast("double").alias("rate"))
    kept = stored_best_routes(cells).join(new.select("userid"), "userid", "left_anti")
    return new.withColumn("updated", F.lit(True)).unionByName(kept.withColumn("updated", F.lit(False)))


def run_best_routes(spark: SparkSession, searches: DataFrame, cells: DataFrame, as_of, version: int, path: str) -> DataFrame:
    """Daily entry point: merge the best routes of ``as_of`` and write them as cells, the rate as an 8-byte double, to the new folder ``path``.

    The next day's run takes that table as its ``cells``.
    """
    merged = merge_best_routes(best_route(searches, as_of), cells).persist(StorageLevel.MEMORY_AND_DISK)
    rows = merged.withColumn("depdate", day_text(F.col("depdate")))
    best_route_cells(rows, version).orderBy(*storage_order()).write.parquet(path)
    return merged


# --- ageing ------------------------------------------------------------------------

def aged_routes(cells: DataFrame, as_of, decay: float = DECAY) -> DataFrame:
    """Every user's stored routes that haven't departed by ``as_of``, with rates decayed for each day since they were written."""
    data = cells.where((F.col("family") == "basic") & (F.col("qualifier") == "data")).groupBy("row_key").agg(
        F.max_by("value", "ts").alias("data"), F.max("ts").alias("ts"))
    age = F.greatest(F.datediff(F.lit(as_date(as_of)), utc_day(F.timestamp_millis("ts"))), F.lit(0))
    left = F.filter(unpack_items(F.col("data")), lambda r: r["depdate"] >= F.lit(as_date(as_of)))
    routes = data.select(F.col("row_key").alias("userid"), F.pow(F.lit(decay), age).alias("weight"), F.posexplode(left).alias("at", "r"))
    return routes.select("userid", (F.col("at") + 1).alias("pos"), "r.dep", "r.arr", "r.depdate", "r.cabin", (F.col("r.rate") * F.col("weight")).alias("rate"))


def age_profiles(spark: SparkSession, cells: DataFrame, as_of, version: int, path: str, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Daily upkeep: write the remaining routes at ``version`` and delete the profiles of users who have none left; returns the routes.

    ``version`` is later than all stored ones and normally falls on ``as_of``. The new cell table goes to ``path``, split into key ranges.
    Stored lists end with the best route, so what is last among the remaining ones is the best of them.
    """
    routes = aged_routes(cells, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    from_last = Window.partitionBy("userid").orderBy(F.desc("pos"))
    # The merge reads both of these several times; kept, they take no memory of the tasks that sort the cells.
    profiles = profile_rows(routes.withColumn("rank", F.row_number().over(from_last))).persist(StorageLevel.MEMORY_AND_DISK)
    emptied = unpack_routes(cells).select("userid").distinct().join(routes.select("userid"), "userid", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        deletes = emptied.select(
            F.lit("delete_family").alias("op"), F.col("userid").alias("row_key"), F.lit("basic").alias("family"),
            F.lit(None).cast("string").alias("qualifier"), F.lit(None).cast("long").alias("ts"))
        create_table(merge_cells(cells, profile_cells_of(profiles, version), deletes, max_versions), path, "row_key", storage_order(), like=cells)
    finally:
        for kept in (emptied, profiles, routes):
            kept.unpersist()
    return routes


# --- typed best-route cells ---------------------------------------------------------

BEST_ROUTE_TYPES = {"dep": "string", "arr": "string", "depdate": "date", "cabin": "string", "rate": "double",
                    "n": "int"}


def encode_cells(rows: DataFrame, types: Mapping[str, str] = BEST_ROUTE_TYPES, key_col: str = "userid",
                 family: str = "basic") -> DataFrame:
    """Typed columns to binary cells ``(row_key, family, qualifier, value)``; a null field writes no cell.

    ``types`` names each column's type; arrays, structs and maps (``array<int>``) are stored as JSON.
    """
    stacked = F.array(*[F.struct(F.lit(q).alias("qualifier"), binary.encoder(t)(F.col(q)).alias("value"))
                        for q, t in types.items()])
    return rows.select(F.col(key_col).alias("row_key"), F.explode(stacked).alias("c")).select(
        "row_key", F.lit(family).alias("family"), F.col("c.qualifier").alias("qualifier"),
        F.col("c.value").alias("value")).where(F.col("value").isNotNull())


def decode_cells(cells: DataFrame, types: Mapping[str, str] = BEST_ROUTE_TYPES, key_col: str = "userid") -> DataFrame:
    """Binary cells back to one typed row per key; a missing cell gives null."""
    wide = cells.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == F.lit(q), F.col("value"))).alias(q) for q in types])
    return wide.select(F.col("row_key").alias(key_col), *[binary.decoder(t)(F.col(q)).alias(q)
                                                          for q, t in types.items()])


def write_with(rows: DataFrame, key_writer: Callable[[Column], Column],
               value_writers: Mapping[str, Callable[[Column], Column]], family: str,
               key_col: str = "row_key", qualifier_writer: Callable[[Column], Column] | None = None) -> DataFrame:
    """Cells through caller-supplied conversions of keys, qualifiers and values (any column expressions)."""
    qual = qualifier_writer or (lambda q: q)
    stacked = F.array(*[F.struct(qual(F.lit(q)).alias("qualifier"), w(F.col(q)).alias("value"))
                        for q, w in value_writers.items()])
    return rows.select(key_writer(F.col(key_col)).alias("row_key"), F.explode(stacked).alias("c")).select(
        "row_key", F.lit(family).alias("family"), F.col("c.qualifier").alias("qualifier"),
        F.col("c.value").alias("value")).where(F.col("value").isNotNull())


def read_with(cells: DataFrame, key_reader: Callable[[Column], Column],
              value_readers: Mapping[str, Callable[[Column], Column]], key_col: str = "row_key",
              qualifier_writer: Callable[[Column], Column] | None = None) -> DataFrame:
    """Typed rows from cells through caller-supplied conversions (the inverse of :func:`write_with`)."""
    qual = qualifier_writer or (lambda q: q)
    wide = cells.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == qual(F.lit(q)), F.col("value"))).alias(q) for q in value_readers])
    return wide.select(key_reader(F.col("row_key")).alias(key_col),
                       *[r(F.col(q)).alias(q) for q, r in value_readers.items()])


# --- reports -----------------------------------------------------------------------

def parse_rate(text: Column) -> Column:
    """A stored rate text (plain or exponent form) as a double; null when not a number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def profile_report(cells: DataFrame) -> DataFrame:
    """Every stored profile's newest dep, arr and rate (as a number)."""
    wide = read_wide(cells, "basic", ["dep", "arr", "rate"])
    return wide.select(F.col("row_key").alias("userid"), "dep", "arr", parse_rate(F.col("rate")).alias("rate"))


def report_profiles(cells: DataFrame, path: str) -> int:
    """Write the profile report to ``path`` and return the number of rows written.

    The count is gathered by an observation during the write, so the report is
    computed once.
    """
    from pyspark.sql import Observation

    seen = Observation("profile_report")
    profile_report(cells).observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(seen.get["rows"])
