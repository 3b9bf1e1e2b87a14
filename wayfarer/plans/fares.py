"""Hourly fare snapshots keyed by salted route, departure day and lead time.

Every hour the loader receives quote files, one per (search day, hour, kind).
Each valid line becomes a fare cell: row key ``salt + dc + ac + MMdd + lead``,
column family = kind, version = hour, value = the flight list as JSON. The salt
(three hex digits of an MD5 of the route) spreads one busy route's keys over
many key ranges instead of one, and the key order puts a route's departure days
and lead times next to each other.

The loader appends the cells of each file to a table partitioned by departure
year and records the file in a manifest; reading the table resolves, per cell
version, the latest line (later files and later lines win) and keeps at most
24 versions (hours) per cell. Appends never rewrite earlier files, loading a
file again changes nothing, and a restart picks up the first file that is not
in the manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wayfarer.functions.codes import normalize_code
from wayfarer.functions.dates import as_date
from wayfarer.functions.keys import fare_key as fare_key_expr
from wayfarer.functions.keys import pad_lead, route_salt, wide_fare_key
from wayfarer.sources.quotes import read_quotes

MAX_HOURS = 24
FARE_COLUMNS = ["row_key", "kind", "hour", "dc", "ac", "depart_date", "lead_days", "depart_year", "payload"]
CELL_ORDER_COLUMNS = ["day", "line_id"]


def valid_quotes(lines: DataFrame) -> DataFrame:
    return read_quotes(lines).where(F.col("error").isNull())


def fare_keys(lines: DataFrame) -> DataFrame:
    """Salt, lead days, padded lead and row key of every valid line."""
    q = valid_quotes(lines)
    lead = F.datediff("da", "day")
    return q.select("line_id", route_salt(F.col("dc"), F.col("ac")).alias("salt"), lead.alias("lead_days"),
                    pad_lead(lead).alias("lead_text"),
                    fare_key_expr(F.col("dc"), F.col("ac"), F.col("da"), lead).alias("row_key"))


def fare_cells(lines: DataFrame) -> DataFrame:
    """Every valid line as a fare cell version, with the line's position for last-wins resolution."""
    q = valid_quotes(lines)
    lead = F.datediff("da", "day")
    return q.select(
        fare_key_expr(F.col("dc"), F.col("ac"), F.col("da"), lead).alias("row_key"), "kind", "hour", "dc", "ac",
        F.col("da").alias("depart_date"), lead.alias("lead_days"), F.year("da").alias("depart_year"),
        F.col("dl").alias("payload"), "day", "line_id")


def resolve_cells(cells: DataFrame, max_hours: int = MAX_HOURS) -> DataFrame:
    """One row per (departure year, row_key, kind, hour): the latest line wins; at most ``max_hours`` hours per cell.

    Row keys hold no year, so each departure year is a table of its own; a filter on it reads that year's files only.
    """
    key = ["depart_year", "row_key", "kind"]
    latest = cells.groupBy(*key, "hour").agg(
        F.max_by(F.struct(*[c for c in FARE_COLUMNS if c not in (*key, "hour")]),
                 F.struct(*[F.col(c) for c in CELL_ORDER_COLUMNS])).alias("v"))
    flat = latest.select(*key, "hour", "v.*")
    window = Window.partitionBy(*key).orderBy(F.col("hour").desc())
    kept = flat.withColumn("_n", F.row_number().over(window)).where(F.col("_n") <= max_hours)
    return kept.select(*FARE_COLUMNS)


def load_fares(lines: DataFrame, max_hours: int = MAX_HOURS) -> DataFrame:
    """The fare table that loading every file of ``lines`` in order produces."""
    return resolve_cells(fare_cells(lines), max_hours)


# --- the loader job ----------------------------------------------------------------

MANIFEST_SCHEMA = "day date, hour int, kind string"


def _read_existing(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def _loaded_and_streamed(spark: SparkSession, table: str, name: str) -> DataFrame:
    """What the hourly loader and the stream wrote, each in a folder of its own.

    A streaming file sink keeps a log of its files, and Spark ignores any other file beside that log.
    """
    found = [df for part in (name, f"stream_{name}") if (df := _read_existing(spark, f"{table}/{part}")) is not None]
    if not found:
        raise ValueError(f"no {name} under {table}")
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])


def read_rejected(spark: SparkSession, table: str) -> DataFrame:
    """Rejected lines with their reason, each once, also if a load was repeated after a stop."""
    return _loaded_and_streamed(spark, table, "rejected").dropDuplicates(["line_id", "day", "hour", "kind"])


def load_fare_files(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Load every file of ``lines`` not yet in the manifest of ``table``; returns the rejected lines.

    Cells are appended under ``table/cells`` partitioned by ``depart_year``;
    rejected lines go to ``table/rejected`` with ``line_id`` and reason; the
    loaded files are added to ``table/manifest`` only after their cells are
    written.
    """
    done = _read_existing(spark, f"{table}/manifest", MANIFEST_SCHEMA)
    pending = lines if done is None else lines.join(done, ["day", "hour", "kind"], "left_anti")
    pending = pending.cache()
    try:
        files = pending.select("day", "hour", "kind").distinct()
        parsed = read_quotes(pending)
        rejected = parsed.where(F.col("error").isNotNull()).select("line_id", "day", "hour", "kind", "error")
        fare_cells(pending).write.mode("append").partitionBy("depart_year").parquet(f"{table}/cells")
        rejected.write.mode("append").parquet(f"{table}/rejected")
        files.write.mode("append").parquet(f"{table}/manifest")
    finally:
        pending.unpersist()
    return read_rejected(spark, table)


def load_fare_hour(spark: SparkSession, day, hour: int, input_path: str, kind: str, table: str) -> DataFrame:
    """Hourly entry point: load one quote file (day, hour, kind) from ``input_path`` into ``table``.

    ``input_path`` is a text file of JSON lines. Returns the fare table after the load.
    """
    from wayfarer.sources.quotes import read_quote_file

    lines = read_quote_file(spark, input_path, as_date(day), hour, kind)
    load_fare_files(spark, lines, table)
    return read_fares(spark, table)


def read_fares(spark: SparkSession, table: str, max_hours: int = MAX_HOURS) -> DataFrame:
    """The current fare table: latest line per cell version, ``max_hours`` versions per cell."""
    return resolve_cells(_loaded_and_streamed(spark, table, "cells"), max_hours)


# --- layouts and snapshots ---------------------------------------------------------

def fares_to_wide(fares: DataFrame) -> DataFrame:
    """One row per (departure year, route and departure day key, kind, hour) with a map lead text -> payload.

    Keys hold no year, so the year stays beside them here and in all other layouts.
    """
    entry = F.struct(pad_lead(F.col("lead_days")).alias("lead"), F.col("payload"))
    return fares.groupBy("depart_year", wide_fare_key(F.col("row_key"), F.col("lead_days")).alias("wide_key"), "kind", "hour").agg(
        F.map_from_entries(F.collect_list(entry)).alias("leads"))


def fares_to_tall(wide: DataFrame) -> DataFrame:
    """Back to one row per departure year and fare key: the wide key followed by each lead text."""
    exploded = wide.select("depart_year", "wide_key", "kind", "hour", F.explode("leads").alias("lead", "payload"))
    return exploded.select("depart_year", F.concat("wide_key", "lead").alias("row_key"), "kind", "hour", "payload")


def fare_layouts(fares: DataFrame) -> DataFrame:
    """The same cells in the tall layout (lead in the key) and the wide layout (lead as qualifier)."""
    def cells(layout: str, key: Column, qualifier: Column) -> DataFrame:
        return fares.select(
            F.lit(layout).alias("layout"), "depart_year", key.alias("row_key"), F.col("kind").alias("family"), qualifier.alias("qualifier"),
            F.col("hour").alias("version"), F.col("payload").alias("value"))

    return cells("tall", F.col("row_key"), F.lit("linedata")).unionByName(
        cells("wide", wide_fare_key(F.col("row_key"), F.col("lead_days")), pad_lead(F.col("lead_days"))))


def write_layouts(layouts: DataFrame, path: str) -> DataFrame:
    """Write each layout as its own table by departure year, sorted by key, qualifier and version descending."""
    order = [F.col("depart_year"), F.col("row_key"), F.col("family"), F.col("qualifier"), F.col("version").desc()]
    for name in ("tall", "wide"):
        one = layouts.where(F.col("layout") == F.lit(name))
        one.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("depart_year").parquet(f"{path}/{name}")
    spark = layouts.sparkSession
    return spark.read.parquet(f"{path}/tall").unionByName(spark.read.parquet(f"{path}/wide"))


def fares_as_of_hour(fares: DataFrame, hour: int) -> DataFrame:
    """Per (departure year, row_key, kind), its newest version at or before ``hour``."""
    before = fares.where(F.col("hour") <= F.lit(hour))
    latest = before.groupBy("depart_year", "row_key", "kind").agg(
        F.max_by(F.struct("hour", "dc", "ac", "depart_date", "payload"), "hour").alias("v"))
    return latest.select("row_key", "kind", "v.hour", "v.dc", "v.ac", "v.depart_date", "v.payload")


FLIGHT_SCHEMA = "no string, airc string, st string, et string, sh string, cs array<string>"
PRICE_SCHEMA = "c string, cw string, fp string"


def _objects(text) -> Column:
    return F.from_json(text, "array<string>")


def flatten_fare_flights(fares: DataFrame, keep=()) -> DataFrame:
    """Every cabin price of every flight in the fare payloads, with 1-based positions.

    Records and prices that are not JSON objects are skipped. ``price`` is the
    ``fp`` text as a number when it is all digits. Columns named in ``keep`` are
    carried through from the fare cells.
    """
    carried = list(keep)
    flights = fares.select("row_key", "kind", "hour", *carried,
                           F.posexplode(_objects(F.col("payload"))).alias("fp0", "rec"))
    flights = flights.where(F.ltrim(F.col("rec")).startswith("{")).select(
        "row_key", "kind", "hour", *carried, (F.col("fp0") + 1).cast("int").alias("flight_pos"),
        F.from_json("rec", FLIGHT_SCHEMA).alias("f"))
    prices = flights.select("*", F.posexplode("f.cs").alias("pp0", "price_text"))
    prices = prices.where(F.ltrim(F.col("price_text")).startswith("{")).withColumn(
        "p", F.from_json("price_text", PRICE_SCHEMA))
    fp = F.col("p.fp")
    return prices.select(
        "row_key", "kind", "hour", *carried, "flight_pos", (F.col("pp0") + 1).cast("int").alias("price_pos"),
        F.col("f.no").alias("flight_no"), F.col("f.airc").alias("carrier"), F.col("f.st").alias("dep_clock"),
        (F.col("f.sh") == F.lit("1")).alias("shared"), F.col("p.cw").alias("cabin_class"),
        F.when(fp.rlike("^[0-9]+$"), fp.try_cast("long")).alias("price"))


def cheapest_fares(fares: DataFrame) -> DataFrame:
    """Lowest price per (route, departure day, kind) in the newest snapshot, and the flights that offer it.

    The newest snapshot is that of the latest search day and, on that day, the latest hour. It is found with a window over each group's cells, before the
    payloads are flattened, so the cells are read once and never joined back.
    """
    group = ["dc", "ac", "depart_date", "kind"]
    # The fewest days before departure are the latest search day.
    snapshot = F.struct((-F.col("lead_days")).alias("day"), F.col("hour"))
    newest = fares.withColumn("_at", snapshot).withColumn("_newest", F.max("_at").over(Window.partitionBy(*group)))
    latest = newest.where(F.col("_at") == F.col("_newest"))
    prices = flatten_fare_flights(latest, keep=["dc", "ac", "depart_date"]).where(F.col("price").isNotNull())
    low = prices.withColumn("_min", F.min("price").over(Window.partitionBy(*group)))
    return low.where(F.col("price") == F.col("_min")).groupBy(*group).agg(
        F.first("hour").alias("hour"), F.first("_min").alias("min_price"),
        F.array_sort(F.collect_set("flight_no")).alias("flights"))


def flights_json(lines: DataFrame, day, kind: str = "zhifei") -> DataFrame:
    """One ``{"fl": [...]}`` document per (dc, ac, da) from the day's valid lines of one kind.

    A flight number seen more than once keeps the record of the latest (hour,
    line_id) and, within a line, the last one; records sort by ``st`` then ``no``;
    their text is kept as it is. Records that are not JSON objects are skipped.
    """
    q = valid_quotes(lines).where((F.col("day") == F.lit(as_date(day))) & (F.col("kind") == F.lit(kind)))
    recs = q.select("dc", "ac", "da", "hour", "line_id", F.posexplode(_objects(F.col("dl"))).alias("pos", "rec"))
    recs = recs.where(F.ltrim("rec").startswith("{")).withColumn("k", F.from_json("rec", "no string, st string"))
    numbered = recs.where(F.col("k.no").isNotNull()).groupBy("dc", "ac", "da", F.col("k.no").alias("no")).agg(
        F.max_by(F.struct(F.col("k.st").alias("st"), F.col("rec")), F.struct("hour", "line_id", "pos")).alias("r"))
    numbered = numbered.select("dc", "ac", "da", F.col("r.st").alias("st"), "no", F.col("r.rec").alias("rec"))
    unnumbered = recs.where(F.col("k.no").isNull()).select(
        "dc", "ac", "da", F.col("k.st").alias("st"), F.lit(None).cast("string").alias("no"), "rec")
    allrecs = numbered.unionByName(unnumbered)
    docs = allrecs.groupBy("dc", "ac", "da").agg(
        F.array_sort(F.collect_list(F.struct("st", "no", "rec"))).alias("rs"))
    body = F.array_join(F.transform("rs", lambda r: r["rec"]), ",")
    return docs.select("dc", "ac", "da", F.size("rs").cast("int").alias("n"),
                       F.concat(F.lit('{"fl":['), body, F.lit("]}")).alias("doc"))


def fare_route_coverage(routes: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed routes (codes normalised) with their count of valid quote lines and last quoted (day, hour)."""
    listed = routes.select(normalize_code("scode").alias("scode"), normalize_code("ecode").alias("ecode")).distinct()
    q = valid_quotes(lines).groupBy(F.col("dc").alias("scode"), F.col("ac").alias("ecode")).agg(
        F.count(F.lit(1)).alias("lines"), F.max(F.struct("day", "hour")).alias("last"))
    joined = listed.join(q, ["scode", "ecode"], "left")
    return joined.select("scode", "ecode", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                         F.col("last.day").alias("last_day"), F.col("last.hour").alias("last_hour"))
