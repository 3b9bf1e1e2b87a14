"""Sorted, range-split layouts for cell tables.

A table stored as sorted files split at key boundaries lets readers skip whole
files by key range (Parquet min/max statistics do the rest). This module picks
split keys, assigns keys to ranges, spreads a range over several files and
numbers rows in storage order.

Global positions come from a range-partitioned sort: each partition is sorted
locally and numbered, the per-partition row counts (one number per partition)
are summed into offsets, and offset plus local number is the global position.
No step moves all rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.session import checkpoint_root

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits
#: Keys that one task sorts to pick split keys from, and places at which a turn of counting cuts the spans of keys.
FEW_KEYS, CUTS = 20_000, 256


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def with_global_position(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                         pos_col: str = "pos") -> DataFrame:
    """Add the 0-based position of every row in the total ``order``.

    The sorted, numbered data is checkpointed (to ``spark.checkpoint.dir``) so the
    counting pass and the numbering pass see the same partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or _partitions(spark)
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_rid", F.monotonically_increasing_id()))
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), LOCAL_BITS)
    counts = numbered.groupBy(part.alias("_p")).count().collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_p"]):
        offsets[int(row["_p"])] = running
        running += int(row["count"])
    if not offsets:
        return numbered.drop("_rid").withColumn(pos_col, F.lit(None).cast("long"))
    starts = F.array(*[F.lit(offsets.get(p, 0)) for p in range(max(offsets) + 1)])
    local = F.col("_rid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))
    return numbered.withColumn(pos_col, (F.get(starts, part.cast("int")) + local).cast("long")).drop("_rid")


def number_splits(splits: DataFrame) -> DataFrame:
    """Number a small set of split keys 1..k in ascending order."""
    keyed = splits.groupBy().agg(F.array_sort(F.collect_set("split_key")).alias("keys"))
    return keyed.select(F.posexplode("keys").alias("i", "split_key")).select(
        (F.col("i") + 1).cast("int").alias("split_no"), "split_key")


class Span(NamedTuple):
    """Keys from ``low`` (null: from the first) to before ``high`` (null: to the last), and how many there are before and in it."""

    low: str | None
    high: str | None
    before: int
    size: int

    def holds(self, key: Column) -> Column:
        from_low = F.lit(True) if self.low is None else key >= F.lit(self.low)
        return from_low if self.high is None else from_low & (key < F.lit(self.high))


def _narrowed(keys: DataFrame, spans: list[Span], places: list[int], turn: int) -> list[Span]:
    """The parts of the spans that hold one of the places, cut at a random sample of the spans' keys."""
    key, cuts = F.col("key"), max(4, CUTS // len(spans))
    uniform = F.pmod(F.xxhash64(F.lit(turn), key), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sampled = reduce(or_, [span.holds(key) & (uniform < cuts / span.size) for span in spans])
    edges = {r["key"] for r in keys.where(sampled).distinct().collect()}
    edges = sorted(edges | {e for span in spans for e in (span.low, span.high) if e is not None})
    distinct = keys.where(reduce(or_, [span.holds(key) for span in spans])).distinct()
    counts = {r["part"]: r["count"] for r in distinct.groupBy(range_number(key, edges).alias("part")).count().collect()}
    found = []
    for span in spans:
        before = span.before
        first = 0 if span.low is None else edges.index(span.low) + 1
        last = len(edges) if span.high is None else edges.index(span.high)
        for part in range(first, last + 1):
            size = counts.get(part, 0)
            if any(before <= place < before + size for place in places):
                found.append(Span(edges[part - 1] if part else None, edges[part] if part < len(edges) else None, before, size))
            before += size
    return found


def compute_splits(keys: DataFrame, ranges: int, key_col: str = "row_key", few: int = FEW_KEYS) -> DataFrame:
    """The exact keys ``K[floor(i * N / ranges)]``, i = 1..ranges-1, over the distinct sorted keys.

    Repeated splits (few keys) are kept once. Nothing is sorted or stored as a whole: the keys are counted
    in ever narrower spans around the wanted places, until each span has at most ``few`` keys to sort. Only
    counts and a few hundred sampled keys a turn reach the driver.
    """
    present = keys.select(F.col(key_col).alias("key")).where("key IS NOT NULL")
    total = present.distinct().count()
    places = sorted({i * total // ranges for i in range(1, ranges)}) if total else []
    wide, narrow, turn = [Span(None, None, 0, total)] if places else [], [], 0
    while wide:
        narrow += [span for span in wide if span.size <= few]
        wide = [span for span in wide if span.size > few]
        if wide:
            wide, turn = _narrowed(present, wide, places, turn + 1), turn + 1
    picked = keys.select(F.col(key_col).alias("split_key")).where("false")
    if narrow:
        number, wanted = F.lit(None).cast("int"), []
        for i, span in enumerate(narrow):
            number = F.when(span.holds(F.col("key")), i).otherwise(number)
            wanted.append(F.array(*[F.lit(place - span.before) for place in places if span.before <= place < span.before + span.size]))
        sorted_keys = present.select(number.alias("span"), "key").where("span IS NOT NULL").groupBy("span").agg(F.array_sort(F.collect_set("key")).alias("keys"))
        own = F.get(F.array(*wanted), F.col("span"))
        picked = sorted_keys.select(F.explode(F.transform(own, lambda i: F.get("keys", i))).alias("split_key"))
    return number_splits(picked)


def approx_split_keys(keys: DataFrame, ranges: int, key_col: str = "row_key",
                      sample_per_range: int = 1000) -> DataFrame:
    """Split keys from a uniform sample of the distinct keys.

    A key is sampled when a hash of it falls below the sampling fraction, so the
    sample is uniform over *distinct* keys however many rows each key has, and
    is taken before any shuffle. The splits are then the exact splits of the
    sample; with ``sample_per_range`` keys per range the ranges hold nearly equal
    key counts.
    """
    present = keys.select(key_col).where(F.col(key_col).isNotNull())
    approx = present.agg(F.approx_count_distinct(key_col).alias("n")).collect()[0]["n"] or 0
    target = sample_per_range * ranges
    uniform = F.pmod(F.xxhash64(F.col(key_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # The sample's size is bounded by its rate, so it fits in one array.
    sample = present.where(uniform < F.lit(target / max(approx, 1))).agg(F.array_sort(F.collect_set(key_col)).alias("keys"))
    places = F.transform(F.sequence(F.lit(1), F.lit(max(ranges - 1, 1))), lambda i: F.floor(i * F.size("keys") / ranges).cast("int"))
    picked = F.array_distinct(F.transform(places, lambda i: F.get("keys", i)))
    chosen = sample.where((F.size("keys") > 0) & F.lit(ranges > 1)).select(F.posexplode(picked).alias("i", "split_key"))
    return chosen.select((F.col("i") + 1).cast("int").alias("split_no"), "split_key")


def range_number(key: Column, split_keys: Sequence) -> Column:
    """Number of split keys ``<=`` the key: 0 below the first split and for a null key, k from the last one on."""
    if not split_keys:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(s) for s in split_keys]), lambda s: s <= key)).cast("int")


def split_list(splits: DataFrame) -> list[str]:
    """The split keys as a Python list; a split set is a handful of keys, never a data set."""
    return [r["split_key"] for r in splits.orderBy("split_no").collect()]


def assign_ranges(keys: DataFrame, splits: DataFrame, key_col: str = "row_key") -> DataFrame:
    split_keys = split_list(splits)
    return keys.select(key_col).distinct().select(key_col, range_number(F.col(key_col), split_keys).alias("range_no"))


def file_number(key: Column, files: int) -> Column:
    """A repeatable file number: the first 8 hex digits of MD5(key) as an unsigned integer, modulo ``files``.

    ``files`` must be positive.
    """
    if files <= 0:
        raise ValueError("files must be positive")
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long"), F.lit(files)).cast("int")


def spread_ranges(keys: DataFrame, splits: DataFrame, files: int, key_col: str = "row_key") -> DataFrame:
    split_keys = split_list(splits)
    distinct = keys.select(key_col).distinct()
    return distinct.select(key_col, range_number(F.col(key_col), split_keys).alias("range_no"),
                           file_number(F.col(key_col), files).alias("file_no"))


def storage_order() -> list[Column]:
    """Family, key and qualifier ascending (byte order), newest version first."""
    return [F.col("family").asc(), F.col("row_key").asc(), F.col("qualifier").asc(), F.col("ts").desc()]


def sort_cells(cells: DataFrame) -> DataFrame:
    """Every cell version with its 1-based position in storage order (family, key, qualifier, newest first)."""
    positioned = with_global_position(cells, storage_order(), pos_col="_p")
    return positioned.select("row_key", "family", "qualifier", "ts", "value", (F.col("_p") + 1).alias("pos"))


def write_sorted_cells(cells: DataFrame, path: str, split_keys: Sequence[str] | None = None,
                       files_per_range: int = 1) -> None:
    """Write cells as one directory per family, one sub-directory per key range, files sorted.

    Files are sorted by key, qualifier and version descending; with
    ``files_per_range > 1`` a range is spread over that many files by key hash.
    """
    splits = list(split_keys or [])
    ranged = cells.withColumn("range_no", range_number(F.col("row_key"), splits))
    parts = cells.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    if files_per_range > 1:
        ranged = ranged.withColumn("file_no", file_number(F.col("row_key"), files_per_range))
        ranged = ranged.repartition(int(parts), "family", "range_no", "file_no")
    else:
        # The rest of the order spreads a row with very many cells over several files.
        ranged = ranged.repartitionByRange(int(parts), "family", "row_key", "qualifier", F.col("ts").desc())
    ordered = ranged.sortWithinPartitions("family", "range_no", "row_key", "qualifier", F.col("ts").desc())
    ordered.drop("file_no").write.partitionBy("family", "range_no").parquet(path)
