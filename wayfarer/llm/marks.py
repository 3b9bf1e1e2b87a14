"""Filters of fixed size that hold every frequent key of a corpus, found by partitioned mining.

Each task's rows belong to one of a few shards, and each shard is mined completely for keys that reach its
part of the least count. A key that is frequent overall must reach it in one shard at least, so the union of
what the shards find holds every frequent key. A shard is no unit of work: Spark spreads each one over many tasks.

Keys are 64-bit hashes. Their counts travel as packed arrays of short hashes, and frequent ones are marked in a bit field, which any task can
hold. A marked key may be another one that shares a mark with a frequent key; the fuller the field, the more of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wayfarer.llm.text import as_binary

SHARDS = 3
#: Size of the bit field, as a power of two (32 MB).
FILTER = 28


def range_bits(spark: SparkSession) -> int:
    """First bits of a key that tell its range. Each range is merged by one task; more shuffle partitions make them smaller."""
    return min(FILTER - 3, (8 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())


def frequent_marks(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int) -> np.ndarray:
    """The bytes of a filter that marks all keys occurring ``least`` times in what ``keys_of`` finds in the rows."""
    deal = range_bits(rows.sparkSession)
    # If no shard had this many, all together would have fewer than the least count.
    local = -(-least // SHARDS)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for batch in batches:
            for keys in keys_of(batch):
                key, count = np.unique(keys, return_counts=True)
                part = (key >> np.uint64(64 - deal)).astype(np.int32)
                used = np.flatnonzero(np.diff(part, prepend=-1))
                edges = np.append(used, len(key))
                short = (key << np.uint64(deal) >> np.uint64(32)).astype(np.uint32)
                yield pa.record_batch({
                    "part": part[used], "shard": np.full(len(used), shard, np.int32), "keys": as_binary(short.view(np.uint8), 4 * edges),
                    "counts": as_binary(np.minimum(count, local).astype(np.uint32).view(np.uint8), 4 * edges)})

    def merge(group: pa.Table) -> pa.Table:
        marks = np.zeros(1 << (FILTER - deal), bool)
        shards = group["shard"].to_numpy()
        for shard in np.unique(shards):
            own = group.filter(pa.array(shards == shard))
            keys, counts = (np.frombuffer(b"".join(own[c].to_pylist()), np.uint32) for c in ("keys", "counts"))
            order = np.argsort(keys)
            first = np.flatnonzero(np.diff(keys[order].astype(np.int64), prepend=-1))
            often = np.add.reduceat(counts[order].astype(np.int64), first) >= local
            marks[keys[order][first[often]] >> np.uint32(32 - FILTER + deal)] = True
        return pa.table({"part": group["part"][:1], "marks": [zlib.compress(np.packbits(marks).tobytes(), 1)]})

    dealt = rows.mapInArrow(mine, "part int, shard int, keys binary, counts binary")
    found = np.zeros((1 << deal, 1 << (FILTER - deal - 3)), np.uint8)
    for part, marks in dealt.groupBy("part").applyInArrow(merge, "part int, marks binary").collect():
        found[part] = np.frombuffer(zlib.decompress(marks), np.uint8)
    return found.reshape(-1)


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is marked."""
    place = keys >> np.uint64(64 - FILTER)
    return (marks[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1)).astype(bool)
