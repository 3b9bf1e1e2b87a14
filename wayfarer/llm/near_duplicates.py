"""Near-duplicate texts by b-bit MinHash.

1. Each text becomes the set of its word shingles, and a signature: the minimum of
   the set under 128 hash functions. Whole minima form the band keys; of each
   minimum only the low 4 bits are stored.
2. Texts with equal sets form one class, which its smallest id stands for.
3. Texts that share a band are compared by the stored bits: the number of equal
   4-bit slots, corrected for chance matches, estimates the Jaccard similarity.
   Links found this way, with a margin for the error of the estimate, join texts
   into groups that hold every true link.
4. Within each group the full shingle sets are compared, exactly. A group whose sets
   are too large for one task is cut into blocks, and each pair of blocks is
   compared in a task of its own.
5. Connected texts form a component, named by its smallest id.

A group of copies is never expanded into pairs: a text that is linked to its group
is not compared again, so a group of g texts gives at most g - 1 links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components, settled
from wayfarer.llm.text import runs, shingles, split_words

HASHES, BAND_ROWS, BITS = 128, 6, 4
BANDS = HASHES // BAND_ROWS
CHANCE = 2.0 ** -BITS
_rng = np.random.default_rng(20)
_MASKS = _rng.integers(0, 1 << 32, (1, HASHES), dtype=np.uint32)
_FACTORS = _rng.integers(0, 1 << 31, (1, HASHES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _rng.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_BIT = np.uint64(0x1111111111111111)
#: Shingles whose sets one task compares at once, and texts of one band.
BLOCK_SHINGLES = 1_000_000
BAND_BLOCK = 4096


def minima(values: np.ndarray) -> np.ndarray:
    """The least value of a set of 64-bit hashes under each of the hash functions."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    half = (values >> np.uint64(32)).astype(np.uint32)[:, None]
    for at in range(0, len(half), 512):
        hashed = half[at:at + 512] ^ _MASKS
        hashed *= _FACTORS
        np.minimum(low, hashed.min(axis=0), out=low)
    return low


def low_bits(signatures: np.ndarray) -> np.ndarray:
    """The low 4 bits of every minimum (after mixing), 16 to a 64-bit word."""
    slots = ((signatures ^ (signatures >> np.uint32(13))) * np.uint32(0x85EBCA6B) >> np.uint32(28)).astype(np.uint64)
    places = np.arange(16, dtype=np.uint64) * np.uint64(BITS)
    return np.bitwise_or.reduce(slots.reshape(len(slots), -1, 16) << places, axis=2)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of packed signatures, corrected for slots that are equal by chance."""
    apart = one ^ others
    apart |= apart >> np.uint64(2)
    apart |= apart >> np.uint64(1)
    unequal = np.bitwise_count(apart & _LOW_BIT).sum(axis=-1)
    return (1 - unequal / HASHES - CHANCE) / (1 - CHANCE)


def _sketches(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                values, offsets = shingles(split_words(batch.column(1)[run]), width)
                n = len(offsets) - 1
                count, keys = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
                signature = np.zeros((n, HASHES), np.uint32)
                for i in np.flatnonzero(np.diff(offsets)):
                    own = np.unique(values[offsets[i]:offsets[i + 1]])
                    count[i], signature[i] = len(own), minima(own)
                    keys[i] = own.sum(), (own * (own >> np.uint64(7) | np.uint64(1))).sum()
                parts = signature[:, :BANDS * BAND_ROWS].reshape(n, BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)
                bands = (parts * _BAND_FACTORS).sum(axis=2).view(np.int64)
                bits = low_bits(signature)
                yield pa.record_batch({
                    "id": batch.column(0)[run], "n_shingles": count,
                    "key_a": keys[:, 0].view(np.int64), "key_b": keys[:, 1].view(np.int64),
                    "bands": pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, bands.ravel()),
                    "bits": pa.array([x.tobytes() for x in bits], pa.binary()),
                })

    return sketch


def spread(n: int, near: Callable[[int, np.ndarray], np.ndarray], known: int = 0) -> list[tuple[int, np.ndarray]]:
    """Links that connect n items as all their pairwise links would, found without comparing linked ones again.

    ``near(i, others)`` marks which of the others are linked to i. The first ``known``
    items are taken as compared with each other. Returns the links as (i, linked items).
    """
    left, links = np.arange(n), []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            # Known items were compared with each other before.
            rest = left[np.searchsorted(left, known):] if at < known else left
            hit = rest[near(at, rest)] if len(rest) else rest
            if len(hit):
                links.append((at, hit))
                front.extend(hit.tolist())
                left = np.setdiff1d(left, hit, assume_unique=True)
    return links


def centres(bits: np.ndarray, least: float) -> np.ndarray:
    """Texts of which every other one is estimated to be at least this similar to one."""
    left, found = np.arange(len(bits)), []
    while len(left):
        found.append(left[0])
        left = left[1:][estimate(bits[left[0]], bits[left[1:]]) < least]
    return np.array(found, np.int64)


def _groups(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1, [len(keys)]])


def _band_links(least: float, block: int = BAND_BLOCK) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within bands; the rows come sorted by band.

    A band with many texts passes in blocks, and only centres of those seen stay to be compared with the next ones. The
    number of unequal slots obeys the triangle inequality: a text that is near to one that didn't stay is at
    most twice as far from that one's centre. So centres link at twice the distance, and no link between blocks is lost. What
    is linked too much, the comparison of full sets takes apart.
    """
    across = 2 * least - 1

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_band, kept_ids, kept_bits = None, np.zeros(0, np.int64), np.zeros((0, HASHES * BITS // 64), np.uint64)
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                part = batch.slice(at, block)
                band, ids = part.column(0).to_numpy(), part.column(1).to_numpy()
                bits = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint64).reshape(len(ids), -1)
                edges = _groups(band[:, None])
                size = np.diff(edges)
                a, b = [], []
                # Most shared bands hold two texts: compare those together.
                pairs = edges[:-1][(size == 2) & (edges[:-1] > 0) & (edges[1:] < len(band))]
                near = pairs[estimate(bits[pairs], bits[pairs + 1]) >= least]
                a.append(ids[near])
                b.append(ids[near + 1])
                for lo, hi in zip(edges[:-1], edges[1:]):
                    inner = lo > 0 and hi < len(band)
                    if inner and hi - lo <= 2:
                        continue
                    known = len(kept_ids) if band[lo] == open_band else 0
                    own_ids = np.concatenate([kept_ids[:known], ids[lo:hi]])
                    own_bits = np.concatenate([kept_bits[:known], bits[lo:hi]])
                    near = lambda i, rest: estimate(own_bits[i], own_bits[rest]) >= np.where((i < known) | (rest < known), across, least)
                    for i, hit in spread(len(own_ids), near, known):
                        a.append(np.full(len(hit), own_ids[i]))
                        b.append(own_ids[hit])
                    if hi == len(band):
                        stay = centres(own_bits, least)
                        open_band, kept_ids, kept_bits = band[lo], own_ids[stay], own_bits[stay]
                yield pa.record_batch({"a": np.concatenate(a).astype(np.int64), "b": np.concatenate(b).astype(np.int64)})

    return link


def _full_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                values, offsets = shingles(split_words(batch.column(1)[run]), width)
                rows = [np.unique(values[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch([batch.column(0)[run], pa.array(rows, pa.binary()), *(c[run] for c in batch.columns[2:])], names=["id", "shingles", *batch.schema.names[2:]])

    return sets


def exact_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the sets as all pairs with 100 * intersection >= percent * union would."""
    size = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(size)])
    _, member, common = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    marked = np.zeros(len(common), bool)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        own = member[offsets[i]:offsets[i + 1]]
        rest_size = size[rest]
        # Sets of very different sizes can't be near: skip them before counting.
        fits = (100 * np.minimum(rest_size, size[i]) >= percent * np.maximum(rest_size, size[i])) & (rest_size > 0)
        out = np.zeros(len(rest), bool)
        if not fits.any():
            return out
        marked[own] = True
        picked = rest[fits]
        bounds = np.concatenate([[0], np.cumsum(size[picked])])
        if len(picked) == len(sets) - 1 or bounds[-1] > len(member) // 2:
            both = np.add.reduceat(np.append(marked[member], False).astype(np.int64), offsets[:-1])[picked]
        else:
            every = np.repeat(offsets[picked] - bounds[:-1], size[picked]) + np.arange(bounds[-1])
            both = np.add.reduceat(marked[member[every]].astype(np.int64), bounds[:-1])
        marked[own] = False
        out[fits] = 100 * both >= percent * (size[i] + size[picked] - both)
        return out

    links = spread(len(ids), near)
    none = [np.zeros(0, np.int64)]
    return (np.concatenate([np.full(len(hit), ids[i]) for i, hit in links] or none),
            np.concatenate([ids[hit] for _, hit in links] or none))


def _group_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact links within each (group, block pair); the rows come sorted by these."""

    def flush(ids: list[int], sets: list[bytes]) -> Iterator[pa.RecordBatch]:
        if len(ids) > 1:
            a, b = exact_links(np.array(ids), [np.frombuffer(s, np.uint64) for s in sets], percent)
            yield pa.record_batch({"a": a, "b": b})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            edges = _groups(keys)
            for lo, hi in zip(edges[:-1], edges[1:]):
                if tuple(keys[lo]) != key:
                    yield from flush(ids, sets)
                    key, ids, sets = tuple(keys[lo]), [], []
                ids += batch.column(3)[lo:hi].to_pylist()
                sets += batch.column(4)[lo:hi].to_pylist()
        yield from flush(ids, sets)

    return link


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group texts whose sets of word shingles are alike.

    ``docs`` has ``doc_id`` (distinct, not null) and ``text``; other columns are ignored.
    A-Z is lower-cased and words are runs of characters other than ASCII white space. The
    set of a text holds its distinct runs of ``width`` words, or its whole word sequence if
    that is shorter; a null, empty or blank text has an empty set and is linked to nothing.
    Two texts are linked if ``100 * intersection >= percent * union`` of their sets.

    Returns one row per document: ``doc_id, n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept``
    (whether that is the document itself). An empty table gives an empty result.

    A pair at exactly 80 % similarity shares no band with a probability of 0.2 %, one at
    85 % with 0.005 %; then it is linked only if other texts connect it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketched = settled(texts.mapInArrow(
        _sketches(width), "id long, n_shingles long, key_a long, key_b long, bands array<long>, bits binary"))
    some = sketched.where("n_shingles > 0")
    classes = some.groupBy("n_shingles", "key_a", "key_b").agg(F.min("id").alias("first"))
    firsts = some.join(classes.select(F.col("first").alias("id")), "id", "left_semi")

    share = percent / 100
    equal = share + (1 - share) * CHANCE
    margin = 4 * (equal * (1 - equal) / HASHES) ** 0.5 / (1 - CHANCE)
    banded = firsts.select(F.posexplode("bands").alias("band_no", "band"), "id", "bits").select(
        F.xxhash64("band_no", "band").alias("band"), "id", "bits")
    alike = banded.repartition("band").sortWithinPartitions("band", "id").mapInArrow(_band_links(share - margin), "a long, b long")
    groups = settled(connected_components(alike))

    sizes = groups.join(sketched.select(F.col("id").alias("node"), "n_shingles"), "node").groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(block_shingles)).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("grp"), "blocks")
    sets = texts.join(members, "id").select("id", "text", "grp", "blocks").mapInArrow(
        _full_sets(width), "id long, shingles binary, grp long, blocks int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = sets.withColumn("own", own).select("id", "shingles", "grp", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("grp", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "shingles")
    links = dealt.repartition("grp", "low", "high").sortWithinPartitions("grp", "low", "high", "id").mapInArrow(
        _group_links(percent), "a long, b long")
    linked = connected_components(links)

    component = classes.join(linked, F.col("first") == F.col("node"), "left").select(
        "n_shingles", "key_a", "key_b", F.coalesce("component", "first").alias("component_id"))
    found = some.select("id", "n_shingles", "key_a", "key_b").join(component, ["n_shingles", "key_a", "key_b"]).select("id", "n_shingles", "component_id")
    empty = sketched.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.union(empty).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stay when of every group of near duplicates only the smallest id does."""
    kept = near_duplicates(docs, width, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
