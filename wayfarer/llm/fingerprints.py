"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once. The high bits of the hash choose one of 512 bins, and every bin keeps
the least value it gets. An empty bin takes the value of a full one; which one, a hash of the bin's
number and of the attempt decides, alike for all texts, so that filled bins agree as often as the sets
overlap. Of each value four bits stay, which makes 256 bytes. Comparing two
fingerprints counts equal bins and corrects for those that are equal by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import mix, runs, shingles, split_words

BINS, BITS, WIDTH = 512, 4, 5
CHANCE = 2.0 ** -BITS
_EMPTY = np.uint64(2**64 - 1)


def fingerprints(texts: pa.Array, width: int = WIDTH) -> np.ndarray:
    """The bins of every text (0 to 15; all 16 if the text has no words), one text a row."""
    values, offsets = shingles(split_words(texts), width)
    n = len(offsets) - 1
    row = np.repeat(np.arange(n), np.diff(offsets))
    low = np.full(n * BINS, _EMPTY)
    np.minimum.at(low, row * BINS + (values >> np.uint64(55)).astype(np.int64), values)
    low = low.reshape(n, BINS)
    full = low != _EMPTY
    row, place = np.nonzero(~full & full.any(axis=1)[:, None])
    attempt = np.uint64(0)
    while len(row):
        attempt += np.uint64(1)
        donors = (mix(np.arange(BINS, dtype=np.uint64) * np.uint64(0x10001) + (attempt << np.uint64(40))) % np.uint64(BINS)).astype(np.int64)[place]
        found = full[row, donors]
        low[row[found], place[found]] = low[row[found], donors[found]]
        row, place = row[~found], place[~found]
    return np.where(full.any(axis=1)[:, None], mix(low) & np.uint64(15), np.uint64(16)).astype(np.uint8)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of texts by their bins: 1 if both have no words, 0 if one hasn't."""
    return np.clip(((one == other).mean(axis=-1) - CHANCE) / (1 - CHANCE), 0, 1)


def as_text(bins: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, a digit for each bin; empty for a text without words."""
    digits = np.frombuffer(b"0123456789abcdef ", np.uint8)[bins]
    return [row.tobytes().decode().strip() for row in digits]


def _next_to_each_other(docs: DataFrame) -> DataFrame:
    """Documents in ranges of descending ids: ``part, copy, doc_id, text``.

    Every range also holds a copy of the document that follows it; behind the last one comes the
    first. So each document can be compared with the next one where it lies.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    found = docs.agg(F.max("doc_id"), F.percentile_approx("doc_id", shares or [0.5], 10 * parts + 1000)).first()
    # The first document of every range, as ascending ids.
    first = np.unique([found[0], *found[1]]) if found[0] is not None else np.zeros(0, np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            part = np.searchsorted(first, ids)
            again = np.flatnonzero(first[part] == ids)
            rows = np.concatenate([np.arange(len(ids)), again])
            yield pa.record_batch({
                "part": np.concatenate([part, (part[again] + 1) % len(first)]), "copy": np.arange(len(rows)) >= len(ids),
                "doc_id": ids[rows], "text": batch.column(1).take(pa.array(rows))})

    dealt = docs.mapInArrow(deal, "part long, copy boolean, doc_id long, text string")
    return dealt.repartition("part").sortWithinPartitions("part", "copy", F.desc("doc_id"))


def _spliced(text: str, other: str) -> str:
    size = len(text) // 3
    return text[:len(text) - size] + other[:size]


def compare_with_edits(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Fingerprint every text and an edited form of it, to see how far likeness survives an edit.

    ``docs`` has ``doc_id`` (distinct, not null) and ``text`` (null: empty); other columns are ignored. The edited text has its last
    third of characters (rounded down) replaced by as many from the start of the next document, by descending id; the
    last one is followed by the first. Shingles have ``width`` words; a shorter text is one shingle.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``: the last two are the estimated
    likeness to the edited text and to the next document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for run in runs(batch.column(3)):
                part = batch.slice(run.start, run.stop - run.start)
                part = pa.Table.from_batches([part] if last is None else [last, part]).combine_chunks().to_batches()[0]
                last = part.slice(part.num_rows - 1)
                texts, own = part.column(3).to_pylist(), fingerprints(part.column(3), width)
                rows = np.flatnonzero(~part.column(1).to_numpy(zero_copy_only=False)[:-1])
                if not len(rows):
                    continue
                edited = [_spliced(texts[i], texts[i + 1]) for i in rows]
                changed = fingerprints(pa.array(edited, pa.large_string()), width)
                yield pa.record_batch({
                    "doc_id": part.column(2).to_numpy()[rows], "n_chars": np.array([len(texts[i]) for i in rows]),
                    "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                    "fingerprint": as_text(own[rows]), "edited_fingerprint": as_text(changed),
                    "near_edited": likeness(own[rows], changed), "near_next": likeness(own[rows], own[rows + 1])})

    return _next_to_each_other(texts).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
