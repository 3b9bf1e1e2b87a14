"""Removing passages of several lines that many documents repeat.

From every line on, and back from every line, the shortest chunk that counts as a passage is taken.
A common passage of any length is thus covered by common chunks, wherever it stands. Chunks with
equal hashes are compared byte by byte with the first of them, and all but the first occurrence go, unless
that one loses lines itself. So every passage that goes still stands whole somewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import settled
from wayfarer.llm.text import WHITE_SPACE, SpanHash, row_bytes, runs

#: A passage has at least two lines that aren't blank and this many characters; shorter repeats are usual in clean text.
LEAST_CHARS = 60


def _shortest(texts: pa.Array, least_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first line (from 0), number of lines and hash of the shortest passages from and up to each line."""
    data, offsets = row_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    size = np.diff(np.searchsorted(breaks, offsets)) + 1
    row, first = np.repeat(np.arange(len(size)), size), np.concatenate([[0], np.cumsum(size)])
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.append(start[1:] - 1, 0)
    end[first[1:] - 1] = offsets[1:]
    # Characters and other than blank bytes before each byte, and lines that aren't blank before each line.
    chars, solid = (np.concatenate([[0], np.cumsum(x)]) for x in ((data & 0xC0) != 0x80, ~WHITE_SPACE[data]))
    full = np.concatenate([[0], np.cumsum(solid[end] > solid[start])])
    line = np.arange(len(row))
    to = np.maximum(np.searchsorted(full[1:], full[:-1] + 2), np.searchsorted(chars[end], chars[start] + least_chars))
    since = np.minimum(np.searchsorted(full[:-1], full[1:] - 2, "right"), np.searchsorted(chars[start], chars[end] - least_chars, "right")) - 1
    ahead, back = to < first[row + 1], since >= first[row]
    both = np.concatenate([line[ahead] * len(row) + to[ahead], since[back] * len(row) + line[back]])
    at, last = np.divmod(np.unique(both), len(row))
    return row[at], at - first[row[at]], last - at + 1, SpanHash(data)(start[at], end[last])


def _chunks(docs: DataFrame, least_chars: int) -> DataFrame:
    """Chunks of two or more lines: ``doc_id, at`` (first line, from 0), ``size`` (lines), ``key``."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                row, at, size, key = _shortest(batch.column(1)[run], least_chars)
                yield pa.record_batch({"doc_id": batch.column(0)[run].take(pa.array(row)), "at": at.astype(np.int32), "size": size.astype(np.int32), "key": key.view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(chunks, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, at int, size int, key long")


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """For each document with repeated passages, the numbers of the lines to remove: ``doc_id, gone`` (from 1)."""
    chunks = _chunks(docs, least_chars)
    often = chunks.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    wanted = chunks.join(often, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "at", "size", "first")).alias("chunks"))
    lines = docs.join(wanted, "doc_id").select("doc_id", F.split("text", "\n").alias("lines"), F.explode("chunks").alias("c"))
    spelled = lines.select("doc_id", "c.*", F.array_join(F.slice("lines", F.col("c.at") + 1, F.col("c.size")), "\n").alias("chunk"))
    inside = F.col("doc_id") == F.col("first.doc_id")
    is_first = inside & (F.col("at") == F.col("first.at"))
    later = spelled.where(~is_first).join(spelled.where(is_first).select("key", F.col("chunk").alias("original")), "key").where("chunk = original")
    # An occurrence that overlaps with the first one leaves it whole.
    since = F.when(inside, F.greatest("at", F.col("first.at") + F.col("size"))).otherwise(F.col("at"))
    later = settled(later.select("doc_id", "key", "first", "size", since.alias("since"), (F.col("at") + F.col("size")).alias("to")))

    def lines_of(repeats: DataFrame) -> DataFrame:
        return repeats.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence(F.col("since") + 1, F.col("to"))))).alias("gone"))

    # First occurrences that would lose a line to a passage of an earlier document.
    firsts = later.select("key", "size", "first.doc_id", F.col("first.at").alias("at")).distinct().join(lines_of(later), "doc_id")
    broken = firsts.where(F.arrays_overlap(F.sequence(F.col("at") + 1, F.col("at") + F.col("size")), "gone")).select("key")
    return lines_of(later.join(broken, "key", "left_anti"))


def remove_repeated_passages(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, and ``lines_removed`` (in place of a column of that name).

    ``docs`` has ``doc_id`` (distinct, not null) and ``text``; other columns stay. Lines end at line breaks. Of a repeated
    passage the first occurrence stays (smallest id, then line). A text of which nothing is left is empty; a null text stays null.
    """
    gone = repeated_lines(docs.select("doc_id", "text"), least_chars)
    # The document as one column, so that its own column names can't clash.
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(gone, "doc_id", "left")
    lines = F.split("row.text", "\n")
    rest = F.transform(F.array_except(F.sequence(F.lit(1), F.size(lines)), "gone"), lambda i: F.element_at(lines, i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(rest, "\n"))
    return whole.select(*[text.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "lines_removed"],
                        F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, with their own columns; those of which only white space is left go."""
    own = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    cleaned = remove_repeated_passages(own)
    left = cleaned.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
