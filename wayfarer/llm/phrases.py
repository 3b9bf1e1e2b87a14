"""Phrases whose words stand together more often than their parts explain, by partitioned mining.

Each shard of the documents is mined completely for phrases that reach its part of the least count; what any shard finds is a candidate (see
``marks``). Then the texts are read again, and the occurrences of the candidates are counted exactly over all documents. Phrases that share
a mark with a candidate are counted too and then dropped for their true count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import settled
from wayfarer.llm.marks import frequent_marks, marked
from wayfarer.llm.text import SpanHash, as_binary, hash_text, mix, runs, spaced_words, split_words, take_spans

#: Candidates that a task of the second pass counts together before it passes them on.
TOGETHER = 2_000_000
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_GAPS = _BREAKS.copy()
_GAPS[[9, 32]] = True


class _Phrases(NamedTuple):
    """Every occurrence of a phrase in some rows: its hash, its row, and its span of ``data``."""

    key: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    words: np.ndarray


def _phrases(texts: pa.Array, lang: pa.Array, longest: int) -> _Phrases:
    """All phrases of up to ``longest`` words. ``words`` has the number of words of each row."""
    names = lang.dictionary_encode()
    # Mixed once more, or the word "en" in "de" would have the key of the word "de" in "en".
    languages = mix(np.array([hash_text(x) for x in names.dictionary.to_pylist()], np.uint64))[names.indices.to_numpy()]
    words = split_words(texts, gaps=_GAPS)
    row = words.row
    # Words of one piece have no break between them.
    piece = np.cumsum(_BREAKS[words.data])[words.start]
    data, offsets = spaced_words(words)
    spans = SpanHash(data)
    first = [np.arange(max(0, len(row) - width + 1)) for width in range(1, longest + 1)]
    first = [x[(piece[x] == piece[x + n]) & (row[x] == row[x + n])] for n, x in enumerate(first)]
    begin, end = np.concatenate(first), np.concatenate([x + n + 1 for n, x in enumerate(first)])
    start, end, row = offsets[begin], offsets[end] - 1, row[begin]
    return _Phrases(mix(spans(start, end) ^ languages[row]), row, start, end, data, np.diff(words.first))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    for batch in batches:
        for run in runs(batch.column(1)):
            yield batch.slice(run.start, run.stop - run.start).columns


def phrase_counts(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """Every phrase of up to ``longest`` words with at least ``least`` occurrences in the texts of a language.

    Returns ``lang, phrase, found``. A row without a phrase has the number of all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    every = lambda batch: (_phrases(text, lang, longest).key for lang, text in _parts([batch]))
    candidates = docs.sparkSession.sparkContext.broadcast(frequent_marks(texts, every, least))

    def together(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(parts)
        _, first, place = np.unique(table["key"].to_numpy(), return_index=True, return_inverse=True)
        found = np.bincount(place, table["found"].to_numpy()).astype(np.int64)
        yield from table.select(["lang", "phrase"]).take(pa.array(first)).append_column("found", pa.array(found)).combine_chunks().to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, waiting, size = candidates.value, [], 0
        for lang, text in _parts(batches):
            every = _phrases(text, lang, longest)
            often = np.flatnonzero(marked(marks, every.key))
            key, first, found = np.unique(every.key[often], return_index=True, return_counts=True)
            at = often[first]
            waiting.append(pa.table({
                "key": key, "lang": lang.take(pa.array(every.row[at])), "found": found,
                "phrase": as_binary(*take_spans(every.data, every.start[at], every.end[at]), pa.string())}))
            words = pa.table({"lang": lang, "found": every.words}).group_by("lang").aggregate([("found", "sum")])
            yield from words.select([0]).append_column("phrase", pa.nulls(len(words), pa.string())).append_column("found", words["found_sum"]).combine_chunks().to_batches()
            size += len(key)
            if size > TOGETHER:
                yield from together(waiting)
                waiting, size = [], 0
        if waiting:
            yield from together(waiting)

    counts = texts.mapInArrow(count, "lang string, phrase string, found long").groupBy("lang", "phrase").agg(F.sum("found").alias("found"))
    return counts.where((F.col("found") >= least) | F.col("phrase").isNull())


def _part(words: str, start: Column | int, size: Column | int) -> Column:
    start, size = (F.lit(x) if isinstance(x, int) else x for x in (start, size))
    return F.array_join(F.slice(words, start, size), " ")


def find_phrases(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The phrases of each language that stand out most.

    ``docs`` has ``text`` (null: empty) and ``lang`` (null: ``und``); other columns are ignored. A-Z count as a-z. Phrases have
    two to ``longest`` words with nothing but spaces and tabs between them, and ``least`` occurrences or more; overlapping ones all count.

    Cut in two, a phrase with ``a`` occurrences has parts with ``l`` and ``r``; its score is a million times a * a / (l * r), rounded
    down, at the cut where that is least, the first one if several are. A phrase is dropped if a longer one
    holds it and has ``covered_percent`` of its occurrences.

    Returns the ``top`` phrases of each language by score, occurrences and text: ``lang, rank, phrase, a, l, r, n, score``, where n
    is the number of all words of the language.
    """
    counts = settled(phrase_counts(docs, least, longest))
    exact = F.col("found").cast("decimal(18,0)")
    parts = counts.where("phrase is not null").select("lang", "phrase", exact.alias("found"))
    words = parts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1).withColumnRenamed("found", "a")

    cuts = words.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("words", 1, F.col("k")).alias("left"), _part("words", F.col("k") + 1, F.size("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("found").alias(name)), ["lang", side])
    cuts = cuts.withColumn("score", F.expr("(1000000 * a * a) div (l * r)"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Every shorter phrase of two words or more within each phrase.
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: _part("words", start, n))))
    longer = words.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("within"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(F.expr(f"within is null or 100 * within < {covered_percent} * a"))

    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")).where(F.col("rank") <= top)
    totals = counts.where("phrase is null").select("lang", F.col("found").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", *[F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")])
