"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period that no neighbouring word extends. Within every run the words of one period, begun at the
right place, form a Lyndon word, one that is smaller than all its proper suffixes, either in some order of the words or in the reverse one;
and it is the longest Lyndon word that begins there. So the longest Lyndon words at all places, under both orders, lead to all runs:
each is tried as a period and extended to both sides as far as the words agree.

The longest Lyndon words come from the first phase of a suffix sorter, which groups the suffixes by them. As a run shows four periods here, a
quick look at the distance from each word to its next occurrence leaves few stretches where one can lie; only these are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import Words, as_binary, runs, spaced_words, split_words, take_spans

#: A run has this many words and periods or more. The search relies on three periods at least.
LENGTH, PERIODS = 6, 4
_NEVER = np.iinfo(np.int64).max


def lyndon_lengths(text: list[int]) -> list[int]:
    """The length of the longest Lyndon word that begins at each place of ``text``.

    Groups of suffixes are intervals of the final order, named by their first place. They are taken from the greatest down. Each member
    looks for the nearest suffix before it in a smaller group; that suffix's Lyndon word is followed by the member's own, so it grows by
    it and moves to the upper end of its interval. Suffixes that are met more often grow by more and move further up.
    """
    size = len(text)
    order = sorted(range(size), key=text.__getitem__)
    length, before, group = [1] * size, [-1] * size, [0] * size
    members: dict[int, list[int]] = {}
    first_of, end_of, left = {}, {}, {}
    start = 0
    for place in range(1, size + 1):
        if place == size or text[order[place]] != text[order[start]]:
            members[start] = order[start:place]
            first_of[place], end_of[start], left[start] = start, place, place - start
            for i in members[start]:
                group[i] = start
            start = place
    end = size
    while end:
        start = first_of[end]
        met: dict[int, int] = {}
        for i in members.pop(start):
            if group[i] != start:
                continue
            j = i - 1
            while j >= 0 and group[j] > start:
                j = before[j]
            if j >= 0 and group[j] == start:
                j = before[j]
            before[i] = j
            if j >= 0:
                met[j] = met.get(j, 0) + 1
            grown = length[i]
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in met.items():
            moved.setdefault((times, group[j]), []).append(j)
            length[j] += times * grown
        for (_, old), own in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
            if len(own) == left[old]:
                continue
            stop = end_of[old]
            new = stop - len(own)
            members[new] = own
            first_of[stop], first_of[new] = new, old
            end_of[new], end_of[old] = stop, new
            left[new], left[old] = len(own), left[old] - len(own)
            for j in own:
                group[j] = new
        end = start
    return length


def _agreement(one: np.ndarray, other: np.ndarray) -> int:
    """How many elements two arrays have in common at their start."""
    at, step, size = 0, 32, min(len(one), len(other))
    while at < size:
        wrong = np.flatnonzero(one[at:at + step][:size - at] != other[at:at + step][:size - at])
        if len(wrong):
            return at + int(wrong[0])
        at, step = at + step, 2 * step
    return size


def _runs_near(text: np.ndarray, low: int, high: int) -> set[tuple[int, int, int]]:
    """The runs of ``text`` that lie in a stretch of it: ``(start, length, period)``."""
    part = text[low:high]
    found = set()
    for symbols in (part, -part):
        length = np.array(lyndon_lengths(symbols.tolist()))
        following = np.arange(len(part)) + length
        twice = np.flatnonzero(length[np.minimum(following, len(part) - 1)] == length)
        known: dict[int, int] = {}
        for at in (twice[following[twice] < len(part)] + low).tolist():
            period = int(length[at - low])
            if at + 2 * period <= known.get(period, 0):
                continue
            end = at + period + _agreement(text[at:], text[at + period:])
            start = at - _agreement(text[:at][::-1], text[:at + period][::-1])
            known[period] = end
            if end - start >= max(LENGTH, PERIODS * period):
                found.add((start, end - start, period))
    return found


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs can lie: the row of each stretch and its first and last place (exclusive) among all words.

    All words of a run but those of its last period occur again within a period, so a run needs a stretch of such words, three times as long as
    the greatest of these distances. Words too far from their next occurrence for the stretch around them are taken out until none is.
    """
    row = words.row
    order = np.lexsort((words.hash, row))
    same = (words.hash[order[1:]] == words.hash[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    again = np.full(len(row), _NEVER)
    again[order[:-1][same]] = np.diff(order)[same]
    places = np.flatnonzero(again < _NEVER)
    while True:
        first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        size = np.diff(first, append=len(places))
        good = ((PERIODS - 1) * again[places] <= np.repeat(size, size)) & (np.repeat(size, size) >= LENGTH - 1)
        if good.all():
            begin = places[first]
            own = row[begin]
            return own, begin, np.minimum(begin + size + size // (PERIODS - 1), words.first[own + 1])
        places = places[good]


def _runs_by_row(words: Words) -> dict[int, list[tuple[int, int, int]]]:
    """All runs of the rows that have any, by start and period."""
    found: dict[int, set] = {}
    for row, low, high in zip(*(x.tolist() for x in _stretches(words))):
        begin, end = words.first[row], words.first[row + 1]
        text = np.unique(words.hash[begin:end], return_inverse=True)[1]
        found.setdefault(row, set()).update(_runs_near(text, int(low - begin), int(high - begin)))
    return {row: sorted(own, key=lambda r: (r[0], r[2])) for row, own in found.items() if own}


def find_word_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text, and the text with one period left of each.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); other columns are ignored. Words are what stands between ASCII white space, and are compared
    as they are. A run has six words and four periods or more.

    Returns ``doc_id, runs, collapsed``: runs as ``start, length, period``, counted in words from 0 and sorted by start and period, and the words that no run
    holds behind its first period, joined by single spaces.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                part = batch.slice(run.start, run.stop - run.start)
                words = split_words(part.column(1), lower=False)
                found = _runs_by_row(words)
                kept = np.ones(len(words.start), bool)
                for row, own in found.items():
                    for start, length, period in own:
                        kept[words.first[row] + start + period:words.first[row] + start + length] = False
                data, offsets = spaced_words(words)
                left = np.flatnonzero(kept)
                data, offsets = take_spans(data, offsets[left], offsets[left + 1])
                offsets = offsets[np.searchsorted(left, words.first)]
                # The last word of a text has no space behind it.
                some = np.diff(offsets) > 0
                data = np.delete(data, offsets[1:][some] - 1)
                offsets = offsets - np.concatenate([[0], np.cumsum(some)])
                listed = [[dict(zip(("start", "length", "period"), r)) for r in found.get(i, ())] for i in range(part.num_rows)]
                yield pa.record_batch({
                    "doc_id": part.column(0), "runs": pa.array(listed, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                    "collapsed": as_binary(data, offsets, pa.string())})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One line for each text of ``find_word_runs``: the number of runs, the one with most periods, and checksums of all runs and of what is left.

    Of runs with equally many periods the first one counts. A text without runs has nulls for it.
    """
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
