"""Scoring texts with a probabilistic suffix tree over words.

The root of the tree holds the frequency of every training word and one share for all unknown
words. Its other states are contexts: sequences of preceding words. A context is kept if what follows it differs enough from what
follows the context one word shorter to pay for stating its counts. What a
state hasn't seen often enough is left to its shorter states, and the longest kept suffix of the
preceding words scores the next word.

Counts cover all training texts, and the tree grows with them: whatever occurs often enough, by a fixed count, takes part. So the tree is a table. The logarithm of a
text's probability is a sum over its words and word sequences, each of which adds a value of its own: a context adds
the share that it leaves to shorter states, and a context with its next word adds what their probability is above that. So the sequences
of the documents are joined to the table once, and only those that a filter of fixed size doesn't rule out.

The more text there is, the larger the part of it that lies in frequent sequences, up to all of it. So that disk use stays
a small multiple of the text even then, tasks send their counts as packed arrays, documents are scored one slice after
another, and each step's shuffle files go when it is done.

Words stand as 64-bit hashes. Among a billion distinct words some two share one with a chance of 3 %,
which would add their counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import settled
from wayfarer.llm.marks import frequent_marks, marked, range_bits
from wayfarer.llm.text import HashIndex, as_binary, hash_text, mix, runs, split_words
from wayfarer.session import shuffles_freed

#: Contexts have up to this many words, and a context with its next word occurs this often at least.
LONGEST, LEAST = 2, 16
#: Words and sequences of this share of all tokens or more are scored from a broadcast table, 1 / COMMON of each length at most; others are joined.
COMMON = 1e-6
#: Distinct keys of a task after which it hands on its counts.
TASK_KEYS = 1_000_000
#: Documents are scored in so many slices, of which one at a time is on disk with its sequences.
SLICES = 4
END = np.uint64(hash_text("\n"))
END_KEY = int(END.view(np.int64))


class Tokens(NamedTuple):
    """Words of several texts, each text closed by END. ``place`` is a token's position in its text."""

    key: np.ndarray
    row: np.ndarray
    place: np.ndarray


def _tokens(texts: pa.Array) -> Tokens:
    words = split_words(texts)
    size = np.diff(words.first) + 1
    row = np.repeat(np.arange(len(size)), size)
    return Tokens(np.insert(words.hash, words.first[1:], END), row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size))


def _joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Keys of sequences from those of all their tokens but the last, and of all but the first."""
    return mix(shorter + mix(context + np.uint64(1)))


def _sequences(t: Tokens, length: int) -> np.ndarray:
    """Key of the sequence of ``length`` tokens that ends at each token; meaningless where the text has fewer."""
    keys = t.key
    for _ in range(1, length):
        keys = np.concatenate([keys[:1], _joined(keys[:-1], keys[1:])])
    return keys


def _kept_sequences(t: Tokens, length: int, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of marked sequences of ``length`` tokens, and their keys."""
    use = np.flatnonzero(t.place >= length - 1)
    keys = _sequences(t, length)[use]
    good = marked(marks, keys)
    return use[good], keys[good]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's counts of words."""

    def flush() -> pa.RecordBatch:
        return pa.record_batch({"key": index.keys[:index.size].view(np.int64), "n": counts[:index.size]})

    index, counts = HashIndex(), np.zeros(1024, np.int64)
    for batch in batches:
        for run in runs(batch.column(0)):
            keys, times = np.unique(_tokens(batch.column(0)[run]).key, return_counts=True)
            at = _numbered(index, keys)
            counts = _room(counts, index.size)
            counts[at] += times
            if index.size >= TASK_KEYS:
                yield flush()
                index, counts = HashIndex(), np.zeros(1024, np.int64)
    if index.size:
        yield flush()


def _numbered(index: HashIndex, keys: np.ndarray) -> np.ndarray:
    """The numbers of distinct keys, of which new ones are added."""
    at = index.find(keys)
    new = at < 0
    old = index.size
    index.add(keys[new])
    at[new] = np.arange(old, index.size)
    return at


def _room(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with zeros behind them if there are fewer than ``size``."""
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size, len(values)), values.dtype)])


def _count_sequences(length: int, marks: Broadcast, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each task's counts of marked sequences of two or more tokens, packed by ranges of their keys, of which ``bits`` bits tell the range.

    A sequence stands there as the keys of its context and of its shorter form, which give its own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            order = np.argsort(index.keys[:index.size])
            part = (index.keys[order] >> np.uint64(64 - bits)).astype(np.int32)
            used = np.flatnonzero(np.diff(part, prepend=-1))
            edges = 8 * np.append(used, len(part))
            return pa.record_batch({"part": part[used], **{
                name: as_binary(values[order].view(np.uint8), edges) for name, values in (("context", context), ("shorter", shorter), ("n", counts))}})

        def empty() -> tuple[HashIndex, np.ndarray, np.ndarray, np.ndarray]:
            return HashIndex(), np.zeros(1024, np.int64), np.zeros(1024, np.uint64), np.zeros(1024, np.uint64)

        index, counts, context, shorter = empty()
        for batch in batches:
            for run in runs(batch.column(0)):
                t = _tokens(batch.column(0)[run])
                use, keys = _kept_sequences(t, length, marks.value)
                keys, first, times = np.unique(keys, return_index=True, return_counts=True)
                at = _numbered(index, keys)
                counts, context, shorter = (_room(values, index.size) for values in (counts, context, shorter))
                counts[at] += times
                parts = _sequences(t, length - 1)
                context[at], shorter[at] = parts[use[first] - 1], parts[use[first]]
                if index.size >= TASK_KEYS:
                    yield flush()
                    index, counts, context, shorter = empty()
        if index.size:
            yield flush()

    return count


def _add_counts(least: int) -> Callable[[pa.Table], pa.Table]:
    """The sequences of a range that occur ``least`` times in all tasks together."""

    def add(group: pa.Table) -> pa.Table:
        context, shorter, n = (np.frombuffer(b"".join(group[name].to_pylist()), kind) for name, kind in (("context", np.uint64), ("shorter", np.uint64), ("n", np.int64)))
        keys = _joined(context, shorter)
        order = np.argsort(keys)
        first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        total = np.add.reduceat(n[order], first)
        often = total >= least
        one = order[first[often]]
        return pa.table({"key": keys[one].view(np.int64), "n": total[often], "context": context[one].view(np.int64), "shorter": shorter[one].view(np.int64)})

    return add


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word (``key``) occurs in ``texts (text)``; every text also ends with one END."""
    return texts.select("text").mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _long_sequences(length: int, shorter: Broadcast | None) -> Callable[[pa.RecordBatch], Iterator[np.ndarray]]:
    """Keys of all sequences of ``length`` tokens, or of those whose first and last parts are marked in ``shorter``."""

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for run in runs(batch.column(0)):
            t = _tokens(batch.column(0)[run])
            use = np.flatnonzero(t.place >= length - 1)
            if shorter is not None:
                good = marked(shorter.value, _sequences(t, length - 1))
                use = use[good[use] & good[use - 1]]
            yield _sequences(t, length)[use]

    return keys


def fit_tree(texts: DataFrame, words: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """What each sequence adds to the score of a text that has it: ``key, value``, and its count ``n``.

    ``words`` has the ``key``, the count ``n`` and the probability ``p`` at the root of each training word. Sequences grow by one word at a time.
    """
    sc = texts.sparkSession.sparkContext
    tokens = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # A frequent sequence has frequent words only.
    level, marks, values = words.where(F.col("n") >= least), None, words.select("key", "n", F.lit(0.0).alias("value")).where("false")
    for length in range(2, longest + 2):
        marks = sc.broadcast(frequent_marks(texts, _long_sequences(length, marks), least))
        counted = texts.mapInArrow(_count_sequences(length, marks, range_bits(texts.sparkSession)), "part int, context binary, shorter binary, n binary")
        longer = counted.groupBy("part").applyInArrow(_add_counts(least), "key long, n long, context long, shorter long")
        # The shorter state gives the next word the probability q; this one gives it p.
        longer = longer.join(level.select(F.col("key").alias("context"), F.col("n").alias("total")), "context").join(
            level.select(F.col("key").alias("shorter"), F.col("p").alias("q")), "shorter")
        longer = settled(longer)
        states = longer.groupBy("context", "total").agg(F.sum("n").alias("seen"), F.count("*").alias("kinds"))
        states = states.withColumn("rest", (F.col("total") - F.col("seen") + F.col("kinds")) / (F.col("total") + F.col("kinds")))
        pairs = longer.join(states.drop("total"), "context").withColumn("own", F.col("n") / (F.col("total") + F.col("kinds")) + F.col("rest") * F.col("q"))
        bits = F.sum(F.col("n") * F.log2(F.col("own") / F.col("q"))) + F.first((F.col("total") - F.col("seen")) * F.log2("rest"))
        kept = pairs.groupBy("context", "total", "rest", "kinds").agg(bits.alias("bits")).where(F.col("bits") > F.col("kinds") * float(np.log2(max(tokens, 2)) / 2))
        kept = settled(kept.select("context", F.col("total").alias("context_n"), F.log10("rest").alias("left")))
        level = settled(pairs.join(kept, "context", "left").select(
            "key", "n", F.when(F.col("left").isNotNull(), F.col("own")).otherwise(F.col("q")).alias("p"),
            (F.log10("own") - F.col("left") - F.log10("q")).alias("value")))
        values = values.unionByName(kept.select(F.col("context").alias("key"), F.col("context_n").alias("n"), F.col("left").alias("value"))).unionByName(
            level.where("value is not null").select("key", "n", "value"))
    return values.groupBy("key", "n").agg(F.sum("value").alias("value"))


def _score(model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's sums over common words, and a row for each of its other words and of its sequences in the tree.

    The sums stand in a row whose key is the document's id; it counts for no word. ``words`` is 1 for a word and 0 for a sequence.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, longest, common, value, base = model.value
        index = HashIndex(common)
        value, base = np.append(value, 0.0), np.append(base, 0.0)
        for batch in batches:
            for run in runs(batch.column(1)):
                ids, t = batch.column(0)[run].to_numpy(), _tokens(batch.column(1)[run])
                at = index.find(t.key)
                n = len(ids)
                total = np.bincount(t.row, value[at], n)
                other = np.flatnonzero(at < 0)
                place, key = [other], [t.key[other]]
                for length in range(2, longest + 2):
                    use, keys = _kept_sequences(t, length, marks)
                    often = index.find(keys)
                    total += np.bincount(t.row[use], value[often], n)
                    place.append(use[often < 0])
                    key.append(keys[often < 0])
                place, key = np.concatenate(place), np.concatenate(key)
                order = np.lexsort((key, t.row[place]))
                row, key, word = t.row[place[order]], key[order], order < len(other)
                first = np.flatnonzero(np.concatenate([np.ones(min(len(row), 1), bool), (row[1:] != row[:-1]) | (key[1:] != key[:-1])]))
                nothing = np.zeros(len(first), np.int64)
                yield pa.record_batch({
                    "doc_id": np.concatenate([ids, ids[row[first]]]), "key": np.concatenate([ids, key[first].view(np.int64)]),
                    "times": np.concatenate([np.zeros(n, np.int64), np.diff(np.append(first, len(row)))]),
                    "words": np.concatenate([np.zeros(n, np.int64), word[first].astype(np.int64)]),
                    "tokens": np.concatenate([np.bincount(t.row, minlength=n), nothing]),
                    "known": np.concatenate([np.bincount(t.row, at >= 0, n).astype(np.int64), nothing]),
                    "base": np.concatenate([np.bincount(t.row, base[at], n), nothing]),
                    "score": np.concatenate([total, nothing])})

    return score


def score_texts(docs: DataFrame, learn: Column, longest: int = LONGEST, least: int = LEAST, common: float = COMMON) -> DataFrame:
    """Score every document with a tree learned from those that ``learn`` marks (null: not learned from).

    ``docs`` has ``doc_id`` (distinct, not null) and ``text`` (null: empty); other columns are ignored.
    A-Z is lower-cased; tokens are runs of characters other than ASCII white space, and one end of text.

    Returns per document ``doc_id, n_tokens, n_known`` (tokens seen in training), ``train_tokens`` (tokens of
    all training texts), ``base_score`` (log10 probability under word frequencies with one added to each
    count, and one for unknown words) and ``score`` (log10 probability under the tree, which also takes
    all unknown words as one). Without training texts everything is unknown, with probability 1.
    """
    with shuffles_freed(docs.sparkSession):
        return _score_texts(docs, learn, longest, least, common)


def _score_texts(docs: DataFrame, learn: Column, longest: int, least: int, common: float) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    texts = docs.where(F.coalesce(learn, F.lit(False))).select("text")
    words = settled(word_counts(texts))
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = float(max(tokens + kinds, 1))
    tree = settled(fit_tree(texts, words.withColumn("p", F.col("n") / whole), longest, least))
    in_tree = frequent_marks(tree.select("key"), lambda batch: iter([batch.column(0).to_numpy().view(np.uint64)]), 1)
    # A word's own value, and what it adds as a context.
    own = words.select("key", "n", F.log10(F.col("n") / whole).alias("value"))
    known = settled(own.unionByName(tree).groupBy("key").agg(F.max("n").alias("n"), F.sum("value").alias("value")))
    top = known.where(F.col("n") >= F.lit(common * tokens)).toPandas()
    base = np.log10((top["n"].to_numpy(float) + 1) / (tokens + kinds + 1))
    model = sc.broadcast((in_tree, longest, top["key"].to_numpy(np.int64).view(np.uint64), top["value"].to_numpy(float), base))

    of_words = F.col("times") * F.col("words")
    unknown = F.col("words") * float(np.log10(max(kinds, 1) / whole))

    def scored(some: DataFrame) -> DataFrame:
        found = some.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _score(model), "doc_id long, key long, times long, words long, tokens long, known long, base double, score double")
        return found.join(known, "key", "left").groupBy("doc_id").agg(
            F.sum("tokens").alias("n_tokens"),
            F.sum(F.col("known") + F.when(F.col("n").isNotNull(), of_words).otherwise(0)).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            F.sum(F.col("base") + of_words * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(tokens + kinds + 1)))).alias("base_score"),
            F.sum(F.col("score") + F.when(F.col("times") > 0, F.col("times") * F.coalesce("value", unknown)).otherwise(0)).alias("score"))

    of_slice = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(SLICES))
    return reduce(DataFrame.unionByName, [settled(scored(docs.where(of_slice == i))) for i in range(SLICES)])
