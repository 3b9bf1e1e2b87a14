"""Language identification with unigram piece models, summed over all segmentations.

Every language has a probability for each piece of one fixed vocabulary. A word can be
cut into pieces in many ways; a forward pass adds up the probabilities of all of
them. No piece reaches over a space, so the probability of a text is the product over its
words, and each distinct word is worked out once per task.

The piece probabilities are fitted by expectation maximisation: forward and backward passes
over the training words give the expected count of every piece in every language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.components import settled
from wayfarer.llm.pieces import REMEMBERED, Lattice, PieceTable, read_pieces, vocabulary_file
from wayfarer.llm.text import NOT_LETTERS, HashIndex, Words, as_binary, row_bytes, runs, split_words, take_spans

UNKNOWN = "und"
#: Training documents of each language, and passes over them.
SAMPLE, PASSES = 2000, 4
#: Longest training word in bytes; longer ones, usual in scripts without spaces, are cut.
TRAINING_WORD = 63
#: Words up to which evidence adds to the score of a prediction.
EVIDENCE = 8
_RESCALE = 48
_LAST_PIECE = 256


def piece_table(model: bytes) -> tuple[PieceTable, int]:
    """The vocabulary's pieces, behind 256 pieces for single bytes, so that any word can be cut.

    These stand for the vocabulary's own pieces of one byte, too: each way to cut a word counts once.
    """
    pieces = [b""] * _LAST_PIECE + [piece if len(piece) > 1 else b"" for piece in read_pieces(model)[0]]
    return PieceTable(pieces), len(pieces)


def _spelled(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with the space in front that marks their start."""
    return np.insert(data, offsets[:-1], 32), offsets + np.arange(len(offsets))


def _every_byte(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(data)), data.astype(np.int64)


def forward(lattice: Lattice, chances: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Summed probability of all ways to reach each boundary, and the logarithm each word was scaled by.

    ``chances`` holds a row of probabilities by language for each piece.
    """
    total = np.zeros((int(lattice.last[-1]) + 1 if len(lattice.last) else 0, chances.shape[1]))
    total[lattice.first] = 1
    scale = np.zeros((len(lattice.first), chances.shape[1]))
    for distance, (lo, hi) in enumerate(zip(lattice.steps[:-1], lattice.steps[1:])):
        if distance and distance % _RESCALE == 0:
            # Long words would underflow: bring the boundaries still in reach back to about 1.
            long = np.flatnonzero(lattice.last - lattice.first > distance)
            near = np.minimum(lattice.first[long, None] + distance + np.arange(longest + 1), lattice.last[long, None])
            most = total[near].max(axis=1)
            total[near] = total[near] / most[:, None]
            scale[long] += np.log(most)
        total[lattice.target[lo:hi]] += total[lattice.source[lo:hi]] * chances[lattice.piece[lo:hi]]
    return total, scale


def word_scores(data: np.ndarray, offsets: np.ndarray, table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all its segmentations."""
    lattice = table.lattice(*_spelled(data, offsets), _every_byte)
    total, scale = forward(lattice, chances, table.longest)
    return np.log(total[lattice.last]) + scale


def _letters(texts: pa.Array):
    return split_words(pc.utf8_lower(texts), lower=False, gaps=NOT_LETTERS)


def _cut(words: Words, longest: int = TRAINING_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of all words, with long ones cut between characters."""
    step = longest - 3
    parts = -(-(words.end - words.start) // step)
    last = np.cumsum(parts)
    word = np.repeat(np.arange(len(parts)), parts)
    number = np.arange(len(word)) - (last - parts)[word]
    start = words.start[word] + number * step
    for _ in range(3):
        start -= (number > 0) & (words.data[start] >> 6 == 2)
    end = np.append(start[1:], 0)[:len(start)]
    end[last - 1] = words.end
    return words.row[word], start, end


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(1).to_pylist()
        for run in runs(batch.column(0)):
            words = _letters(batch.column(0)[run])
            names, lang = np.unique(np.array(langs[run], object).astype(str), return_inverse=True)
            row, start, end = _cut(words)
            _, first, n = np.unique(words.spans(start, end) ^ (lang[row].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_counts=True)
            data, offsets = take_spans(words.data, start[first], end[first])
            yield pa.record_batch({"word": as_binary(data, offsets), "lang": pa.array(names[lang[row[first]]].tolist(), pa.string()), "n": n})


def _expected(table: PieceTable, chances: np.ndarray, languages: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Expected counts of the pieces in the segmentations of the training words."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(chances)
        for batch in batches:
            for run in runs(batch.column(0), 200_000):
                lang = np.searchsorted(languages, batch.column(1)[run].to_pylist())
                n = batch.column(2)[run].to_numpy()
                lattice = table.lattice(*_spelled(*row_bytes(batch.column(0)[run])), _every_byte)
                word = np.searchsorted(lattice.first, lattice.source, "right") - 1
                chance = chances[lattice.piece, lang[word]]
                ahead, back = np.zeros(lattice.last[-1] + 1), np.zeros(lattice.last[-1] + 1)
                ahead[lattice.first], back[lattice.last] = 1, 1
                steps = [*zip(lattice.steps[:-1], lattice.steps[1:])]
                for lo, hi in steps:
                    ahead[lattice.target[lo:hi]] += ahead[lattice.source[lo:hi]] * chance[lo:hi]
                for lo, hi in reversed(steps):
                    # Pieces at one distance may leave the same boundary, so these are summed.
                    np.add.at(back, lattice.source[lo:hi], back[lattice.target[lo:hi]] * chance[lo:hi])
                share = ahead[lattice.source] * chance * back[lattice.target] / ahead[lattice.last][word] * n[word]
                np.add.at(counts, (lattice.piece, lang[word]), share)
        piece, language = np.nonzero(counts)
        yield pa.record_batch({"piece": piece, "language": language, "n": counts[piece, language]})

    return expect


def fit_languages(docs: DataFrame, learn: Column, model: bytes, sample: int = SAMPLE, passes: int = PASSES) -> tuple[list[str], np.ndarray]:
    """Languages of the marked documents and the log-free piece probabilities of each, from ``sample`` documents a language."""
    marked = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = marked.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= sample).select("doc_id")
    words = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang").mapInArrow(_training_words, "word binary, lang string, n long")
    words = settled(words.groupBy("word", "lang").agg(F.sum("n").alias("n")))
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    table, size = piece_table(model)
    spelled = np.zeros(size, bool)
    spelled[table.piece[table.piece >= 0]] = True
    spelled[:_LAST_PIECE] = True
    chances = np.repeat((spelled / spelled.sum())[:, None], len(languages), axis=1)
    for _ in range(passes if languages else 0):
        counted = words.mapInArrow(_expected(table, chances, languages), "piece long, language long, n double")
        counts = counted.groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        chances = np.repeat(spelled[:, None] * 0.1, len(languages), axis=1)
        chances[counts["piece"], counts["language"]] += counts["n"]
        chances /= chances.sum(axis=0)
    return languages, chances


def predict_languages(docs: DataFrame, learn: Column, tokenizer_dir: str | None = None, sample: int = SAMPLE) -> DataFrame:
    """Predict the language of every text.

    ``docs`` has ``doc_id`` (distinct, not null), ``text`` and ``lang``; other columns are ignored. ``learn`` marks the
    documents whose ``lang`` may be learned from (null: not). The prediction reads the text alone.

    Returns ``doc_id, lang_pred, score``: a learned language, or ``und`` with score 0 if the text is null or
    has no letter (or if there is nothing to learn from); the score is the language's posterior
    probability, for which long texts count as ``EVIDENCE`` average words. Equal scores go to the first language
    by name.
    """
    model = vocabulary_file("piece_bpe_32k.model", tokenizer_dir)
    languages, chances = fit_languages(docs, F.coalesce(learn, F.lit(False)), model, sample)
    fitted = docs.sparkSession.sparkContext.broadcast((model, languages, chances))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, languages, chances = fitted.value
        table, _ = piece_table(model)
        index, scores = HashIndex(), np.zeros((1024, len(languages)))
        for batch in batches:
            for run in runs(batch.column(1)):
                texts = batch.column(1)[run]
                words = _letters(texts)
                if index.size > REMEMBERED:
                    index = HashIndex()
                at = index.find(words.hash)
                keys, first = np.unique(words.hash[at < 0], return_index=True)
                if len(keys) and languages:
                    first = np.flatnonzero(at < 0)[first]
                    old = index.size
                    index.add(keys)
                    if index.size > len(scores):
                        scores = np.concatenate([scores, np.zeros((max(index.size, len(scores)), len(languages)))])
                    scores[old:index.size] = word_scores(*take_spans(words.data, words.start[first], words.end[first]), table, chances)
                    at = index.find(words.hash)
                row, size = words.row, np.diff(words.first)
                named = size > 0
                ascii_words = np.bincount(row, words.data[words.start] < 128, len(size)) > 0
                for i in np.flatnonzero(named & ~ascii_words):
                    named[i] = any(map(str.isalpha, texts[int(i)].as_py()))
                if not languages:
                    yield pa.record_batch({"doc_id": batch.column(0)[run], "lang_pred": pa.array([UNKNOWN] * len(size)), "score": np.zeros(len(size))})
                    continue
                total = np.column_stack([np.bincount(row, scores[at, i], len(size)) for i in range(len(languages))]).astype(float)
                total *= (np.minimum(size, EVIDENCE) / np.maximum(size, 1))[:, None]
                share = np.exp(total - total.max(axis=1, keepdims=True))
                best = total.argmax(axis=1)
                yield pa.record_batch({
                    "doc_id": batch.column(0)[run],
                    "lang_pred": pa.array(np.where(named, np.array(languages, object)[best], UNKNOWN).tolist(), pa.string()),
                    "score": np.where(named, 1 / share.sum(axis=1), 0.0)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, learn: Column | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents whose language is recognised: null texts and texts without a letter go.

    If no document tells its language, there is nothing to recognise, and all texts with a letter stay.
    """
    learn = F.lit(True) if learn is None else learn
    if docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(docs, learn, tokenizer_dir)
    return docs.join(found.where(F.col("lang_pred") != UNKNOWN).select("doc_id"), "doc_id", "left_semi")
