"""Packing documents into training sequences along a space-filling curve.

1. Every text is encoded. Its token ids, hashed to random directions, sum up to a vector of
   four dimensions; like documents get near vectors.
2. The place of that vector on a Hilbert curve is the document's key. Points that are near on
   the curve are near in space, so sorting by the key puts like documents together.
3. The table is range-sorted by the key. Each partition cuts its row of tokens into full sequences; the
   tokens left at its end form sequences with powers of two as their lengths, so nothing is padded.

Only keys, ids and lengths move; the texts are read once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import settled
from wayfarer.llm.pieces import WordIds, per_worker, vocabulary_file
from wayfarer.llm.text import SpanHash, Words, row_bytes, runs, split_words, take_spans

LENGTH = 2048
SEPARATOR = 1
DIMENSIONS, DEPTH = 4, 12
#: Rows of a partition give sequence numbers from this multiple of its number on.
PARTITION_STRIDE = 1 << 32
#: Words that the tokenizer gets as one text.
TOGETHER = 64
#: Kinds of bytes: 0 white space and non-ASCII, 1 letters, 2 digits, 3 apostrophes, 4 other marks.
_KINDS = np.array([0 if chr(i).isspace() or i > 127 else 1 if chr(i).isalpha() else 2 if chr(i).isdigit() else 3 if chr(i) == "'" else 4
                   for i in range(256)], np.uint8)
#: Whether the tokenizer always separates a byte of one kind (row) from a byte of another behind it (column).
_APART = np.array([[0, 0, 0, 0, 0],
                   [0, 0, 1, 1, 1],
                   [0, 1, 1, 1, 1],
                   [0, 0, 1, 0, 0],
                   [0, 1, 1, 0, 0]], bool).ravel()


def hilbert_key(points: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates from 0 to 2**depth - 1, one in each row.

    Bit by bit from the highest, coordinates are exchanged or inverted as the curve turns; a Gray code
    then gives the order of the cells.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(depth - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            turned = (x[i] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(depth - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(depth - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def curve_places(ids: np.ndarray, offsets: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents from their token ids."""
    total = np.add.reduceat(directions[ids], offsets[:-1], axis=0)
    # Random directions sum up to about the square root of the length; scale to a range of about -3 to 3.
    size = np.diff(offsets)[:, None]
    shares = 1 / (1 + np.exp(-1.7 * total / np.sqrt(size * (1 + size / 50))))
    return hilbert_key((shares * ((1 << DEPTH) - 1)).astype(np.int64))


def _parts(texts: pa.Array) -> Words:
    """Parts of texts that the tokenizer encodes independently of each other, with A-Z, which it lower-cases, in lower case.

    It separates at white space, around digits, and between letters and marks; an apostrophe may go with the letters behind it.
    Words with ``<|`` stay as they are, since they may spell a special token.
    """
    words = split_words(texts)
    data, spans = words.data, words.spans
    kind = _KINDS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _APART[kind[:-1] * 5 + kind[1:]]
    special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    if len(special):
        raw, data = row_bytes(texts)[0], data.copy()
        for word in np.unique(np.searchsorted(words.start, special, "right") - 1):
            own = slice(words.start[word], words.end[word])
            data[own], cut[own] = raw[own], False
        spans = SpanHash(data)
    opens, closes = cut, cut.copy()
    closes[words.start] = False
    opens[words.start] = closes[words.end] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    first = np.searchsorted(start, np.append(words.start, len(data))[words.first])
    return Words(data, start, end, first, spans(start, end), spans)


class TokenIds:
    """Token ids of texts, and a random direction for each token."""

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model.decode())
        size = self.tokenizer.get_vocab_size()
        self.directions = np.random.default_rng(3).normal(size=(size, DIMENSIONS)).astype(np.float32)
        self.closing = np.array([self.tokenizer.id_to_token(i).endswith("</w>") for i in range(size)])
        self.known = WordIds(self._solve)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offsets of the texts."""
        return self.known(_parts(texts))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(x) for x in found], np.int64)

    def _solve(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text, bounds = data.tobytes(), offsets.tolist()
        parts = [text[a:b].decode() for a, b in zip(bounds, bounds[1:])]
        plain = np.array([part.lower().isalpha() for part in parts], bool)
        # Letters alone make one word for the tokenizer, whose last token is a closing one. Many are encoded together.
        letters = list(compress(parts, plain))
        ids, _ = self._encode([" ".join(letters[i:i + TOGETHER]) for i in range(0, len(letters), TOGETHER)])
        size = np.diff(np.flatnonzero(self.closing[ids]), prepend=-1)
        if len(size) != len(letters):
            ids, size = self._encode(letters)
        others, other_size = self._encode(list(compress(parts, ~plain)))
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]))
        end = np.cumsum(np.concatenate([size, other_size]))
        start = end - np.concatenate([size, other_size])
        return take_spans(np.concatenate([ids, others]), start[order], end[order])


def token_rows(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's curve key and token ids (unsigned 16-bit, closed by the separator): ``doc_id, place, ids``."""
    model = docs.sparkSession.sparkContext.broadcast(vocabulary_file("word_bpe_49k.json", tokenizer_dir))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids = per_worker(TokenIds, model)
        for batch in batches:
            for run in runs(batch.column(1)):
                ids, offsets = token_ids(batch.column(1)[run])
                ids = np.insert(ids, offsets[1:], SEPARATOR)
                offsets = offsets + np.arange(len(offsets))
                places = curve_places(ids, offsets, token_ids.directions)
                short = ids.astype("<u2")
                yield pa.record_batch({"doc_id": batch.column(0)[run], "place": places,
                                       "ids": pa.array([short[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, place long, ids binary")


def sequence_sizes(left: int, length: int) -> list[int]:
    """Lengths that are powers of two and add up to ``left``, which is less than ``length``."""
    return [1 << bit for bit in range(length.bit_length(), -1, -1) if left >> bit & 1]


def pack_documents(docs: DataFrame, length: int = LENGTH, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    ``docs`` has ``doc_id`` (distinct, not null) and ``text`` (null: empty); other columns are ignored. A document is its
    token ids and a separator, so an empty one is a separator. Documents are cut wherever a sequence is full.

    Returns one row per piece: ``doc_id, start`` (tokens of the document before it), ``length, ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``doc_tokens, sequence_id, offset`` (its place in the sequence). The pieces of a sequence
    follow each other without gaps; all sequences but the last few of a partition are full.
    """
    rows = settled(token_rows(docs, tokenizer_dir))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, "place", "doc_id").sortWithinPartitions("place", "doc_id")
    numbered = placed.select("doc_id", "ids", F.spark_partition_id().alias("part"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, filled, waiting = 0, 0, []

        def close(pieces: list[tuple[int, int, bytes, int]], sizes: list[int]) -> pa.RecordBatch:
            """Write pieces that fill sequences of these sizes exactly."""
            nonlocal number
            out, at = [], 0
            for doc, start, ids, total in pieces:
                data = np.frombuffer(ids, "<u2").astype("<u4")
                while len(data):
                    take = min(len(data), sizes[0] - at)
                    out.append((doc, start, take, zlib.crc32(data[:take].tobytes()), total, number, at))
                    data, start, at = data[take:], start + take, at + take
                    if at == sizes[0]:
                        number, at, sizes = number + 1, 0, sizes[1:]
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc, ids, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                number = number or part * PARTITION_STRIDE
                total, start = len(ids) // 2, 0
                if filled + total >= length:
                    full = (filled + total) // length
                    start = full * length - filled
                    yield close([*waiting, (doc, 0, ids[:2 * start], total)], [length] * full)
                    filled, waiting = 0, []
                if start < total:
                    waiting.append((doc, start, ids[2 * start:], total))
                    filled += total - start
        if waiting:
            yield close(waiting, sequence_sizes(filled, length))

    return numbered.mapInArrow(pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
