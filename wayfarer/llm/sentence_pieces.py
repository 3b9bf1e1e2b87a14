"""Encoding texts to the ids of a SentencePiece vocabulary, and decoding them, by streaming Viterbi.

The vocabulary merges neighbouring pieces, best rank first, until none can be merged. A segmentation is the
outcome of that exactly if no two neighbours in it would merge with each other or across their edge on the way.
So, reading a text from left to right, the way to a boundary depends only on the last piece of the ways to the boundaries one
piece before it, and the search keeps a window of the longest piece's length. As soon as all ways that survive in the
window come from one earlier boundary, everything before it is decided and its ids are handed out. The ids are those that
the merges give, without holding the whole text.

No piece goes on after a space has ended a word, so all ways meet at the start of every run of spaces. Words
that fit in the window are therefore searched on their own, many at once, and each distinct one only
once per task. Longer runs without spaces stream through ``stream_ids``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.pieces import REMEMBERED, PieceTable, WordIds, per_worker, read_pieces, vocabulary_file
from wayfarer.llm.text import HashIndex, SpanHash, Words, row_bytes, runs, take_spans

#: Bytes up to which a word is searched together with others.
SHORT = 256


class Encoder:
    """A vocabulary with the ranks of its merges; characters without a piece become the ids of their bytes."""

    def __init__(self, model: bytes):
        self.pieces, scores, self.single = read_pieces(model)
        self.table = PieceTable(self.pieces)
        self.ids = {p: i for i, p in enumerate(self.pieces) if p}
        #: Behind the pieces come the bytes of unknown characters and the start of a word, which merge with nothing.
        self.start = len(self.pieces) + 256
        self._learn_merges((-scores).tolist())
        self.stays_apart = lru_cache(REMEMBERED)(self._stays_apart)
        self._forget_pairs()
        spelled = [bytes([int(np.flatnonzero(self.single == i)[0])]) if i in self.single else p for i, p in enumerate(self.pieces)]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelling_at = np.concatenate([[0], np.cumsum([len(p) for p in spelled])]).astype(np.int64)
        self.known = WordIds(self.solve)

    def _learn_merges(self, ranks: list[float]) -> None:
        """Find out which two pieces each one is merged from, and when."""
        #: Rank of the piece that two pieces make together; when a piece exists (characters: from the start); its two parts.
        self.joined: dict[tuple[int, int], float] = {}
        self.made, self.parts = [-inf] * self.start + [-inf], [None] * self.start
        self.usable = [False] * len(self.pieces) + [True] * 256
        for piece, i in sorted(self.ids.items(), key=lambda item: len(item[0])):
            halves = [(self.ids.get(piece[:n]), self.ids.get(piece[n:])) for n in range(1, len(piece)) if piece[n] & 0xC0 != 0x80]
            if not halves:
                self.usable[i] = True
            for a, b in halves:
                if a is None or b is None:
                    continue
                if self.usable[a] and self._stays_apart(a, b):
                    self.usable[i], self.parts[i] = True, (a, b)
                    self.made[i] = max(ranks[i], self.made[a], self.made[b])
                self.joined[a, b] = ranks[i]

    def _stays_apart(self, a: int, b: int) -> bool:
        """Whether ``b`` behind ``a`` is what merging leaves of their text.

        Goes back in time from the two whole pieces to the two characters at their edge. If the parts that met there at some time
        would have merged before they became part of something else, the pieces never came about. Of equal ranks, the left one merges first.
        """
        if not self.usable[b]:
            return False
        until_a = until_b = inf
        while True:
            rank = self.joined.get((a, b))
            if rank is not None and rank < until_a and rank <= until_b:
                return False
            if self.made[a] == self.made[b] == -inf:
                return True
            if self.made[a] > self.made[b]:
                until_a, a = self.made[a], self.parts[a][1]
            else:
                until_b, b = self.made[b], self.parts[b][0]

    def _forget_pairs(self) -> None:
        self.pairs, self.apart = HashIndex(), np.zeros(0, bool)

    def _all_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``stays_apart`` for many pairs, each distinct one worked out once."""
        keys = (a * (self.start + 1) + b).astype(np.uint64)
        at = self.pairs.find(keys)
        if (at < 0).any():
            if self.pairs.size > REMEMBERED:
                self._forget_pairs()
                at[:] = -1
            new, first = np.unique(keys[at < 0], return_index=True)
            first = np.flatnonzero(at < 0)[first]
            self.pairs.add(new)
            self.apart = np.concatenate([self.apart, np.fromiter(map(self._stays_apart, a[first].tolist(), b[first].tolist()), bool, len(first))])
            at = self.pairs.find(keys)
        return self.apart[at]

    def _unknown_bytes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of characters that are no piece, as pieces numbered after the vocabulary."""
        first = np.flatnonzero((data & 0xC0) != 0x80)
        end = np.append(first[1:], len(data))
        prefix = self.table.prefixes.find(SpanHash(data)(first, end))
        known = (prefix >= 0) & (self.table.piece[prefix] >= 0)
        at = np.flatnonzero(np.repeat(~known, end - first))
        return at, len(self.pieces) + data[at].astype(np.int64)

    def solve(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words one after another, and their offsets."""
        long = np.flatnonzero(np.diff(offsets) > SHORT)
        if len(long):
            # Streams long words by themselves and puts their ids between those of the short ones.
            short = np.diff(offsets) <= SHORT
            ids, bounds = self.solve(*take_spans(data, offsets[:-1][short], offsets[1:][short]))
            parts = iter(np.split(ids, bounds[1:-1]) if short.any() else [])
            found = [next(parts) if s else np.fromiter(self.stream_ids([data[a:b].tobytes().decode()]), np.int64)
                     for s, a, b in zip(short, offsets[:-1], offsets[1:])]
            return np.concatenate(found), np.concatenate([[0], np.cumsum([len(x) for x in found])])
        lattice = self.table.lattice(data, offsets, self._unknown_bytes)
        last = np.full(int(lattice.last[-1]) + 1 if len(lattice.last) else 0, self.start)
        link = np.full(len(last), -1)
        for lo, hi in zip(lattice.steps[:-1], lattice.steps[1:]):
            # One piece only fits behind each way, so no two of them lead to the same boundary.
            fits = lo + np.flatnonzero(self._all_apart(last[lattice.source[lo:hi]], lattice.piece[lo:hi]))
            last[lattice.target[fits]] = lattice.piece[fits]
            link[lattice.target[fits]] = fits
        word, at = np.arange(len(lattice.last)), lattice.last
        words, pieces = [], []
        while len(word):
            step = link[at]
            on = step >= 0
            word, step = word[on], step[on]
            words.append(word)
            pieces.append(lattice.piece[step])
            at = lattice.source[step]
        words, pieces = np.concatenate(words[::-1] or [word]), np.concatenate(pieces[::-1] or [word])
        order = np.argsort(words, kind="stable")
        ids = pieces[order]
        raw = ids >= len(self.pieces)
        ids[raw] = self.single[ids[raw] - len(self.pieces)]
        return ids, np.concatenate([[0], np.cumsum(np.bincount(words, minlength=len(offsets) - 1))]).astype(np.int64)

    def stream_ids(self, parts: Iterable[str]) -> Iterator[int]:
        """Ids of a text that arrives in parts, spaces included; holds no more than a few windows of it."""
        reach = self.table.longest
        # A way to a boundary: (last piece, link), where a link is [link before, boundary, ids].
        window: dict[int, tuple[int, list]] = {0: (self.start, [None, 0, ()])}
        at, recent, checked = 0, b"", 0
        for char in (c for part in parts for c in part):
            code = char.encode()
            at, recent = at + len(code), (recent + code)[-reach:]
            if code not in self.ids:
                window[at] = len(self.pieces) + code[-1], [window[at - len(code)][1], at, tuple(self.single[list(code)].tolist())]
            for n in range(len(code), len(recent) + 1):
                piece, before = self.ids.get(recent[-n:]), window.get(at - n)
                if piece is not None and before is not None and self.stays_apart(before[0], piece):
                    window[at] = piece, [before[1], at, (piece,)]
                    break
            if at - checked >= reach:
                checked = at
                window = {k: v for k, v in window.items() if k > at - reach}
                yield from _settle([link for _, link in window.values()])
        yield from _settle([window[at][1]])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of texts from their ids, and the offsets of the texts; each begins with the added space."""
        data, at = take_spans(self.spelling, self.spelling_at[ids], self.spelling_at[ids + 1])
        return data, at[offsets]


def _settle(links: list[list]) -> Iterator[int]:
    """Hand out the ids before the last boundary that all links share, and cut the links there."""
    heads = {id(link): link for link in links}
    while len(heads) > 1:
        last = max(heads.values(), key=lambda link: link[1])
        del heads[id(last)]
        heads[id(last[0])] = last[0]
    shared = next(iter(heads.values()))
    chain, link = [], shared
    while link is not None:
        chain.append(link[2])
        link = link[0]
    shared[0], shared[2] = None, ()
    for ids in reversed(chain):
        yield from ids


def split_pieces(texts: pa.Array) -> Words:
    """Runs of spaces with the word behind them; every text that isn't empty gets a space in front."""
    raw, offsets = row_bytes(pc.replace_substring(texts, "▁", " "))
    full = np.flatnonzero(np.diff(offsets))
    data = np.insert(raw, offsets[:-1][full], 32)
    offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
    space = data == 32
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[offsets[:-1][full]] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(data))[:len(start)]
    spans = SpanHash(data)
    return Words(data, start, end, np.searchsorted(start, offsets), spans(start, end), spans)


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text and decode it again.

    ``docs`` has ``doc_id`` and ``text`` (null: empty, without ids); other columns are ignored. Spaces count as they
    stand, one is added in front, and the vocabulary's own space mark is taken as a space. The ids are those of the SentencePiece library.

    Returns ``doc_id, ids, n_ids, n_bytes`` (of the text decoded from the ids) and ``restored``, whether that text is the original.
    """
    model = docs.sparkSession.sparkContext.broadcast(vocabulary_file("piece_bpe_32k.model", tokenizer_dir))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(Encoder, model)
        for batch in batches:
            for run in runs(batch.column(1)):
                words = split_pieces(batch.column(1)[run])
                ids, offsets = encoder.known(words)
                data, at = encoder.decode(ids, offsets)
                starts = np.append(words.start, len(words.data))[words.first]
                same = np.diff(at) == np.diff(starts)
                wrong = np.flatnonzero(data != words.data) if len(data) == len(words.data) else []
                if len(data) != len(words.data):
                    same &= [np.array_equal(data[a:b], words.data[c:d]) for a, b, c, d in zip(at, at[1:], starts, starts[1:])]
                elif len(wrong):
                    same[np.searchsorted(at, wrong, "right") - 1] = False
                yield pa.record_batch({
                    "doc_id": batch.column(0)[run], "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids), "n_ids": np.diff(offsets),
                    "n_bytes": np.maximum(np.diff(at) - 1, 0), "restored": same})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, n_ids long, n_bytes long, restored boolean")


def decode_texts(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The texts (``doc_id, text``) of encoded documents (``doc_id, ids``; null: no ids). Broken characters become U+FFFD."""
    model = encoded.sparkSession.sparkContext.broadcast(vocabulary_file("piece_bpe_32k.model", tokenizer_dir))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(Encoder, model)
        for batch in batches:
            lists = batch.column(1)
            ids = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            data, at = encoder.decode(ids, np.concatenate([[0], np.cumsum(size)]).astype(np.int64))
            texts = [data[a + 1:b].tobytes().decode(errors="replace") for a, b in zip(at, at[1:])]
            yield pa.record_batch({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
