"""Fixed vocabularies of word pieces: matching them in many words at once, and remembering the ids of words."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark import Broadcast

from wayfarer.llm.text import HashIndex, SpanHash, Words, take_spans

#: Distinct words that a task remembers before it starts anew.
REMEMBERED = 1_000_000


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder`` (by default ``$TOKENIZER_DIR``); tasks get it by broadcast."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


T = TypeVar("T")


@lru_cache(maxsize=1)
def per_worker(make: Callable[[bytes], T], model: Broadcast) -> T:
    """``make(model.value)``, kept for the next tasks of the same Python worker, with the words it remembers."""
    return make(model.value)


def read_pieces(model: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Pieces of a SentencePiece model with a space for its space mark, their scores, and the ids of single bytes.

    Control and byte pieces are spelled as empty, as no text matches them.
    """
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces, scores, single = [], [], np.full(256, -1)
    for i in range(processor.vocab_size()):
        text = processor.id_to_piece(i)
        if processor.is_byte(i):
            single[int(text[3:5], 16)] = i
        usual = not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))
        pieces.append(text.replace("▁", " ").encode() if usual else b"")
        scores.append(processor.get_score(i))
    return pieces, np.array(scores), single


class Lattice(NamedTuple):
    """All pieces found in some words, ordered by their distance from the start of the word.

    A word of n bytes has n + 1 boundaries in a row; a piece leads from one to another.
    ``steps[d]`` to ``steps[d + 1]`` are the pieces at distance d.
    """

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    steps: np.ndarray
    first: np.ndarray
    last: np.ndarray


class PieceTable:
    """Finds every piece of a vocabulary at every place of many words."""

    def __init__(self, pieces: list[bytes]):
        known: dict[bytes, int] = {}
        for i, piece in enumerate(pieces):
            for n in range(1, len(piece)):
                known.setdefault(piece[:n], -1)
            if piece:
                known[piece] = i
        data = np.frombuffer(b"".join(known), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in known])]).astype(np.int64)
        self.prefixes = HashIndex(SpanHash(data)(offsets[:-1], offsets[1:]))
        self.piece = np.array([*known.values(), -1])
        self.longest = max(map(len, known), default=0)

    def lattice(self, data: np.ndarray, offsets: np.ndarray, extra: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Lattice:
        """Pieces in the words between ``offsets`` of ``data``, and the single-byte ones that ``extra(data)`` gives as (places, pieces)."""
        spans, size = SpanHash(data), np.diff(offsets)
        word = np.repeat(np.arange(len(size)), size)
        stop = np.repeat(offsets[1:], size)
        at = np.arange(len(data))
        places, found = extra(data)
        starts, lengths, pieces = [places], [np.ones(len(places), np.int64)], [found]
        for n in range(1, self.longest + 1):
            at = at[at + n <= stop[at]]
            prefix = self.prefixes.find(spans(at, at + n))
            at, prefix = at[prefix >= 0], prefix[prefix >= 0]
            if not len(at):
                break
            piece = self.piece[prefix]
            starts.append(at[piece >= 0])
            pieces.append(piece[piece >= 0])
            lengths.append(np.full(len(starts[-1]), n))
        start, piece, length = np.concatenate(starts), np.concatenate(pieces), np.concatenate(lengths)
        distance = start - offsets[word[start]]
        order = np.argsort(distance, kind="stable")
        source = (start + word[start])[order]
        steps = np.searchsorted(distance[order], np.arange(size.max(initial=0) + 1))
        first = offsets[:-1] + np.arange(len(size))
        return Lattice(source, source + length[order], piece[order], steps, first, first + size)


class WordIds:
    """The ids of words, worked out once for each distinct word of a task and then looked up."""

    def __init__(self, solve: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
        """``solve(data, offsets)`` returns the ids of words one after another and their offsets."""
        self.solve = solve
        self._reset()

    def _reset(self) -> None:
        self.index, self.pool, self.used = HashIndex(), np.zeros(1 << 16, np.int32), 0
        self.bounds = np.zeros(1 << 12, np.int64)

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and the offsets of each row of the words."""
        at = self.index.find(words.hash)
        if (at < 0).any():
            if self.index.size > REMEMBERED:
                self._reset()
                at[:] = -1
            missing = np.flatnonzero(at < 0)
            keys, first = np.unique(words.hash[missing], return_index=True)
            first = missing[first]
            ids, offsets = self.solve(*take_spans(words.data, words.start[first], words.end[first]))
            old, size = self.index.size, self.index.size + len(keys)
            self.index.add(keys)
            if self.used + len(ids) > len(self.pool):
                self.pool = np.concatenate([self.pool, np.zeros(max(len(ids), len(self.pool)), np.int32)])
            if size + 1 > len(self.bounds):
                self.bounds = np.concatenate([self.bounds, np.zeros(max(size, len(self.bounds)), np.int64)])
            self.pool[self.used:self.used + len(ids)] = ids
            self.bounds[old:size + 1] = self.used + offsets
            self.used += len(ids)
            at[missing] = self.index.find(words.hash[missing])
        ids, offsets = take_spans(self.pool, self.bounds[at], self.bounds[at + 1])
        return ids, offsets[words.first]
