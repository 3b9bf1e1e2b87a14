"""Words, shingles and hashes of many texts at once.

Tasks receive texts as Arrow arrays. The helpers here split them into words and
hash every word with array operations over the raw bytes, so no Python code runs
per word. Work is cut into runs of rows of about ``CHUNK`` bytes, which bounds the
memory of a task whatever the batch size; one longer text forms a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SAME = np.arange(256, dtype=np.uint8)
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything but a-z and the bytes of non-ASCII characters.
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[97:123] = False
NOT_LETTERS[128:] = False

_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _BASE_INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    known = _powers[base]
    while len(known) < n:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
        if len(known) <= 1 << 23:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHash:
    """Hashes of arbitrary byte spans of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power(_BASE, len(data)), out=self.sums[1:])
        self.back = _power(_BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def hash_text(text: str | bytes) -> int:
    """The hash that ``SpanHash`` gives the same bytes."""
    data = np.frombuffer(text.encode() if isinstance(text, str) else text, np.uint8)
    return int(SpanHash(data)(np.array([0]), np.array([len(data)]))[0])


def row_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows one after another, and each row's offset in them (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def runs(texts: pa.Array, limit: int = CHUNK) -> Iterator[slice]:
    """Consecutive row ranges of at most ``limit`` bytes, or of one longer text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at, done = 0, 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(size, done + limit, "right")))
        yield slice(at, to)
        at, done = to, int(size[to - 1])


class Words(NamedTuple):
    """Words of some rows in order. ``first[r]`` to ``first[r + 1]`` are the words of row r."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray
    spans: SpanHash

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, lower: bool = True, gaps: np.ndarray = WHITE_SPACE) -> Words:
    """Split texts at the bytes marked in ``gaps``, lower-casing A-Z first if asked."""
    raw, offsets = row_bytes(texts)
    data = (_LOWER if lower else _SAME)[raw]
    solid = ~gaps[data]
    opens, closes = solid.copy(), solid.copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[1:] &= ~solid[:-1]
    opens[inner] = solid[inner]
    closes[:-1] &= ~solid[1:]
    closes[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    spans = SpanHash(data)
    return Words(data, start, end, np.searchsorted(start, offsets), spans(start, end), spans)


def take_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copy spans of an array one after another; returns the copy and the offsets in it."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    return data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])], offsets


def spaced_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words with one space behind each, and each word's offset in them.

    So words that follow each other are one span, whatever stood between them in the text.
    """
    size = words.end - words.start
    letters, _ = take_spans(words.data, words.start, words.end)
    offsets = np.concatenate([[0], np.cumsum(size + 1)]).astype(np.int64)
    data = np.full(offsets[-1], 32, np.uint8)
    data[np.arange(len(letters)) + np.repeat(np.arange(len(size)), size)] = letters
    return data, offsets


def as_binary(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow array of binary (or string) values from their joined bytes and offsets."""
    kind = kind or pa.binary()
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and each row's offset in them.

    A row with fewer words gives one hash of its whole sequence; without words, none.
    """
    count = np.diff(words.first)
    made = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    begin = np.repeat(words.first[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
    stop = np.repeat(words.first[1:], made)
    padded = np.concatenate([words.hash, np.zeros(width, np.uint64)])
    total = np.zeros(len(begin), np.uint64)
    for j in range(width):
        factor = np.uint64((int(_ODD) * (2 * j + 1)) & (2**64 - 1))
        total = (total << np.uint64(5)) ^ (total >> np.uint64(59)) ^ np.where(begin + j < stop, padded[begin + j] * factor, np.uint64(0))
    return mix(total), offsets


class HashIndex:
    """A growing map from distinct 64-bit keys to 0, 1, 2, ... for whole arrays of keys."""

    def __init__(self, keys: np.ndarray | None = None):
        self.keys = np.zeros(1024, np.uint64)
        self.size = 0
        self._resize(2048)
        if keys is not None:
            self.add(keys)

    def _resize(self, slots: int) -> None:
        self.slots, self.shift = np.full(slots, -1, np.int32), np.uint64(64 - (slots.bit_length() - 1))
        self._place(np.arange(self.size, dtype=np.int32))

    def _place(self, numbers: np.ndarray) -> None:
        at = ((self.keys[numbers] * _ODD) >> self.shift).astype(np.int64)
        while len(numbers):
            free = self.slots[at] < 0
            self.slots[at[free]] = numbers[free]
            left = self.slots[at] != numbers
            numbers, at = numbers[left], (at[left] + 1) & (len(self.slots) - 1)

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that are not in the map; they get the next numbers in order."""
        if (total := self.size + len(keys)) > len(self.keys):
            self.keys = np.concatenate([self.keys[:self.size], np.zeros(max(total, 2 * len(self.keys)) - self.size, np.uint64)])
        self.keys[self.size:total] = keys
        numbers = np.arange(self.size, total, dtype=np.int32)
        self.size = total
        if 2 * total > len(self.slots):
            self._resize(1 << (4 * total - 1).bit_length())
        else:
            self._place(numbers)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        at = ((keys * _ODD) >> self.shift).astype(np.int64)
        found = self.slots[at]
        wrong = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(wrong):
            at[wrong] = (at[wrong] + 1) & (len(self.slots) - 1)
            found[wrong] = got = self.slots[at[wrong]]
            wrong = wrong[(got >= 0) & (self.keys[got] != keys[wrong])]
        return found
