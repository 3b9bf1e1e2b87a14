"""Runs of repeated words against their definition, tried for every period."""

import hashlib
import random
import re

import pytest

from wayfarer.llm.word_runs import find_word_runs, lyndon_lengths, summarise_runs


def plain_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                size = i - start
                smaller = any(all(words[j] == words[j - p] for j in range(start + p, i)) for p in range(1, period))
                if size >= max(6, 4 * period) and not smaller:
                    found.add((start, size, period))
                start = i - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(3000):
        text = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(25))]
        want = [next((j for j in range(i + 1, len(text)) if text[j:] < text[i:]), len(text)) - i for i in range(len(text))]
        assert lyndon_lengths(text) == want


def texts():
    rng = random.Random(2)
    out = [None, "", " \n", "a", "a a a a a", "A a A a a a a a a", "  " * 7, "é " * 90_000, "x" * 9000]
    for n in range(500):
        words = []
        while len(words) < rng.choice([5, 40, 200]):
            root = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([1, 1, 2, 3, 5, 12]))]
            words += (root * rng.choice([1, 1, 4, 5, 9]))[rng.randrange(2):]
        out.append(rng.choice([" ", "\t\n", "  "]).join(words) + rng.choice(["", " "]))
    return out


@pytest.mark.parametrize("rows", [texts(), []])
def test_runs_equal_their_definition(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(rows)], "doc_id long, text string, runs int, start int")
    found = find_word_runs(docs)
    short = {r.doc_id: r for r in found.collect()}
    lines = {r.doc_id: r for r in summarise_runs(found).collect()}
    assert set(short) == set(lines) == set(range(len(rows)))
    for i, text in enumerate(rows):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        want = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in short[i].runs] == want
        dropped = {j for start, size, period in want for j in range(start + period, start + size)}
        assert short[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (lines[i].n_runs, lines[i].start, lines[i].length, lines[i].period) == (len(want), *best)
        assert lines[i].exponent_milli == (1000 * best[1] // best[2] if want else None)
        assert lines[i].runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in want).encode()).hexdigest()
