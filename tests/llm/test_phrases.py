"""Phrases against plain counting over small texts."""

import re
from collections import Counter

import numpy as np
import pytest

from wayfarer.llm.phrases import find_phrases

SCHEMA = "doc_id long, text string, lang string, phrase int, found int, key int"


def plain_phrases(rows, least, longest, top, covered):
    count, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        text = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                count.update((lang or "und", tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    often = {k: a for k, a in count.items() if len(k[1]) > 1 and a >= least}
    out = {}
    for (lang, words), a in often.items():
        spans = lambda long: any(long[i:i + len(words)] == words for i in range(len(long) - len(words) + 1))
        if any(x == lang and len(long) > len(words) and spans(long) and 100 * f >= covered * a for (x, long), f in often.items()):
            continue
        cuts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, p.decode(), -a, l, r, total[lang], -s) for lang, own in out.items() for rank, (s, a, p, l, r) in enumerate(sorted(own)[:top], 1)}


@pytest.mark.parametrize(("least", "longest", "parts"), [(10, 3, 1), (4, 4, 7), (1, 2, 3)])
def test_phrases_equal_plain_counts(spark, least, longest, parts):
    rng = np.random.default_rng(3)
    signs = ["a", "B", "b", "É", "日", "c c", "d", ".", "\n", "\t", "  ", ", ", "x-y"]
    texts = [" ".join(rng.choice(signs, rng.integers(0, 60))) for _ in range(150)]
    texts += [None, "", " ", "...", "a " * 4000, "New  York\tcity", *["new york CITY"] * 30, *["of york"] * 9]
    rows = [(i, t, [None, "en", "fr", "zz"][i % 4] if i < 150 else "en", 1, 2, 3) for i, t in enumerate(texts)]
    found = find_phrases(spark.createDataFrame(rows, SCHEMA).repartition(parts), least, longest, top=40)
    got = [tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()]
    assert len(got) == len(set(got)) and set(got) == plain_phrases(rows, least, longest, 40, 50)


def test_words_that_are_names_of_languages(spark):
    rows = [(i, text, lang, 1, 2, 3) for i, (text, lang) in enumerate([
        *[("en de en", "de")] * 12, *[("de en", "en")] * 15, *[("und de", None)] * 11, *[("de und", "de")] * 14, *[("en und", "und")] * 10])]
    found = find_phrases(spark.createDataFrame(rows, SCHEMA).coalesce(1), 10, 3, top=40)
    got = {tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()}
    assert got == plain_phrases(rows, 10, 3, 40, 50)


def test_no_texts(spark):
    assert find_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    assert find_phrases(spark.createDataFrame([(1, None, None, 1, 2, 3)], SCHEMA)).collect() == []
