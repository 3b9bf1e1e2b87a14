"""Operators on documents, held against plain Python on small tables, odd rows included."""

import hashlib
import itertools
import math
import re
import time
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wayfarer.llm.components import connected_components
from wayfarer.llm.fingerprints import compare_with_edits
from wayfarer.llm.language_id import keep_known_languages, piece_table, predict_languages, word_scores
from wayfarer.llm.line_chunks import drop_repeated_passages, remove_repeated_passages
from wayfarer.llm.marks import FILTER
from wayfarer.llm.near_duplicates import HASHES, _band_links, drop_near_duplicates, estimate, near_duplicates
from wayfarer.llm.packing import TokenIds, hilbert_key, pack_documents
from wayfarer.llm.pieces import read_pieces, vocabulary_file
from wayfarer.llm.sentence_pieces import Encoder, decode_texts, encode_texts, split_pieces
from wayfarer.llm.suffix_tree import _add_counts, _count_sequences, score_texts
from wayfarer.llm.toxicity import BLOCK, drop_toxic, fit_index, nearest, score_toxicity, weights

ODD = [None, "", " \n\t", "a", "a a a", "!?", "Ünï 日本語 🙂", "x" * 5000, "one two\nthree " * 3000]


def documents(spark, texts, lang=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, text, lang[i] if lang else "en", 1, 2, 3, 4) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id int, key int, gone int, lines_removed int")


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))


def prose(seed, size):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice([a + b for a in "bdfgklm" for b in ("a", "e", "in", "or")], size))


def edited(text, seed, changes):
    rng, parts = np.random.default_rng(seed), text.split()
    for i in rng.integers(0, len(parts), changes):
        parts[i] = f"new{rng.integers(100)}"
    return " ".join(parts)


def shingle_set(text, width):
    own = words(text)
    return {tuple(own[i:i + width]) for i in range(max(1, len(own) - width + 1))} if own else set()


OPERATORS = {
    "language": lambda d: predict_languages(d, F.lit(True)),
    "known": keep_known_languages,
    "pack": pack_documents,
    "encode": encode_texts,
    "copies": near_duplicates,
    "no copies": drop_near_duplicates,
    "fingerprint": compare_with_edits,
    "score": lambda d: score_texts(d, F.lit(True)),
    "passages": remove_repeated_passages,
    "no passages": drop_repeated_passages,
    "toxic": lambda d: score_toxicity(d, d.select("doc_id", F.lit(None).cast("int").alias("toxic")), F.lit(True)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_and_odd_rows(spark, name):
    docs = documents(spark, ODD)
    assert OPERATORS[name](docs.where("false")).collect() == []
    found = OPERATORS[name](docs)
    ids = {r.doc_id for r in found.collect()}
    if name == "known":
        assert ids == {3, 4, 6, 7, 8}
    elif not name.startswith("no "):
        assert ids == set(range(len(ODD)))


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 30)] + [(50, 40), (50, 60), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 10 for i in range(10, 31)}, 40: 40, 50: 40, 60: 40}


@pytest.mark.parametrize("block", [1_000_000, 300])
def test_near_duplicates_equal_all_pairs(spark, block):
    base = prose(1, 150)
    texts = [*ODD, *(edited(base, i, i % 12) for i in range(60)), *(prose(i, 80) for i in range(20)), prose(3, 80).upper()]
    sets = [shingle_set(t, 3) for t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    rows = near_duplicates(documents(spark, texts), 3, 85, block_shingles=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}


def test_no_link_within_a_band_is_lost_between_blocks():
    rng = np.random.default_rng(3)
    slots, family = rng.integers(0, 16, (3, HASHES)), [0, 1, 2]
    for _ in range(300):
        # Each text differs from an earlier one in some slots, so that chains lead far away.
        parent, changed = rng.integers(0, len(slots)), rng.integers(0, HASHES, rng.integers(1, 45))
        new = slots[parent].copy()
        new[changed] = rng.integers(0, 16, len(changed))
        slots, family = np.vstack([slots, new]), [*family, family[parent]]
    order = rng.permutation(len(slots))
    slots, family = slots[order], np.array(family)[order]
    bits = np.bitwise_or.reduce(slots.astype(np.uint64).reshape(len(slots), -1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4)), axis=2)
    rows = pa.record_batch({"band": np.full(len(bits), 5), "id": np.arange(len(bits)), "bits": pa.array([x.tobytes() for x in bits], pa.binary())})
    for block in (2, 7, 4096):
        group = np.arange(len(bits))
        for links in _band_links(0.75, block)(iter([rows])):
            for a, b in zip(links["a"].to_numpy(), links["b"].to_numpy()):
                group[group == group[b]] = group[a]
        assert all((group[i] == group[estimate(bits[i], bits) >= 0.75]).all() for i in range(len(bits)))
        assert all(len(set(family[group == g])) == 1 for g in set(group))


def test_languages_are_told_apart(spark):
    sounds = {"xa": ["sch", "ung", "ein", "ver"], "xb": ["ción", "que", "los", "ado"]}
    rng = np.random.default_rng(5)
    lang = ["xa", "xb"] * 40
    texts = [" ".join("".join(rng.choice(sounds[x], 2)) for _ in range(12)) for x in lang]
    found = predict_languages(documents(spark, texts, [x if i < 60 else None for i, x in enumerate(lang)]), F.lit(True)).collect()
    assert all(r.lang_pred == lang[r.doc_id] and 0.5 < r.score <= 1 for r in found)


def test_packing_keeps_every_token_once(spark):
    texts = [*ODD, *(prose(i, 300) for i in range(40))]
    tokenizer = Tokenizer.from_str(vocabulary_file("word_bpe_49k.json").decode())
    size = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]
    rows = pack_documents(documents(spark, texts), length=256).collect()
    for key, start in (("doc_id", "start"), ("sequence_id", "offset")):
        for _, own in itertools.groupby(sorted(rows, key=lambda r: (r[key], r[start])), key=lambda r: r[key]):
            own, at = list(own), 0
            for r in own:
                assert r[start] == at
                at += r.length
            assert at == size[own[0].doc_id] if key == "doc_id" else at <= 256 and at & (at - 1) == 0


def test_token_ids_equal_those_of_the_tokenizer():
    signs = [*"abTS'' !.,<|>12-_\n", "'s", "'LL", "É", "e\u0301", "İ", "Σ", "—", "1\ufe0f\u20e3", "\u3000", "²", "ª", "中", "<|endoftext|>", "<|ENDOFTEXT|>", "\x1c", "\x85", "ﬁ", "ᄀ", "ᅡ"]
    rng = np.random.default_rng(4)
    texts = [*(t or "" for t in ODD), *("".join(rng.choice(signs, rng.integers(0, 30))) for _ in range(3000))]
    token_ids = TokenIds(vocabulary_file("word_bpe_49k.json"))
    ids, offsets = token_ids(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [token_ids.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_hilbert_curve_visits_neighbours_in_turn():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    key = hilbert_key(cells, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_are_restored_and_streamed_alike(spark):
    texts = [*ODD, "  two  spaces ", prose(1, 200), "日🙂x" * 200]
    encoded = encode_texts(documents(spark, texts))
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(r.restored for r in rows.values())
    assert {r.doc_id: r.text for r in decode_texts(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}
    encoder = Encoder(vocabulary_file("piece_bpe_32k.model"))
    for i, text in enumerate(texts):
        assert not text or list(encoder.stream_ids([" ", text])) == rows[i].ids


def test_piece_ids_equal_those_of_the_library():
    signs = [*"aaabcdeeesthT   \n\t.,0123", "日", "本", "🙂", "é", "の", "ing", "the", "  ", "ст"]
    rng = np.random.default_rng(1)
    texts = [*(t or "" for t in ODD), "a" * 3000, " " * 700, "日本語" * 300, "a<s>b", *("".join(rng.choice(signs, rng.integers(0, 60))) for _ in range(3000))]
    model = vocabulary_file("piece_bpe_32k.model")
    encoder, library = Encoder(model), SentencePieceProcessor(model_proto=model)
    ids, offsets = encoder.known(split_pieces(pa.array(texts)))
    want = library.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want
    assert all(list(encoder.stream_ids([" ", *t])) == ids for t, ids in zip(texts[:500], want) if t)


def test_fingerprints_follow_the_edit(spark):
    texts = [*ODD, *(prose(i, 400) for i in range(10))]
    rows = {r.doc_id: r for r in compare_with_edits(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own, other = text or "", texts[i - 1] or ""
        cut = len(own) // 3
        new = own[:len(own) - cut] + other[:cut]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(own), hashlib.sha256(new.encode()).hexdigest())
        a, b = shingle_set(own, 5), shingle_set(new, 5)
        assert abs(rows[i].near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.12
    assert rows[0].fingerprint == rows[1].fingerprint == ""


def test_word_scores_equal_plain_counts(spark):
    texts = [*ODD, *(prose(i, 100) + f" only{i}" for i in range(30))]
    rows = score_texts(documents(spark, texts), F.col("doc_id") % 7 != 2, common=0.02).collect()
    tokens = [words(t) + ["\n"] for t in texts]
    count = Counter(w for i, own in enumerate(tokens) if i % 7 != 2 for w in own)
    n = sum(count.values())
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in own))
    held_out = [r for r in rows if r.doc_id % 7 == 2]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_repeated_passages_go_but_for_the_first(spark):
    passage = "\n".join(prose(100 + i, 12) for i in range(12))
    texts = [f"{prose(i, 12)}\n{passage}\n{prose(i + 50, 12)}" for i in range(6)] + [passage, "yes\nno", "yes\nno", None]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[7].text == rows[8].text == "yes\nno" and rows[9].text is None
    for i in range(1, 6):
        left = rows[i].text.split("\n")
        assert {prose(i, 12), prose(i + 50, 12)} <= set(left) and len(left) + rows[i].lines_removed == 14 and len(left) < 9


def test_short_passages_within_texts_go_whole(spark):
    passages = ["\n".join(prose(1000 + 10 * size + i, 12) for i in range(size)) for size in range(2, 12)]
    passages += ["\n".join(f"{n} {prose(n, 2)}" for n in range(20)), f"{prose(7, 30)}\n\nyes\nno", f"yes\n\n{prose(8, 30)}"]
    texts = [f"{prose(2 * i + k, 12)}\n{passage}\n{prose(2 * i + k + 500, 12)}" for i, passage in enumerate(passages) for k in (0, 1)]
    twice = prose(9, 12)
    rows = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, [*texts, "\n".join([twice] * 5)])).collect()}
    for i in range(len(passages)):
        assert rows[2 * i] == texts[2 * i]
        assert rows[2 * i + 1] == f"{prose(2 * i + 1, 12)}\n{prose(2 * i + 501, 12)}"
    assert rows[len(texts)] == f"{twice}\n{twice}"


def test_toxic_words_are_learned_and_neighbours_are_exact(spark):
    # Insults made up for this test.
    texts = [prose(i, 30) + (f" {['zzgrub', 'zzgrubby', 'qqvile'][i // 3 % 3]}" if i % 3 == 0 else "") for i in range(240)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    found = score_toxicity(docs, labels, F.col("doc_id") < 160).collect()
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in found)
    assert {r.doc_id for r in drop_toxic(docs, labels).collect()} == {i for i in range(240) if i % 3}
    index = fit_index(docs, labels, F.lit(True))
    dense = np.zeros((-(-len(index.ids) // BLOCK) * BLOCK, len(index.idf)))
    for stem in range(len(index.idf)):
        at = slice(index.start[stem, 0], index.start[stem, -1])
        dense[index.example[at], stem] = index.weight[at]
    stems = np.arange(len(index.idf))
    own = weights(np.ones(len(stems)), index.idf)
    near, cosine = nearest(index, stems, own, 7)
    every = (dense @ own)[:len(index.ids)].round(12)
    assert near.tolist() == np.lexsort((index.ids, -every))[:7].tolist() and cosine == pytest.approx(every[near])


def test_an_insult_that_stood_beside_stronger_ones_tells_alone(spark):
    # Insults made up for this test.
    toxic = [" zzgrub" + " qqvile" * (i % 10 > 0) for i in range(80)]
    texts = [prose(i, 30) + (toxic[i // 3] if i % 3 == 0 else "") for i in range(240)] + [f"{prose(500, 30)} qqvile", prose(501, 30)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    found = {r.doc_id: r for r in score_toxicity(docs, labels, F.col("doc_id") < 240).collect()}
    assert (found[240].predicted, found[241].predicted) == (1, 0) and found[240].evidence


def test_a_word_is_summed_over_all_its_segmentations():
    table, size = piece_table(vocabulary_file("piece_bpe_32k.model"))
    chances = np.random.default_rng(1).random((size, 2))
    pieces = {bytes([i]): i for i in range(256)} | {p: i + 256 for i, p in enumerate(read_pieces(vocabulary_file("piece_bpe_32k.model"))[0]) if len(p) > 1}

    def summed(word):
        if not word:
            return np.ones(2)
        return sum(chances[pieces[word[:n]]] * summed(word[n:]) for n in range(1, len(word) + 1) if word[:n] in pieces)

    words = ["hello", "a", "the", "über", "日本"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    found = word_scores(data, np.cumsum([0, *(len(w.encode()) for w in words)]), table, chances)
    assert found == pytest.approx(np.log([summed(b" " + w.encode()) for w in words]))


def test_languages_without_spaces_are_learned(spark):
    rng = np.random.default_rng(6)
    signs = {"xa": "日本語文字", "xb": "한국어글자"}
    lang = ["xa", "xb"] * 20
    texts = ["".join(rng.choice(list(signs[x]), 200)) for x in lang]
    found = predict_languages(documents(spark, texts, [x if i < 30 else None for i, x in enumerate(lang)]), F.lit(True)).collect()
    assert all(r.lang_pred == lang[r.doc_id] for r in found)


def test_texts_stay_if_no_language_is_known(spark):
    docs = documents(spark, ODD, [None] * len(ODD))
    assert {r.doc_id for r in keep_known_languages(docs).collect()} == {3, 4, 6, 7, 8}


def test_every_removed_passage_still_stands_whole(spark):
    x, y, z = (prose(i, 20) for i in (1, 2, 3))
    rng = np.random.default_rng(4)
    pool = [prose(100 + i, 10) for i in range(12)]
    mixed = []
    for _ in range(60):
        at = rng.integers(0, 10)
        mixed.append("\n".join(pool[at:at + rng.integers(1, 6)] + pool[rng.integers(0, 12):][:2]))
    for texts in ([f"{x}\n{y}", f"{x}\n{y}\n{z}", f"{y}\n{z}"], mixed):
        left = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, texts)).collect()}
        standing = {tuple(own[i:i + 2]) for own in (t.split("\n") for t in left.values()) for i in range(len(own) - 1)}
        for i, text in enumerate(texts):
            lines, kept = text.split("\n"), left[i].split("\n")
            for n, line in enumerate(lines):
                # What went was part of a passage that stands elsewhere.
                assert line in kept or {tuple(lines[n:n + 2]), tuple(lines[max(n - 1, 0):n + 1])} & standing


def test_own_columns_stay_and_blank_rests_go(spark):
    passage = f"{prose(1, 20)}\n{prose(2, 20)}"
    docs = documents(spark, [passage, f"{passage}\n\n\t", f"{passage}\nrest"])
    kept = drop_repeated_passages(docs)
    assert kept.columns == docs.columns and {r.doc_id: (r.text, r.lines_removed) for r in kept.collect()} == {0: (passage, 4), 2: ("rest", 4)}


def plain_tree_scores(train, tokens, longest, least):
    """The score of each of ``tokens`` under a tree kept in dictionaries."""
    count = Counter(tuple(t[i:i + n]) for t in train for n in range(1, longest + 2) for i in range(len(t) - n + 1))
    size, kinds = sum(n for s, n in count.items() if len(s) == 1), sum(len(s) == 1 for s in count)
    followers, kept = {}, {}
    for s, n in count.items():
        if len(s) > 1 and n >= least:
            followers.setdefault(s[:-1], {})[s[-1]] = n

    def chance(context, word):
        if not context:
            return count.get((word,), kinds) / (size + kinds)
        if context not in kept:
            return chance(context[1:], word)
        unit, rest = kept[context]
        return followers[context].get(word, 0) * unit + rest * chance(context[1:], word)

    for context in sorted(followers, key=len):
        own, total = followers[context], count[context]
        seen, n = sum(own.values()), len(own)
        unit, rest = 1 / (total + n), (total - seen + n) / (total + n)
        bits = (total - seen) * math.log2(rest)
        for word, times in own.items():
            q = chance(context[1:], word)
            bits += times * math.log2((times * unit + rest * q) / q)
        if bits > n * math.log2(size) / 2:
            kept[context] = unit, rest
    assert {len(c) for c in kept} == set(range(1, longest + 1))
    return [sum(math.log10(chance(tuple(t[max(0, i - longest):i]), word)) for i, word in enumerate(t)) for t in tokens]


@pytest.mark.parametrize(("longest", "least"), [(2, 8), (1, 3)])
def test_scores_equal_a_plain_tree(spark, longest, least):
    rng = np.random.default_rng(8)
    said = [prose(i, 5) for i in range(12)]
    texts = [*ODD[:7], *(" ".join(rng.choice(said, 20)) + f" only{i}" for i in range(40))]
    rows = {r.doc_id: r.score for r in score_texts(documents(spark, texts), F.col("doc_id") % 7 != 2, longest, least, common=0.01).collect()}
    tokens = [words(t) + ["\n"] for t in texts]
    want = plain_tree_scores([t for i, t in enumerate(tokens) if i % 7 != 2], tokens, longest, least)
    assert [rows[i] for i in range(len(texts))] == pytest.approx(want)


def test_sequence_counts_travel_packed_and_add_up():
    texts, bits, least = [prose(i, 300) for i in range(20)], 4, 3
    tokens = [words(t) + ["\n"] for t in texts]
    every = SimpleNamespace(value=np.full(1 << (FILTER - 3), 255, np.uint8))
    for length in (2, 3):
        # Two tasks with half of the texts each.
        sent = [b for half in (texts[:10], texts[10:]) for b in _count_sequences(length, every, bits)(iter([pa.record_batch({"text": half})]))]
        assert len(sent) == 2 and all(b.num_rows <= 1 << bits for b in sent)
        rows = pa.Table.from_batches(sent)
        found = [n for part in range(1 << bits) for n in _add_counts(least)(rows.filter(pc.equal(rows["part"], part)))["n"].to_pylist()]
        count = Counter(tuple(t[i:i + length]) for t in tokens for i in range(len(t) - length + 1))
        assert sorted(found) == sorted(n for n in count.values() if n >= least) and found


def test_scoring_leaves_no_shuffle_files_behind(spark):
    def shuffled():
        files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if re.search(r"/shuffle_\d+_\d+_\d+\.data$", f)}

    before, setting = shuffled(), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    kept = spark.conf.get(setting)
    found = score_texts(documents(spark, [prose(i, 50) for i in range(20)]), F.lit(True))
    assert spark.conf.get(setting) == kept
    # Spark deletes them in the background.
    end = time.time() + 20
    while shuffled() - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffled() - before
    assert found.count() == 20
