"""Toxicity scores by the nearest labelled examples.

Training texts and texts to score become TF-IDF vectors over word stems (the first 4, 5 or 6 bytes of a word, or the
whole word) that occur far more often in toxic examples than in others. An inverted index holds the
examples in blocks, with the greatest weight of every stem in each block. These bound the cosine a
block can reach, so blocks are visited from the best bound down, until no other one can hold a
nearer example. The result is the same as comparing with every example. The nearest ones vote by their similarity
and by how far the text's most trusted stem is trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.components import settled
from wayfarer.llm.text import NOT_LETTERS, HashIndex, runs, split_words

#: Training examples of each label, and stems that the vectors have at most (the most telling ones).
EXAMPLES, STEMS = 5000, 8000
#: A stem occurs in this many times as large a share of toxic examples as of others, and its G statistic is at least
#: this. One that tells of this many toxic examples that no stronger stem tells of is trusted in full.
LIFT, EVIDENCE, NEW = 9.0, 15.0, 3
NEIGHBOURS, BLOCK = 15, 64
#: Weight of the overall share of toxic texts in a vote.
PRIOR = 0.5
THRESHOLD = 0.3


def _stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct stem of each text."""
    words = split_words(pc.utf8_lower(texts), lower=False, gaps=NOT_LETTERS)
    size, row = words.end - words.start, words.row
    keys, rows = [words.hash], [row]
    for n in (4, 5, 6):
        long = size > n
        keys.append(words.spans(words.start[long], words.start[long] + n))
        rows.append(row[long])
    keys, rows = np.concatenate(keys), np.concatenate(rows)
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])]))
    return rows[first], keys[first], np.diff(np.append(first, len(keys)))


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other examples of a task each stem occurs."""
    for batch in batches:
        for run in runs(batch.column(0)):
            row, keys, _ = _stems(batch.column(0)[run])
            toxic = batch.column(1)[run].to_numpy()[row] == 1
            keys, which = np.unique(keys, return_inverse=True)
            yield pa.record_batch({"stem": keys.view(np.int64), "toxic": np.bincount(which, toxic, len(keys)).astype(np.int64),
                                   "other": np.bincount(which, ~toxic, len(keys)).astype(np.int64)})


class Index(NamedTuple):
    """Examples with their weights by stem (postings), and the greatest weight of each stem in each block."""

    stems: HashIndex
    idf: np.ndarray
    trust: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    start: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    most: np.ndarray
    usual: float
    plain: float


def weights(count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of a text's stems, scaled to length 1."""
    own = (1 + np.log(count)) * idf
    return own / np.sqrt((own * own).sum())


def nearest(index: Index, stems: np.ndarray, own: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """Exactly the k examples with the greatest cosine to a vector, and the cosines; ties go to smaller ids."""
    bound = own @ index.most[stems]
    order = np.argsort(-bound, kind="stable")
    scores, examples = np.zeros(0), np.zeros(0, np.int64)
    step = 4
    for at in range(0, len(order), step):
        if bound[order[at]] <= 0 or (len(scores) >= k and bound[order[at]] < scores[k - 1] - 1e-12):
            break
        total = np.zeros((step, BLOCK))
        for slot, block in enumerate(order[at:at + step]):
            for stem, weight in zip(stems, own):
                lo, hi = index.start[stem, block], index.start[stem, block + 1]
                total[slot, index.example[lo:hi] % BLOCK] += weight * index.weight[lo:hi]
        slot, place = np.nonzero(total)
        scores = np.concatenate([scores, total[slot, place]])
        examples = np.concatenate([examples, order[at + slot] * BLOCK + place])
        best = np.lexsort((index.ids[examples], -scores.round(12)))[:k]
        scores, examples = scores[best], examples[best]
    return examples, scores


def _independent_stems(rows: pd.DataFrame) -> list[int]:
    """Stems that tell of toxic examples which no stronger one tells of, by ``doc_id, toxic, stem`` (0: the strongest)."""
    document, which = np.unique(rows["doc_id"], return_inverse=True)
    told, kept = np.zeros(len(document), bool), []
    toxic = rows["toxic"].to_numpy() == 1
    for stem, at in sorted(rows.groupby("stem").indices.items()):
        new = at[~told[which[at]]]
        if toxic[new].sum() >= max(NEW, LIFT * (~toxic[new]).sum()):
            kept.append(stem)
            told[which[at]] = True
    return kept


def fit_index(docs: DataFrame, labels: DataFrame, learn: Column, examples: int = EXAMPLES, stems: int = STEMS) -> Index:
    """The index of up to ``examples`` labelled texts of each label among those that ``learn`` marks."""
    marked = labels.where(learn & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    number = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = marked.withColumn("_n", number).where(F.col("_n") <= examples).drop("_n")
    texts = settled(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", F.col("doc_id").cast("long").alias("doc_id")))
    size = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    known = {r["toxic"]: r["n"] for r in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, other = size.get(1, 0), size.get(0, 0)

    counts = texts.mapInArrow(_count_stems, "stem long, toxic long, other long").groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    a, b = F.col("a"), F.col("b")
    part = lambda n, whole: F.when(n > 0, n * F.log(n * F.lit(float(toxic + other)) / ((a + b) * F.lit(float(whole or 1))))).otherwise(0.0)
    gain = 2 * (part(a, toxic) + part(b, other))
    telling = counts.where(((a + 0.0) / max(toxic, 1) > LIFT * (b + 0.5) / max(other, 1)) & (gain >= EVIDENCE))
    telling = telling.withColumn("gain", gain).orderBy(F.desc("gain"), "stem").limit(stems).toPandas()
    found = HashIndex(telling["stem"].to_numpy(np.int64).view(np.uint64))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(0)):
                row, keys, count = _stems(batch.column(0)[run])
                at = found.find(keys)
                hit = at >= 0
                yield pa.record_batch({"doc_id": batch.column(2)[run].to_numpy()[row[hit]], "toxic": batch.column(1)[run].to_numpy()[row[hit]].astype(np.int64),
                                       "stem": at[hit].astype(np.int64), "n": count[hit]})

    rows = texts.mapInArrow(vectors, "doc_id long, toxic long, stem long, n long").toPandas()
    # Other stems may be insults that stand beside stronger ones, or words that merely stand in the same texts, such as
    # those of copied toxic texts. The latter have far less evidence than the strongest stem, and so little weight.
    trust = (telling["gain"] / telling["gain"].max()).to_numpy(float) ** 2
    trust[_independent_stems(rows)] = 1.0
    share = {label: known.get(label, 0) / max(n, 1) for label, n in ((0, other), (1, toxic))}
    rows = rows.sort_values(["doc_id", "stem"])
    idf = np.log(1 + (toxic + other) / np.maximum(telling["a"] + telling["b"], 1)).to_numpy(float) * trust
    own = (1 + np.log(rows["n"])) * idf[rows["stem"]]
    rows["weight"] = own / np.sqrt((own ** 2).groupby(rows["doc_id"]).transform("sum"))
    # Examples with the same leading stem stand together, which makes the bounds of the blocks tight.
    lead = rows.sort_values(["weight", "stem"], ascending=[False, True]).drop_duplicates("doc_id").sort_values(["stem", "weight", "doc_id"], ascending=[True, False, True])
    rows["example"] = pd.Series(np.arange(len(lead)), lead["doc_id"]).reindex(rows["doc_id"]).to_numpy()
    rows = rows.sort_values(["stem", "example"])
    blocks = -(-len(lead) // BLOCK)
    key = rows["stem"] * (blocks + 1) + rows["example"] // BLOCK
    start = np.searchsorted(key, np.arange(len(telling))[:, None] * (blocks + 1) + np.arange(blocks + 1))
    most = np.zeros((len(telling), blocks))
    np.maximum.at(most, (rows["stem"].to_numpy(), rows["example"].to_numpy() // BLOCK), rows["weight"].to_numpy())
    votes = np.array([share[0], share[1]])[lead["toxic"]] if len(lead) else np.zeros(0)
    seen = lead["toxic"].value_counts()
    bare = [(n - seen.get(label, 0)) * share[label] for label, n in ((0, other), (1, toxic))]
    usual = known.get(1, 0) / max(sum(known.values()), 1)
    return Index(found, idf, trust, lead["doc_id"].to_numpy(np.int64), lead["toxic"].to_numpy(float), votes, start, rows["example"].to_numpy(), rows["weight"].to_numpy(), most,
                 usual, bare[1] / sum(bare) if sum(bare) else usual)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, examples: int = EXAMPLES, threshold: float = THRESHOLD) -> DataFrame:
    """Score every text by its nearest labelled examples.

    ``docs`` has ``doc_id`` (distinct, not null) and ``text`` (null: empty); ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other
    values don't count). Other columns are ignored. ``learn`` is a condition on ``labels``. At most ``examples`` texts of
    each label are learned from, chosen by a hash of their ids; votes are weighted to make up for that.

    Returns ``doc_id, score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``evidence``, the ids of the nearest examples. A text without
    a telling stem has no evidence and gets the share of toxic ones among such examples; without any labels, all scores are 0.
    """
    index = docs.sparkSession.sparkContext.broadcast(fit_index(docs, labels, F.coalesce(learn, F.lit(False)), examples))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ix: Index = index.value
        for batch in batches:
            for run in runs(batch.column(1)):
                texts = batch.column(1)[run]
                row, keys, count = _stems(texts)
                at = ix.stems.find(keys)
                row, stems, count = row[at >= 0], at[at >= 0], count[at >= 0]
                scores, evidence = np.full(len(texts), ix.plain), [[] for _ in range(len(texts))]
                bounds = np.searchsorted(row, np.arange(len(texts) + 1))
                for i in np.unique(row):
                    own = stems[bounds[i]:bounds[i + 1]]
                    near, cosine = nearest(ix, own, weights(count[bounds[i]:bounds[i + 1]], ix.idf[own]))
                    vote = cosine * ix.votes[near] * ix.trust[own].max()
                    scores[i] = (vote @ ix.toxic[near] + PRIOR * ix.usual) / (vote.sum() + PRIOR)
                    evidence[i] = ix.ids[near].tolist()
                yield pa.record_batch({"doc_id": batch.column(0)[run], "score": scores, "predicted": (scores >= threshold).astype(np.int32),
                                       "evidence": pa.array(evidence, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double, predicted int, evidence array<long>")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their labels learned from."""
    kept = score_toxicity(docs, labels, F.lit(True), threshold=threshold).where("predicted = 0").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
