"""Approximate nearest neighbours: one hierarchical navigable small-world graph per shard.

Vectors of about the same length are dealt into shards of a bounded size. Each shard's graph is built in one task and stored in flat
arrays: the vectors, and for every layer the numbers of each vector's neighbours. A search walks down
the layers to the best entry point and keeps the best vectors found on the lowest layer while it follows their
neighbours. Blocks of as many queries as a shard has vectors are searched in every shard, and the shards' results are merged.

Equal vectors are indexed once, with their smallest ids, so that thousands of copies don't clog the graph.
For the largest inner product, every vector gets one more coordinate that makes all of them equally long; the
nearest point is then the one with the largest product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.components import settled

#: Vectors of a shard, about; neighbours of a vector on each layer (twice as many on the lowest);
#: vectors kept while building and while searching; queries searched side by side.
SHARD, LINKS, BUILD, SEARCH, QUERIES = 8192, 16, 64, 96, 512
#: Vectors of one shard differ in length by less than 2 to this power, so that single precision tells them apart.
RANGE = 20


class Graph(NamedTuple):
    """Unit-length points and, for each layer from the lowest, its members and their neighbours (-1: none)."""

    points: np.ndarray
    members: list[np.ndarray]
    links: list[np.ndarray]


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled by the longest one, with a coordinate that makes each as long as that."""
    # The largest number comes first, as squares of very large ones would overflow.
    vectors = (vectors / (np.abs(vectors).max(initial=0) or 1)).astype(np.float32)
    vectors = vectors / max(np.sqrt((vectors ** 2).sum(axis=1)).max(initial=0), 1e-30)
    return np.column_stack([vectors, np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1)))]).astype(np.float32)


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for many queries side by side: the ``keep`` best points found and their products.

    In every step each query follows the neighbours of its best points not yet followed, until none is left among the best.
    """
    n, many = len(points), len(queries)
    seen = np.zeros((many, n + 1), bool)
    seen[:, n] = True
    rows = np.arange(many)[:, None]
    found = np.full((many, keep), n)
    product = np.full((many, keep), -np.inf, np.float32)
    open_ = np.zeros((many, keep), bool)
    found[:, :entry.shape[1]] = entry
    product[:, :entry.shape[1]] = np.einsum("qd,qed->qe", queries, points[np.minimum(entry, n - 1)])
    product[found == n] = -np.inf
    open_[:] = found < n
    seen[rows, found] = True
    active = np.arange(many)
    while len(active):
        # Follow the two best open points of every query.
        at = np.argsort(np.where(open_[active], -product[active], np.inf), axis=1)[:, :2]
        valid = np.take_along_axis(open_[active], at, 1)
        open_[active[:, None], at] = False
        near = links[np.where(valid, found[active[:, None], at], n)].reshape(len(active), -1)
        near = np.where(near < 0, n, near)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        near[seen[active[:, None], near]] = n
        seen[active[:, None], near] = True
        score = np.einsum("qd,qed->qe", queries[active], points[np.minimum(near, n - 1)])
        score[near == n] = -np.inf
        all_found, all_product = np.hstack([found[active], near]), np.hstack([product[active], score])
        all_open = np.hstack([open_[active], near < n])
        best = np.argpartition(-all_product, keep - 1, axis=1)[:, :keep]
        found[active] = np.take_along_axis(all_found, best, 1)
        product[active] = np.take_along_axis(all_product, best, 1)
        open_[active] = np.take_along_axis(all_open, best, 1)
        active = active[open_[active].any(axis=1)]
    order = np.argsort(-product, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(product, order, 1)


def _spread_out(points: np.ndarray, own: np.ndarray, near: np.ndarray, product: np.ndarray, most: int) -> np.ndarray:
    """Neighbours to link to: from the nearest on, those nearer to the point than to any chosen one; then the nearest others."""
    near, product = near[np.isfinite(product)], product[np.isfinite(product)]
    between = points[near] @ points[near].T
    chosen: list[int] = []
    for i in range(len(near)):
        if len(chosen) == most:
            break
        if not chosen or between[i, chosen].max() < product[i]:
            chosen.append(i)
    rest = [i for i in range(len(near)) if i not in set(chosen)]
    return near[(chosen + rest)[:most]]


def build_graph(vectors: np.ndarray, seed: int = 1, links: int = LINKS, keep: int = BUILD) -> Graph:
    """Build the layers; every point joins each next one with a chance of 1 in ``links``.

    Points join in batches that grow with the graph. The points of a batch search the graph so far and each other.
    """
    points = lifted(vectors)
    n = len(points)
    height = np.minimum((-np.log(np.random.default_rng(seed).uniform(1e-12, 1, n)) / np.log(links)).astype(int), 6)
    members, layers = [], []
    for layer in range(height.max(initial=0) + 1):
        own = np.flatnonzero(height >= layer)
        most = 2 * links if layer == 0 else links
        x = points[own]
        near = np.full((len(own) + 1, most), -1)
        done = 0
        while done < len(own):
            batch = np.arange(done, min(len(own), max(done * 5 // 4, done + 64), done + 1024))
            candidates, product = np.zeros((len(batch), 0), int), np.zeros((len(batch), 0), np.float32)
            if done:
                start = np.random.default_rng(done).integers(0, done, (len(batch), min(8, keep)))
                start.sort(axis=1)
                start[:, 1:][start[:, 1:] == start[:, :-1]] = len(own)
                candidates, product = _walk(x, near, x[batch], start, keep)
            among = x[batch] @ x[batch].T
            np.fill_diagonal(among, -np.inf)
            candidates, product = np.hstack([candidates, np.broadcast_to(batch, among.shape)]), np.hstack([product, among])
            best = np.argsort(-product, axis=1, kind="stable")[:, :keep]
            candidates, product = np.take_along_axis(candidates, best, 1), np.take_along_axis(product, best, 1)
            back: dict[int, list[int]] = {}
            for i, c, p in zip(batch, candidates, product):
                chosen = _spread_out(x, x[i], c, p, most // 2)
                near[i, :len(chosen)] = chosen
                for j in chosen.tolist():
                    back.setdefault(j, []).append(i)
            for j, new in back.items():
                both = np.unique(np.concatenate([near[j][near[j] >= 0], new]))
                if len(both) > most:
                    product_j = x[both] @ x[j]
                    order = np.argsort(-product_j, kind="stable")
                    both = _spread_out(x, x[j], both[order], product_j[order], most)
                near[j] = -1
                near[j, :len(both)] = both
            done = batch[-1] + 1
        members.append(own)
        layers.append(near)
    return Graph(points, members, layers)


def search_graph(graph: Graph, queries: np.ndarray, keep: int = SEARCH) -> np.ndarray:
    """Numbers of the points found for each query, best first; the number of points stands for none."""
    n = len(graph.points)
    queries = queries / np.abs(queries).max(axis=1, keepdims=True)
    length = np.sqrt((queries ** 2).sum(axis=1, keepdims=True))
    # A query has 0 in the added coordinate, so products keep the order of the original ones.
    queries = np.column_stack([queries / length, np.zeros(len(queries))]).astype(np.float32)
    entry = None
    for own, near in zip(graph.members[::-1], graph.links[::-1]):
        width = keep if near is graph.links[0] else 8
        if entry is None:
            start = np.zeros((len(queries), 1), int)
        else:
            start = np.where(entry < n, np.searchsorted(own, np.minimum(entry, n - 1)), len(own))
        found, _ = _walk(graph.points[own], near, queries, start[:, :width], width)
        entry = np.where(found < len(own), own[np.minimum(found, len(own) - 1)], n)
    return entry


def _pack(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def _dealt(distinct: DataFrame, size: int) -> tuple[DataFrame, int]:
    """The vectors with the number of their shard, and how many shards there are."""
    largest = F.array_max(F.transform("embedding", F.abs))
    ranged = distinct.withColumn("range", F.floor((F.log2(largest) + RANGE / 2) / RANGE))
    # Doubles span about a hundred ranges.
    shards = {r["range"]: -(-r["count"] // size) for r in ranged.groupBy("range").count().collect()}
    number, before = F.lit(0), 0
    for span, own in sorted(shards.items()):
        number = F.when(F.col("range") == span, before + F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(own))).otherwise(number)
        before += own
    return ranged.select(number.cast("int").alias("shard"), "ids", "embedding"), before


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, shard: int = SHARD, keep: int = SEARCH) -> DataFrame:
    """The vectors with the largest inner product with each query.

    Both tables have ``vec_id`` (distinct, not null) and ``embedding`` (array of numbers, all of one length); other columns are ignored.
    A query doesn't find the vector with its own id. Vectors that are null, empty or zero, or hold a null or a number that isn't finite,
    take no part, as queries or candidates. Every vector is indexed.

    Returns ``query_id, rank`` (from 1), ``vec_id, score`` (inner product of the original vectors in double precision). Ties go to
    smaller ids.
    """
    usable = F.col("embedding").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("embedding")).where(usable)
    # Of equal vectors, the k + 1 smallest ids can be results (one may be the query itself).
    order = Window.partitionBy("embedding").orderBy("vec_id")
    few = clean(vectors).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
    distinct = settled(few.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    dealt, shards = _dealt(distinct, shard)

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("ids", key=lambda s: s.str[0])
        values = np.stack(frame["embedding"].to_numpy())
        graph = build_graph(values)
        sizes = frame["ids"].str.len().to_numpy()
        return pd.DataFrame({"shard": frame["shard"].iloc[:1], "size": len(values), "vectors": _pack(values), "ids": _pack(np.concatenate(frame["ids"].to_numpy()).astype(np.int64)), "sizes": _pack(sizes),
                             "members": [[_pack(m.astype(np.int32)) for m in graph.members]], "links": [[_pack(x.astype(np.int32)) for x in graph.links]]})

    graphs = settled(dealt.groupBy("shard").applyInPandas(
        build, "shard int, size int, vectors binary, ids binary, sizes binary, members array<binary>, links array<binary>"))
    asked = clean(queries)
    blocks = max(1, -(-asked.count() // shard))
    grouped = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    tasks = grouped.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(shards, 1) - 1)))).join(graphs, "shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 1) for whole in batches for i in range(whole.num_rows)):
            row = batch.drop_columns(["queries"]).to_pylist()[0]
            values = np.frombuffer(row["vectors"]).reshape(row["size"], -1)
            members = [np.frombuffer(m, np.int32) for m in row["members"]]
            links = [np.frombuffer(x, np.int32).reshape(len(m) + 1, -1) for x, m in zip(row["links"], members)]
            ids, bounds = np.frombuffer(row["ids"], np.int64), np.concatenate([[0], np.cumsum(np.frombuffer(row["sizes"], np.int64))])
            graph = Graph(lifted(values), members, links)
            query_ids, points = batch.column("queries").flatten().flatten()
            query_ids, points = query_ids.to_numpy(), points.flatten().to_numpy().reshape(len(query_ids), -1)
            for at in range(0, len(query_ids), QUERIES):
                out = []
                found = search_graph(graph, points[at:at + QUERIES], max(keep, 2 * k))
                for query, point, near in zip(query_ids[at:at + QUERIES], points[at:at + QUERIES], found):
                    near = near[near < len(values)]
                    product = (values[near] * point).sum(axis=1)
                    size = bounds[near + 1] - bounds[near]
                    own = np.concatenate([ids[bounds[i]:bounds[i + 1]] for i in near])
                    scores = np.repeat(product, size)
                    scores, own = scores[own != query], own[own != query]
                    best = np.lexsort((own, -scores))[:k]
                    out.append((np.full(len(best), query), own[best], scores[best]))
                yield pa.record_batch([np.concatenate(c) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    found = tasks.repartition("block", "shard").select("queries", "size", "vectors", "ids", "sizes", "members", "links").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
