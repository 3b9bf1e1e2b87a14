"""Nearest vectors against all products, and revisits against cases worked out by hand."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from wayfarer.llm.neighbours import nearest_vectors
from wayfarer.llm.revisits import canonical_url, resolve_revisits


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 8)).round(3)
    points[100:200] = points[100]
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] + [1.0] * 7), (904, [None] + [1.0] * 7), (905, [float("inf")] * 8)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, ids int, shard int")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10, shard=200).collect()
    hits = 0
    for query in range(0, 600, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        product = (points * points[query]).sum(axis=1)
        product[query] = -np.inf
        want = np.lexsort((np.arange(600), -product))[:10].tolist()
        assert [r for r, _, _ in own] == list(range(1, 11)) and all(score == product[i] for _, i, score in own)
        hits += len(set(want) & {i for _, i, _ in own})
    assert hits >= 0.95 * 300 and len(found) == 300
    assert nearest_vectors(table.where("false"), table.where("false")).collect() == []


def test_vectors_of_very_different_lengths(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(400, 6)) * np.where(np.arange(400) < 10, 1e39, 1.0)[:, None]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), k=20, shard=100).collect()
    hits = 0
    for query in range(0, 400, 20):
        product = (points * points[query]).sum(axis=1)
        product[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(400), -product))[:20].tolist()) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.95 * 400


def test_canonical_urls(spark):
    pairs = {"HTTP://User@Example.COM:80#top": "http://example.com/", "https://a.b.:443/X?y=1#z": "https://a.b/X?y=1",
             "https://a.b:8443/": "https://a.b:8443/", " not an address ": "not an address", None: None}
    rows = spark.createDataFrame([(k,) for k in pairs], "url string").select("url", canonical_url(F.col("url")).alias("c"))
    assert {r.url: r.c for r in rows.collect()} == pairs


def test_revisits(spark):
    day = lambda n, hour=0: dt.datetime(2026, 1, n, hour)
    first = {"ETag": '"1"', "Content-Length": "9", "Date": "a", "date": "b"}
    rows = [
        (1, "response", "http://a.b/", day(1), first), (2, "response", "http://a.b/", day(5), {"etag": '"2"'}),
        (3, "revisit", "HTTP://A.B", day(3), {"etag": 'W/"1"', "content-length": "0", "Date": "c"}),
        (4, "revisit", "http://a.b/#x", day(5, 1), {"ETag": '"1"'}), (5, "revisit", "http://a.b/", day(1), {"ETag": '"1"'}),
        (6, "revisit", "http://a.b/", day(9), None), (7, "revisit", None, day(9), {}), (8, "revisit", "http://a.b/", None, {}), (9, "request", None, None, None),
    ]
    table = spark.createDataFrame([(*r, 0) for r in rows], "record_id long, kind string, url string, captured timestamp, headers map<string,string>, period int")
    found = {r.record_id: (r.response_id, r.status, r.headers) for r in resolve_revisits(table).collect()}
    assert found == {
        3: (1, "resolved", {"etag": 'W/"1"', "content-length": "9", "date": "c"}), 4: (2, "changed", {"etag": '"1"'}), 5: (None, "missing", {"etag": '"1"'}),
        6: (2, "unverified", {"etag": '"2"'}), 7: (None, "missing", {}), 8: (None, "missing", {})}
    assert resolve_revisits(table.where("false")).collect() == []
