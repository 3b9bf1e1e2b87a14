"""Split keys, key ranges, sorted layouts and catalog cell tables."""

import random

import pytest
from pyspark.sql import functions as F

from wayfarer.operators import catalog, layout
from wayfarer.plans import cell_jobs
from wayfarer.sources.tables import SCHEMAS


def keys_df(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "row_key string")


def test_assign_ranges_golden(spark):
    splits = spark.createDataFrame([(1, "g"), (2, "p")], "split_no int, split_key string")
    got = {r.row_key: r.range_no for r in layout.assign_ranges(keys_df(spark, ["a", "g", "p", "z"]), splits).collect()}
    assert got == {"a": 0, "g": 1, "p": 2, "z": 2}


@pytest.mark.parametrize("few", [20_000, 5])
def test_compute_splits_matches_sorted_positions(spark, few):
    random.seed(7)
    keys = [f"k{random.randint(0, 5000):05d}" for _ in range(3000)] + ["Z", "a", "é", "ÿ", None]
    got = [r.split_key for r in layout.compute_splits(keys_df(spark, keys), 8, few=few).orderBy("split_no").collect()]
    keys.remove(None)
    distinct = sorted(set(keys), key=lambda k: k.encode())
    want = sorted({distinct[(i * len(distinct)) // 8] for i in range(1, 8)}, key=lambda k: k.encode())
    assert got == want


def test_compute_splits_of_few_keys(spark):
    assert layout.compute_splits(keys_df(spark, ["a"]).where("false"), 8).collect() == []
    assert layout.compute_splits(keys_df(spark, ["a", "b"]), 1).collect() == []
    assert [tuple(r) for r in layout.compute_splits(keys_df(spark, ["b", "a", "b"]), 8).orderBy("split_no").collect()] == [(1, "a"), (2, "b")]


def test_approx_split_keys_balance(spark):
    keys = [f"user{i:06d}" for i in range(20000)]
    splits = [r.split_key for r in layout.approx_split_keys(keys_df(spark, keys), 8, sample_per_range=200)
              .orderBy("split_no").collect()]
    assert splits == sorted(splits) and len(set(splits)) == len(splits) <= 7
    bounds = [0] + [keys.index(s) for s in splits] + [len(keys)]
    sizes = [b - a for a, b in zip(bounds, bounds[1:])]
    assert all(0.5 * len(keys) / 8 <= s <= 1.5 * len(keys) / 8 for s in sizes)


def test_sort_cells_positions(spark):
    cells = spark.createDataFrame([("b", "basic", "q", 1, "v"), ("a", "basic", "q", 1, "v"), ("a", "basic", "q", 2, "v"),
                                   ("a", "extra", "q", 5, "v"), ("A", "extra", "q", 1, "v")], SCHEMAS["profile_cells"])
    got = [(r.row_key, r.family, r.ts) for r in layout.sort_cells(cells).orderBy("pos").collect()]
    assert got == [("a", "basic", 2), ("a", "basic", 1), ("b", "basic", 1), ("A", "extra", 1), ("a", "extra", 5)]
    assert [r.pos for r in layout.sort_cells(cells).orderBy("pos").collect()] == [1, 2, 3, 4, 5]


def test_bulk_load_writes_sorted_range_files(spark, tmp_path):
    cells = spark.createDataFrame([(f"k{i:03d}", "basic", "q", 1, "v") for i in range(50)], SCHEMAS["profile_cells"])
    muts = spark.createDataFrame([(1, 1, "put", "k001", "archive", "q", 2, "x"), (2, 1, "put", "k002", "extra", "q", 2, "y")],
                                 SCHEMAS["cell_mutations"])
    out = cell_jobs.bulk_load(spark, cells, muts, str(tmp_path / "bulk"), ranges=4)
    assert out.count() == 51 and out.where("family = 'archive'").count() == 0
    files = spark.read.parquet(str(tmp_path / "bulk")).select("family", "range_no", "row_key").withColumn(
        "f", F.input_file_name())
    per_file = files.groupBy("f").agg(F.countDistinct("range_no").alias("ranges"), F.countDistinct("family").alias("fams"))
    assert per_file.where("ranges > 1 or fams > 1").count() == 0


def database(spark, name):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def test_check_truncate_drop(spark):
    db = database(spark, "catalog_test")
    name = f"{db}.profile"
    catalog.drop_table(spark, name)
    catalog.create_cell_table(spark, name, ["basic", "extra"], 3, ["g", "p"])
    catalog.write_cells(spark.createDataFrame([("r1", "basic", "q", 1, "v")], SCHEMAS["profile_cells"]), name)
    assert catalog.check_table(spark, name, ["basic"]) is True
    assert catalog.check_table(spark, f"{db}.absent", ["basic"]) is False
    with pytest.raises(ValueError, match="archive"):
        catalog.check_table(spark, name, ["archive"])
    catalog.truncate_table(spark, name, preserve_splits=True)
    assert spark.table(name).count() == 0
    assert catalog.table_split_keys(spark, name) == ["g", "p"] and catalog.table_max_versions(spark, name) == 3
    catalog.truncate_table(spark, name, preserve_splits=False)
    assert catalog.table_split_keys(spark, name) == [] and catalog.declared_families(spark, name) == ["basic", "extra"]
    catalog.truncate_table(spark, f"{db}.absent")
    assert [catalog.drop_table(spark, name), catalog.drop_table(spark, name)] == [True, False]


def test_snapshot_of_a_cell_table_keeps_its_settings(spark):
    name = f"{database(spark, 'catalog_test3')}.profile"
    catalog.drop_table(spark, name)
    catalog.create_cell_table(spark, name, ["basic", "extra"], 3, ["g", "p"])
    catalog.write_cells(spark.createDataFrame([("r1", "basic", "q", 1, "v")], SCHEMAS["profile_cells"]), name)
    snap = catalog.snapshot_table(spark, name)
    assert catalog.check_table(spark, snap, ["basic", "extra"]) and spark.table(snap).columns == spark.table(name).columns
    assert catalog.table_split_keys(spark, snap) == ["g", "p"] and catalog.table_max_versions(spark, snap) == 3


def test_loading_searches_again_changes_nothing(spark, tmp_path):
    searches = spark.createDataFrame([(i % 40, f"u{i % 7}", "SHA", None, "", "Y") for i in range(60)], "seq long, userid string, dep string, arr string, pdate string, searchcabincode string")
    searches = searches.selectExpr("*", "date'2026-03-31' AS dt", "timestamp_micros(1774915200123456) AS search_ts")
    first = cell_jobs.load_live_searches(spark, searches, str(tmp_path / "first"), ranges=3)
    again = cell_jobs.load_live_searches(spark, searches, str(tmp_path / "again"), first, ranges=3)
    rows = sorted(first.collect())
    assert len(rows) == 160 and rows == sorted(again.collect())
    assert [tuple(r) for r in rows if r.row_key == "u0_0331_0"] == [
        ("u0_0331_0", "basic", q, 1774915200123, v) for q, v in (("date", ""), ("dep", "SHA"), ("searchCabinCode", "Y"), ("userid", "u0"))]


def test_replace_and_snapshot(spark):
    db = database(spark, "catalog_test2")
    name = f"{db}.t"
    catalog.replace_table(spark.createDataFrame([(1,), (2,)], "x int"), name)
    assert sorted(r.x for r in catalog.replace_table(spark.createDataFrame([(3,)], "x int"), name).collect()) == [3]
    snap = catalog.snapshot_table(spark, name)
    assert snap.startswith(f"{name}_") and len(snap) == len(name) + 15
    catalog.replace_table(spark.createDataFrame([(4,)], "x int"), name)
    assert [r.x for r in spark.table(snap).collect()] == [3]
