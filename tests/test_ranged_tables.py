"""Range tables: reads open the ranges they need, changes rewrite the ranges they touch."""

import re

import pytest
from pyspark.sql import functions as F

from wayfarer.operators import ranged_tables as rt


def files_of(df):
    return {re.sub(".*/rows/", "", f) for f in df.inputFiles()}


def table(spark, path, n=1000):
    rows = spark.range(n).select(F.format_string("k%05d", "id").alias("key"), F.col("id").alias("value"))
    return rt.create_table(rows, path, "key", ranges=8)


def test_a_small_change_rewrites_one_range(spark, tmp_path):
    path = str(tmp_path / "t")
    before = files_of(table(spark, path))
    keys = spark.createDataFrame([("k00500",)], "key string")
    after = rt.change_table(spark, path, keys, lambda rows: rows.withColumn("value", F.when(F.col("key") == "k00500", -1).otherwise(F.col("value"))), note="x")
    new = files_of(after)
    assert len({f.split("/")[1] for f in new - before}) == 1 and len({f.split("/")[1] for f in before & new}) == 7
    assert {r.key: r.value for r in after.collect()} == {f"k{i:05d}": -1 if i == 500 else i for i in range(1000)}
    version = rt.current_version(spark, path)
    assert (version.number, version.note) == (2, "x")


def test_reads_open_only_their_ranges(spark, tmp_path):
    path = str(tmp_path / "t")
    whole = files_of(table(spark, path))
    some = rt.read_table(spark, path, "k00100", "k00130")
    assert sorted(r.value for r in some.collect()) == list(range(100, 130)) and len(files_of(some)) < len(whole) / 2
    one = rt.read_keys(spark, path, spark.createDataFrame([("k00990",), ("k00990",), ("none",), (None,)], "key string"))
    assert [r.value for r in one.collect()] == [990] and len(files_of(one)) < len(whole) / 2


def test_ranges_may_become_empty_and_full_again(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = table(spark, path, 100)
    keys = rows.select("key")
    assert rt.change_table(spark, path, keys, lambda r: r.where("false")).collect() == []
    assert rt.change_table(spark, path, keys.limit(0), lambda r: r).collect() == []
    again = rt.change_table(spark, path, spark.createDataFrame([("k1",)], "key string"), lambda r: r.unionByName(spark.createDataFrame([("k1", 5)], "key string, value long")))
    assert [tuple(r) for r in again.collect()] == [("k1", 5)]


def test_keys_of_other_ranges_are_refused_and_leave_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "t")
    table(spark, path, 100)
    with pytest.raises(ValueError, match="other ranges"):
        rt.change_table(spark, path, spark.createDataFrame([("k00001",)], "key string"), lambda r: r.withColumn("key", F.lit("k00099")))
    assert rt.current_version(spark, path).number == 1 and rt.read_table(spark, path).count() == 100


def test_an_empty_table_and_binary_keys(spark, tmp_path):
    empty = rt.create_table(spark.createDataFrame([], "key binary, n int"), str(tmp_path / "e"), "key")
    assert empty.collect() == [] and empty.columns == ["key", "n"]
    rows = spark.range(256).select(F.unhex(F.lpad(F.hex("id"), 2, "0")).alias("key"), "id")
    rt.create_table(rows, str(tmp_path / "b"), "key", ranges=4)
    assert sorted(r.id for r in rt.read_table(spark, str(tmp_path / "b"), b"\x70", b"\x90").collect()) == list(range(0x70, 0x90))
