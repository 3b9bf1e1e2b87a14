"""Publishing profiles twice, and merging best routes into the stored ones."""

import datetime as dt
import struct

from wayfarer.plans import publish
from wayfarer.sources.tables import SCHEMAS

DAY = dt.date(2026, 3, 31)


def searches(spark, users):
    rows = [(i, "NULL", user, "SHA", "PEK", "Y", "2026-04-05", dt.date(2026, 3, 30), 1, dt.datetime(2026, 3, 30, 10)) for i, user in enumerate(users)]
    names = "seq searchid userid dep arr searchcabincode pdate dt usecache search_ts".split()
    return spark.createDataFrame([dict(zip(names, r)) for r in rows], SCHEMAS["flight_searches"])


def test_rerun_and_users_without_new_routes(spark, tmp_path):
    cells = spark.createDataFrame([("old", "basic", "dep", 5, "CAN")], SCHEMAS["profile_cells"])
    out = str(tmp_path / "out")
    first = publish.train_publish_profiles(spark, searches(spark, ["u1"]), cells, DAY, 10, "publish_test", out).collect()
    tables = [sorted(map(str, publish.published(spark, out, name).collect())) for name in ("profile_cells", "best_route_cells")]
    again = publish.train_publish_profiles(spark, searches(spark, ["u1"]), publish.published(spark, out, "profile_cells"), DAY, 10, "publish_test", out)
    assert again.collect() == first
    assert tables == [sorted(map(str, publish.published(spark, out, name).collect())) for name in ("profile_cells", "best_route_cells")]
    profile = {(r.row_key, r.qualifier): (r.ts, r.value) for r in publish.published(spark, out, "profile_cells").collect()}
    assert profile["old", "dep"] == (5, "CAN") and profile["u1", "dep"] == (10, "SHA")
    publish.train_publish_profiles(spark, searches(spark, ["u2"]), cells, DAY, 11, "publish_test", out)
    best = {(r.row_key, r.qualifier): r.value for r in publish.published(spark, out, "best_route_cells").collect()}
    assert {key for key, _ in best} == {"u1", "u2"}
    assert struct.unpack(">d", best["u2", "rate"])[0] == first[0].rate
    spark.sql("DROP TABLE publish_test")


def test_best_routes_start_from_the_last_run(spark, tmp_path):
    cells = spark.createDataFrame([("old", "basic", "dep", 5, "CAN"), ("old", "basic", "rate", 5, "0.25")], SCHEMAS["profile_cells"])
    first = publish.run_best_routes(spark, searches(spark, ["u1"]), cells, DAY, 10, str(tmp_path / "1")).collect()
    last = spark.read.parquet(str(tmp_path / "1"))
    then = publish.run_best_routes(spark, searches(spark, ["u2"]), last, DAY, 11, str(tmp_path / "2")).collect()
    kept = {r.userid: tuple(r)[1:6] for r in then if not r.updated}
    assert kept == {r.userid: tuple(r)[1:6] for r in first} and kept["old"] == ("CAN", None, None, None, 0.25)
    assert {r.userid for r in then if r.updated} == {"u2"}


def test_merge_best_routes(spark):
    # Stored cells made up for this test: a null cabin as text, an impossible date, a rate that is no number.
    rows = [("u1", "dep", "CAN"), ("u1", "cabin", "F"), ("u2", "dep", "XIY"), ("u2", "cabin", "null"), ("u2", "depdate", "2026-02-30"),
            ("u2", "rate", "1.2E-4"), ("u3", "rate", "much"), ("u4", "data", "x")]
    cells = spark.createDataFrame([(key, "basic", name, 1, value) for key, name, value in rows], SCHEMAS["profile_cells"])
    new = spark.createDataFrame([("u1", "SHA", "PEK", DAY, None, 2.0)], "userid string, dep string, arr string, depdate date, cabin string, rate double")
    got = {r.userid: tuple(r)[1:] for r in publish.merge_best_routes(new, cells).collect()}
    assert got == {"u1": ("SHA", "PEK", DAY, None, 2.0, True), "u2": ("XIY", None, None, None, 1.2e-4, False), "u3": (None, None, None, None, None, False)}
