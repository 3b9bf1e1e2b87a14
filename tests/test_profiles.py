"""Golden cases for route profiles, the blend and the text forms of a route list."""

import datetime as dt
import json

from pyspark.sql import functions as F

from wayfarer.functions.packing import unpack_items, with_rate_text
from wayfarer.plans import blend, evaluation, profiles
from wayfarer.sources.tables import SCHEMAS

AS_OF = dt.date(2024, 1, 30)


def searches(spark, rows):
    full = []
    for seq, userid, dep, arr, cabin, pdate, day, searchid, usecache in rows:
        full.append((seq, searchid, userid, dep, arr, cabin, pdate, day, usecache,
                     dt.datetime.combine(day, dt.time(12))))
    return spark.createDataFrame(full, SCHEMAS["flight_searches"])


D = dt.date


def golden_log(spark):
    return searches(spark, [
        (1, "u1", "SHA", "PEK", "Y", "2024-02-10", D(2024, 1, 28), "NULL", 0),     # weight 0.49
        (2, "u1", "SHS_C", "BJS_C", "C", "2024-02-01", D(2024, 1, 29), "s1", 1),   # weight 0.7, same route
        (3, "u1", "CQS_C", "CAN", "Y", "2024-01-30", D(2024, 1, 15), "NULL", 0),   # both boundaries
        (4, "u1", "CAN", "SHA", "Y", "2024-02-01", D(2024, 1, 14), "NULL", 0),     # too old
        (5, "u1", "CAN", "SHA", "Y", "2024-02-01", D(2024, 1, 30), "NULL", 0),     # today
        (6, "u1", "CAN", "SHA", "Y", "2024-02-01", D(2024, 1, 29), None, 0),       # a true null searchid
        (7, "u1", "CAN", "SHA", "Y", "2024-01-29", D(2024, 1, 28), "NULL", 0),     # already departed
        (8, "0", "CAN", "SHA", "Y", "2024-02-01", D(2024, 1, 29), "NULL", 0),      # anonymous user
        (9, "u1", "shs_c", "PEK", "F", "2024-02-30", D(2024, 1, 29), "NULL", 0),   # impossible day
        (10, "u1", "CAN", "SHA", "Y", "20240205", D(2024, 1, 29), "NULL", 0),      # malformed day
    ])


def test_route_profiles_golden(spark):
    rows = profiles.route_profiles(golden_log(spark), AS_OF).orderBy("rank").collect()
    got = [(r.dep, r.arr, r.depdate, r.cabin, round(r.rate, 15), r.rank) for r in rows]
    assert got == [("SHA", "PEK", D(2024, 2, 10), "C", 1.19, 1),
                   ("CKG", "CAN", D(2024, 1, 30), "Y", 0.004747561509943, 2)]


def test_pack_and_json_golden(spark):
    packed = profiles.pack_routes(golden_log(spark), AS_OF).collect()[0]
    assert packed.data == "(CKG,CAN,2024-01-30,Y,0.004747561509943)#(SHA,PEK,2024-02-10,C,1.19)"
    assert packed.n == 2
    offline = profiles.routes_json(golden_log(spark), AS_OF).collect()[0].offline
    assert offline == ('[{"dep":"CKG","arr":"CAN","date":"2024-01-30","cabin":"Y","rate":0.004747561509943},'
                       '{"dep":"SHA","arr":"PEK","date":"2024-02-10","cabin":"C","rate":1.19}]')
    assert [o["dep"] for o in json.loads(offline)] == ["CKG", "SHA"]


def test_upper_median_and_last_cabin(spark):
    log = searches(spark, [
        (i, "u", "A", "B", cabin, f"2024-02-0{d}", D(2024, 1, 29), "NULL", 0)
        for i, (d, cabin) in enumerate([(4, "Y"), (1, "C"), (3, None), (2, "F")], start=1)
    ])
    med = profiles.route_departure_median(log, AS_OF).collect()[0]
    assert (med.n, med.depdate) == (4, D(2024, 2, 3))
    assert profiles.route_last_cabin(log, AS_OF).collect()[0].cabin == "F"


def test_ties_break_by_codes_nulls_last(spark):
    log = searches(spark, [
        (1, "u", "B", "X", "Y", "2024-02-01", D(2024, 1, 29), "NULL", 0),
        (2, "u", "A", "Z", "Y", "2024-02-01", D(2024, 1, 29), "NULL", 0),
        (3, "u", "A", None, "Y", "2024-02-01", D(2024, 1, 29), "NULL", 0),
        (4, "u", "A", "Y", "Y", "2024-02-01", D(2024, 1, 29), "NULL", 0),
    ])
    ranked = profiles.ranked_routes(log, AS_OF).orderBy("rank").collect()
    assert [(r.dep, r.arr) for r in ranked] == [("A", "Y"), ("A", "Z"), ("A", None), ("B", "X")]


def profile_cells(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["profile_cells"])


def test_blend_golden(spark):
    history = profile_cells(spark, [
        ("u1", "basic", "data", 1, "(CKG,CAN,2024-01-30,Y,0.004747561509943)#(SHA,PEK,2024-02-10,C,1.19)"),
    ])
    today = searches(spark, [
        (11, "u1", "SHA", "BJS_C", "F", "2024-02-03", AS_OF, "s", 0),
        (12, "u1", "PEK", "CAN", "Y", "2024-02-05", AS_OF, "s", 0),
        (13, "u1", "PEK", "CAN", "Y", "2024-02-07", AS_OF, "s", 0),
        (14, "u1", "PEK", "CAN", "C", "2024-02-06", AS_OF, "s", 0),
    ])
    top = blend.today_routes(today, AS_OF).orderBy("rank").collect()
    assert [(r.dep, r.arr, r.depdate, r.cabin, r.rate) for r in top] == [
        ("PEK", "CAN", D(2024, 2, 6), "C", 3.0), ("SHA", "PEK", D(2024, 2, 3), "F", 1.0)]
    mixed = blend.blended_routes(today, history, AS_OF).orderBy("rank").collect()
    assert [(r.dep, r.arr, r.depdate, r.cabin, round(r.rate, 15)) for r in mixed] == [
        ("PEK", "CAN", D(2024, 2, 6), "C", 3.0), ("SHA", "PEK", D(2024, 2, 10), "F", 2.19),
        ("CKG", "CAN", D(2024, 1, 30), "Y", 0.004747561509943)]
    doc = blend.user_responses(today, history, AS_OF).collect()[0]
    parsed = json.loads(doc.response)
    assert [r["dep"] for r in parsed["curday"]] == ["SHA", "PEK"]
    assert parsed["compose"][-1]["rate"] == 3.0


def test_buyer_without_profile_keeps_empty_prediction(spark):
    orders = spark.createDataFrame(
        [(1, "u2", "5", dt.datetime(2024, 1, 30, 8), 10.0, AS_OF)], SCHEMAS["ticket_orders"])
    details = spark.createDataFrame(
        [(7, 1, "SHA", "PEK", dt.datetime(2024, 2, 1, 9), "Y", "ADT", 10.0, dt.datetime(2024, 1, 30, 8), AS_OF)],
        SCHEMAS["ticket_details"])
    empty_log = searches(spark, [])
    empty_cells = profile_cells(spark, [])
    out = evaluation.evaluate_predictions(orders, details, empty_log, empty_cells, AS_OF).collect()
    assert [(r.userid, r.num, r.ticketsize, r.predict) for r in out] == [("u2", 0, 1, "")]


def test_unpack_skips_bad_items_and_keeps_positions(spark):
    # Packed text made up for this test, with deliberately broken items.
    text = "(A,B,2024-02-01,null,1.5)#(A,B,2024-02-30,Y,1)#(C,D,2024-02-02,Y,x)#(E,F,2024-02-03,Y,2E-3)#bad"
    df = spark.createDataFrame([(text,)], "data string").select(F.explode(unpack_items(F.col("data"))).alias("r"))
    got = [(r.r.pos, r.r.dep, r.r.cabin, r.r.rate) for r in df.collect()]
    assert got == [(1, "A", None, 1.5), (4, "E", "Y", 0.002)]


def test_rate_text_is_exact_for_doubles(spark):
    values = [2.8318078341561095, 2.0206759927517185, 3.0, 1.2e-4, 0.1 + 0.2]
    df = with_rate_text(spark.createDataFrame([(v,) for v in values], "rate double"))
    got = {r.rate: r.rate_text for r in df.collect()}
    for v in values:
        want = f"{v:.15f}".rstrip("0")
        want = want + "0" if want.endswith(".") else want
        assert got[v] == want


def test_flatten_exported_routes(spark):
    from wayfarer.functions.packing import flatten_routes

    rows = spark.createDataFrame(
        [("u1", [("A", "B", "2024-02-01", None, 1.0), ("C", "D", "2024-02-02", "Y", 2.0)]), ("u2", None)],
        "userid string, compose array<struct<dep:string,arr:string,date:string,cabin:string,rate:double>>")
    got = [(r.userid, r.pos, r.dep, r.rate) for r in flatten_routes(rows, "compose").orderBy("userid", "pos").collect()]
    assert got == [("u1", 1, "A", 1.0), ("u1", 2, "C", 2.0)]
