"""Byte formats, fare keys and the fare layouts."""

import datetime as dt
import hashlib
import json
import struct

from pyspark.sql import functions as F

from wayfarer.functions import binary
from wayfarer.functions.packing import unpack_offline_list, with_double_rate_text
from wayfarer.plans import fares, publish
from wayfarer.sources.quotes import read_quotes
from wayfarer.sources.tables import SCHEMAS
from wayfarer.streaming import fares as fare_stream


def test_byte_vectors(spark):
    row = spark.range(1).select(
        F.hex(binary.encode_integer(F.lit(-2), 2)).alias("short"),
        F.hex(binary.encode_integer(F.lit(-2), 4)).alias("int"),
        F.hex(binary.encode_integer(F.lit(-2), 8)).alias("long"),
        F.hex(binary.encode_float(F.lit(1.5))).alias("float"),
        F.hex(binary.encode_double(F.lit(1.5))).alias("double"),
        F.hex(binary.encode_boolean(F.lit(True))).alias("t"),
        F.hex(binary.encode_boolean(F.lit(False))).alias("f"),
        F.hex(binary.encode_string(F.lit("é"))).alias("text"),
    ).collect()[0]
    assert row.asDict() == {"short": "FFFE", "int": "FFFFFFFE", "long": "FFFFFFFFFFFFFFFE", "float": "3FC00000",
                            "double": "3FF8000000000000", "t": "FF", "f": "00", "text": "C3A9"}


def test_double_round_trip_matches_struct(spark):
    values = [0.0, -0.0, 1e-310, -2.5, 1.7976931348623157e308, float("inf"), 0.1, 123456.789]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(
        "x", F.hex(binary.encode_double("x")).alias("h"), binary.decode_double(binary.encode_double("x")).alias("b"))
    for r in df.collect():
        assert r.h == struct.pack(">d", r.x).hex().upper()
        assert struct.pack(">d", r.b) == struct.pack(">d", r.x)


def test_integers_of_every_width_round_trip(spark):
    for width in (2, 4, 8):
        top = 2 ** (8 * width - 1)
        values = [-top, -2, -1, 0, 1, 255, top - 1]
        rows = spark.createDataFrame([(v,) for v in values], "x long")
        assert [r[0] for r in rows.select(binary.decode_integer(binary.encode_integer("x", width), width)).collect()] == values


def test_encode_decode_round_trip_with_non_ascii(spark):
    rows = spark.createDataFrame(
        [("u1", "SHA", "PEK", dt.date(2026, 4, 1), "Ö舱", 1.19, 6), ("u2", "CAN", None, None, None, 0.004, -2)],
        "userid string, dep string, arr string, depdate date, cabin string, rate double, n int")
    cells = publish.encode_cells(rows)
    assert cells.where("row_key = 'u2'").count() == 3
    back = publish.decode_cells(cells)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_arrays_and_structs_are_stored_as_json(spark):
    types = {"stops": "array<struct<city:string,hours:int>>", "n": "long", "ok": "boolean", "share": "float"}
    rows = spark.createDataFrame([("u1", [("SHA", 2), ("É", None)], 5, False, 0.25), ("u2", None, 6, True, None)],
                                 "userid string, stops array<struct<city:string,hours:int>>, n long, ok boolean, share float")
    cells = publish.encode_cells(rows, types)
    stored = cells.where("row_key = 'u1' and qualifier = 'stops'").collect()[0].value
    assert stored.decode() == '[{"city":"SHA","hours":2},{"city":"É"}]'
    assert sorted(publish.decode_cells(cells, types).collect()) == sorted(rows.collect())


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["fare_quote_lines"])


def quote(dc, ac, da, dl="[]"):
    return json.dumps({"dc": dc, "ac": ac, "da": da}).rstrip("}") + f', "dl": {dl}}}'


def test_fare_key_vectors(spark):
    day = dt.date(2018, 1, 31)
    cases = [("NAY", "CAN", "2018-02-05", "NAYCAN0205005"), ("PEK", "SHA", "2019-01-02", "PEKSHA0102336"),
             ("SHA", "PEK", "2018-01-30", "SHAPEK01300-1"), ("SHA", "PEK", "2017-12-31", "SHAPEK1231-31"),
             ("NAY", "CAN", "2020-10-27", "NAYCAN10271000")]
    df = lines(spark, [(i, day, 5, "zhifei", quote(dc, ac, da)) for i, (dc, ac, da, _) in enumerate(cases)])
    keys = {r.line_id: r.row_key for r in fares.fare_keys(df).collect()}
    for i, (dc, ac, _, tail) in enumerate(cases):
        assert keys[i] == hashlib.md5((dc + ac).encode()).hexdigest()[:3] + tail
    years = {r.depart_year for r in fares.load_fares(df).collect()}
    assert years == {2017, 2018, 2019, 2020}


def test_rejected_lines_carry_reasons(spark):
    # Deliberately broken quote lines, made up for this test.
    df = lines(spark, [(1, dt.date(2018, 1, 31), 0, "zhifei", '{"dc": "SHA", "ac": '),
                       (2, dt.date(2018, 1, 31), 0, "zhifei", '{"ac": "PEK", "da": "2018-02-01", "dl": []}'),
                       (3, dt.date(2018, 1, 31), 0, "zhifei", quote("SHA", "PEK", "2018-02-30")),
                       (4, dt.date(2018, 1, 31), 0, "zhifei", '[1, 2]'),
                       (5, dt.date(2018, 1, 31), 0, "zhifei", quote("SHA", "PEK", "2018-02-01", '[{"x": 1.50}]'))])
    got = {r.line_id: (r.error, r.dl) for r in read_quotes(df).collect()}
    assert got == {1: ("json", None), 2: ("missing", "[]"), 3: ("date", "[]"), 4: ("json", None),
                   5: (None, '[{"x":1.5}]')}


def test_later_line_wins_and_layouts_round_trip(spark):
    day = dt.date(2026, 3, 31)
    df = lines(spark, [(1, day, 3, "zhifei", quote("SHA", "PEK", "2026-04-02", '[{"no": "A1"}]')),
                       (2, day, 3, "zhifei", quote("SHA", "PEK", "2026-04-02", '[{"no": "B2"}]')),
                       (3, day, 4, "zhifei", quote("SHA", "PEK", "2026-04-03", '[{"no": "C3"}]')),
                       (4, day, 4, "zhongzhuan", quote("SHA", "PEK", "2026-04-03", '[{"no": "D4"}]'))])
    loaded = fares.load_fares(df)
    cells = {(r.row_key, r.kind, r.hour): r.payload for r in loaded.collect()}
    assert len(cells) == 3
    assert [p for (k, kind, h), p in cells.items() if h == 3] == ['[{"no":"B2"}]']
    tall = fares.fares_to_tall(fares.fares_to_wide(loaded))
    assert {(r.row_key, r.kind, r.hour): r.payload for r in tall.collect()} == cells
    layouts = fares.fare_layouts(loaded).collect()
    wide_back = {(r.row_key + r.qualifier, r.family, r.version) for r in layouts if r.layout == "wide"}
    tall_rows = {(r.row_key, r.family, r.version) for r in layouts if r.layout == "tall"}
    assert wide_back == tall_rows


def test_fare_loader_is_idempotent_and_resumes(spark, tmp_path):
    day = dt.date(2026, 3, 31)
    df = lines(spark, [(1, day, 1, "zhifei", quote("SHA", "PEK", "2026-04-02", '[{"no": "A1"}]')),
                       (2, day, 2, "zhifei", quote("SHA", "PEK", "2026-04-02", '[{"no": "A2"}]')),
                       (3, day, 2, "zhifei", '{"broken')])
    table = str(tmp_path / "fares")
    fares.load_fare_files(spark, df.where("hour = 1"), table)
    first = sorted(fares.read_fares(spark, table).collect())
    fares.load_fare_files(spark, df.where("hour = 1"), table)
    assert sorted(fares.read_fares(spark, table).collect()) == first
    rejected = fares.load_fare_files(spark, df, table)
    assert sorted(fares.read_fares(spark, table).collect()) == sorted(fares.load_fares(df).collect())
    assert [(r.line_id, r.error) for r in rejected.collect()] == [(3, "json")]


def test_years_and_streamed_fares_survive(spark, tmp_path):
    # Quote lines made up for this test: the same route, day of the year and lead in two years.
    df = lines(spark, [(1, dt.date(2025, 3, 31), 3, "zhifei", quote("SHA", "PEK", "2025-04-02")),
                       (2, dt.date(2026, 3, 31), 3, "zhifei", quote("SHA", "PEK", "2026-04-02"))])
    table, source = str(tmp_path / "fares"), str(tmp_path / "in")
    fares.load_fare_files(spark, df, table)
    assert {r.depart_year for r in fares.read_fares(spark, table).collect()} == {2025, 2026}
    lines(spark, [(3, dt.date(2026, 3, 31), 4, "zhifei", quote("SHA", "CKG", "2026-04-02"))]).write.parquet(source)
    assert fare_stream.run_to_end(spark, source, table).count() == 3


def test_only_whole_json_objects_are_quotes(spark):
    good = quote("SHA", "PEK", "2026-04-02")
    # Broken lines made up for this test.
    texts = [good, good.replace('"', "'"), good + " tail", good + good, "[" + good + "]", "", "5"]
    df = lines(spark, [(i, dt.date(2026, 3, 31), 0, "zhifei", text) for i, text in enumerate(texts)])
    errors = {r.line_id: r.error for r in read_quotes(df).collect()}
    assert errors == {0: None, **{i: "json" for i in range(1, len(texts))}}


def test_flights_json_takes_objects_only_and_the_last_of_a_line(spark):
    line = ('{"dc": "SHA", "ac": "PEK", "da": "2026-04-02", "dl": ["text", null, {"no": "A", "st": "1"}, {"no": "A", "st": "0"}]}')
    row = fares.flights_json(lines(spark, [(1, dt.date(2026, 3, 31), 0, "zhifei", line)]), dt.date(2026, 3, 31)).first()
    assert (row.n, json.loads(row.doc)) == (1, {"fl": [{"no": "A", "st": "0"}]})


def test_offline_list_with_text_behind_it_gives_nothing(spark):
    df = spark.createDataFrame([("[{'dep':'A'}]",), ("[{'dep':'A'}] tail",), ("[{'dep':'A'}] x]",)], "t string")
    assert [len(r[0]) for r in df.select(unpack_offline_list(F.col("t"))).collect()] == [1, 0, 0]


def test_rate_text_of_any_double(spark):
    rates = [2e-22, 4.9e-16, 1e-15, 0.0, -0.0, -1.5, 2e16, 1e20, 1e300, 4503599627370496.0, 4503599627370495.5]
    got = [r[0] for r in with_double_rate_text(spark.createDataFrame([(r,) for r in rates], "rate double").coalesce(1)).select("rate_text").collect()]
    assert got[:8] == ["0.0", "0.0", "0.000000000000001", "0.0", "0.0", "-1.5", "20000000000000000.0", "100000000000000000000.0"]
    assert float(got[8]) == 1e300 and got[9:] == ["4503599627370496.0", "4503599627370495.5"]


def test_cut_off_line_keeps_fields_written_before_the_cut(spark):
    # A deliberately truncated quote line, made up for this test.
    df = lines(spark, [(1, dt.date(2026, 3, 31), 0, "zhifei",
                        '{"dc": "SHA", "ac": "PEK", "da": "2026-04-02", "dl": [{"no": "A1", "cs": [{"fp": "9')])
    row = read_quotes(df).collect()[0]
    assert (row.dc, row.ac, row.da, row.dl, row.error) == ("SHA", "PEK", dt.date(2026, 4, 2), None, "json")


def test_hourly_loader_reads_a_text_file(spark, tmp_path):
    source = tmp_path / "quotes.txt"
    source.write_text("\n".join([quote("SHA", "PEK", "2026-04-02", '[{"no": "A1"}]'),
                                 quote("SHA", "PEK", "2026-04-02", '[{"no": "A2"}]'),
                                 '{"dc": "SHA"'  # a cut-off line, made up for this test
                                 ]) + "\n", encoding="utf-8")
    table = str(tmp_path / "fares")
    got = fares.load_fare_hour(spark, "2026-03-31", 7, str(source), "zhifei", table).collect()
    assert [(r.hour, r.kind, r.lead_days, r.payload) for r in got] == [(7, "zhifei", 2, '[{"no":"A2"}]')]
    again = fares.load_fare_hour(spark, "2026-03-31", 7, str(source), "zhifei", table).collect()
    assert again == got
    assert spark.read.parquet(f"{table}/rejected").count() == 1
