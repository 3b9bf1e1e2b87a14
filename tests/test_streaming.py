"""Streaming jobs: a stop and restart neither loses nor repeats input, and the end state equals the batch job."""

import datetime as dt

from wayfarer.operators.mutations import apply_queue
from wayfarer.plans import blend, fares
from wayfarer.sources.tables import SCHEMAS
from wayfarer.streaming import fares as fare_stream
from wayfarer.streaming import mutations as mutation_stream
from wayfarer.streaming import today_routes as today_stream

AS_OF = dt.date(2026, 3, 31)


def search_rows():
    rows = []
    for i in range(60):
        day = AS_OF if i % 4 else AS_OF - dt.timedelta(days=1)
        rows.append((i, "NULL", f"u{i % 5}", ["SHA", "SHS_C", "CAN"][i % 3], ["PEK", "BJS_C"][i % 2],
                     ["Y", None, "C"][i % 3], f"2026-04-{1 + i % 9:02d}" if i % 7 else "bad", day, 0,
                     dt.datetime(2026, 3, 29, 10)))
    return rows


def write_part(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_today_routes_restart(spark, tmp_path):
    rows = search_rows()
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    write_part(spark, rows[:25], SCHEMAS["flight_searches"], source)
    today_stream.run_to_date(spark, source, state, AS_OF)
    write_part(spark, rows[25:], SCHEMAS["flight_searches"], source)
    got = today_stream.run_to_date(spark, source, state, AS_OF)
    want = blend.today_routes(spark.createDataFrame(rows, SCHEMAS["flight_searches"]), AS_OF)
    assert sorted(got.collect()) == sorted(want.collect())


def test_mutation_queue_restart(spark, tmp_path):
    cells = spark.createDataFrame([("r1", "basic", "a", 1, "old"), ("r2", "basic", "a", 1, "keep")],
                                  SCHEMAS["profile_cells"])
    muts = [(1, 1, "put", "r1", "basic", "a", 2, "v2"), (2, 1, "delete_column", "r1", "basic", "a", None, None),
            (3, 1, "put", "r1", "archive", "a", 3, "bad"), (4, 2, "put", "r1", "basic", "a", 5, "v5"),
            (5, 2, "delete_row", "r2", None, None, None, None), (6, 3, "put", "r2", "basic", "b", 1, "back")]
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    write_part(spark, muts[:2], SCHEMAS["cell_mutations"], source)
    mutation_stream.start(spark, source, state).awaitTermination()
    mutation_stream.apply_complete(spark, cells, state)
    write_part(spark, muts[2:5], SCHEMAS["cell_mutations"], source)
    mutation_stream.start(spark, source, state).awaitTermination()
    mutation_stream.apply_complete(spark, cells, state)
    write_part(spark, muts[5:], SCHEMAS["cell_mutations"], source)
    got = mutation_stream.run_to_end(spark, source, cells, state)
    want, _ = apply_queue(cells, spark.createDataFrame(muts, SCHEMAS["cell_mutations"]))
    assert sorted(got.collect()) == sorted(want.collect())
    assert mutation_stream.queued(spark, state).count() == len(muts)
    assert [r.seq for r in mutation_stream.quarantined(spark, state).collect()] == [3]


def test_fare_stream_restart(spark, tmp_path):
    day = AS_OF
    # Quote lines made up for this test; line 99 is deliberately cut off.
    lines = [(i, day, i % 3, "zhifei", f'{{"dc": "SHA", "ac": "PEK", "da": "2026-04-0{1 + i % 4}", "dl": [{{"no": "F{i}"}}]}}')
             for i in range(12)] + [(99, day, 2, "zhifei", '{"dc": "SHA"')]
    source, table = str(tmp_path / "in"), str(tmp_path / "fares")
    write_part(spark, lines[:5], SCHEMAS["fare_quote_lines"], source)
    fare_stream.run_to_end(spark, source, table)
    write_part(spark, lines[5:], SCHEMAS["fare_quote_lines"], source)
    got = fare_stream.run_to_end(spark, source, table)
    want = fares.load_fares(spark.createDataFrame(lines, SCHEMAS["fare_quote_lines"]))
    assert sorted(got.collect()) == sorted(want.collect())
    assert fares.read_rejected(spark, table).count() == 1


def test_rows_of_one_batch_may_arrive_late(spark, tmp_path):
    cells = spark.createDataFrame([("r0", "basic", "a", 1, "old")], SCHEMAS["profile_cells"])
    muts = [(2, 1, "put", "r1", "basic", "a", 2, "second"), (1, 1, "put", "r1", "basic", "a", 2, "first"), (3, 1, "put", "r2", "basic", "a", 1, "x")]
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    for part in muts:
        write_part(spark, [part], SCHEMAS["cell_mutations"], source)
        got = mutation_stream.run_to_end(spark, source, cells, state)
    want, _ = apply_queue(cells, spark.createDataFrame(muts, SCHEMAS["cell_mutations"]))
    assert sorted(got.collect()) == sorted(want.collect())
