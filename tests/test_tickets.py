"""Ticket jobs: round trips of the history table, departures around 1970, and repeated loads."""

import datetime as dt
import struct

import pytest
from pyspark.sql import functions as F

from wayfarer.functions import binary
from wayfarer.operators import ranged_tables as rt
from wayfarer.operators.typed_maps import Conversions, load_maps, read_maps
from wayfarer.plans import tickets
from wayfarer.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def order(number, user, at=dt.datetime(2026, 3, 1, tzinfo=UTC), status="5"):
    return (number, user, status, at, 1.0, dt.date(2026, 3, 1))


def ticket(number, of, dep_time=dt.datetime(2026, 4, 2, tzinfo=UTC), dep="SHA", arr="PEK", cabin="Y", fare=10.5):
    return (number, of, dep, arr, dep_time, cabin, "ADT", fare, dep_time, dt.date(2026, 3, 1))


def tables(spark, orders, details):
    return spark.createDataFrame(orders, SCHEMAS["ticket_orders"]), spark.createDataFrame(details, SCHEMAS["ticket_details"])


def test_sortable_numbers(spark):
    numbers = [-2**63, -2**40, -1, 0, 1, 255, 256, 2**63 - 1]
    rows = spark.createDataFrame([(n,) for n in numbers], "n long").select("n", binary.encode_sortable("n").alias("b"))
    found = [(r.n, bytes(r.b)) for r in rows.orderBy("b").collect()]
    assert found == [(n, binary.sortable_bytes(n)) for n in numbers]
    assert all(r.n == r.back for r in rows.select("n", binary.decode_sortable("b").alias("back")).collect())


def test_history_keeps_odd_tickets_and_empty_orders(spark, tmp_path):
    orders, details = tables(spark, [order(1, "é日"), order(2, "é日"), order(9000, "é日", status="0"), order(3, "b")], [
        ticket(7, 1, dep=None, cabin=None, fare=float("nan")), ticket(5, 1, arr='"\\日'), ticket(5, 1, arr='"\\日'), ticket(8, 77)])
    for _ in range(2):
        found = {(r.row_key, r.order_id): r for r in tickets.load_ticket_history(orders, details, str(tmp_path / "h")).collect()}
        assert set(found) == {("é日", 1), ("é日", 2), ("é日", 9000), ("b", 3)}
        first = found["é日", 1]
        assert [tuple(t) for t in first.tickets] == [("SHA", '"\\日', "2026-04-02", "Y", 10.5), (None, "PEK", "2026-04-02", None, None)]
        assert found["b", 3].tickets == [] and first.ts == 1772323200000 and bytes(first.qualifier) == struct.pack(">q", 1)


def test_maps_with_versions_of_their_own_and_with_one(spark, tmp_path):
    path = str(tmp_path / "m")
    as_stored = Conversions(binary.encode_string, lambda c: binary.encode_integer(c, 4), binary.encode_double)
    back = Conversions(binary.decode_string, lambda c: binary.decode_integer(c, 4), binary.decode_double)
    own = spark.createDataFrame([("a", {1: (1.5, 10), -2: (None, 10)}), ("a", {3: (2.5, 11)})], "row_key string, cells map<int,struct<value:double,ts:long>>")
    load_maps(own, path, as_stored)
    shared = spark.createDataFrame([("a", {1: 9.5}), ("b", {1: 0.5, 2: None}), ("c", None)], "row_key string, cells map<int,double>")
    cells = load_maps(shared, path, as_stored, version=10)
    found = {(r.row_key, r.qualifier, r.ts): r.value for r in read_maps(cells, back).collect()}
    assert found == {("a", 1, 10): 9.5, ("a", 3, 11): 2.5, ("b", 1, 10): 0.5}


def test_departures_in_windows_before_and_after_1970(spark, tmp_path):
    path = str(tmp_path / "d")
    times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999, UTC), dt.datetime(1970, 1, 1, tzinfo=UTC), dt.datetime(1955, 5, 5, tzinfo=UTC)]
    times += [dt.datetime(2026, 4, 1, tzinfo=UTC) + dt.timedelta(hours=7 * i) for i in range(40)]
    orders, details = tables(spark, [order(1, "a"), order(2, "b", status="0")], [ticket(i, 1, t) for i, t in enumerate(times)] + [ticket(500, 2)])
    tickets.load_departures(orders, details, path)
    for start, stop in [(times[2], times[1]), (times[0], times[5]), (times[10], times[20]), (times[1], times[1])]:
        found = tickets.departing_tickets(spark, path, start, stop).collect()
        assert sorted(r.detail_id for r in found) == [i for i, t in enumerate(times) if start <= t < stop]
        assert all(r.dep_time.astimezone(UTC) == times[r.detail_id] for r in found)
    before = set(rt.current_version(spark, path).folders)
    late = tables(spark, [order(1, "a")], [ticket(42, 1, times[42], cabin="F")])
    tickets.load_departures(*late, path)
    assert len(set(rt.current_version(spark, path).folders) - before) == 1
    found = tickets.departing_tickets(spark, path, times[41], times[42] + dt.timedelta(hours=1)).collect()
    assert sorted((r.detail_id, r.cabin) for r in found) == [(41, "Y"), (42, "F")]


@pytest.mark.parametrize("seed", [1, 2])
def test_searches_before_purchase_equal_a_nested_loop(spark, seed):
    import random

    rng = random.Random(seed)
    at = lambda: dt.datetime(2026, 3, rng.randrange(1, 5), rng.randrange(24), tzinfo=UTC)
    codes = ["SHA", "SHS_C", "PEK", None]
    orders = [order(i, rng.choice("ab"), at()) for i in range(30)]
    details = [ticket(i, i % 33, dep=rng.choice(codes), arr=rng.choice(codes)) for i in range(60)]
    searches = [(i, "NULL", rng.choice("ab"), rng.choice(codes), rng.choice(codes), "Y", "", dt.date(2026, 3, 1), 0, at()) for i in range(300)]
    found = tickets.searches_before_purchase(*tables(spark, orders, details), spark.createDataFrame(searches + searches[:50], SCHEMAS["flight_searches"])).collect()
    name = {"SHS_C": "SHA"}
    buyer = {o[0]: o for o in orders}
    want = {}
    for t in details:
        if t[1] in buyer:
            _, user, _, bought, *_ = buyer[t[1]]
            route = [name.get(c, c) for c in t[2:4]]
            times = [s[9] for s in searches if s[2] == user and [name.get(c, c) for c in s[3:5]] == route and None not in route and s[9] <= bought]
            want[t[0]] = (len(times), max(times, default=None), (bought.date() - max(times).date()).days if times else None)
    utc = lambda moment: moment and moment.astimezone(UTC)
    assert {r.detail_id: (r.searches, utc(r.last_search), r.days_before) for r in found} == want
