"""Fare prices over time, fares of several years, and what a quote line costs to read."""

import datetime as dt
import json

from pyspark.sql import functions as F

from wayfarer.plans import fare_prices, fares, monitoring
from wayfarer.sources.quotes import read_quotes
from wayfarer.sources.tables import SCHEMAS

DAY = dt.date(2026, 3, 31)


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["fare_watch_lines"])


def quote(number, hour, flights, da="2026-04-02", day=DAY, kind="zhifei"):
    return (number, day, hour, kind, json.dumps({"dc": "SHA", "ac": "PEK", "da": da, "dl": flights}))


def flight(*prices, no="A1"):
    return {"no": no, "cs": [{"fp": p} for p in prices]}


def test_price_changes_skip_hours_without_a_price(spark):
    # Odd and sold-out prices made up for this test.
    rows = [quote(1, 0, [flight("500", "400"), flight("700")]), quote(2, 1, [flight("", "")]), quote(3, 2, [flight("400")]), quote(4, 3, ["x", {"cs": "y"}, {"cs": [1, {"fp": "90"}]}, {}]),
            quote(6, 5, [flight("10")]), quote(5, 5, [flight("1")]), quote(7, 6, [flight("1234567890123456789", "-5", "7.5", "8\n", None)]), quote(8, 7, None), quote(9, 8, [flight("999999999999999999")])]
    found = sorted((r.prev_hour, r.prev_price, r.hour, r.price, r.change, r.lead_days) for r in fare_prices.price_changes(lines(spark, rows)).collect())
    assert found == [(2, 400, 3, 90, -310, 2), (3, 90, 5, 10, -80, 2), (5, 10, 8, 999999999999999999, 999999999999999989, 2)]


def test_recommendations_take_the_cheapest_fitting_fare(spark):
    day = dt.date(2026, 4, 2)
    routes = spark.createDataFrame([("u", "SHA", "PEK", day, 1), ("u", "SHA", None, day, 2), ("v", "SHA", "PEK", None, 1), ("w", "PEK", "SHA", day, 1)], "userid string, dep string, arr string, depdate date, rank int")
    quoted = spark.createDataFrame([("SHA", "PEK", day, "b", 5, ["x"]), ("SHA", "PEK", day, "a", 5, ["y"]), ("SHA", "PEK", day, "c", 9, ["z"]), ("SHA", None, day, "a", 1, ["n"])],
                                   "dc string, ac string, depart_date date, kind string, min_price long, flights array<string>")
    found = {(r.userid, r.rank): (r.price, r.kind, r.flights) for r in fare_prices.with_cheapest_fare(routes, quoted).collect()}
    assert found == {("u", 1): (5, "a", ["y"]), ("u", 2): (None,) * 3, ("v", 1): (None,) * 3, ("w", 1): (None,) * 3}


def test_fares_of_two_years_stay_apart(spark):
    # The same route, departure day and lead time, quoted a year apart.
    rows = [quote(1, 3, [flight("100")]), quote(2, 3, [flight("200")], "2027-04-02", dt.date(2027, 3, 31))]
    loaded = fares.load_fares(lines(spark, rows))
    assert loaded.select("row_key").distinct().count() == 1
    wide = fares.fares_to_wide(loaded)
    assert sorted(r.depart_year for r in wide.collect()) == sorted(r.depart_year for r in fares.fares_to_tall(wide).collect()) == [2026, 2027]
    assert sorted(r.depart_date.year for r in fares.fares_as_of_hour(loaded, 12).collect()) == [2026, 2027]
    curve = monitoring.fare_lead_curve(loaded).collect()
    assert [(r.cells, r.min_price, r.typical_price) for r in curve] == [(2, 100, 200)]


def test_a_line_is_parsed_once(spark):
    plan = fares.fares_to_wide(fares.load_fares(lines(spark, [quote(1, 3, [])])))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_numbers_that_are_not_json_are_rejected(spark):
    # A deliberately broken line, made up for this test.
    line = '{"dc": "SHA", "ac": "PEK", "da": "2026-04-02", "dl": [{"p": NaN}]}'
    assert [r.error for r in read_quotes(lines(spark, [(1, DAY, 0, "zhifei", line)])).collect()] == ["json"]
