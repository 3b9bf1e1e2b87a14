"""How the price of a fare moves from hour to hour, and what that means for those who searched it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.codes import normalize_code
from wayfarer.functions.dates import as_date, parse_day
from wayfarer.plans.fares import MAX_HOURS, valid_quotes
from wayfarer.plans.profiles import ANONYMOUS_USER, AS_OF

#: A fare cell: one departure as quoted on one search day.
CELL = ["dc", "ac", "da", "day", "kind"]


def lowest_price(flights: Column) -> Column:
    """The lowest cabin price in a flight list (JSON text), found inside the nested lists.

    Prices are texts of 1 to 18 digits; anything else, sold-out cabins included, doesn't count.
    """
    none = F.array().cast("array<string>")
    cabins = F.flatten(F.transform(F.from_json(flights, "array<string>"), lambda flight: F.coalesce(F.from_json(flight, "cs array<string>")["cs"], none)))
    prices = F.transform(cabins, lambda cabin: F.from_json(cabin, "fp string")["fp"])
    return F.array_min(F.transform(F.filter(prices, lambda p: p.rlike(r"\A[0-9]{1,18}\z")), lambda p: p.cast("long")))


def priced_versions(lines: DataFrame, max_hours: int = MAX_HOURS) -> DataFrame:
    """The hours of every fare cell that have a price: ``dc, ac, da, day, kind, hour, price``.

    The last line of an hour counts, and the newest ``max_hours`` hours are kept, priced or not.
    """
    latest = valid_quotes(lines).groupBy(*CELL, "hour").agg(F.max_by("dl", "line_id").alias("dl"))
    newest = Window.partitionBy(*CELL).orderBy(F.desc("hour"))
    kept = latest.withColumn("n", F.row_number().over(newest)).where(F.col("n") <= max_hours)
    # As the only element of a list, so that the filter doesn't repeat the search for the price.
    return kept.select(*CELL, "hour", F.explode(F.array(lowest_price(F.col("dl")))).alias("price")).where("price is not null")


def price_changes(lines: DataFrame) -> DataFrame:
    """Every hour at which the cheapest price of a fare cell differs from that of the last earlier hour with a price."""
    before = Window.partitionBy(*CELL).orderBy("hour")
    versions = priced_versions(lines).select("*", F.lag("hour").over(before).alias("prev_hour"), F.lag("price").over(before).alias("prev_price"))
    return versions.where("price <> prev_price").select(
        "dc", "ac", F.col("da").alias("depart_date"), F.datediff("da", "day").alias("lead_days"), "kind", "hour", "price", "prev_hour", "prev_price",
        (F.col("price") - F.col("prev_price")).alias("change"))


def searched_fare_alerts(searches: DataFrame, lines: DataFrame, as_of=AS_OF) -> DataFrame:
    """For each flight day that a user has searched, its price at their last search and now; ``alert`` tells of a drop.

    A flight day is quoted once an hour at most from its first search day on, so all its quotes fit in one short list, which is joined to the searches once.
    """
    flight = ["dep", "arr", "depart_date"]
    wanted = searches.where(F.col("userid") != ANONYMOUS_USER).select(
        "userid", normalize_code("dep").alias("dep"), normalize_code("arr").alias("arr"), parse_day("pdate").alias("depart_date"), "search_ts")
    wanted = wanted.where(F.col("depart_date") >= F.lit(as_date(as_of))).groupBy("userid", *flight).agg(F.max("search_ts").alias("last_search"))

    made_at = F.timestamp_seconds(F.unix_date("day") * F.lit(86_400).cast("long") + F.col("hour") * 3600)
    quotes = priced_versions(lines).groupBy(F.col("dc").alias("dep"), F.col("ac").alias("arr"), F.col("da").alias("depart_date"), "kind").agg(
        F.array_sort(F.collect_list(F.struct(made_at.alias("at"), "price"))).alias("quotes"))
    seen = F.filter("quotes", lambda q: q["at"] <= F.col("last_search"))
    then, now = F.try_element_at(seen, F.lit(-1))["price"], F.element_at("quotes", -1)["price"]
    return wanted.join(quotes, flight).select(
        "userid", *flight, "kind", "last_search", then.alias("price_then"), now.alias("price_now"), F.coalesce(now < then, F.lit(False)).alias("alert"))


def with_cheapest_fare(routes: DataFrame, fares: DataFrame) -> DataFrame:
    """Each recommended route with the lowest of the ``fares`` (``cheapest_fares``) for its day; without one, it stays with nulls."""
    best = fares.groupBy(F.col("dc").alias("dep"), F.col("ac").alias("arr"), F.col("depart_date").alias("depdate")).agg(
        F.min(F.struct("min_price", "kind", "flights")).alias("fare"))
    return routes.join(best, ["dep", "arr", "depdate"], "left").select(
        "userid", "dep", "arr", "depdate", "rank", F.col("fare.min_price").alias("price"), "fare.kind", "fare.flights")
