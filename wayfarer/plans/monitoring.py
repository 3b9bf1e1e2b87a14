"""Monitoring jobs built on the profile and fare tables.

* :func:`fare_lead_curve` shows how the cheapest quoted price moves with booking
  lead time, per route and flight kind, from the newest version of each fare cell.
* :func:`profile_changes` compares the profile a run is about to publish with the
  one stored in the cell table, per user: whether the best route changes and how
  many routes are kept, added or dropped. It is meant to be read before a
  publish run replaces the stored profiles.
* :func:`profile_drift` counts how many routes two publish runs have in common.
* :func:`route_searches_by_hour` shows the demand that fare loads are sized by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.codes import normalize_code
from wayfarer.functions.dates import as_date
from wayfarer.operators.cells import read_wide
from wayfarer.operators.scoring import upper_median
from wayfarer.plans.blend import unpack_routes
from wayfarer.plans.fares import flatten_fare_flights
from wayfarer.plans.profiles import AS_OF, LOOKBACK_DAYS


def fare_lead_curve(fares: DataFrame) -> DataFrame:
    """Per (dc, ac, kind, lead_days): cells, lowest price and the upper median of the cells' cheapest prices.

    Each fare cell (departure year, row_key, kind) contributes its newest hour; its cheapest
    price is the lowest numeric price among its flights. Cells without any
    price are left out.
    """
    newest = fares.withColumn("_n", F.row_number().over(
        Window.partitionBy("depart_year", "row_key", "kind").orderBy(F.col("hour").desc()))).where(F.col("_n") == 1)
    prices = flatten_fare_flights(newest, keep=["depart_year", "dc", "ac", "lead_days"]).where(F.col("price").isNotNull())
    cheapest = prices.groupBy("depart_year", "row_key", "kind", "dc", "ac", "lead_days").agg(F.min("price").alias("cheapest"))
    return cheapest.groupBy("dc", "ac", "kind", "lead_days").agg(
        F.count(F.lit(1)).alias("cells"), F.min("cheapest").alias("min_price"),
        upper_median("cheapest").cast("long").alias("typical_price"))


def profile_changes(new_routes: DataFrame, cells: DataFrame) -> DataFrame:
    """Per user with a stored or a new profile: stored and new best route, and kept/added/dropped route counts.

    Stored routes are the newest ``basic:data`` list; the stored best route is
    the newest ``basic:dep`` / ``basic:arr``. Routes compare by directed (dep, arr).
    """
    stored = unpack_routes(cells).select("userid", "dep", "arr").distinct().withColumn("_old", F.lit(True))
    fresh = new_routes.select("userid", "dep", "arr").distinct().withColumn("_new", F.lit(True))
    both = stored.join(fresh, ["userid", "dep", "arr"], "full_outer")
    counts = both.groupBy("userid").agg(
        F.count_if(F.col("_old") & F.col("_new")).alias("kept"),
        F.count_if(F.col("_new") & F.col("_old").isNull()).alias("added"),
        F.count_if(F.col("_old") & F.col("_new").isNull()).alias("dropped"))
    stored_best = read_wide(cells, "basic", ["dep", "arr"]).select(
        F.col("row_key").alias("userid"), F.col("dep").alias("stored_dep"), F.col("arr").alias("stored_arr"))
    new_best = new_routes.where(F.col("rank") == 1).select(
        "userid", F.col("dep").alias("new_dep"), F.col("arr").alias("new_arr"))
    best = stored_best.join(new_best, "userid", "full_outer")
    out = best.join(counts, "userid", "full_outer")
    changed = ~(F.col("stored_dep").eqNullSafe(F.col("new_dep")) & F.col("stored_arr").eqNullSafe(F.col("new_arr")))
    return out.select("userid", "stored_dep", "stored_arr", "new_dep", "new_arr", changed.alias("best_changed"),
                      F.coalesce("kept", F.lit(0)).alias("kept"), F.coalesce("added", F.lit(0)).alias("added"),
                      F.coalesce("dropped", F.lit(0)).alias("dropped"))


def profile_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per user, the number of profile routes in two publish runs and of those in both; direction counts, date and rank don't."""
    runs = before.select("userid", "dep", "arr", F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select("userid", "dep", "arr", F.lit(0).alias("old"), F.lit(1).alias("new")))
    routes = runs.groupBy("userid", "dep", "arr").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    counts = {"routes_before": F.col("old"), "routes_after": F.col("new"), "kept": F.col("old") * F.col("new")}
    return routes.groupBy("userid").agg(*[F.sum(c).cast("int").alias(name) for name, c in counts.items()])


def route_searches_by_hour(searches: DataFrame, as_of=AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Searches of each route by hour of day (UTC), over the ``days`` log days before ``as_of``."""
    day = F.lit(as_date(as_of))
    recent = searches.where((F.col("dt") >= F.date_sub(day, days)) & (F.col("dt") < day))
    hour = F.pmod(F.floor(F.unix_micros("search_ts") / 3_600_000_000), F.lit(24)).cast("int")
    return recent.groupBy(normalize_code("dep").alias("dep"), normalize_code("arr").alias("arr"), hour.alias("hour")).agg(F.count("*").alias("searches"))
