"""Today's routes and the blend of stored history with today's searches.

The live part of a recommendation counts each user's searches of the day; the
blend adds those counts to the rates stored in the user's profile cell and keeps
the five best. Stored history is never recomputed from raw searches: only the
stored rate counts, exactly as the profile job left it.

Plans stay set-based: today's rows are one filtered scan and one aggregation;
history is the newest ``basic:data`` cell per user, unpacked with array
functions; the merge is a union and one aggregation keyed by (user, route).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.codes import normalize_code
from wayfarer.functions.dates import as_date, day_text, month_day, parse_day
from wayfarer.functions.packing import unpack_items, unpack_offline_list
from wayfarer.operators.cells import newest_value
from wayfarer.operators.ranking import rank_routes
from wayfarer.operators.scoring import route_stats
from wayfarer.plans.profiles import AS_OF

TODAY_TOP = 5
BLEND_TOP = 5
ROUTE_COLUMNS = ["userid", "dep", "arr", "depdate", "cabin", "rate"]


def today_searches(searches: DataFrame, as_of=AS_OF) -> DataFrame:
    """Every search logged on ``as_of`` (any user, no other filter), codes normalised."""
    day = F.lit(as_date(as_of))
    return searches.where(F.col("dt") == day).select(
        "seq", "userid", normalize_code("dep").alias("dep"), normalize_code("arr").alias("arr"),
        parse_day("pdate").alias("pdate"), F.col("searchcabincode").alias("cabin"),
    )


def route_counts(searches: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per user and route: today's search count (as a double), upper-median day and latest cabin."""
    stats = route_stats(today_searches(searches, as_of), ["userid", "dep", "arr"])
    return stats.select(*ROUTE_COLUMNS)


def today_routes(searches: DataFrame, as_of=AS_OF, top: int = TODAY_TOP) -> DataFrame:
    """Each user's ``top`` most searched routes of the day."""
    return rank_routes(route_counts(searches, as_of), ["userid"], top=top)


def user_day_key(searches: DataFrame, as_of=AS_OF) -> DataFrame:
    """Row key ``user_MMdd`` of each of today's searches in the live search table."""
    day = F.lit(as_date(as_of))
    today = searches.where(F.col("dt") == day)
    return today.select("seq", F.concat(F.col("userid"), F.lit("_"), month_day("dt")).alias("row_key"))


def unpack_routes(cells: DataFrame) -> DataFrame:
    """Stored history: the newest ``basic:data`` of every row key, one row per valid packed item."""
    data = newest_value(cells, "basic", "data", "data")
    items = data.select(F.col("row_key").alias("userid"), F.explode(unpack_items(F.col("data"))).alias("r"))
    return items.select("userid", "r.pos", "r.dep", "r.arr", "r.depdate", "r.cabin", "r.rate")


def unpack_offline(cells: DataFrame) -> DataFrame:
    """The newest ``basic:offline`` list of every row key, one row per element."""
    text = newest_value(cells, "basic", "offline", "offline")
    items = text.select(F.col("row_key").alias("userid"),
                        F.posexplode(unpack_offline_list(F.col("offline"))).alias("p", "r"))
    return items.select(
        "userid", (F.col("p") + 1).cast("int").alias("pos"), F.col("r.dep").alias("dep"),
        F.col("r.arr").alias("arr"), parse_day(F.col("r.date")).alias("depdate"),
        F.when(F.col("r.cabin") != F.lit("null"), F.col("r.cabin")).alias("cabin"), F.col("r.rate").alias("rate"),
    )


def union_all(history: DataFrame, today: DataFrame) -> DataFrame:
    """History and today's routes stacked, duplicates kept, tagged by source."""
    return (history.select(F.lit("history").alias("source"), *ROUTE_COLUMNS)
            .unionByName(today.select(F.lit("today").alias("source"), *ROUTE_COLUMNS)))


def merge_routes(history: DataFrame, today: DataFrame) -> DataFrame:
    """One score per (user, route) present in either input.

    Rates add; the later departure day wins (a null loses); today's cabin wins
    when today has the route, otherwise the cabin of the last history item.
    """
    hist = history.select(*ROUTE_COLUMNS, F.lit(0).alias("_today"), F.col("pos").cast("long").alias("_pos"))
    now = today.select(*ROUTE_COLUMNS, F.lit(1).alias("_today"), F.lit(0).cast("long").alias("_pos"))
    both = hist.unionByName(now)
    return both.groupBy("userid", "dep", "arr").agg(
        F.max("depdate").alias("depdate"),
        F.max_by("cabin", F.struct("_today", "_pos")).alias("cabin"),
        F.sum("rate").alias("rate"),
    ).select(*ROUTE_COLUMNS)


def merge_scores(searches: DataFrame, cells: DataFrame, as_of=AS_OF) -> DataFrame:
    return merge_routes(unpack_routes(cells), route_counts(searches, as_of))


def blend(history: DataFrame, today: DataFrame, top: int = BLEND_TOP) -> DataFrame:
    return rank_routes(merge_routes(history, today), ["userid"], top=top)


def blended_routes(searches: DataFrame, cells: DataFrame, as_of=AS_OF, top: int = BLEND_TOP) -> DataFrame:
    """Each user's ``top`` routes after blending stored history with today's searches."""
    return blend(unpack_routes(cells), route_counts(searches, as_of), top)


RESPONSE_ROUTE = "array<struct<dep:string,arr:string,date:string,cabin:string,rate:double>>"


def _route_array(routes: DataFrame, name: str) -> DataFrame:
    entry = F.struct(
        F.col("rank").alias("r"),
        F.struct(F.col("dep").alias("dep"), F.col("arr").alias("arr"), day_text("depdate").alias("date"),
                 F.col("cabin").alias("cabin"), F.col("rate").cast("double").alias("rate")).alias("route"))
    ordered = F.sort_array(F.collect_list(entry), asc=False)
    return routes.groupBy("userid").agg(F.transform(ordered, lambda x: x["route"]).alias(name))


def responses(today_top: DataFrame, blended_top: DataFrame) -> DataFrame:
    """One response per user: today's and the blended routes, worst first, and their JSON document."""
    cur = _route_array(today_top, "curday")
    comp = _route_array(blended_top, "compose")
    joined = cur.join(comp, "userid", "full_outer")
    doc = F.to_json(F.struct(F.col("curday"), F.col("compose")), {"ignoreNullFields": "false"})
    return joined.select("userid", F.col("curday").cast(RESPONSE_ROUTE), F.col("compose").cast(RESPONSE_ROUTE),
                         doc.alias("response"))


def user_responses(searches: DataFrame, cells: DataFrame, as_of=AS_OF, today_top: int = TODAY_TOP,
                   blend_top: int = BLEND_TOP) -> DataFrame:
    """One response per user, computed in a single pass.

    History and today's counts are merged once; each merged route keeps today's
    own rate and day next to the blended ones. A route then enters up to two
    rankings, which are cut to their top before they are shuffled, so a user with
    very many routes doesn't fill a task. The result equals :func:`responses` of
    :func:`today_routes` and :func:`blended_routes`, with one scan of the search log.
    """
    hist = unpack_routes(cells).select(*ROUTE_COLUMNS, F.lit(0).alias("_today"),
                                       F.col("pos").cast("long").alias("_pos"))
    now = route_counts(searches, as_of).select(*ROUTE_COLUMNS, F.lit(1).alias("_today"),
                                               F.lit(0).cast("long").alias("_pos"))
    merged = hist.unionByName(now).groupBy("userid", "dep", "arr").agg(
        F.max("depdate").alias("depdate"),
        F.max_by("cabin", F.struct("_today", "_pos")).alias("cabin"),
        F.sum("rate").alias("rate"),
        F.max("_today").alias("_has_today"),
        F.max(F.when(F.col("_today") == 1, F.col("rate"))).alias("_t_rate"),
        F.max(F.when(F.col("_today") == 1, F.col("depdate"))).alias("_t_depdate"))
    blended = F.struct(F.lit(False).alias("today"), F.col("depdate"), F.col("rate"))
    own = F.struct(F.lit(True).alias("today"), F.col("_t_depdate").alias("depdate"), F.col("_t_rate").alias("rate"))
    sides = F.when(F.col("_has_today") == 1, F.array(blended, own)).otherwise(F.array(blended))
    entries = merged.select("userid", "dep", "arr", "cabin", F.explode(sides).alias("_side")).select(
        "userid", "dep", "arr", "cabin", "_side.*")
    ranked = rank_routes(entries, ["userid", "today"], top=max(today_top, blend_top))

    route = F.struct(F.col("dep").alias("dep"), F.col("arr").alias("arr"), day_text("depdate").alias("date"),
                     F.col("cabin").alias("cabin"), F.col("rate").cast("double").alias("rate"))
    entry = F.struct(F.col("rank").alias("r"), route.alias("x"))
    per_user = ranked.groupBy("userid").agg(
        F.sort_array(F.collect_list(F.when(F.col("today") & (F.col("rank") <= today_top), entry)), asc=False).alias("_cur"),
        F.sort_array(F.collect_list(F.when(~F.col("today") & (F.col("rank") <= blend_top), entry)), asc=False).alias("_comp"))

    def side(col):
        return F.when(F.size(col) > 0, F.transform(col, lambda e: e["x"])).cast(RESPONSE_ROUTE)

    out = per_user.select("userid", side(F.col("_cur")).alias("curday"), side(F.col("_comp")).alias("compose"))
    doc = F.to_json(F.struct(F.col("curday"), F.col("compose")), {"ignoreNullFields": "false"})
    return out.select("userid", "curday", "compose", doc.alias("response"))
