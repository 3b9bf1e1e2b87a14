"""Route profiles: each user's favourite routes from recent searches.

The daily profile job reads the search log, keeps the searches that say
something about a user's plans (last fifteen log days, served from the cache or
without a live query, a known user, a departure still ahead), scores every route
by recency-weighted search count and keeps each user's six best. The same
building blocks serve the report, packing and evaluation jobs.

Plan shape: one Parquet scan with the day filter pushed down, one hash
aggregation with partial aggregation, one window top-k that Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle. No Python runs per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.codes import normalize_code
from wayfarer.functions.dates import as_date, parse_day
from wayfarer.functions.packing import best_last, route_item, route_object, with_rate_text
from wayfarer.operators.ranking import rank_routes
from wayfarer.operators.scoring import decay_weight, route_stats

AS_OF = _dt.date(2026, 3, 31)
LOOKBACK_DAYS = 15
DECAY = 0.7
PROFILE_TOP = 6
ANONYMOUS_USER = "0"


def _as_of(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_date(as_of))


def recent_search_filter(searches: DataFrame, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Rows that feed a profile as of ``as_of``.

    ``searchid`` is compared with the *text* ``NULL``: a true null passes only when
    the row was served from the cache. ``as_of`` may be a column, which lets one
    job evaluate many days at once.
    """
    day = _as_of(as_of)
    pdate = parse_day(searches["pdate"])
    return (
        (searches["dt"] >= F.date_sub(day, lookback_days))
        & (searches["dt"] <= F.date_sub(day, 1))
        & ((searches["searchid"] == F.lit("NULL")) | (searches["usecache"] == F.lit(1)))
        & (searches["userid"] != F.lit(ANONYMOUS_USER))
        & (pdate >= day)
    )


def recent_searches(searches: DataFrame, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The profile input rows, codes as written."""
    return searches.where(recent_search_filter(searches, as_of, lookback_days)).select(
        "seq", "userid", "dep", "arr", F.col("searchcabincode").alias("cabin"),
        parse_day("pdate").alias("pdate"), "dt",
    )


def normalize_cities(searches: DataFrame) -> DataFrame:
    """Every search with city-group codes replaced on both ends."""
    return searches.select("seq", normalize_code("dep").alias("dep"), normalize_code("arr").alias("arr"))


def _profile_input(searches: DataFrame, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    rows = recent_searches(searches, as_of, lookback_days)
    return rows.select(
        "seq", "userid", normalize_code("dep").alias("dep"), normalize_code("arr").alias("arr"),
        "cabin", "pdate", "dt",
    )


def profile_route_stats(searches: DataFrame, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS,
                        decay: float = DECAY) -> DataFrame:
    """Per (userid, dep, arr): exact decimal ``rate``, ``searches``, ``depdate`` and ``cabin``."""
    rows = _profile_input(searches, as_of, lookback_days)
    weight = decay_weight(F.datediff(_as_of(as_of), F.col("dt")), decay, lookback_days)
    return route_stats(rows, ["userid", "dep", "arr"], weight=weight)


def decayed_scores(searches: DataFrame, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS,
                   decay: float = DECAY) -> DataFrame:
    """Recency-weighted score and search count per user and route, before any cut."""
    rows = _profile_input(searches, as_of, lookback_days)
    weight = decay_weight(F.datediff(_as_of(as_of), F.col("dt")), decay, lookback_days)
    return rows.groupBy("userid", "dep", "arr").agg(
        F.sum(weight).cast("double").alias("score"), F.count(F.lit(1)).alias("searches"))


def route_departure_median(searches: DataFrame, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Upper median of the requested departure days per user and route."""
    rows = _profile_input(searches, as_of, lookback_days)
    stats = route_stats(rows, ["userid", "dep", "arr"])
    return stats.select("userid", "dep", "arr", F.col("searches").alias("n"), "depdate")


def route_last_cabin(searches: DataFrame, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Cabin of the latest (greatest ``seq``) search per user and route, kept even if null."""
    rows = _profile_input(searches, as_of, lookback_days)
    return rows.groupBy("userid", "dep", "arr").agg(
        F.max("seq").alias("seq"), F.max_by("cabin", "seq").alias("cabin"))


def ranked_routes(searches: DataFrame, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS,
                  decay: float = DECAY) -> DataFrame:
    """Every route of every user with its rank, no cut."""
    stats = profile_route_stats(searches, as_of, lookback_days, decay)
    ranked = rank_routes(stats, ["userid"])
    return ranked.select("userid", "dep", "arr", F.col("rate").cast("double").alias("rate"), F.col("rank").cast("int"))


def profile_routes_exact(searches: DataFrame, as_of=AS_OF, top: int = PROFILE_TOP,
                         lookback_days: int = LOOKBACK_DAYS, decay: float = DECAY) -> DataFrame:
    """Top ``top`` routes per user, keeping the exact decimal rate for text output."""
    stats = profile_route_stats(searches, as_of, lookback_days, decay)
    ranked = rank_routes(stats, ["userid"], top=top)
    return ranked.select("userid", "dep", "arr", "depdate", "cabin", "rate", F.col("rank").cast("int"))


def route_profiles(searches: DataFrame, as_of=AS_OF, top: int = PROFILE_TOP,
                   lookback_days: int = LOOKBACK_DAYS, decay: float = DECAY) -> DataFrame:
    """Each user's ``top`` favourite routes with depdate, cabin, rate and rank."""
    exact = profile_routes_exact(searches, as_of, top, lookback_days, decay)
    return exact.withColumn("rate", F.col("rate").cast("double"))


def best_route(searches: DataFrame, as_of=AS_OF) -> DataFrame:
    """Each user's rank-1 route."""
    return (profile_routes_exact(searches, as_of, top=1)
            .select("userid", "dep", "arr", "depdate", "cabin", F.col("rate").cast("double").alias("rate")))


def pack_route_list(routes: DataFrame) -> DataFrame:
    """``userid, n, data`` with ``data`` the '#'-joined items, best route last."""
    routes = with_rate_text(routes)
    item = route_item(F.col("dep"), F.col("arr"), F.col("depdate"), F.col("cabin"), F.col("rate_text"))
    packed = best_last(routes, item)
    return packed.select("userid", "n", F.array_join("items", "#").alias("data"))


def json_route_list(routes: DataFrame) -> DataFrame:
    """``userid, offline`` with ``offline`` a compact JSON array, best route last."""
    routes = with_rate_text(routes)
    obj = route_object(F.col("dep"), F.col("arr"), F.col("depdate"), F.col("cabin"), F.col("rate_text"))
    listed = best_last(routes, obj)
    return listed.select("userid", F.concat(F.lit("["), F.array_join("items", ","), F.lit("]")).alias("offline"))


def pack_routes(searches: DataFrame, as_of=AS_OF) -> DataFrame:
    return pack_route_list(profile_routes_exact(searches, as_of))


def routes_json(searches: DataFrame, as_of=AS_OF) -> DataFrame:
    return json_route_list(profile_routes_exact(searches, as_of))


def preview(searches: DataFrame, as_of=AS_OF, rows: int = 2) -> DataFrame:
    """The ``rows`` profile input records with the smallest ``seq`` (a top-k, not a scan of everything)."""
    return recent_searches(searches, as_of).orderBy("seq").limit(rows)
