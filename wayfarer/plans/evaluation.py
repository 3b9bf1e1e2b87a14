"""Scoring predicted routes against what buyers actually bought.

A ticket is a paid order-detail row booked since yesterday for a flight not yet
departed. Each buyer's tickets are compared with the routes predicted for them
(the blend of stored history and today's searches): a ticket is a hit when its
directed route is among the predictions. The evaluation keeps one row per buyer.

Scale notes: the ticket join is a plain equi-join on ``order_id`` after both sides
are filtered at the scan; adaptive execution turns it into a broadcast join only
when the filtered side is measured to be small. Tickets are reduced to
(buyer, route, count) before the per-buyer list is built, so a buyer with very
many tickets costs one row per distinct route in the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.codes import normalize_code
from wayfarer.functions.dates import as_date, parse_day, utc_day
from wayfarer.functions.packing import route_item, with_rate_text
from wayfarer.operators.ranking import rank_routes
from wayfarer.operators.scoring import decay_weight
from wayfarer.plans.blend import BLEND_TOP, blended_routes
from wayfarer.plans.profiles import ANONYMOUS_USER, AS_OF, DECAY, LOOKBACK_DAYS, PROFILE_TOP

# Order statuses that mean paid or ticketed, compared as exact text.
PAID_STATUSES = ["5", "52", "53", "71", "73", "74", "75"]


def _tickets(orders: DataFrame, details: DataFrame, since: Column, until: Column | None,
             departs_from: Column, statuses=PAID_STATUSES) -> DataFrame:
    o = orders.where(F.col("orderstatue").isin(statuses) & (F.col("dt") >= since))
    d = details.where((F.col("dt") >= since) & (utc_day("dep_time") >= departs_from))
    if until is not None:
        o = o.where(F.col("dt") <= until)
        d = d.where(F.col("dt") <= until)
    o = o.select("order_id", F.col("user_id").alias("userid"))
    d = d.select("order_id", "detail_id", "dep_code", "arr_code", "dep_time", "cabin")
    return d.join(o, "order_id")


def eligible_tickets(orders: DataFrame, details: DataFrame, as_of=AS_OF, statuses=PAID_STATUSES) -> DataFrame:
    """Paid tickets booked since ``as_of - 1`` (no upper bound) departing on or after ``as_of`` (UTC)."""
    day = F.lit(as_date(as_of))
    joined = _tickets(orders, details, F.date_sub(day, 1), None, day, statuses)
    return joined.select(
        "order_id", "detail_id", "userid", normalize_code("dep_code").alias("dep"),
        normalize_code("arr_code").alias("arr"), "dep_time", "cabin")


def attach_predictions(tickets: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every buyer with each predicted route; a buyer without predictions keeps one row of nulls."""
    buyers = tickets.select("userid").distinct()
    return buyers.join(predictions.select("userid", "dep", "arr", "rank"), "userid", "left")


def flag_hits(tickets: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each ticket with ``hit``: is its directed route among the buyer's predictions? Nulls never match."""
    predicted = predictions.select("userid", "dep", "arr", F.lit(True).alias("_hit")).distinct()
    flagged = tickets.join(predicted, ["userid", "dep", "arr"], "left")
    return flagged.select("detail_id", "userid", "dep", "arr", F.coalesce("_hit", F.lit(False)).alias("hit"))


def hit_counts(flags: DataFrame) -> DataFrame:
    """Per buyer: hits (``num``), tickets (``ticketsize``) and all bought routes sorted, repeats kept."""
    per_route = flags.groupBy("userid", "dep", "arr").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if(F.col("hit")).alias("hits"))
    per_user = per_route.groupBy("userid").agg(
        F.sum("hits").cast("int").alias("num"),
        F.sum("cnt").cast("int").alias("ticketsize"),
        F.sort_array(F.collect_list(F.struct("dep", "arr", "cnt"))).alias("_routes"),
    )
    tickets = F.flatten(F.transform(
        "_routes", lambda r: F.array_repeat(F.struct(r["dep"].alias("dep"), r["arr"].alias("arr")),
                                            r["cnt"].cast("int"))))
    return per_user.select("userid", "num", "ticketsize", tickets.alias("tickets"))


def evaluate(tickets: DataFrame, predictions: DataFrame) -> DataFrame:
    """One evaluation row per buyer: hits, tickets, bought routes and the packed predictions (or '').

    The predictions are read once: per user, one aggregation yields both the
    packed text and the list of predicted (dep, arr) pairs, and tickets reduced
    to (buyer, route, count) are joined to it once on the buyer.
    """
    items = with_rate_text(predictions).select(
        "userid", "rank", "dep", "arr",
        route_item(F.col("dep"), F.col("arr"), F.col("depdate"), F.col("cabin"), F.col("rate_text")).alias("item"))
    ordered = F.sort_array(F.collect_list(F.struct("rank", "item", "dep", "arr")), asc=False)
    per_user = items.groupBy("userid").agg(ordered.alias("e")).select(
        "userid", F.array_join(F.transform("e", lambda x: x["item"]), "#").alias("predict"),
        F.transform("e", lambda x: F.struct(x["dep"].alias("dep"), x["arr"].alias("arr"))).alias("routes"))
    bought = tickets.groupBy("userid", "dep", "arr").agg(F.count(F.lit(1)).alias("cnt"))
    joined = bought.join(per_user, "userid", "left")
    hit = F.coalesce(F.exists("routes", lambda r: (r["dep"] == F.col("dep")) & (r["arr"] == F.col("arr"))),
                     F.lit(False))
    per_buyer = joined.groupBy("userid").agg(
        F.sum(F.when(hit, F.col("cnt")).otherwise(F.lit(0))).cast("int").alias("num"),
        F.sum("cnt").cast("int").alias("ticketsize"),
        F.sort_array(F.collect_list(F.struct("dep", "arr", "cnt"))).alias("_routes"),
        F.first("predict", ignorenulls=True).alias("predict"))
    tickets_list = F.flatten(F.transform(
        "_routes", lambda r: F.array_repeat(F.struct(r["dep"].alias("dep"), r["arr"].alias("arr")),
                                            r["cnt"].cast("int"))))
    return per_buyer.select("userid", "num", "ticketsize", tickets_list.alias("tickets"),
                            F.coalesce("predict", F.lit("")).alias("predict"))


def buyers_predictions(tickets: DataFrame, searches: DataFrame, cells: DataFrame, as_of=AS_OF) -> DataFrame:
    """The blended routes of those who bought ``tickets``; nobody else's searches and profiles are read on."""
    buyers = tickets.select("userid").distinct()
    theirs = cells.join(buyers.withColumnRenamed("userid", "row_key"), "row_key", "left_semi")
    return blended_routes(searches.join(buyers, "userid", "left_semi"), theirs, as_of)


def evaluate_predictions(orders: DataFrame, details: DataFrame, searches: DataFrame, cells: DataFrame,
                         as_of=AS_OF) -> DataFrame:
    """One evaluation row per buyer."""
    tickets = eligible_tickets(orders, details, as_of)
    return evaluate(tickets, buyers_predictions(tickets, searches, cells, as_of))


def run_evaluation(spark: SparkSession, orders: DataFrame, details: DataFrame, searches: DataFrame,
                   cells: DataFrame, as_of=AS_OF, table: str = "evaluation") -> DataFrame:
    """Daily entry point: evaluate ``as_of`` and replace the catalog table ``table`` with the result."""
    result = evaluate_predictions(orders, details, searches, cells, as_of)
    result.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


def backtest_hit_rates(searches: DataFrame, orders: DataFrame, details: DataFrame, as_of=AS_OF,
                       days: int = LOOKBACK_DAYS, lookback_days: int = LOOKBACK_DAYS, decay: float = DECAY,
                       profile_top: int = PROFILE_TOP, blend_top: int = BLEND_TOP) -> DataFrame:
    """Replay profile building and evaluation for each of the ``days`` days ending at ``as_of``.

    All days run in one job: every input row is tagged with the replay days it
    can affect (a search with the ``lookback_days`` days after its log day, a
    ticket with its own day and the next), and every grouping key gains the
    replay day. The fan-out per row is bounded by ``lookback_days`` and no day
    sees rows logged after it.
    """
    last = as_date(as_of)
    first = last - _dt.timedelta(days=days - 1)
    lo, hi = F.lit(first), F.lit(last)

    # Only users who bought can have hits.
    buyers = orders.where(F.col("orderstatue").isin(PAID_STATUSES) & (F.col("dt") >= F.date_sub(lo, 1)) & (F.col("dt") <= hi)).select(
        F.col("user_id").alias("userid")).distinct()
    searches = searches.join(buyers, "userid", "left_semi")

    # History: route_profiles as of each replay day d, from searches with dt in [d-lookback, d-1] and
    # pdate >= d. Rows are first counted per (user, route, log day, last replay day they can count for),
    # which also applies every day-independent filter once, then spread over their replay days.
    window = searches.where((F.col("dt") >= F.lit(first - _dt.timedelta(days=lookback_days)))
                            & (F.col("dt") <= F.lit(last - _dt.timedelta(days=1))))
    pdate = parse_day("pdate")
    kept = window.where(((F.col("searchid") == F.lit("NULL")) | (F.col("usecache") == F.lit(1)))
                        & (F.col("userid") != F.lit(ANONYMOUS_USER)) & pdate.isNotNull())
    last_day = F.least(pdate, F.date_add("dt", lookback_days), hi)
    counted = kept.groupBy("userid", normalize_code("dep").alias("dep"), normalize_code("arr").alias("arr"),
                           "dt", last_day.alias("last_day")).agg(F.count(F.lit(1)).alias("n"))
    first_day = F.greatest(F.date_add("dt", 1), lo)
    spread = counted.where(first_day <= F.col("last_day")).withColumn(
        "day", F.explode(F.sequence(first_day, F.col("last_day"))))
    # Hits depend on which routes are predicted, so only rates matter here: no medians or cabins.
    weight = decay_weight(F.datediff("day", "dt"), decay, lookback_days)
    # Most rows are single searches; only repeated ones pay for a decimal product.
    weighted = F.when(F.col("n") == 1, weight).otherwise(weight * F.col("n").cast("decimal(18,0)"))
    hist_rates = spread.groupBy("day", "userid", "dep", "arr").agg(
        F.sum(weighted).cast("decimal(38,15)").alias("rate"))
    hist = rank_routes(hist_rates, ["day", "userid"], top=profile_top).select(
        "day", "userid", "dep", "arr", F.col("rate").cast("double").alias("rate"))

    # Today: every search logged on the replay day.
    now = searches.where((F.col("dt") >= lo) & (F.col("dt") <= hi)).select(
        F.col("dt").alias("day"), "userid", normalize_code("dep").alias("dep"), normalize_code("arr").alias("arr"))
    # Counted first, so that a route's rate is one sum of two numbers and doesn't depend on the order of rows.
    now = now.groupBy("day", "userid", "dep", "arr").agg(F.count(F.lit(1)).cast("double").alias("rate"))

    merged = hist.unionByName(now).groupBy("day", "userid", "dep", "arr").agg(F.sum("rate").alias("rate"))
    predicted = rank_routes(merged, ["day", "userid"], top=blend_top).select(
        "day", "userid", "dep", "arr", F.lit(True).alias("_hit"))

    # Tickets of day d: paid, both log days in [d-1, d], departing on or after d.
    o = orders.where(F.col("orderstatue").isin(PAID_STATUSES) & (F.col("dt") >= F.date_sub(lo, 1))
                     & (F.col("dt") <= hi)).select("order_id", F.col("user_id").alias("userid"),
                                                   F.col("dt").alias("_odt"))
    d = details.where((F.col("dt") >= F.date_sub(lo, 1)) & (F.col("dt") <= hi)).select(
        "order_id", "detail_id", normalize_code("dep_code").alias("dep"), normalize_code("arr_code").alias("arr"),
        utc_day("dep_time").alias("_dep_day"), F.col("dt").alias("_ddt"))
    joined = d.join(o, "order_id")
    start = F.greatest("_odt", "_ddt", lo)
    stop = F.least(F.date_add("_odt", 1), F.date_add("_ddt", 1), F.col("_dep_day"), hi)
    tickets = joined.where(start <= stop).withColumn("day", F.explode(F.sequence(start, stop)))

    flagged = tickets.join(predicted, ["day", "userid", "dep", "arr"], "left")
    per_day = flagged.groupBy("day").agg(
        F.count_distinct("userid").alias("buyers"), F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.coalesce("_hit", F.lit(False))).alias("hits"))
    spark = searches.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    out = calendar.join(per_day, "day", "left")
    return out.select(
        "day", F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        (F.col("hits") / F.col("tickets")).cast("double").alias("hit_rate"))
