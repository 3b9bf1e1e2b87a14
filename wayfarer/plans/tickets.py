"""Jobs on sold tickets: order histories, departures in a time window, and the searches that led to a purchase."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions import binary
from wayfarer.functions.codes import normalize_code
from wayfarer.functions.dates import day_text, utc_day
from wayfarer.operators.ranged_tables import change_table, create_table, current_version, read_table
from wayfarer.operators.typed_maps import Conversions, load_maps
from wayfarer.plans.evaluation import PAID_STATUSES

TICKETS = "array<struct<dep:string,arr:string,date:string,cabin:string,fare:double>>"
#: An order history is written by order number and its tickets as JSON.
HISTORY_WRITERS = Conversions(binary.encode_string, lambda c: binary.encode_integer(c, 8), binary.encode_json)
HISTORY_READERS = Conversions(binary.decode_string, lambda c: binary.decode_integer(c, 8), lambda c: binary.decode_json(c, TICKETS))
#: Order numbers that one map of a user may span.
ORDERS_A_MAP = 4096


# --- order histories ---------------------------------------------------------------

def order_maps(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Each user's orders as ``row_key, cells``: maps from order number to its tickets and the time of the order.

    Orders without tickets have an empty list. A user with very many orders has several maps, each for a stretch of order numbers.
    """
    fare = F.when(F.abs("fare") < F.lit(float("inf")), F.col("fare"))
    ticket = F.struct(F.col("dep_code").alias("dep"), F.col("arr_code").alias("arr"), day_text(utc_day("dep_time")).alias("date"), "cabin", fare.alias("fare"))
    # A set drops the copies of a ticket.
    listed = details.groupBy("order_id").agg(F.array_sort(F.collect_set(F.struct("detail_id", ticket.alias("ticket")))).alias("t"))
    value = F.struct(F.coalesce("t.ticket", F.array().cast(TICKETS)).alias("value"), F.unix_millis("create_time").alias("ts"))
    rows = orders.join(listed, "order_id", "left").select(F.col("user_id").alias("row_key"), F.struct("order_id", value).alias("entry"))
    stretch = F.expr(f"entry.order_id div {ORDERS_A_MAP}")
    return rows.groupBy("row_key", stretch.alias("stretch")).agg(F.map_from_entries(F.collect_list("entry")).alias("cells")).drop("stretch")


def load_ticket_history(orders: DataFrame, details: DataFrame, path: str) -> DataFrame:
    """Load every user's orders into the history table under ``path`` and return its cells, decoded, with the stored qualifier."""
    stored = load_maps(order_maps(orders, details), path, HISTORY_WRITERS)
    read = HISTORY_READERS
    return stored.select(
        read.key(F.col("row_key")).alias("row_key"), read.qualifier(F.col("qualifier")).alias("order_id"), "qualifier", "ts", read.value(F.col("value")).alias("tickets"))


# --- departures --------------------------------------------------------------------

def sold_tickets(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Every ticket of a paid order once, with its buyer and the time of the order; route codes normalised."""
    paid = orders.where(F.col("orderstatue").isin(PAID_STATUSES)).select("order_id", F.col("user_id").alias("userid"), F.col("create_time").alias("bought_at"))
    tickets = details.select("detail_id", "order_id", normalize_code("dep_code").alias("dep"), normalize_code("arr_code").alias("arr"), "dep_time", "cabin")
    return tickets.dropDuplicates(["detail_id"]).join(paid, "order_id")


def load_departures(orders: DataFrame, details: DataFrame, path: str) -> DataFrame:
    """Load sold tickets into the table under ``path``, keyed by departure time and ticket; a ticket loaded again replaces itself.

    Only the key ranges that the tickets fall in are rewritten.
    """
    spark = orders.sparkSession
    key = F.concat(binary.encode_sortable(F.unix_micros("dep_time")), binary.encode_sortable("detail_id"))
    rows = sold_tickets(orders, details).select(key.alias("row_key"), "userid", "dep", "arr", "cabin")
    if current_version(spark, path) is None:
        return create_table(rows, path, "row_key")
    return change_table(spark, path, rows, lambda stored: stored.join(rows, "row_key", "left_anti").unionByName(rows))


def departing_tickets(spark: SparkSession, path: str, start: _dt.datetime, stop: _dt.datetime) -> DataFrame:
    """Tickets of the table under ``path`` with ``start <= dep_time < stop`` (times with a zone), read from the ranges that overlap the window."""
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    low, high = (binary.sortable_bytes((at - epoch) // _dt.timedelta(microseconds=1)) for at in (start, stop))
    time, ticket = F.substring("row_key", 1, 8), F.substring("row_key", 9, 8)
    return read_table(spark, path, low, high).select(
        "row_key", F.timestamp_micros(binary.decode_sortable(time)).alias("dep_time"), binary.decode_sortable(ticket).alias("detail_id"),
        "userid", "dep", "arr", "cabin")


# --- searches before a purchase ----------------------------------------------------

def searches_before_purchase(orders: DataFrame, details: DataFrame, searches: DataFrame) -> DataFrame:
    """For every sold ticket, how often its buyer had searched its route by then, and when last.

    Searches and purchases of a user's route are put in order within each day, and the days' totals are summed up to the day before. So no task
    holds more than one day of a route of one user, however many searches that user makes.
    """
    route = ["userid", "dep", "arr"]
    tickets = sold_tickets(orders, details).select(*route, utc_day("bought_at").alias("day"), F.col("bought_at").alias("at"), "detail_id")
    wanted = tickets.select(*route).distinct()
    made = searches.select("userid", normalize_code("dep").alias("dep"), normalize_code("arr").alias("arr"), utc_day("search_ts").alias("day"), F.col("search_ts").alias("at"), "seq")
    made = made.join(wanted, route, "left_semi").dropDuplicates(["seq"]).drop("seq")

    days = made.groupBy(*route, "day").agg(F.count("*").alias("searches"), F.max("at").alias("last"))
    both = days.unionByName(tickets.select(*route, "day").distinct(), allowMissingColumns=True)
    before = both.withColumn("day_no", F.unix_date("day"))
    earlier = Window.partitionBy(*route).orderBy("day_no").rangeBetween(Window.unboundedPreceding, -1)
    before = before.select(*route, "day", F.sum("searches").over(earlier).alias("n"), F.max("last").over(earlier).alias("last_before")).distinct()

    # At the same moment a search comes before the purchase.
    events = made.withColumn("detail_id", F.lit(None).cast("long")).unionByName(tickets)
    so_far = Window.partitionBy(*route, "day").orderBy("at", F.col("detail_id").isNotNull())
    search = F.when(F.col("detail_id").isNull(), F.col("at"))
    that_day = events.select("*", F.count(search).over(so_far).alias("today"), F.max(search).over(so_far).alias("last_today")).where("detail_id is not null")

    same = [that_day[c].eqNullSafe(before[c]) for c in (*route, "day")]
    last = F.coalesce("last_today", "last_before")
    return that_day.join(before, same, "left").select(
        "detail_id", *[that_day[c] for c in route], that_day["at"].alias("bought_at"),
        (F.col("today") + F.coalesce("n", F.lit(0))).alias("searches"), last.alias("last_search"),
        F.datediff(utc_day(that_day["at"]), utc_day(last)).alias("days_before"))
