"""Resolving "not modified" revisits of a web archive to the full responses they stand for.

A crawler that gets status 304 stores a revisit without a body. Its content is that of the latest earlier full
response of the same address, if the validators agree. Addresses are compared in a canonical form. The
search for the latest response works by address and period, with the last response of earlier
periods carried over, so an address with very many captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that a 304 response may not change: they describe the stored body or one connection.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
                 "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]
#: Captures of an address are searched in periods of so many seconds.
PERIOD = 86_400


def canonical_url(url: Column) -> Column:
    """An address without fragment, default port and user name, its scheme and host in lower case, its path at least ``/``.

    Text that isn't an address with a host stays as it is, without white space around it.
    """
    pattern = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#:]+)\.?(?::([0-9]*))?([^?#]*)(\?[^#]*)?(#.*)?$"
    text = F.trim(url)
    part = lambda i: F.regexp_extract(text, pattern, i)
    scheme = F.lower(part(1))
    usual = (part(3) == "") | ((scheme == "http") & (part(3) == "80")) | ((scheme == "https") & (part(3) == "443"))
    whole = F.concat(scheme, F.lit("://"), F.lower(F.rtrim(part(2), F.lit("."))), F.when(usual, "").otherwise(F.concat(F.lit(":"), part(3))),
                     F.when(part(4) == "", "/").otherwise(part(4)), part(5))
    return F.when(text.rlike(pattern), whole).otherwise(text)


def _entries(headers: Column) -> Column:
    """Header fields with names in lower case; of fields that differ in case only, the last one."""
    fields = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.filter(fields, lambda e, i: ~F.exists(F.slice(fields, i + 2, F.greatest(F.size(fields), F.lit(1))), lambda later: later["key"] == e["key"]))


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Stored header fields, updated with those of a 304 response that it may change."""
    new = F.filter(_entries(fresh), lambda e: ~e["key"].isin(FIXED_HEADERS))
    old = F.filter(_entries(stored), lambda e: ~F.exists(new, lambda n: n["key"] == e["key"]))
    return F.map_from_entries(F.concat(old, new))


def resolve_revisits(records: DataFrame, period: int = PERIOD) -> DataFrame:
    """Find the full response behind every revisit.

    ``records`` has ``record_id`` (long, distinct, not null), ``kind`` (``response`` or ``revisit``; others are ignored), ``url``,
    ``captured`` (timestamp) and ``headers`` (map of texts); other columns are ignored. Of responses captured at the same instant
    the greatest ``record_id`` counts as the latest; a response at the very instant of the revisit is not earlier.

    Returns per revisit ``record_id, url`` (canonical), ``response_id, status, headers``. The status is ``resolved``; ``changed`` if the ``ETag``
    (compared without its weakness mark), or else ``Last-Modified``, differs from the stored one; ``unverified`` if the revisit has neither;
    ``missing`` if there is no earlier response, also if url or time is null. Headers are merged for resolved and
    unverified revisits, and the revisit's own otherwise.
    """
    known = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "kind", canonical_url(F.col("url")).alias("url"), F.unix_micros(F.col("captured").cast("timestamp")).alias("at"), "headers")
    timed = known.select("record_id", "kind", "url", "at").where(F.col("url").isNotNull() & F.col("at").isNotNull())
    timed = timed.withColumn("period", F.floor(F.col("at") / F.lit(period * 1_000_000)))
    response = F.when(F.col("kind") == "response", F.struct("at", "record_id"))
    near = Window.partitionBy("url", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = timed.withColumn("within", F.max(response).over(near)).where("kind = 'revisit'")
    periods = timed.groupBy("url", "period").agg(F.max(response).alias("last"))
    before = Window.partitionBy("url").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select("url", "period", F.max("last").over(before).alias("before"))
    found = within.join(carried, ["url", "period"], "left").select("record_id", F.coalesce("within.record_id", "before.record_id").alias("response_id"))

    stored = known.where("kind = 'response'").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"))
    revisits = known.where("kind = 'revisit'").select("record_id", "url", "headers")
    joined = revisits.join(found, "record_id", "left").join(stored, "response_id", "left")
    field = lambda headers, name: F.element_at(F.transform(F.filter(_entries(F.col(headers)), lambda e: e["key"] == name), lambda e: e["value"]), 1)
    first = lambda headers, name: F.when(F.exists(_entries(F.col(headers)), lambda e: e["key"] == name), field(headers, name))
    tag = lambda headers: F.regexp_replace(first(headers, "etag"), "^W/", "")
    same = F.when(tag("headers").isNotNull(), F.coalesce(tag("headers") == tag("stored"), F.lit(False))).when(
        first("headers", "last-modified").isNotNull(), F.coalesce(first("headers", "last-modified") == first("stored", "last-modified"), F.lit(False)))
    status = F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    return joined.withColumn("status", status).select(
        "record_id", "url", "response_id", "status",
        F.when(F.col("status").isin("resolved", "unverified"), merged_headers(F.col("stored"), F.col("headers"))).otherwise(F.map_from_entries(_entries(F.col("headers")))).alias("headers"))
