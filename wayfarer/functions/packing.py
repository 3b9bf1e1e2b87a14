"""Text forms of a user's route list, and their inverses.

A profile stores its routes twice: ``data`` packs them as
``(dep,arr,date,cabin,rate)`` items joined by ``#`` and ``offline`` holds the same
list as a JSON array. Both list the best route last. Everything here is column
expressions over arrays, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.dates import day_text, parse_day

# A plain or exponent-form decimal number, as accepted in a packed rate.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _plain_decimal_text(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", ".0")


def format_decimal_rate(col: Column | str) -> Column:
    """A decimal rate as plain text, rounded half-up to 15 places, trailing zeros removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_plain_decimal_text(c.try_cast("decimal(38,15)").cast("string")), F.lit("null"))


def with_double_rate_text(df: DataFrame, col: str = "rate", out: str = "rate_text") -> DataFrame:
    """Add ``out``: a double rate as plain text, rounded to 15 places from its exact binary value.

    A cast to decimal rounds the shortest decimal form of the double, which can
    differ in the 15th place from rounding the value itself (2.8318078341561095
    is really 2.83180783415610949...). Here the double is scaled by an exact power
    of two to an integer mantissa ``m`` (``x = m / 2^k``), and ``m * 10^15 / 2^k`` is
    rounded half-even with exact decimal integer arithmetic. The steps are
    separate projections so that each intermediate value is computed once.
    """
    c = F.col(col)
    x = F.abs(c)
    # Smaller values round to zero, and from 2^52 on every double is a whole number; neither needs the exact steps.
    usable = c.isNotNull() & ~F.isnan(c) & (x >= F.lit(4e-16)) & (x < F.lit(2.0 ** 52))
    # One below floor(log2 x), so that x * 2^k is an integer even when log2 rounds up.
    k = (F.lit(53) - F.floor(F.log2(F.when(usable, x).otherwise(F.lit(1.0))))).cast("int")
    step = df.withColumn("_rt_k", k)
    kk = F.col("_rt_k")
    low = F.pow(F.lit(2.0), F.least(kk, F.lit(62))).try_cast("long").cast("decimal(38,0)")
    high = F.pow(F.lit(2.0), F.greatest(kk - 62, F.lit(0))).try_cast("long").cast("decimal(38,0)")
    mantissa = (F.when(usable, x).otherwise(F.lit(1.0)) * F.pow(F.lit(2.0), kk)).try_cast("long").cast("decimal(38,0)")
    step = step.withColumn("_rt_div", (low * high).cast("decimal(38,0)")).withColumn(
        "_rt_scaled", (mantissa * F.lit(10 ** 15).cast("decimal(38,0)")).cast("decimal(38,0)"))
    div, scaled = F.col("_rt_div"), F.col("_rt_scaled")
    step = step.withColumn("_rt_q0", F.floor(scaled / div).cast("decimal(38,0)"))
    q0 = F.col("_rt_q0")
    step = step.withColumn("_rt_r0", (scaled - q0 * div).cast("decimal(38,0)"))
    r0 = F.col("_rt_r0")
    step = step.withColumn("_rt_q1", F.when(r0 < 0, q0 - 1).when(r0 >= div, q0 + 1).otherwise(q0)
                           .cast("decimal(38,0)"))
    q1 = F.col("_rt_q1")
    step = step.withColumn("_rt_twice", ((scaled - q1 * div) * 2).cast("decimal(38,0)"))
    twice = F.col("_rt_twice")
    odd = F.pmod(q1, F.lit(2).cast("decimal(38,0)")) == 1
    rounded = F.when((twice > div) | ((twice == div) & odd), q1 + 1).otherwise(q1)
    step = step.withColumn("_rt_whole", rounded.cast("decimal(38,0)").cast("string"))
    whole = F.col("_rt_whole")
    step = step.withColumn("_rt_digits", F.lpad(whole, F.greatest(F.lit(16), F.length(whole)), F.lit("0")))
    digits = F.col("_rt_digits")
    plain = _plain_decimal_text(F.concat(F.regexp_replace(digits, "[0-9]{15}$", ""), F.lit("."),
                                         F.substring(digits, -15, 15)))
    text = F.when(x < 4e-16, F.lit("0.0")).when(x >= 2.0 ** 52, F.format_string("%.1f", x)).otherwise(plain)
    signed = F.when((c < 0) & (text != "0.0"), F.concat(F.lit("-"), text)).otherwise(text)
    finite = c.isNotNull() & ~F.isnan(c) & (x != F.lit(float("inf")))
    step = step.withColumn(out, F.when(finite, signed).otherwise(F.lit("null")))
    return step.drop("_rt_k", "_rt_div", "_rt_scaled", "_rt_q0", "_rt_r0", "_rt_q1", "_rt_twice", "_rt_whole",
                     "_rt_digits")


def with_rate_text(df: DataFrame, col: str = "rate", out: str = "rate_text") -> DataFrame:
    """Add ``out``, the rate column as plain decimal text, exact for decimal and double columns.

    Rounded to 15 places, trailing zeros removed, at least one decimal (``1.19``,
    ``3.0``); a null rate is the text ``null``.
    """
    from pyspark.sql.types import DecimalType

    if isinstance(df.schema[col].dataType, DecimalType):
        return df.withColumn(out, format_decimal_rate(col))
    return with_double_rate_text(df, col, out)


def route_item(dep: Column, arr: Column, depdate: Column, cabin: Column, rate: Column) -> Column:
    """One packed item ``(dep,arr,yyyy-MM-dd,cabin,rate)``; a null field is the text ``null``.

    ``rate`` is the rate already rendered as text (see :func:`with_rate_text`).
    """
    null = F.lit("null")
    return F.concat(
        F.lit("("), F.coalesce(dep, null), F.lit(","), F.coalesce(arr, null), F.lit(","),
        F.coalesce(day_text(depdate), null), F.lit(","), F.coalesce(cabin, null), F.lit(","),
        rate, F.lit(")"),
    )


def route_object(dep: Column, arr: Column, depdate: Column, cabin: Column, rate: Column) -> Column:
    """One compact JSON object ``{"dep":..,"arr":..,"date":..,"cabin":..,"rate":..}``.

    Strings are escaped by ``to_json``; the rate text (see :func:`with_rate_text`) is
    spliced in as a plain JSON number so that it prints exactly as in the packed text.
    """
    head = F.to_json(
        F.struct(dep.alias("dep"), arr.alias("arr"), day_text(depdate).alias("date"), cabin.alias("cabin")),
        {"ignoreNullFields": "false"},
    )
    return F.concat(F.regexp_replace(head, "}$", ""), F.lit(',"rate":'), rate, F.lit("}"))


def best_last(routes: DataFrame, item: Column, key: str = "userid", rank_col: str = "rank") -> DataFrame:
    """Per ``key``: the items ordered from the highest rank number down to rank 1, and their count."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), item.alias("item"))), asc=False)
    return routes.groupBy(key).agg(
        F.transform(ordered, lambda x: x["item"]).alias("items"),
        F.count(F.lit(1)).cast("int").alias("n"),
    )


def unpack_items(data: Column) -> Column:
    """Parse packed route text into ``array<struct<pos, dep, arr, depdate, cabin, rate>>``.

    The text splits on ``#``; each item loses its parentheses and splits on ``,``.
    Items without five fields, a real ``yyyy-MM-dd`` date and a numeric rate are
    skipped; ``pos`` is the item's 1-based place in the text. The cabin text
    ``null`` means null. Fields are kept as written, without trimming. Null or
    empty text gives an empty array.
    """
    items = F.split(F.when(data != F.lit(""), data), "#")
    zipped = F.arrays_zip(F.sequence(F.lit(1), F.size(items)).alias("pos"), items.alias("item"))

    def parse(x):
        fields = F.split(F.translate(x["item"], "()", ""), ",")
        cabin = F.get(fields, 3)
        rate_text = F.get(fields, 4)
        return F.struct(
            x["pos"].cast("int").alias("pos"),
            F.get(fields, 0).alias("dep"),
            F.get(fields, 1).alias("arr"),
            parse_day(F.get(fields, 2)).alias("depdate"),
            F.when(cabin != F.lit("null"), cabin).alias("cabin"),
            F.when(rate_text.rlike(NUMBER_PATTERN), rate_text.try_cast("double")).alias("rate"),
            F.size(fields).alias("nfields"),
        )

    parsed = F.transform(F.coalesce(zipped, F.array()), parse)
    kept = F.filter(parsed, lambda r: (r["nfields"] == 5) & r["depdate"].isNotNull() & r["rate"].isNotNull())
    return F.transform(kept, lambda r: F.struct(r["pos"].alias("pos"), r["dep"].alias("dep"), r["arr"].alias("arr"),
                                                r["depdate"].alias("depdate"), r["cabin"].alias("cabin"),
                                                r["rate"].alias("rate")))


OFFLINE_SCHEMA = "array<struct<dep:string,arr:string,date:string,cabin:string,rate:double>>"
OFFLINE_TEXT_SCHEMA = f"array<{OFFLINE_SCHEMA}>"


def unpack_offline_list(text: Column) -> Column:
    """Parse a stored offline list (single or double quotes) into an array of routes.

    Text that is not a bracketed list of route objects gives an empty array.
    """
    listed = F.when(F.trim(text).startswith("["), text)
    # Read as the only element of an outer list, so that text behind the list makes it invalid.
    outer = F.from_json(F.concat(F.lit("["), listed, F.lit("]")), OFFLINE_TEXT_SCHEMA, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    return F.coalesce(F.when(F.size(outer) == 1, F.get(outer, 0)), F.array().cast(OFFLINE_SCHEMA))


def flatten_routes(rows: DataFrame, routes_col: str, key_col: str = "userid") -> DataFrame:
    """One row per element of an exported route array (for example a response's ``compose``), with its position."""
    exploded = rows.select(key_col, F.posexplode(routes_col).alias("pos", "route"))
    return exploded.select(key_col, (F.col("pos") + 1).cast("int").alias("pos"), "route.*")
