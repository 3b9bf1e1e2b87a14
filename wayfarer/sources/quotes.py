"""Raw fare-quote lines.

A quote file holds one JSON object per line with the route (``dc``, ``ac``), the
departure day ``da`` (``yyyy-MM-dd``) and ``dl``, the list of flight records. The
search day, hour and flight kind (``zhifei`` direct, ``zhongzhuan`` connecting)
come from the file, not the line.

Parsing is one ``from_json`` per line with ``dl`` declared as text, which keeps
the flight list as compact JSON without describing its inner shape. Lines that
cannot be used are kept with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.dates import parse_day

LINE_SCHEMA = "array<struct<dc:string,ac:string,da:string,dl:string>>"


def parse_quote(line: Column) -> Column:
    """The struct ``(dc, ac, da, dl)`` as the only element of a list; null or another length for a line that is not one JSON object.

    The line is read as the only element of a list, so text behind the object makes it invalid.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), line, F.lit("]")), LINE_SCHEMA, strict)


def read_quotes(lines: DataFrame) -> DataFrame:
    """One row per line with route, departure day, flight list and ``error`` (null when usable).

    ``error`` is ``json`` for a line that is not a JSON object, ``missing`` when
    ``dc``, ``ac`` or ``da`` is absent or null, ``date`` when ``da`` is not a real
    date; the first failing check wins. Readable fields are kept either way.
    """
    # Exploding the parsed line as the only element of a list keeps the optimizer from copying the parse into every use of a field.
    once = F.explode_outer(F.array(parse_quote(F.col("line")))).alias("listed")
    q = lines.select("line_id", "day", "hour", "kind", "line", once).withColumn("q", F.when(F.size("listed") == 1, F.get("listed", F.lit(0))))
    broken = F.col("q").isNull()
    cut_object = broken & F.ltrim(F.col("line")).startswith("{")

    def field(name: str):
        # A cut-off object still yields the string fields written before the cut.
        salvaged = F.nullif(F.regexp_extract(F.col("line"), '"' + name + r'":\s*"([^"\\]*)"', 1), F.lit(""))
        return F.when(cut_object, salvaged).when(~broken, F.col(f"q.{name}"))

    dc, ac, da_text = field("dc"), field("ac"), field("da")
    da = parse_day(da_text)
    error = (F.when(broken, F.lit("json"))
             .when(dc.isNull() | ac.isNull() | da_text.isNull(), F.lit("missing"))
             .when(da.isNull(), F.lit("date")))
    return q.select("line_id", "day", "hour", "kind", dc.alias("dc"), ac.alias("ac"), da.alias("da"),
                    F.when(~broken, F.col("q.dl")).alias("dl"), error.alias("error"))


def read_quote_file(spark: SparkSession, path: str, day, hour: int, kind: str) -> DataFrame:
    """Lines of one raw quote file (text, one JSON object per line) tagged with its day, hour and kind.

    ``line_id`` follows the file order (partition index, then position).
    """
    text = spark.read.text(path)
    return text.select(F.monotonically_increasing_id().alias("line_id"), F.lit(day).cast("date").alias("day"),
                       F.lit(hour).cast("int").alias("hour"), F.lit(kind).alias("kind"),
                       F.col("value").alias("line"))
