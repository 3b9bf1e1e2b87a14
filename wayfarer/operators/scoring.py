"""Per-route search statistics.

One aggregation computes everything a route needs: the (possibly weighted)
search count, the upper median of the requested departure days and the cabin of
the latest search. All three are built-in aggregates with partial (map-side)
aggregation, so a group that holds a large share of the rows is reduced inside
each map task before anything is shuffled:

* the upper median -- element ``n div 2`` (0-based) of the sorted dates -- is
  ``percentile_disc(0.5)`` over the dates in *descending* order, whose buffer is a
  count per distinct day, not the list of rows;
* the latest cabin is ``max_by(cabin, seq)``, which keeps a null cabin.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def upper_median(sql_expr: str) -> Column:
    """Element ``n div 2`` (0-based) of the ascending non-null values of a numeric SQL expression, as a double.

    ``percentile_disc(0.5)`` over the values in descending order picks exactly that element.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {sql_expr} DESC)")


def upper_median_day(col: str) -> Column:
    """Element ``n div 2`` (0-based) of the ascending non-null dates; null when there are none."""
    return F.date_from_unix_date(upper_median(f"unix_date({col})").cast("int"))


def decay_weight(age_days: Column, decay: float, max_age: int) -> Column:
    """``decay ** age`` as an exact ``decimal(18,15)``, looked up from a literal table of ages 1..max_age.

    Powers of 0.7 up to age 15 have at most 15 decimals, so summing them as
    decimals is exact and two routes with equal history always tie exactly. The
    weights fit Spark's long-backed decimal form, so the per-row sum stays on
    its fast path; ages outside 1..max_age weigh nothing (null).
    """
    table = F.array(*[F.lit(w).cast("decimal(18,15)") for w in decay_weights(decay, max_age)])
    return F.get(table, age_days - 1)


def decay_weights(decay: float, max_age: int) -> list[Decimal]:
    """``decay ** age`` for ages 1..max_age, each rounded to 15 decimals (exact for 0.7 up to age 15)."""
    base = Decimal(repr(decay))
    return [(base ** age).quantize(Decimal(1).scaleb(-15), rounding=ROUND_HALF_UP) for age in range(1, max_age + 1)]


def route_stats(rows: DataFrame, keys: Sequence[str], weight: Column | None = None,
                date_col: str = "pdate", seq_col: str = "seq", cabin_col: str = "cabin") -> DataFrame:
    """Aggregate search rows per ``keys``.

    Returns ``keys`` plus ``rate`` (sum of ``weight``, or the row count as a double),
    ``searches`` (row count), ``depdate`` (upper median of the non-null dates) and
    ``cabin`` (cabin of the greatest-``seq`` row).
    """
    rate = F.sum(weight) if weight is not None else F.count(F.lit(1)).cast("double")
    return rows.groupBy(*keys).agg(
        rate.alias("rate"),
        F.count(F.lit(1)).alias("searches"),
        upper_median_day(date_col).alias("depdate"),
        F.max_by(F.col(cabin_col), F.col(seq_col)).alias("cabin"),
    )


def weighted_upper_median(counts: Column, date_field: str = "pdate", count_field: str = "n") -> Column:
    """Upper median from ``array<struct<date, count>>``: element ``n div 2`` of the expanded sorted dates.

    Used where rows arrive pre-counted per day (streaming state); null dates and
    an empty array give null.
    """
    present = F.filter(counts, lambda x: x[date_field].isNotNull())
    ordered = F.array_sort(F.transform(present, lambda x: F.struct(x[date_field].alias("d"),
                                                                   x[count_field].cast("long").alias("n"))))
    target = F.aggregate(ordered, F.lit(0).cast("long"), lambda acc, x: acc + x["n"]) / F.lit(2)
    target = F.floor(target)
    init = F.struct(F.lit(0).cast("long").alias("acc"), F.lit(None).cast("date").alias("res"))
    walk = F.aggregate(
        ordered, init,
        lambda s, x: F.struct((s["acc"] + x["n"]).alias("acc"),
                              F.when(s["res"].isNull() & (s["acc"] + x["n"] > target), x["d"])
                              .otherwise(s["res"]).alias("res")),
        lambda s: s["res"])
    return walk
