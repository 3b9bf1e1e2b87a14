"""Top-k routes per user.

Routes rank by rate descending, ties broken by dep then arr ascending in byte
order with nulls last, so the result never depends on shuffle order. A
``row_number() <= k`` filter is planned by Spark as a ``WindowGroupLimit``: each
map task keeps only its local top k per user before the shuffle, which keeps a
user with a huge number of routes from flooding one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def route_order(rate_col: str = "rate"):
    return [F.col(rate_col).desc_nulls_last(), F.col("dep").asc_nulls_last(), F.col("arr").asc_nulls_last()]


def rank_routes(routes: DataFrame, partition_cols: Sequence[str] = ("userid",), rate_col: str = "rate",
                top: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` per partition; keep ranks ``<= top`` when ``top`` is given."""
    window = Window.partitionBy(*partition_cols).orderBy(*route_order(rate_col))
    ranked = routes.withColumn(rank_col, F.row_number().over(window))
    if top is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(top))
    return ranked
