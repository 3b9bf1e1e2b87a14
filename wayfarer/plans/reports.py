"""Run-log counts of the main inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(searches: DataFrame, cells: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows and distinct keys of the search log, the profile cells and the fare-quote lines."""
    def one(name: str, df: DataFrame, key: str) -> DataFrame:
        return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                      F.count_distinct(key).alias("keys"))

    return (one("flight_searches", searches, "userid")
            .unionByName(one("profile_cells", cells, "row_key"))
            .unionByName(one("fare_quote_lines", lines, "line_id")))
