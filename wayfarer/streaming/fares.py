"""The fare loader as a stream.

Quote lines are parsed as they arrive and appended by two file sinks: valid
cells under ``table/stream_cells`` (partitioned by departure year) and rejected lines
under ``table/stream_rejected`` with their ``line_id`` and reason. Readers of the fare
table take these together with what the hourly loader wrote. File sinks commit
each micro-batch exactly once through their log, so a restart after a stop
neither loses nor repeats a line. Reading resolves the latest line per cell
version, so a file split over several micro-batches ends with the same table as
the hourly loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.plans.fares import fare_cells, read_fares
from wayfarer.sources.quotes import read_quotes
from wayfarer.sources.tables import SCHEMAS
from wayfarer.streaming.sources import read_stream


def start(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None,
          available_now: bool = True):
    """Start both sinks; returns the two running queries."""
    lines = read_stream(spark, source, SCHEMAS["fare_quote_lines"], files_per_trigger)
    cells = (fare_cells(lines).writeStream.format("parquet").outputMode("append").partitionBy("depart_year")
             .option("checkpointLocation", f"{table}/cells_checkpoint").option("path", f"{table}/stream_cells"))
    rejected = (read_quotes(lines).where(F.col("error").isNotNull())
                .select("line_id", "day", "hour", "kind", "error")
                .writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", f"{table}/rejected_checkpoint").option("path", f"{table}/stream_rejected"))
    if available_now:
        cells, rejected = cells.trigger(availableNow=True), rejected.trigger(availableNow=True)
    else:
        cells, rejected = cells.trigger(processingTime="1 minute"), rejected.trigger(processingTime="1 minute")
    return cells.start(), rejected.start()


def run_to_end(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Load everything available under ``source`` and return the fare table."""
    for query in start(spark, source, table):
        query.awaitTermination()
    return read_fares(spark, table)
