"""Today's top routes per user, kept current while searches stream in.

Searches of the day are counted per (user, route, requested day) by a
stateful streaming aggregation; Spark keeps that state in the checkpoint, so a
restart neither loses nor double counts rows, and late rows simply update
their day's counts (a row belongs to its log day ``dt``). Each micro-batch
appends the groups it changed, tagged with the batch id, to a state table; the
current view takes each group's latest version and ranks routes exactly as the
batch job does. Replaying a micro-batch after a failure appends identical rows,
which the view ignores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.codes import normalize_code
from wayfarer.functions.dates import as_date, parse_day
from wayfarer.operators.ranking import rank_routes
from wayfarer.operators.scoring import weighted_upper_median
from wayfarer.plans.blend import TODAY_TOP
from wayfarer.sources.tables import SCHEMAS
from wayfarer.streaming.sources import read_stream

GROUP = ["userid", "dep", "arr", "pdate"]


def day_counts(searches: DataFrame, as_of) -> DataFrame:
    """Streaming counts of the day's searches per (user, route, requested day) with the latest (seq, cabin)."""
    today = searches.where(F.col("dt") == F.lit(as_date(as_of))).select(
        "seq", "userid", normalize_code("dep").alias("dep"), normalize_code("arr").alias("arr"),
        parse_day("pdate").alias("pdate"), F.col("searchcabincode").alias("cabin"))
    return today.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("seq", "cabin")).alias("last"))


def start(spark: SparkSession, source: str, state_dir: str, as_of, files_per_trigger: int | None = None,
          available_now: bool = True):
    """Start the streaming count; returns the running query."""
    stream = read_stream(spark, source, SCHEMAS["flight_searches"], files_per_trigger)
    counts = day_counts(stream, as_of)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            f"{state_dir}/counts")

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_top_routes(spark: SparkSession, state_dir: str, top: int = TODAY_TOP) -> DataFrame:
    """The current top routes per user from the state table."""
    counts = spark.read.parquet(f"{state_dir}/counts")
    latest = counts.groupBy(*GROUP).agg(F.max_by(F.struct("n", "last"), "batch_id").alias("v")).select(
        *GROUP, F.col("v.n").alias("n"), F.col("v.last").alias("last"))
    routes = latest.groupBy("userid", "dep", "arr").agg(
        F.sum("n").cast("double").alias("rate"),
        weighted_upper_median(F.collect_list(F.struct("pdate", "n"))).alias("depdate"),
        F.max("last").alias("last"))
    routes = routes.select("userid", "dep", "arr", "depdate", F.col("last.cabin").alias("cabin"), "rate")
    return rank_routes(routes, ["userid"], top=top)


def run_to_date(spark: SparkSession, source: str, state_dir: str, as_of) -> DataFrame:
    """Process everything available under ``source`` and return the current top routes."""
    query = start(spark, source, state_dir, as_of)
    query.awaitTermination()
    return current_top_routes(spark, state_dir)
