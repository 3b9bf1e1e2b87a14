"""The cell mutation queue, applied continuously.

Arriving mutations are validated and appended to a queue table by a file sink,
which records every committed micro-batch in its log: a restart resumes from
the checkpoint and neither skips nor repeats a mutation. Batches arrive in
``batch_id`` order, so once a later batch shows up every earlier one is
complete; complete batches are applied by the same resumable job as the batch
path, which records the last applied batch. The newest batch may still grow: it
is shown in the resulting table, but not recorded as applied. Rejected mutations stay in the queue with their
reason and are also written to the apply job's quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.mutations import DECLARED_FAMILIES, classify_mutations
from wayfarer.plans.cell_jobs import apply_mutation_queue, with_open_batches
from wayfarer.sources.tables import SCHEMAS
from wayfarer.streaming.sources import read_stream


def start(spark: SparkSession, source: str, state_dir: str, files_per_trigger: int | None = None,
          available_now: bool = True, declared=DECLARED_FAMILIES):
    """Start appending validated mutations to ``state_dir/queue``; returns the running query."""
    stream = read_stream(spark, source, SCHEMAS["cell_mutations"], files_per_trigger)
    queued = classify_mutations(stream, declared)
    writer = (queued.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{state_dir}/queue_checkpoint")
              .option("path", f"{state_dir}/queue"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def queued(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/queue")


def quarantined(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected mutations with their seq and reason."""
    return queued(spark, state_dir).where(F.col("reason").isNotNull()).select(
        "seq", "batch_id", "op", "row_key", "reason")


def apply_complete(spark: SparkSession, cells: DataFrame, state_dir: str, final: bool = False) -> DataFrame:
    """Apply every complete batch of the queue and return the table; all of it when ``final``, which says that no batch will grow."""
    queue = queued(spark, state_dir).drop("reason")
    through = None
    if not final:
        newest = queue.agg(F.max("batch_id").alias("b")).collect()[0]["b"]
        through = None if newest is None else int(newest) - 1
    return apply_mutation_queue(spark, cells, queue, f"{state_dir}/apply", through_batch=through)


def run_to_end(spark: SparkSession, source: str, cells: DataFrame, state_dir: str) -> DataFrame:
    """Consume everything available and return the table with the whole queue applied, the newest batch as far as it has come."""
    query = start(spark, source, state_dir)
    query.awaitTermination()
    apply_complete(spark, cells, state_dir)
    return with_open_batches(spark, cells, queued(spark, state_dir).drop("reason"), f"{state_dir}/apply")
