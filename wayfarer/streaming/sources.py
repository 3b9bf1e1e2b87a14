"""Streaming sources over Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a directory as is, a single file as a one-file glob."""
    if is_directory(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (new files are picked up as they land)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, path))
