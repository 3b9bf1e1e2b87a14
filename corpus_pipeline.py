"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.language_id import keep_known_languages
from wayfarer.llm.line_chunks import drop_repeated_passages
from wayfarer.llm.near_duplicates import drop_near_duplicates
from wayfarer.llm.packing import pack_documents
from wayfarer.llm.toxicity import drop_toxic
from wayfarer.session import new_work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; those without text or letters go."""
    return keep_known_languages(docs).select(docs.columns)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't like those labelled as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).select(docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; ``n_chars`` follows the text."""
    kept = drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_languages),
    ("toxicity", filter_toxicity),
    ("repeated passages", remove_repeats),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``. The results of the stages stay in the shared work folder."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
