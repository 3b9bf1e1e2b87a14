"""The corpus jobs over a folder of tables: ``documents``, ``labels`` and ``embeddings`` as Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.fingerprints import compare_with_edits
from wayfarer.llm.language_id import predict_languages
from wayfarer.llm.line_chunks import remove_repeated_passages
from wayfarer.llm.near_duplicates import near_duplicates
from wayfarer.llm.neighbours import nearest_vectors
from wayfarer.llm.packing import pack_documents
from wayfarer.llm.phrases import find_phrases
from wayfarer.llm.sentence_pieces import encode_texts
from wayfarer.llm.suffix_tree import score_texts
from wayfarer.llm.toxicity import score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is in the part that isn't learned from, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def _with_held_out(found: DataFrame, held_out: Column) -> DataFrame:
    return found.select("doc_id", held_out.alias("held_out"), *[c for c in found.columns if c != "doc_id"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    held_out = _held_out(5, 0)
    return _with_held_out(predict_languages(_table(spark, folder, "documents"), ~held_out), held_out)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, like ones together."""
    return pack_documents(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores it."""
    return encode_texts(_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are."""
    return compare_with_edits(_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a suffix tree learned from six sevenths of them."""
    held_out = _held_out(7, 2)
    return _with_held_out(score_texts(_table(spark, folder, "documents"), ~held_out), held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    held_out = _held_out(4, 2)
    return _with_held_out(score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out), held_out)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words that stand out most in each language."""
    return find_phrases(_table(spark, folder, "documents"))
