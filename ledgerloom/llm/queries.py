"""The training-data operators over whole tables: each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.benchmark_leaks import find_benchmark_items
from ledgerloom.llm.cotraining import score_documents
from ledgerloom.llm.exact_copies import exact_copies
from ledgerloom.llm.feistel import write_training_order
from ledgerloom.llm.heap_clusters import cluster_vectors
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.prefix_bpe import round_trip
from ledgerloom.llm.repeated_spans import remove_repeats
from ledgerloom.llm.secrets import find_secrets
from ledgerloom.llm.shingle_join import link_similar
from ledgerloom.llm.vector_links import link_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as shuffled token sequences in fixed-stride shards; where each sequence lies."""
    return write_training_order(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of all documents by two co-trained views."""
    return score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 400 bytes that occur elsewhere."""
    return remove_repeats(_table(spark, data_dir, "documents")).drop("kept")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-pair tokens and decoded again."""
    return round_trip(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal up to white space, and which of them stays."""
    return exact_copies(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return link_similar(_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings of equal label."""
    return link_vectors(_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 exact k-means clusters."""
    return cluster_vectors(_table(spark, data_dir, "embeddings"))
