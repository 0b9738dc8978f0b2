"""Readers for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime import filesystem


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(filesystem.join(data_dir, "documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of documents."""
    return spark.read.parquet(filesystem.join(data_dir, "labels.parquet"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(filesystem.join(data_dir, "embeddings.parquet"))
