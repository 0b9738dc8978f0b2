"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.context_mixing import ContextMixer
from landfall.llm.embeddings import CosineJoin
from landfall.llm.exact_dedup import mark_exact_duplicates
from landfall.llm.jaccard import JaccardJoin
from landfall.llm.language import LanguageIdentifier
from landfall.llm.lm_scoring import UnigramModel, score_documents
from landfall.llm.mixing import SourceMixer, assign_round_robin_weights
from landfall.llm.quality import QualityClassifier
from landfall.llm.sampling import in_fold
from landfall.llm.sharding import assign_shards, build_regular_tree, compute_shard_id
from landfall.llm.tables import read_documents, read_embeddings, read_labels
from landfall.llm.tokenization import BpeTokenizer
from landfall.llm.toxicity import (
    SeverityModel,
    grade_by_markers,
    sample_labelled_examples,
)

NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"


def _read_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


# Reference queries for results expressible in plain DuckDB SQL, written for clarity over scale.
EXACT_DUPLICATES_SQL = _read_sql("exact_duplicates")
NEAR_DUPLICATE_LINKS_SQL = _read_sql("near_duplicate_links")
NEAR_DUPLICATE_TEXTS_SQL = (
    f"SELECT * EXCLUDE (n_links) FROM ({NEAR_DUPLICATE_LINKS_SQL})"
)


def default_mixer(docs: DataFrame) -> SourceMixer:
    """Build a mixer with round-robin ``SOURCE_WEIGHTS``, a full-size budget and up to 3 epochs."""
    return SourceMixer(
        assign_round_robin_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BpeTokenizer:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return BpeTokenizer.from_file(spark, path)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose 4-word shingles have Jaccard similarity >= 0.85."""
    return JaccardJoin(width=4, threshold=0.85).components(
        read_documents(spark, data_dir)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter ``held_out`` of training as a test set."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 2, folds=4)
    prediction = LanguageIdentifier.fit(docs.filter(~held_out)).predict().alias("found")
    predicted = docs.select("doc_id", held_out.alias("held_out"), prediction)
    return predicted.select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good prose and a ``kept`` flag; unsupervised."""
    docs = read_documents(spark, data_dir)
    scored = docs.select("doc_id", QualityClassifier.fit(docs).score().alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity (0 to 3), grade and ``toxic`` flag.

    The labels are binary, so toxic examples are graded by the abuse markers they contain.
    """
    docs = read_documents(spark, data_dir)
    examples = sample_labelled_examples(
        docs, read_labels(spark, data_dir), grade="toxic"
    )
    prediction = SeverityModel.fit(grade_by_markers(examples)).predict().alias("found")
    scored = docs.select("doc_id", prediction).select("doc_id", "found.*")
    return scored.withColumn("toxic", F.col("grade") > 0)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document under both language models, with a fifth ``held_out`` of training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 1, folds=5)
    train_docs = docs.filter(~held_out)
    scores = score_documents(
        docs, ContextMixer.fit(train_docs), UnigramModel.fit(train_docs)
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.9, its cluster and its keep flag."""
    return CosineJoin(threshold=0.9).groups(read_embeddings(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard and slot.

    ``grown_shard`` is the assignment after adding one shard. The placement policy (``law``) is
    ``key``, meaning it depends only on the id and the shard count. Null texts have no checksum.
    """
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
        + RECORD_OVERHEAD_BYTES
    )
    records = read_documents(spark, data_dir).select(
        "doc_id",
        size.alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(records, build_regular_tree(NUM_SHARDS))
    return sharded.withColumn(
        "grown_shard",
        compute_shard_id(F.col("doc_id"), build_regular_tree(NUM_SHARDS + 1)),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    round_trip = default_tokenizer(spark, tokenizer_dir).round_trip().alias("coded")
    docs = read_documents(spark, data_dir).select("doc_id", round_trip)
    return docs.selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(array_join(cast(coded.ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among those with the same text up to whitespace."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word quota in the default mix, along with its source's target."""
    docs = read_documents(spark, data_dir)
    return default_mixer(docs).quotas(docs)
