"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the full output of the previous one and is materialized before the next starts.
All stages except the last preserve the input schema, including any extra columns. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.exact_dedup import drop_exact_duplicates
from landfall.llm.jaccard import JaccardJoin
from landfall.llm.language import LanguageIdentifier
from landfall.llm.queries import default_mixer, default_tokenizer
from landfall.llm.tables import read_documents
from landfall.runtime.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter to documents identified as one of the corpus languages, at a score threshold of 0.5.

    The model is fitted on rows with a ``lang`` label and scores all rows, labelled or not. Null
    texts and texts without letters are dropped. If no row has a ``lang``, the result is empty.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs, min_score=0.5)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id.

    Null texts are treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Clusters are connected components at a Jaccard threshold of 0.8 over 5-word shingles. Null ids
    sort last. Texts without words are all kept; other identical rows are reduced to one.
    """
    return JaccardJoin(width=5, threshold=0.8).drop_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id.

    A null source is treated as a separate source, and null texts have size zero.
    """
    return default_mixer(docs).mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, token ``ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if the ids decode back to the original text. A null text is treated as
    empty and has no tokens.
    """
    encoded = docs.select(
        "doc_id", "text", default_tokenizer(spark).round_trip().alias("coded")
    )
    return encoded.select(
        "doc_id",
        "coded.ids",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
