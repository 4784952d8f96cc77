"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm import queries
from postpulse.llm.decontamination import drop_contaminated
from postpulse.llm.packing import pack_pieces
from postpulse.llm.simhash_dedup import drop_near_duplicates
from postpulse.llm.substring_dedup import deduplicate_substrings
from postpulse.sources.scratch import pin_as_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely toxic than not."""
    return queries.toxicity_model(spark, sf_dir).drop_toxic(docs, queries.TOXIC_SCORE)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_DISTANCE
    )


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, update ``n_chars`` and drop documents left empty."""
    return deduplicate_substrings(docs, queries.REPEAT_WORDS, length_column="n_chars")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, sequence and offset within it."""
    return pack_pieces(queries.training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin_as_table(stage(spark, docs, sf_dir))
    return docs
