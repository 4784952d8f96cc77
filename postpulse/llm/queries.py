"""Queries that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.decontamination import mark_contamination
from postpulse.llm.embedding_dedup import near_duplicate_vectors
from postpulse.llm.language_id import LanguageModel
from postpulse.llm.packing import split_into_pieces, pack_pieces
from postpulse.llm.simhash_dedup import near_duplicate_classes
from postpulse.llm.substring_dedup import remove_repeats
from postpulse.llm.token_counts import count_tokens
from postpulse.llm.token_records import read_token_records, write_token_records
from postpulse.llm.tokenizing import with_token_ids
from postpulse.llm.toxicity import ToxicityModel
from postpulse.llm.url_filter import apply_url_rules
from postpulse.operators.partitions import repartition_small_input
from postpulse.sources.scratch import new_scratch_path

REPEAT_WORDS = 20
SIMHASH_SHINGLE_WORDS, SIMHASH_DISTANCE = 3, 3
TOXIC_SCORE = 0.5
EMBEDDING_COSINE = 0.93
TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_ID, SEQUENCE_TOKENS = 1, 4096
URL_RULES = [
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a hash of its deduplicated text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    normalized_text = F.trim(
        F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeats(docs, REPEAT_WORDS).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES``, and verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    components = near_duplicate_classes(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_DISTANCE)
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out a fifth for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and supporting examples."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scored = toxicity_model(spark, data_dir).score(docs)
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted, "evidence"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and closest match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def stored_token_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Store all documents as token records, and describe each as it is read back.

    Without ``out_dir`` the records go to a new scratch folder.
    """
    output_path = out_dir or new_scratch_path(spark, "records")
    tokenizer_path = tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir)
    write_token_records(
        read_table(spark, data_dir, "documents"), output_path, tokenizer_path, END_ID
    )
    return read_token_records(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the training sequence length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with_byte_counts = docs.withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    )
    with_token_counts = count_tokens(
        with_byte_counts, tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    )
    over_limit = (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return with_token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label and flag the ones to keep."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return near_duplicate_vectors(embeddings, EMBEDDING_COSINE, within="label")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence and checksum their token ids."""
    tokenizer_path = tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir)
    encoded = with_token_ids(
        repartition_small_input(docs).select("doc_id", "text"), tokenizer_path, END_ID
    )
    return split_into_pieces(encoded, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and a position within it."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def _in_fold(fold: int, of: int) -> Column:
    """Check if the id string's CRC-32 modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
