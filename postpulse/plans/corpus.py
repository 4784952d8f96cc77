"""Batch text preprocessing and scoring for post tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import clean_tokens, join_tokens, mask_text
from postpulse.models.sentiment import CURRENT, Scorer
from postpulse.operators.items import (
    ITEM_KEY,
    deduplicate_items,
    filter_posts_with_text,
)
from postpulse.operators.lexicon import (
    Lexicon,
    explode_tokens,
    build_lemma_lookup,
    with_clean_tokens,
)
from postpulse.sources.scratch import pin
from postpulse.sources.warehouse import Warehouse


def _read_item_tokens(warehouse: Warehouse) -> DataFrame:
    """Return the key and cleaned ``tokens`` of each deduplicated scraped item."""
    items = deduplicate_items(warehouse.read("scraped_posts"), "tweet")
    return items.select(*ITEM_KEY, clean_tokens(F.col("tweet")).alias("tokens"))


def mask_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase scraped text and replace URLs, emoticons and mentions with placeholders."""
    items = deduplicate_items(Warehouse(spark, data_dir).read("scraped_posts"), "tweet")
    return items.select(*ITEM_KEY, mask_text(F.col("tweet")).alias("masked_text"))


def normalize_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``clean_corpus``: scraped text, cleaned and lemmatized for model input."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    normalized = Lexicon(warehouse.read("lexicon")).lemmatize(
        _read_item_tokens(warehouse)
    )
    clean_text = join_tokens(F.col("tokens")).alias("clean_text")
    corpus = normalized.select(
        *ITEM_KEY, clean_text, F.array_size("tokens").alias("token_count")
    )
    return warehouse.save("clean_corpus", corpus)


def lemma_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``lemmas``: each distinct token in the scraped text, with its lemma and frequency."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    lemmas = (
        explode_tokens(_read_item_tokens(warehouse), "tokens", "token")
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
        .join(build_lemma_lookup(warehouse.read("lexicon")), "token", "left")
        .select("token", F.coalesce("lemma", "token").alias("lemma"), "occurrences")
    )
    return warehouse.save("lemmas", lemmas)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived post's lemmas without stop words, and the number of words removed."""
    warehouse = Warehouse(spark, data_dir)
    lexicon = Lexicon(warehouse.read("lexicon"))
    posts = lexicon.with_content(with_clean_tokens(warehouse.read("post_archive")))
    num_removed = F.array_size("tokens") - F.array_size("content")
    return posts.select(
        "archive_id", F.col("content").alias("tokens"), num_removed.alias("removed")
    )


def tfidf_vectors(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT
) -> DataFrame:
    """Return TF-IDF features for archived posts, with one row per post and in-vocabulary term."""
    warehouse = Warehouse(spark, data_dir)
    features = Scorer.load(warehouse, model_name).weigh(
        filter_posts_with_text(warehouse.read("post_archive"))
    )
    return features.select("archive_id", F.inline_outer("weights")).filter(
        "term IS NOT NULL"
    )


def score_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT,
) -> DataFrame:
    """Write ``archive_scores``: the margin and sentiment of every archived post."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    scored = Scorer.load(warehouse, model_name).score(warehouse.read("post_archive"))
    scores = scored.select("archive_id", "subject", "margin", "sentiment")
    return warehouse.save("archive_scores", scores)


def explain_archive_scores(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT
) -> DataFrame:
    """Return each term's contribution to the margin of each archived post.

    A row with a null term holds the model's bias and the effect of absent terms, so a post's
    contributions sum to its margin.
    """
    warehouse = Warehouse(spark, data_dir)
    scorer = Scorer.load(warehouse, model_name)
    posts = scorer.lexicon.normalize(
        filter_posts_with_text(warehouse.read("post_archive"))
    )
    explained = scorer.model.explain(pin(posts.select("archive_id", "tokens")))
    return explained.select("archive_id", F.inline_outer("contributions"))
