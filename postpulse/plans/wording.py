"""Reports on post text: terms, hashtags, LDA topics, duplicates and edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.measures import mean_sentiment, post_and_author_counts
from postpulse.functions.text import hashtags, join_tokens, distinct_non_marker_tokens
from postpulse.models.sentiment import Scorer
from postpulse.models.themes import ThemeSettings, assign_themes
from postpulse.operators.geocoding import filter_posts_with_state
from postpulse.operators.items import (
    DOWNLOAD_ORDER,
    POST_KEY,
    get_downloaded_items,
    filter_posts_with_text,
)
from postpulse.operators.joins import lookup_join
from postpulse.operators.keys import top_per_key
from postpulse.operators.lexicon import Lexicon, with_clean_tokens
from postpulse.operators.partitions import with_column_no_pushdown
from postpulse.sources.scratch import pin, pin_as_table
from postpulse.sources.warehouse import Warehouse


def _load_scored_words(warehouse: Warehouse) -> DataFrame:
    """Return ``subject``, ``sentiment`` and distinct content ``words`` for each archived text."""
    scorer = Scorer.load(warehouse)
    posts = with_clean_tokens(filter_posts_with_text(warehouse.read("post_archive")))
    posts = scorer.score_tokens(scorer.lexicon.with_content(posts))
    return posts.select(
        "subject",
        "sentiment",
        distinct_non_marker_tokens(F.col("content")).alias("words"),
    )


def top_terms_by_sentiment(
    spark: SparkSession, data_dir: str, top: int = 50
) -> DataFrame:
    """Return the top content words by post count for each subject and sentiment."""
    group_cols = ["subject", "sentiment"]
    # Append a null sentinel word to every post so the same pass also computes group sizes.
    word = F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word")
    post_words = _load_scored_words(Warehouse(spark, data_dir)).select(
        *group_cols, word
    )
    counts = pin(
        post_words.groupBy(*group_cols, "word").agg(F.count("*").alias("posts"))
    )
    group_sizes = counts.filter("word IS NULL").select(
        *group_cols, F.col("posts").alias("all_posts")
    )
    word_counts = counts.filter("word IS NOT NULL")
    top_terms = top_per_key(
        word_counts, group_cols, [F.desc("posts"), "word"], top, "word_rank"
    )
    return top_terms.join(group_sizes, group_cols).selectExpr(
        *group_cols, "word", "word_rank", "posts", "posts / all_posts AS post_share"
    )


def distinctive_state_terms(
    spark: SparkSession, data_dir: str, top: int = 10, min_posts: int = 3
) -> DataFrame:
    """Return each state's top words by ``lift``, the ratio of state to national usage rate."""
    warehouse = Warehouse(spark, data_dir)
    posts = filter_posts_with_state(
        filter_posts_with_text(warehouse.read("post_archive"))
    )
    tokenized = Lexicon(warehouse.read("lexicon")).with_content(
        with_clean_tokens(posts)
    )
    counts = (
        tokenized.select(
            "state",
            F.explode(distinct_non_marker_tokens(F.col("content"))).alias("word"),
        )
        .groupBy("state", "word")
        .agg(F.count("*").alias("posts"))
        .withColumn("all_posts", F.sum("posts").over(Window.partitionBy("word")))
        .filter(F.col("posts") >= min_posts)
    )
    order_cols = [F.expr("posts / all_posts").desc(), F.desc("posts"), "word"]
    top_terms = top_per_key(counts, ["state"], order_cols, top, "word_rank")

    state_totals = pin(posts.groupBy("state").agg(F.count("*").alias("state_size")))
    national_total = state_totals.agg(F.sum("state_size")).scalar()
    lift = F.expr("posts / state_size") / (F.col("all_posts") / national_total)
    return top_terms.join(state_totals, "state").select(
        "state", "word", "word_rank", "posts", "all_posts", lift.alias("lift")
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post and author counts, sentiment, and first and last use per subject and hashtag."""
    warehouse = Warehouse(spark, data_dir)
    tagged = warehouse.read("post_archive").filter(F.col("tweet").contains("#"))
    scored = Scorer.load(warehouse).score(tagged)
    post_hashtags = scored.withColumn("hashtag", F.explode(hashtags(F.col("tweet"))))
    return post_hashtags.groupBy("subject", "hashtag").agg(
        *post_and_author_counts(),
        mean_sentiment(),
        F.min("created_at").alias("first_used"),
        F.max("created_at").alias("last_used"),
    )


def copied_text_campaigns(
    spark: SparkSession, data_dir: str, min_tokens: int = 5, min_authors: int = 2
) -> DataFrame:
    """Find text duplicated across accounts, ignoring links, mentions, case and punctuation."""
    warehouse = Warehouse(spark, data_dir)
    posts = filter_posts_with_text(warehouse.read("post_archive")).filter(
        "user_id IS NOT NULL"
    )
    normalized = Lexicon(warehouse.read("lexicon")).normalize(posts)
    return (
        with_column_no_pushdown(normalized, "wording", F.col("tokens"))
        .filter(F.size("wording") >= min_tokens)
        .groupBy("subject", join_tokens(F.col("wording")).alias("clean_text"))
        .agg(
            F.count_distinct("user_id").alias("authors"),
            F.count("*").alias("posts"),
            F.min("created_at").alias("first_posted"),
            F.max("created_at").alias("last_posted"),
            F.min("archive_id").alias("first_archive_id"),
        )
        .filter(F.col("authors") >= min_authors)
    )


def campaign_adjusted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment by subject and state after deduplicating posts on normalized text.

    ``copy_effect`` is the raw positive share minus the deduplicated share.
    """
    warehouse = Warehouse(spark, data_dir)
    scorer = Scorer.load(warehouse)
    posts = scorer.lexicon.normalize(
        filter_posts_with_state(filter_posts_with_text(warehouse.read("post_archive")))
    )
    text_counts = posts.groupBy("subject", "state", "tokens").agg(
        F.count("*").alias("copies")
    )
    scored = text_counts.withColumn(
        "sentiment", scorer.model.sentiment(F.col("tokens"))
    )
    state_totals = scored.groupBy("subject", "state").agg(
        F.sum("copies").alias("posts"),
        F.count("*").alias("wordings"),
        (F.sum(F.col("copies") * F.col("sentiment")) / F.sum("copies")).alias(
            "positive_share"
        ),
        F.avg("sentiment").alias("adjusted_share"),
    )
    return state_totals.withColumn(
        "copy_effect", F.col("positive_share") - F.col("adjusted_share")
    )


def edited_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose text changed between downloads, with their first and last sentiment.

    The pipeline scores only a post's first version, so an edit that flips its sentiment leaves it
    miscounted. Edits are detected by hash, so only the text of edited posts is shuffled and scored.
    """
    warehouse = Warehouse(spark, data_dir)
    items = warehouse.read("scraped_posts").filter(
        "id IS NOT NULL AND text IS NOT NULL"
    )
    is_edited = F.min(F.xxhash64("text")) != F.max(F.xxhash64("text"))
    edited_keys = (
        items.groupBy("subject", "id").agg(is_edited.alias("differs")).filter("differs")
    )
    edited_items = lookup_join(
        items, pin_as_table(edited_keys), ["subject", "id"], "inner"
    )
    sort_key = F.struct(*DOWNLOAD_ORDER)
    versions = (
        get_downloaded_items(edited_items, warehouse.read("dataset_fetches"))
        .groupBy(*POST_KEY, "tweet")
        .agg(F.min(sort_key).alias("first_seen"), F.max(sort_key).alias("last_seen"))
    )
    return (
        Scorer.load(warehouse)
        .score(versions)
        .groupBy(*POST_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.min_by("tweet", "first_seen").alias("first_tweet"),
            F.max_by("tweet", "last_seen").alias("last_tweet"),
            F.min_by("sentiment", "first_seen").alias("first_sentiment"),
            F.max_by("sentiment", "last_seen").alias("last_sentiment"),
        )
        .filter("versions > 1")
    )


def discover_post_topics(
    spark: SparkSession,
    data_dir: str,
    themes: int = ThemeSettings.themes,
    max_share: float = ThemeSettings.max_share,
    seed: int = ThemeSettings.seed,
    width: int = ThemeSettings.width,
    iterations: int = ThemeSettings.iterations,
) -> DataFrame:
    """Fit an LDA topic model on the archive and report sentiment by subject and topic.

    Words that appear in more than ``max_share`` of all posts are excluded. Posts with no topic
    words are grouped under a null ``topic``, so every post with text is counted once.
    """
    posts = pin(_load_scored_words(Warehouse(spark, data_dir)))
    totals = (
        assign_themes(posts, ThemeSettings(themes, width, max_share, iterations, seed))
        .groupBy("subject", "topic", "top_words")
        .agg(F.count("*").alias("posts"), mean_sentiment())
    )
    post_share = F.col("posts") / F.sum("posts").over(Window.partitionBy("subject"))
    return totals.select(
        "subject",
        "topic",
        "top_words",
        "posts",
        post_share.alias("post_share"),
        "positive_share",
    )
