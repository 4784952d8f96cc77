"""Import, evaluate and compare sentiment models, and monitor vocabulary drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.expressions import collection_literal
from postpulse.functions.measures import post_date
from postpulse.models.exported import convert_exports
from postpulse.models.sentiment import (
    CURRENT,
    PREVIOUS,
    Scorer,
    SentimentModel,
    get_entry_limit,
    margin_to_sentiment,
    entry_limit_error,
)
from postpulse.models.training import labelled_examples
from postpulse.operators.geocoding import filter_posts_with_state
from postpulse.operators.items import filter_posts_with_text
from postpulse.operators.lexicon import Lexicon, with_clean_tokens
from postpulse.operators.words import build_word_set
from postpulse.sources.scratch import pin
from postpulse.sources.warehouse import Warehouse


def _score_with_models(
    warehouse: Warehouse, posts: DataFrame, model_names: Mapping[str, str]
) -> DataFrame:
    """Add a sentiment column per entry of ``model_names``. Each text is cleaned only once."""
    lexicon = Lexicon(warehouse.read("lexicon"))
    models = warehouse.read("sentiment_models")
    posts = with_clean_tokens(posts)
    for column, name in model_names.items():
        posts = Scorer(lexicon, SentimentModel.load(models, name)).score_tokens(
            posts, column
        )
    return posts


def _margins_by_model(
    warehouse: Warehouse, models: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return one row per post and model, with ``model_name`` and ``margin`` columns.

    The models are broadcast together, so their combined size must fit the single-model entry limit.
    """
    limit = get_entry_limit(warehouse.spark)
    if (models.agg(F.sum(F.size("terms") + F.size("nodes"))).first()[0] or 0) > limit:
        raise entry_limit_error("the table of models", limit)
    names = models.select("model_name").toArrow().column(0).to_pylist()
    margins = (
        SentimentModel.load(models, name).margin(F.col("tokens")) for name in names
    )
    margins = F.array(*margins).cast("array<double>")
    margin_map = F.map_from_arrays(collection_literal(names, "array<string>"), margins)
    posts = Lexicon(warehouse.read("lexicon")).normalize(posts)
    return posts.select("*", F.explode(margin_map).alias("model_name", "margin"))


def import_exported_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the JSON ``model_exports`` into ``imported_models`` and score labelled posts with each.

    Exports that the model schema cannot represent go to ``quarantined_exports`` with the reason.
    The returned margins can be compared with the trainer's before a model is deployed.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    converted = pin(convert_exports(warehouse.read("model_exports")))
    rejected = converted.filter("reason IS NOT NULL").drop("terms", "nodes")
    warehouse.save("quarantined_exports", rejected)
    models = warehouse.output("imported_models", schemas.MODEL_SCHEMA)
    models.upsert(
        converted.filter("reason IS NULL").select(*schemas.MODEL_SCHEMA.names),
        ["model_name"],
    )
    scored = _margins_by_model(
        warehouse, models.read(), warehouse.read("labeled_posts")
    )
    sentiment = margin_to_sentiment(F.col("margin")).alias("sentiment")
    return scored.select("model_name", "example_id", "margin", sentiment)


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's confusion matrix and classification metrics on labelled posts."""
    warehouse = Warehouse(spark, data_dir)
    models = warehouse.read("sentiment_models")
    examples = labelled_examples(warehouse.read("labeled_posts"))
    counts = (
        _margins_by_model(warehouse, models, examples)
        .withColumn("prediction", margin_to_sentiment(F.col("margin")))
        .groupBy("model_name")
        .agg(
            F.expr("count_if(prediction = 1 AND label = 1) AS true_positives"),
            F.expr("count_if(prediction = 1 AND label = 0) AS false_positives"),
            F.expr("count_if(prediction = 0 AND label = 0) AS true_negatives"),
            F.expr("count_if(prediction = 0 AND label = 1) AS false_negatives"),
        )
    )
    tp = F.col("true_positives")
    correct = tp + F.col("true_negatives")
    incorrect = F.expr("false_positives + false_negatives")
    confusion_matrices = (
        models.select("model_name").join(counts, "model_name", "left").fillna(0)
    )
    return confusion_matrices.select(
        "*",
        F.try_divide(correct, correct + incorrect).alias("accuracy"),
        F.try_divide(tp, tp + F.col("false_positives")).alias("positive_precision"),
        F.try_divide(tp, tp + F.col("false_negatives")).alias("positive_recall"),
        F.try_divide(2 * tp, 2 * tp + incorrect).alias("f1"),
    )


def score_threshold_curve(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT, steps: int = 8
) -> DataFrame:
    """Compute precision, recall and false positive rate at decision thresholds from -1 to 1."""
    warehouse = Warehouse(spark, data_dir)
    examples = labelled_examples(warehouse.read("labeled_posts"))
    min_step, max_step = F.lit(-steps), F.lit(steps)
    # Bin examples by the lowest step that predicts negative. The curve needs only this histogram.
    cutoff_step = F.least(
        F.greatest(F.ceil(F.col("margin") * steps), min_step), max_step + 1
    )
    histogram = (
        Scorer.load(warehouse, model_name)
        .score(examples)
        .groupBy(cutoff_step.alias("cleared_at"), "label")
        .agg(F.count("*").alias("examples"))
        .agg(F.collect_list(F.struct("cleared_at", "label", "examples")).alias("bins"))
    )

    def count_examples(condition: str) -> Column:
        return F.expr(f"coalesce(sum(examples) FILTER (WHERE {condition}), 0)")

    predicted_positives = count_examples("step < cleared_at")
    tp = count_examples("step < cleared_at AND label = 1")
    return (
        histogram.withColumn("step", F.explode(F.sequence(min_step, max_step)))
        .select("step", F.inline_outer("bins"))
        .groupBy("step", (F.col("step") / steps).alias("threshold"))
        .agg(
            predicted_positives.alias("flagged"),
            tp.alias("true_positives"),
            F.try_divide(tp, predicted_positives).alias("positive_precision"),
            F.try_divide(tp, count_examples("label = 1")).alias("positive_recall"),
            F.try_divide(predicted_positives - tp, count_examples("label = 0")).alias(
                "false_positive_rate"
            ),
        )
    )


def compare_model_scores(
    spark: SparkSession, data_dir: str, previous: str = PREVIOUS, current: str = CURRENT
) -> DataFrame:
    """Compare two models' predictions on the same archived posts, per subject and state."""
    warehouse = Warehouse(spark, data_dir)
    posts = filter_posts_with_state(
        filter_posts_with_text(warehouse.read("post_archive"))
    )
    return (
        _score_with_models(warehouse, posts, {"old": previous, "new": current})
        .groupBy("subject", "state")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("new") > F.col("old")).alias("turned_positive"),
            F.count_if(F.col("new") < F.col("old")).alias("turned_negative"),
            F.avg("old").alias("previous_share"),
            F.avg("new").alias("current_share"),
        )
    )


def vocabulary_drift(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT
) -> DataFrame:
    """Compute a model's out-of-vocabulary token rate per subject and day.

    A rising rate calls for retraining. ``blind_posts`` counts posts with no in-vocabulary tokens.
    """
    warehouse = Warehouse(spark, data_dir)
    model = warehouse.read("sentiment_models").filter(F.col("model_name") == model_name)
    vocabulary = build_word_set(model.select(F.explode("terms.term")))
    posts = filter_posts_with_text(warehouse.read("post_archive")).filter(
        "created_at IS NOT NULL"
    )
    posts = Lexicon(warehouse.read("lexicon")).normalize(posts)
    posts = posts.withColumn(
        "tokens", F.transform("tokens", lambda token: F.lower(token))
    )
    posts = vocabulary.remove(posts, "tokens", into="unknown").select(
        "subject",
        post_date(),
        "unknown",
        F.size("tokens").alias("length"),
        (F.size("unknown") == F.size("tokens")).alias("blind"),
    )
    # Count each post only on its first exploded row, so one pass yields post and token metrics.
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    token_counts = (
        posts.select("*", F.posexplode_outer("unknown").alias("position", "token"))
        .groupBy("subject", "post_date", "token")
        .agg(
            F.count("token").alias("uses"),
            F.count_if(is_first_row).alias("posts"),
            F.count_if(is_first_row & F.col("blind")).alias("blind_posts"),
            F.sum(F.when(is_first_row, F.col("length")).otherwise(0)).alias("tokens"),
        )
    )
    return token_counts.groupBy("subject", "post_date").agg(
        *(F.sum(name).alias(name) for name in ("posts", "blind_posts", "tokens")),
        F.sum("uses").alias("unknown_tokens"),
        F.try_divide(F.sum("uses"), F.sum("tokens")).alias("unknown_share"),
        F.min_by("token", F.struct(-F.col("uses"), "token")).alias("top_unknown"),
    )
