"""Train and tune sentiment models on the labelled posts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.expressions import collection_literal
from postpulse.models.sentiment import SentimentModel, margin_to_probability
from postpulse.models.training import (
    Trainer,
    TrainingSettings,
    truncate_model,
    labelled_examples,
    mark_held_out,
    term_statistics,
)
from postpulse.operators.items import filter_posts_with_text
from postpulse.operators.lexicon import Lexicon
from postpulse.operators.ordering import assign_row_numbers
from postpulse.session import run_concurrently
from postpulse.sources.scratch import pin
from postpulse.sources.warehouse import Warehouse

MODEL_ACCURACY = schemas.record(
    model_name=schemas.TEXT, test_examples=schemas.LONG, accuracy=schemas.DOUBLE
)


def store_model(warehouse: Warehouse, model: SentimentModel) -> SentimentModel:
    """Upsert a model into ``sentiment_models`` by name and return the reloaded model."""
    models = warehouse.table("sentiment_models")
    models.upsert(model.as_row(), ["model_name"])
    return SentimentModel.load(models.read(), model.name)


def _split_examples(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Tokenize the labelled examples and split them into training and held-out sets."""
    examples = mark_held_out(labelled_examples(warehouse.read("labeled_posts")))
    examples = pin(Lexicon(warehouse.read("lexicon")).normalize(examples).drop("tweet"))
    return examples.filter("NOT held_out"), examples.filter("held_out")


def _accuracy(prediction: Column) -> Column:
    return F.avg((prediction == F.col("label")).cast("int"))


def fit_tfidf_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the labelled posts' unigram and bigram ``vocabulary``, most frequent terms first."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    posts = filter_posts_with_text(warehouse.read("labeled_posts"))
    terms = term_statistics(
        Lexicon(warehouse.read("lexicon")).normalize(posts), posts.count()
    )
    indexed = assign_row_numbers(
        terms, [F.desc("documents"), "term"], "term_index", first=0
    )
    return warehouse.save(
        "vocabulary", indexed.select("term", "term_index", "documents", "idf")
    )


def train_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = "trained",
    trees: int = TrainingSettings.trees,
    max_depth: int = TrainingSettings.max_depth,
    seed: int = TrainingSettings.seed,
    max_examples: float = TrainingSettings.max_examples,
    min_significance: float = TrainingSettings.min_significance,
) -> DataFrame:
    """Fit and store a model, and return the stored model's predictions for held-out posts.

    Held-out accuracy is saved to ``model_accuracy``. Scoring jobs can then load the model by name.
    See ``TrainingSettings`` for the options.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    training, held_out = _split_examples(warehouse)
    settings = TrainingSettings(
        max_examples=max_examples, min_significance=min_significance, seed=seed
    )
    fitted = Trainer(training, settings).fit(
        model_name, trees=trees, max_depth=max_depth
    )
    model = store_model(warehouse, fitted)
    probability = margin_to_probability(model.margin(F.col("tokens"))).alias(
        "probability"
    )
    scored = held_out.select("example_id", "label", probability)
    predictions = pin(
        scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    )
    accuracy = predictions.agg(
        F.lit(model_name), F.count("*"), _accuracy(F.col("prediction"))
    )
    accuracy_table = warehouse.output("model_accuracy", MODEL_ACCURACY)
    accuracy_table.upsert(accuracy.toDF(*MODEL_ACCURACY.names), ["model_name"])
    return predictions


def tune_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = "tuned",
    depths: Sequence[int] = (3, 5),
    tree_counts: Sequence[int] = (10, 20),
    max_examples: float = TrainingSettings.max_examples,
    min_significance: float = TrainingSettings.min_significance,
) -> DataFrame:
    """Grid-search tree depth and tree count by held-out accuracy, and store the best model.

    Ties go to the smaller model. Boosting only adds trees, so each depth is fitted once and
    truncated to produce the smaller ensembles.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    training, held_out = _split_examples(warehouse)
    base_settings = TrainingSettings(
        trees=max(tree_counts),
        max_examples=max_examples,
        min_significance=min_significance,
    )
    trainer = Trainer(training, base_settings)
    fit_tasks = [partial(trainer.fit, model_name, max_depth=depth) for depth in depths]
    models_by_depth = dict(zip(depths, run_concurrently(spark, *fit_tasks)))
    param_grid = sorted((trees, depth) for trees in tree_counts for depth in depths)
    models = [
        truncate_model(models_by_depth[depth], trees) for trees, depth in param_grid
    ]
    predictions = F.array(*(model.sentiment(F.col("tokens")) for model in models))
    accuracies = F.array(
        *(_accuracy(F.col("predictions")[i]) for i in range(len(models)))
    )
    results = pin(
        held_out.withColumn("predictions", predictions).agg(
            F.count("*").alias("test_examples"), accuracies.alias("accuracies")
        )
    )
    accuracy_scores = [accuracy or 0.0 for accuracy in results.first()["accuracies"]]
    best_index = accuracy_scores.index(max(accuracy_scores))
    store_model(warehouse, models[best_index])

    params = F.get(
        collection_literal(param_grid, "array<array<int>>"), F.col("setting")
    )
    return results.select(
        "*", F.posexplode("accuracies").alias("setting", "accuracy")
    ).select(
        params[1].alias("max_depth"),
        params[0].alias("trees"),
        training.agg(F.count("*")).scalar().alias("train_examples"),
        "test_examples",
        "accuracy",
        (F.col("setting") == best_index).alias("chosen"),
    )
