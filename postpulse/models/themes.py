"""Finding the themes of posts without labels, by latent Dirichlet allocation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import collection_literal
from postpulse.operators.lexicon import explode_tokens
from postpulse.sources.scratch import pin

WORDS_PER_THEME = 8
# Just above the flat prior of 1: a post is short and mostly about one thing.
CONCENTRATION = 1.1


@dataclass(frozen=True)
class ThemeSettings:
    """How themes are learned.

    Every iteration goes over all posts. Words in over ``max_share`` of them, such as the subjects'
    names, belong to no theme. All others count: they are hashed into ``width`` slots, which fixes
    the model's size however many there are.
    """

    themes: int = 8
    width: int = 1 << 16
    max_share: float = 0.2
    iterations: int = 20
    seed: int = 7


def assign_themes(posts: DataFrame, settings: ThemeSettings) -> DataFrame:
    """Add each post's likeliest ``topic``, going by its distinct ``words``, and its ``top_words``.

    Both are null for a post without any of the themes' words. The posts are read four times, so
    pin them first.
    """
    counts = pin(explode_tokens(posts, "words", "word").groupBy("word").count())
    is_common = F.col("count") > settings.max_share * posts.count()
    if counts.filter(~is_common).isEmpty():
        return posts.selectExpr("*", "int(NULL) AS topic", "string(NULL) AS top_words")
    # There are fewer of these than a post's mean number of words over `max_share`.
    common = collection_literal(
        [word for word, _ in counts.filter(is_common).collect()], "array<string>"
    )
    codes = F.transform(F.array_except("words", common), lambda word: F.hash(word))
    hashing = HashingTF(
        numFeatures=settings.width, inputCol="codes", outputCol="features"
    )
    vectors = hashing.transform(posts.withColumn("codes", codes))
    model = LDA(
        k=settings.themes,
        optimizer="em",
        maxIter=settings.iterations,
        docConcentration=[CONCENTRATION],
        topicConcentration=CONCENTRATION,
        seed=settings.seed,
    ).fit(vectors)
    model = model.toLocal()

    labels = _build_theme_labels(model, counts.filter(~is_common), settings.width)
    weights = vector_to_array(F.col("topicDistribution"))
    likeliest = (F.array_position(weights, F.array_max(weights)) - 1).cast("int")
    topic = F.when(F.array_max(weights) > 0, likeliest).alias("topic")
    themed = model.transform(vectors).select(*posts.columns, topic)
    return themed.withColumn(
        "top_words", F.get(collection_literal(labels, "array<string>"), "topic")
    )


def _slot(word: Column, width: int) -> Column:
    """Where ``HashingTF`` puts a word's code. It hashes integers as ``hash`` does, but not text."""
    return F.pmod(F.hash(F.hash(word)), F.lit(width))


def _build_theme_labels(model: LDAModel, counts: DataFrame, width: int) -> list[str]:
    """Each theme's heaviest slots, named by the commonest word in each."""
    slots = [
        theme.termIndices
        for theme in sorted(model.describeTopics(WORDS_PER_THEME).collect())
    ]
    placed = counts.withColumn("slot", _slot(F.col("word"), width))
    wanted = placed.filter(F.col("slot").isin([slot for own in slots for slot in own]))
    commonest = wanted.groupBy("slot").agg(
        F.min_by("word", F.struct(-F.col("count"), "word"))
    )
    names = dict(commonest.collect())
    return [" ".join(names[slot] for slot in own if slot in names) for own in slots]
