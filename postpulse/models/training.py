"""Fit a vocabulary and gradient-boosted trees in the same format as a stored model."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import collection_literal
from postpulse.functions.text import model_terms
from postpulse.models.boosting import SparseBooster
from postpulse.models.sentiment import (
    SentimentModel,
    Vocabulary,
    table_to_struct_array,
    get_entry_limit,
    entry_limit_error,
)
from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import new_scratch_path, pin

MIN_DOCUMENTS = 2
HOLDOUT_MODULUS = 5
# Each tree level runs as a job. With fewer examples per task, shuffling histograms dominates.
MIN_EXAMPLES_PER_TASK = 5_000
# MLlib stores four bytes per example and feature, and rescans them for each tree level.
MAX_CELLS_PER_TASK = 16_000_000
# Above this, the dense matrix takes many gigabytes, so trees are fitted on sparse weights instead.
MAX_DENSE_EXAMPLES = 500_000
MAX_WEIGHTS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for feature selection and training.

    All examples are used unless ``max_examples`` limits a trial run to a random sample of about
    that size. The vocabulary contains every term that occurs in at least two examples. A term is
    selected as a feature if its chi-squared statistic reaches ``min_significance`` (p = 0.001 by
    default) and its absolute correlation with the label reaches ``min_correlation``. If no term
    qualifies, the most correlated ones are used. Terms with a document frequency of at least
    ``common_share`` are also selected, since words like "not" can be predictive in combination
    with other terms.
    """

    trees: int = 20
    max_depth: int = 5
    step_size: float = 0.5
    max_bins: int = 8
    max_examples: float = math.inf
    min_significance: float = 10.83
    min_correlation: float = 0.01
    common_share: float = 0.02
    seed: int = 7


def labelled_examples(labeled_posts: DataFrame) -> DataFrame:
    """Select ``example_id``, ``tweet`` and ``label`` for posts with text and a label of 0 or 1."""
    valid_posts = labeled_posts.filter("tweet IS NOT NULL AND sentiment IN (0, 1)")
    return valid_posts.selectExpr("example_id", "tweet", "sentiment AS label")


def mark_held_out(examples: DataFrame) -> DataFrame:
    """Add the ``held_out`` flag. Duplicate texts share a split to prevent train/test leakage."""
    hashed = examples.withColumn("digest", F.unhex(F.sha2("tweet", 256)))
    held_out = (F.min("example_id") % HOLDOUT_MODULUS == 0).alias("held_out")
    split_by_digest = hashed.groupBy("digest").agg(held_out)
    return lookup_join(hashed, split_by_digest, ["digest"]).drop("digest")


def term_statistics(
    documents: DataFrame, num_documents: int, *aggregates: Column
) -> DataFrame:
    """Compute the document count (``documents``) and smoothed ``idf`` of each ``term``.

    Terms in fewer than ``MIN_DOCUMENTS`` documents are dropped. Additional ``aggregates`` are
    computed over the documents that contain the term.
    """
    document_terms = documents.withColumn(
        "term", F.explode(F.array_distinct(model_terms(F.col("tokens"))))
    )
    terms = document_terms.groupBy("term").agg(
        F.count("*").alias("documents"), *aggregates
    )
    idf = F.ln((1 + num_documents) / (1 + F.col("documents"))) + 1
    return terms.filter(F.col("documents") >= MIN_DOCUMENTS).withColumn("idf", idf)


class Trainer:
    """Learns a vocabulary from examples with ``tokens`` and ``label``, then fits trees on it.

    The examples are read several times, so pin them first.
    """

    def __init__(self, examples: DataFrame, settings: TrainingSettings) -> None:
        self.settings = settings
        input_count = examples.count()
        if input_count > settings.max_examples:
            examples = pin(
                examples.sample(settings.max_examples / input_count, settings.seed)
            )
        num_examples, positive_rate = examples.agg(F.count("*"), F.avg("label")).first()
        term_stats = _collect_term_correlations(examples, num_examples, positive_rate)
        if not term_stats.num_rows:
            raise ValueError(
                f"no term occurs in {MIN_DOCUMENTS} or more training examples"
            )
        entries = table_to_struct_array(term_stats.select(["term", "idf"]))
        self.vocabulary = Vocabulary(examples.sparkSession, entries)
        threshold = max(
            math.sqrt(settings.min_significance / num_examples),
            settings.min_correlation,
        )
        correlation = term_stats["correlation"].to_numpy()
        is_predictive = correlation >= min(threshold, correlation.max())
        is_common = (
            term_stats["documents"].to_numpy() >= settings.common_share * num_examples
        )
        selected_terms = term_stats.filter(is_predictive | is_common)
        self.feature_terms = selected_terms["term"].to_pylist()
        if num_examples <= MAX_DENSE_EXAMPLES:
            self._rows = self._feature_rows(examples, num_examples)
            self._booster = None
        else:
            num_weights = num_examples + pc.sum(selected_terms["documents"]).as_py()
            self._rows = self._dealt(
                examples, math.ceil(num_weights / MAX_WEIGHTS_PER_TASK)
            )
            self._booster = SparseBooster(
                self._rows, self.feature_terms, settings.max_bins
            )

    def fit(self, name: str, **overrides: float) -> SentimentModel:
        """Fit boosted trees. ``overrides`` replace tree settings for hyperparameter tuning."""
        settings = replace(self.settings, **overrides)
        if booster := self._booster:
            if settings.max_bins != self.settings.max_bins:
                booster = SparseBooster(
                    self._rows, self.feature_terms, settings.max_bins
                )
            nodes = booster.fit(settings.trees, settings.max_depth, settings.step_size)
            return SentimentModel(name, self.vocabulary, nodes)
        classifier = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            stepSize=settings.step_size,
            maxBins=settings.max_bins,
            seed=settings.seed,
        )
        nodes = self._nodes(classifier.fit(self._rows)).toArrow()
        sorted_nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        return SentimentModel(
            name, self.vocabulary, table_to_struct_array(sorted_nodes)
        )

    def _feature_rows(self, examples: DataFrame, num_examples: int) -> DataFrame:
        """Return ``label`` and ``features`` in bounded partitions, regardless of input layout."""
        num_tasks = math.ceil(
            num_examples * len(self.feature_terms) / MAX_CELLS_PER_TASK
        )
        if num_tasks == 1:
            return pin(self._weighed(examples)).coalesce(
                num_examples // MIN_EXAMPLES_PER_TASK + 1
            )
        return pin(self._dealt(examples, num_tasks))

    def _dealt(self, examples: DataFrame, min_partitions: int) -> DataFrame:
        """Repartition examples evenly and return their ``label`` and ``features``.

        ``min_partitions`` is rounded up to a multiple of the core count to keep all cores busy.
        """
        cores = examples.sparkSession.sparkContext.defaultParallelism
        repartitioned = examples.select("label", "tokens").repartition(
            math.ceil(min_partitions / cores) * cores
        )
        return self._weighed(repartitioned)

    def _weighed(self, examples: DataFrame) -> DataFrame:
        features = self.vocabulary.features(F.col("tokens"), self.feature_terms)
        return examples.select("label", features.alias("features"))

    def _nodes(self, gbt_model: GBTClassificationModel) -> DataFrame:
        """Convert fitted trees to model nodes. MLlib's log-odds are twice its weighted tree sum."""
        spark = self._rows.sparkSession
        model_path = new_scratch_path(spark, "trees")
        gbt_model.save(model_path)
        saved_nodes = spark.read.parquet(f"{model_path}/data").select(
            "treeID", "nodeData.*"
        )
        is_split = F.col("leftChild") >= 0
        term = F.get(
            collection_literal(self.feature_terms, "array<string>"),
            F.col("split.featureIndex"),
        )
        weight = F.get(
            collection_literal(gbt_model.treeWeights, "array<double>"), F.col("treeID")
        )
        return saved_nodes.select(
            F.col("treeID").alias("tree"),
            F.col("id").alias("node"),
            F.when(is_split, term).alias("term"),
            F.when(is_split, F.get("split.leftCategoriesOrThreshold", 0)).alias(
                "threshold"
            ),
            F.when(is_split, F.col("leftChild")).alias("low"),
            F.when(is_split, F.col("rightChild")).alias("high"),
            F.when(~is_split, 2 * weight * F.col("prediction")).alias("leaf"),
        )


def truncate_model(model: SentimentModel, trees: int) -> SentimentModel:
    """Return a copy of the model with only its first ``trees`` trees."""
    return replace(
        model, nodes=model.nodes.filter(pc.less(model.nodes.field("tree"), trees))
    )


def _collect_term_correlations(
    examples: DataFrame, num_examples: int, positive_rate: float | None
) -> pa.Table:
    """Collect ``term_statistics`` and each term's absolute ``correlation`` with the label."""
    terms = pin(
        term_statistics(examples, num_examples, F.sum("label").alias("positives"))
    )
    limit = get_entry_limit(examples.sparkSession)
    if terms.count() > limit:
        raise entry_limit_error(f"a model of {num_examples} examples", limit)
    doc_count = F.col("documents").cast("double")
    rate = F.lit(positive_rate)
    denominator = F.sqrt(doc_count * (num_examples - doc_count) * rate * (1 - rate))
    correlation = F.try_divide(
        F.abs(F.col("positives") - doc_count * rate), denominator
    )
    term_stats = terms.withColumn("correlation", F.coalesce(correlation, F.lit(0.0)))
    return term_stats.toArrow().sort_by([("idf", "ascending"), ("term", "ascending")])
