"""A TF-IDF vocabulary with boosted trees, stored as one row of a model table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from postpulse import schemas
from postpulse.models import inference
from postpulse.operators.lexicon import Lexicon, with_clean_tokens
from postpulse.operators.words import InlineWords
from postpulse.sources.warehouse import Warehouse

CURRENT = "current"
PREVIOUS = "previous"
# Limit on terms plus tree nodes. Models are broadcast, and one of this size takes about 100 MB.
MAX_MODEL_ENTRIES = 2_000_000
MAX_ENTRIES_SETTING = "spark.postpulse.maxModelEntries"


def get_entry_limit(spark: SparkSession) -> int:
    """Return the maximum number of terms and nodes this session may broadcast for one job."""
    return int(spark.conf.get(MAX_ENTRIES_SETTING, str(MAX_MODEL_ENTRIES)))


def entry_limit_error(description: str, limit: int) -> ValueError:
    """Build the error raised when the limit from ``get_entry_limit`` is exceeded."""
    return ValueError(
        f"{description} has more than {limit} terms and nodes; see {MAX_ENTRIES_SETTING}"
    )


@dataclass(frozen=True)
class Vocabulary:
    """A model's unigrams and bigrams, stored as structs of ``term`` and ``idf``.

    Tokens listed in ``lemmas`` are lemmatized before lookup.
    """

    spark: SparkSession
    entries: pa.StructArray
    lemmas: Mapping[str, str] = field(default_factory=dict)

    def weights(self, tokens: Column) -> Column:
        """Return an array of ``term``, ``occurrences`` and ``weight`` for in-vocabulary terms."""
        return_type = "array<struct<term: string, occurrences: int, weight: double>>"
        return self.batch_function(inference.listed_weights, return_type)(tokens)

    def features(self, tokens: Column, terms: Sequence[str]) -> Column:
        """Return a sparse vector of a post's TF-IDF weights, in the order of ``terms``."""
        term_indices = self.numbers(pa.array(terms, pa.string()))
        return self.batch_function(inference.feature_rows, VectorUDT(), term_indices)(
            tokens
        )

    def numbers(self, terms: pa.Array) -> np.ndarray:
        """Return the vocabulary indices of ``terms``."""
        return pc.index_in(terms, self.entries.field("term")).to_numpy()

    def batch_function(
        self, kernel: Callable, return_type: DataType | str, *kernel_args
    ) -> Callable[[Column], Column]:
        """Build an Arrow UDF that calls ``kernel(tokens, vocabulary, *kernel_args)``.

        The vocabulary and ``kernel_args`` are broadcast.
        """
        vocabulary_arrays = SimpleNamespace(
            terms=self.entries.field("term").cast(pa.string()),
            idf=self.entries.field("idf").to_numpy(),
            forms=pa.array(self.lemmas.keys(), pa.string()),
            lemmas=pa.array(self.lemmas.values(), pa.string()),
        )
        broadcast_args = self.spark.sparkContext.broadcast(
            (vocabulary_arrays, *kernel_args)
        )

        def apply_model(tokens):
            return kernel(tokens, *broadcast_args.value)

        return F.arrow_udf(apply_model, return_type)


@dataclass(frozen=True)
class SentimentModel:
    """A vocabulary and boosted tree ``nodes``. A post's margin is the sum of its leaf values."""

    name: str
    vocabulary: Vocabulary
    nodes: pa.StructArray

    @classmethod
    def load(
        cls, models: DataFrame, name: str = CURRENT, max_entries: int | None = None
    ) -> SentimentModel:
        """Load the model ``name`` from a model table. Raise if it is too large to broadcast."""
        max_entries = max_entries or get_entry_limit(models.sparkSession)
        within_limit = F.size("terms") + F.size("nodes") <= max_entries
        matching_models = models.filter(F.col("model_name") == name)
        records = (
            matching_models.select(F.when(within_limit, F.struct("terms", "nodes")))
            .toArrow()
            .column(0)
        )
        if len(records) != 1:
            raise LookupError(
                f"expected one model named {name!r}, found {len(records)}"
            )
        if not records[0].is_valid:
            raise entry_limit_error(f"model {name!r}", max_entries)
        terms, nodes = (
            records[0][field_name].values for field_name in ("terms", "nodes")
        )
        return cls(name, Vocabulary(models.sparkSession, terms), nodes)

    @classmethod
    def of(cls, name: str, terms: DataFrame, nodes: DataFrame) -> SentimentModel:
        """Build a model from term rows and node rows. Raise if it is too large to broadcast."""
        limit = get_entry_limit(terms.sparkSession)
        if terms.count() + nodes.count() > limit:
            raise entry_limit_error(f"model {name!r}", limit)
        tables = [df.toArrow() for df in (terms, nodes)]
        return cls(
            name,
            Vocabulary(terms.sparkSession, table_to_struct_array(tables[0])),
            table_to_struct_array(tables[1]),
        )

    def as_row(self) -> DataFrame:
        """Serialize the model as a single row of a model table."""
        terms, nodes = (
            pa.ListArray.from_arrays([0, len(structs)], structs)
            for structs in (self.vocabulary.entries, self.nodes)
        )
        row = pa.table({"model_name": [self.name], "terms": terms, "nodes": nodes})
        return self.vocabulary.spark.createDataFrame(row, schemas.MODEL_SCHEMA)

    def margin(self, tokens: Column) -> Column:
        """Return the log-odds of sentiment 1 for normalized tokens, or null for null input."""
        return self._margin(tokens)

    def sentiment(self, tokens: Column) -> Column:
        """Predict the sentiment (1 or 0) of normalized tokens, or null for null input."""
        return margin_to_sentiment(self.margin(tokens))

    def explain(self, posts: DataFrame) -> DataFrame:
        """Add ``contributions``: how much each term in a post's ``tokens`` adds to its margin.

        A node's value is the mean leaf value of all ``posts`` that reach it; see
        ``inference.contributions`` for details. The posts are read twice, so pin them first.
        """
        forest = self._forest()
        leaves_udf = self.vocabulary.batch_function(
            inference.leaves, "array<int>", forest
        )
        post_leaves = posts.select(
            F.explode_outer(leaves_udf(F.col("tokens"))).alias("leaf")
        )
        leaf_indices, counts = (
            column.to_numpy()
            for column in post_leaves.groupBy("leaf").count().toArrow().columns
        )
        # For each node, the number of posts that reach it and the sum of their leaf values.
        totals = np.zeros((len(forest.leaf), 2))
        totals[leaf_indices] = np.column_stack(
            [counts, counts * forest.leaf[leaf_indices]]
        )
        children = forest.children.reshape(-1, 2)
        level = forest.roots
        levels = []
        while len(splits := level[forest.is_split[level]]):
            levels.append(splits)
            level = children[splits].ravel()
        for splits in reversed(levels):
            totals[splits] = totals[children[splits]].sum(axis=1)

        node_values = totals[:, 1] / np.maximum(totals[:, 0], 1)
        return_type = "array<struct<term: string, contribution: double>>"
        contributions_udf = self.vocabulary.batch_function(
            inference.contributions, return_type, forest, node_values
        )
        return posts.withColumn("contributions", contributions_udf(F.col("tokens")))

    @cached_property
    def _margin(self) -> Callable[[Column], Column]:
        return self.vocabulary.batch_function(
            inference.margins, "double", self._forest()
        )

    def _forest(self) -> SimpleNamespace:
        """Flatten the trees into arrays in which nodes reference their children by index."""
        tree, node, term, threshold, low, high, leaf = self.nodes.flatten()

        def to_global_ids(node_ids: pa.Array) -> pa.Array:
            return pc.add(
                pc.shift_left(tree.cast(pa.int64()), 32), pc.coalesce(node_ids, node)
            )

        children = [
            pc.index_in(to_global_ids(child), to_global_ids(node))
            for child in (low, high)
        ]
        split_terms = term.drop_null().unique()
        return SimpleNamespace(
            features=self.vocabulary.numbers(split_terms),
            roots=np.flatnonzero(node.to_numpy() == 0),
            is_split=term.is_valid().to_numpy(zero_copy_only=False),
            column=pc.index_in(term, split_terms)
            .fill_null(0)
            .to_numpy()
            .astype(np.intp),
            threshold=threshold.fill_null(0.0).to_numpy(),
            children=np.column_stack(children).ravel().astype(np.intp),
            leaf=leaf.fill_null(0.0).to_numpy(),
        )


def table_to_struct_array(table: pa.Table) -> pa.StructArray:
    """Convert an Arrow table to a single contiguous struct array."""
    return table.to_struct_array().combine_chunks()


def margin_to_sentiment(margin: Column) -> Column:
    """Return 1 for a positive margin, otherwise 0. There is no neutral class."""
    return (margin > 0).cast("int")


def margin_to_probability(margin: Column) -> Column:
    """Convert a margin to the probability of sentiment 1 using the sigmoid function."""
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class Scorer:
    """Predicts sentiment from raw post text without a shuffle."""

    lexicon: Lexicon
    model: SentimentModel

    @classmethod
    def load(cls, warehouse: Warehouse, model_name: str = CURRENT) -> Scorer:
        """Load a scorer from the warehouse's ``lexicon`` and ``sentiment_models`` tables."""
        model = SentimentModel.load(warehouse.read("sentiment_models"), model_name)
        return cls(Lexicon(warehouse.read("lexicon")), model)

    def score(self, posts: DataFrame) -> DataFrame:
        """Add ``margin`` and ``sentiment`` for each ``tweet``; both are null if it is null.

        Text that is empty after cleaning is still scored, with all weights set to zero.
        """
        return self.score_tokens(with_clean_tokens(posts)).drop("tokens")

    def score_tokens(
        self, posts: DataFrame, output_col: str = "sentiment"
    ) -> DataFrame:
        """Score posts that already have cleaned ``tokens``, preserving that column.

        The sentiment is written to ``output_col``, so several models can reuse the same tokens.
        """
        scored = self._add(posts, "margin", self._lemmatizing_model.margin)
        return scored.withColumn(output_col, margin_to_sentiment(F.col("margin")))

    def weigh(self, posts: DataFrame) -> DataFrame:
        """Add the TF-IDF ``weights`` of each ``tweet``, as returned by ``Vocabulary.weights``."""
        compute_weights = self._lemmatizing_model.vocabulary.weights
        return self._add(with_clean_tokens(posts), "weights", compute_weights).drop(
            "tokens"
        )

    @cached_property
    def _lemmatizing_model(self) -> SentimentModel:
        """The model with any inline lemmas attached; lookup is faster per batch than per row."""
        if not isinstance(self.lexicon.lemmas, InlineWords):
            return self.model
        vocabulary = replace(self.model.vocabulary, lemmas=self.lexicon.lemmas.values)
        return replace(self.model, vocabulary=vocabulary)

    def _add(
        self, posts: DataFrame, name: str, compute: Callable[[Column], Column]
    ) -> DataFrame:
        if isinstance(self.lexicon.lemmas, InlineWords):
            return posts.withColumn(name, compute(F.col("tokens")))
        lemmatized = self.lexicon.lemmas.replace(posts, "tokens", into="_lemmas")
        return lemmatized.withColumn(name, compute(F.col("_lemmas"))).drop("_lemmas")
