"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

A few words make a text toxic, and they barely affect a cosine similarity computed over all words.
The vocabulary is therefore limited to terms that are significantly more common in toxic examples.
Texts are compared by the exact cosine similarity of their TF-IDF vectors over this vocabulary, with
document frequencies from the whole corpus. The nearest examples cast a similarity-weighted vote,
which Platt scaling, fitted to the examples' leave-one-out votes, converts to a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.batches import (
    cache_per_worker,
    slice_batches,
    make_struct_array,
    make_text_udf,
)
from postpulse.llm.block_max import BlockMaxIndex
from postpulse.llm.documents import to_keyed_docs, restore_doc_columns
from postpulse.llm.sampling import bounded_sample
from postpulse.llm.term_selection import SIGNIFICANCE_THRESHOLD, select_predictive_terms
from postpulse.llm.terms import (
    TERM_SLICE_BYTES,
    SparseTermMatrix,
    count_terms,
    tfidf_vectors,
)
from postpulse.operators.partitions import repartition_small_input
from postpulse.sources.scratch import pin_as_table

# Weight of a prior vote for "non-toxic", which limits the influence of distant neighbours.
BACKGROUND_WEIGHT = 0.1
VOTE_SCHEMA = "vote double, evidence array<struct<example_id: long, toxic: double, cosine: double>>"


class NeighbourIndex:
    """Nearest-neighbour index of the labelled examples, cached on each Python worker."""

    def __init__(
        self, vocabulary: pa.Array, idf: np.ndarray, examples: pa.Table
    ) -> None:
        self._vocabulary, self._idf = vocabulary, idf
        self._ids, self._toxic = (
            examples[name].to_numpy() for name in ("doc_id", "toxic")
        )
        vectors = tfidf_vectors(
            _sparse_from_lists(examples["counts"].combine_chunks()), idf
        )
        self._index = BlockMaxIndex(
            vectors.term, vectors.row, vectors.value, len(vocabulary)
        )

    def vote_on_texts(self, texts: pa.Array, count: int) -> pa.Array:
        """Return each text's weighted ``vote``, with its nearest examples as ``evidence``."""
        _, term_counts = count_terms(texts, self._vocabulary)
        return self.vote(term_counts, len(texts), count)

    def vote(
        self,
        term_counts: SparseTermMatrix,
        num_rows: int,
        count: int,
        query_ids: np.ndarray | None = None,
    ) -> pa.Array:
        """Like ``vote_on_texts``, but for term counts. ``query_ids`` excludes self-matches."""
        vectors = tfidf_vectors(term_counts, self._idf)
        offsets = np.searchsorted(vectors.row, np.arange(num_rows + 1))
        sizes = np.zeros(num_rows, np.int32)
        matches = [(np.empty(0, np.int64), np.empty(0))]
        for row in np.flatnonzero(np.diff(offsets)):
            span = slice(offsets[row], offsets[row + 1])
            top_k = count + (query_ids is not None)
            examples, cosines = self._index.nearest(
                vectors.term[span], vectors.value[span], top_k
            )
            if query_ids is not None:
                non_self = np.flatnonzero(self._ids[examples] != query_ids[row])[:count]
                examples = examples[non_self]
                cosines = cosines[non_self]
            sizes[row] = len(examples)
            matches.append((examples, cosines))

        examples, cosines = map(np.concatenate, zip(*matches))
        query_rows = np.repeat(np.arange(num_rows), sizes)
        weights = cosines**2
        toxic = self._toxic[examples]
        total_weights = np.bincount(query_rows, weights, num_rows) + BACKGROUND_WEIGHT
        evidence = make_struct_array(
            example_id=self._ids[examples], toxic=toxic, cosine=cosines
        )
        return make_struct_array(
            vote=np.bincount(query_rows, weights * toxic, num_rows) / total_weights,
            evidence=pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), evidence),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier: the example index, neighbour count and Platt scaling parameters."""

    neighbours: Callable[[], NeighbourIndex]
    count: int
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        neighbours: int = 15,
        max_examples: int = 20_000,
        min_significance: float = SIGNIFICANCE_THRESHOLD,
        max_postings: int = 10_000_000,
    ) -> ToxicityModel:
        """Fit a model on ``docs`` joined to ``labels`` (``toxic`` of 0 or 1) by ``doc_id``.

        At most ``max_examples`` labels are sampled. Other label values, null ids and null texts are
        ignored. Duplicate texts are merged into one example with their mean label. Document
        frequencies are computed over all of ``docs``. The index is broadcast, so fitting fails if
        it exceeds ``max_postings`` entries.
        """
        spark = docs.sparkSession
        examples = repartition_small_input(
            pin_as_table(_prepare_examples(docs, labels, max_examples))
        )
        terms = select_predictive_terms(examples, min_significance, max_postings)
        vocabulary = cache_per_worker(spark, pa.array, terms, pa.string())
        count_udf = make_text_udf(
            lambda texts: _sparse_to_lists(
                count_terms(texts, vocabulary())[1], len(texts)
            ),
            "array<struct<term: long, count: long>>",
        )
        counts_df = examples.select(
            "doc_id", "toxic", "digest", count_udf("text").alias("counts")
        )
        counts_df = pin_as_table(counts_df)
        idf = _compute_idf(docs, vocabulary, len(terms))
        sorted_examples = _sort_by_top_term(
            counts_df.filter("size(counts) > 0").toArrow(), idf
        )
        get_index = cache_per_worker(
            spark, NeighbourIndex, pa.array(terms, pa.string()), idf, sorted_examples
        )
        return cls(get_index, neighbours, *_calibrate(counts_df, get_index, neighbours))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, and ``evidence``.

        The evidence lists the nearest examples with their ids, labels and cosines, nearest first.
        A text with no vocabulary terms, such as a null or empty one, has no evidence and gets the
        lowest score. A model without examples scores 0. Identical texts get identical scores, and
        every row is returned without a shuffle.
        """
        neighbours, count = self.neighbours, self.count
        vote_udf = make_text_udf(
            lambda texts: neighbours().vote_on_texts(texts, count),
            VOTE_SCHEMA,
            TERM_SLICE_BYTES,
        )
        # Mark the UDF nondeterministic so a filter on the score cannot make Spark run it twice.
        votes_df = to_keyed_docs(repartition_small_input(docs)).withColumn(
            "result", vote_udf.asNondeterministic()("text")
        )
        score = 1 / (1 + F.exp(-self.slope * F.col("result.vote") - self.intercept))
        return restore_doc_columns(
            votes_df, docs, score=score, evidence=F.col("result.evidence")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` whose ``score`` is below ``threshold``, unchanged."""
        keyed_docs = to_keyed_docs(docs).withColumnRenamed("doc", "doc_id")
        return restore_doc_columns(
            self.score(keyed_docs).filter(F.col("score") < threshold), docs
        )


def _prepare_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    )
    valid_labels = valid_labels.filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    ).distinct()
    sample = bounded_sample(valid_labels, F.xxhash64("doc_id"), F.lit(1), max_examples)
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("text IS NOT NULL")
    by_text = texts.join(F.broadcast(sample), "doc_id").groupBy("text")
    deduplicated = by_text.agg(
        F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("toxic")
    )
    return deduplicated.withColumn("digest", F.xxhash64("text"))


def _compute_idf(
    docs: DataFrame, vocabulary: Callable[[], pa.Array], num_terms: int
) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(num_terms, np.int64)
        for batch in slice_batches(batches, TERM_SLICE_BYTES):
            doc_freqs += np.bincount(
                count_terms(batch["text"], vocabulary())[1].term, None, num_terms
            )
        yield pa.record_batch({"term": np.arange(num_terms), "holders": doc_freqs})

    partial_freqs = (
        repartition_small_input(docs)
        .select("text")
        .mapInArrow(count_doc_freqs, "term long, holders long")
    )
    doc_freqs = (
        partial_freqs.groupBy("term")
        .sum("holders")
        .toArrow()
        .sort_by("term")[1]
        .to_numpy()
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_freqs))


def _sort_by_top_term(examples: pa.Table, idf: np.ndarray) -> pa.Table:
    """Sort examples by highest-weighted term, so index blocks are uniform and have tight bounds."""
    vectors = tfidf_vectors(
        _sparse_from_lists(examples["counts"].combine_chunks()), idf
    )
    weight_order = np.lexsort([vectors.value, vectors.row])
    top_indices = weight_order[np.cumsum(np.bincount(vectors.row)) - 1]
    keys = [
        examples["digest"].to_numpy(),
        vectors.value[top_indices],
        vectors.term[top_indices],
    ]
    return examples.take(np.lexsort(keys))


def _calibrate(
    examples: DataFrame, neighbours: Callable[[], NeighbourIndex], count: int
) -> tuple[float, float]:
    """Fit Platt (1999) scaling to the leave-one-out votes and return its slope and intercept."""
    compute_votes = partial(_leave_one_out_votes, neighbours=neighbours, count=count)
    vote_table = examples.mapInArrow(
        compute_votes, "vote double, toxic double"
    ).toArrow()
    vote_table = vote_table.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    if not len(vote_table):
        return 0.0, -np.inf
    votes, toxic = (column.to_numpy() for column in vote_table.columns)
    positives = toxic.sum()
    negatives = (1 - toxic).sum()
    target = toxic * (positives + 1) / (positives + 2) + (1 - toxic) / (negatives + 2)
    inputs = np.stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-coefficients @ inputs))
        hessian = (inputs * predicted * (1 - predicted)) @ inputs.T + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs @ (target - predicted))
    return float(coefficients[0]), float(coefficients[1])


def _leave_one_out_votes(
    batches: Iterable[pa.RecordBatch],
    neighbours: Callable[[], NeighbourIndex],
    count: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term_counts = _sparse_from_lists(batch["counts"])
        query_ids = batch["doc_id"].to_numpy()
        votes = (
            neighbours().vote(term_counts, len(batch), count, query_ids).field("vote")
        )
        yield pa.record_batch({"vote": votes, "toxic": batch["toxic"]})


def _sparse_to_lists(counts: SparseTermMatrix, num_rows: int) -> pa.ListArray:
    offsets = np.searchsorted(counts.row, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(
        offsets, make_struct_array(term=counts.term, count=counts.value)
    )


def _sparse_from_lists(lists: pa.ListArray) -> SparseTermMatrix:
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return SparseTermMatrix(
        row_indices, *(field.to_numpy() for field in lists.flatten().flatten())
    )
