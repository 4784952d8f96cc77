"""Feature selection: find the terms that distinguish toxic examples from clean ones.

A term is predictive if its toxic rate is significantly above the base rate, according to a G-test.
Insults in a rare language would seldom pass, because those in the dominant language keep the base
rate high. The test therefore runs a second time, excluding toxic examples with a decisive term.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.batches import cache_per_worker, slice_batches, make_text_udf
from postpulse.llm.terms import TERM_SLICE_BYTES, count_terms
from postpulse.sources.scratch import pin_as_table

# Critical value of the G statistic at p = 1e-6.
SIGNIFICANCE_THRESHOLD = 23.9
# In a large sample even a stop word can be significant, so also require a minimum odds ratio.
MIN_ODDS_RATIO = 2
# A term is decisive if at least this fraction of the examples containing it are toxic.
DECISIVE_SHARE = 0.9


def select_predictive_terms(
    examples: DataFrame, min_significance: float, max_postings: int
) -> list[str]:
    """Return the sorted predictive terms of ``examples`` with ``text`` and ``toxic`` (0 to 1).

    The result is empty unless both classes are present. Raises ``ValueError`` if the selected terms
    occur in more than ``max_postings`` (term, example) pairs.
    """
    total, total_toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not total or total_toxic in (0, total):
        return []
    terms_df = _aggregate_term_labels(examples).filter("toxic > 1")
    terms_df = pin_as_table(terms_df.withColumn("clean", F.expr("holders - toxic")))
    first_pass_df = terms_df.filter(
        _is_predictive(total - total_toxic, total_toxic, min_significance)
    )
    decisive_terms = _collect_terms(
        first_pass_df.filter(F.expr("toxic / holders") >= DECISIVE_SHARE), max_postings
    )

    residual_df = pin_as_table(
        _drop_examples_with_terms(examples.filter("toxic > 0"), decisive_terms)
    )
    residual_toxic = residual_df.agg(F.sum("toxic")).first()[0]
    if not residual_toxic:
        return _collect_terms(first_pass_df, max_postings)
    recounted_df = terms_df.drop("toxic").join(
        _aggregate_term_labels(residual_df).drop("holders"), "term"
    )
    second_pass_df = recounted_df.filter(
        _is_predictive(total - total_toxic, residual_toxic, min_significance)
    )
    selected_df = (
        first_pass_df.unionByName(second_pass_df).select("term", "holders").distinct()
    )
    return _collect_terms(pin_as_table(selected_df), max_postings)


def _is_predictive(
    total_clean: float, total_toxic: float, min_significance: float
) -> Column:
    """Test a term's ``clean`` and ``toxic`` counts against the odds ratio and G-test thresholds."""
    base_rate = total_toxic / (total_clean + total_toxic)

    def deviance(clean: Column, toxic: Column) -> Column:
        cells = [
            (toxic, (clean + toxic) * base_rate),
            (clean, (clean + toxic) * (1 - base_rate)),
        ]
        return sum(
            F.when(n > 1e-9, 2 * n * F.log(n / expected)).otherwise(0)
            for n, expected in cells
        )

    clean, toxic = F.col("clean"), F.col("toxic")
    g_statistic = deviance(clean, toxic) + deviance(
        total_clean - clean, total_toxic - toxic
    )
    exceeds_odds_ratio = toxic * total_clean > MIN_ODDS_RATIO * total_toxic * clean
    return exceeds_odds_ratio & (g_statistic >= min_significance)


def _aggregate_term_labels(examples: DataFrame) -> DataFrame:
    """Return each ``term`` with its document frequency (``holders``) and ``toxic`` label sum."""
    partial_counts_df = examples.select("text", "toxic").mapInArrow(
        _count_labels_per_batch, "term string, holders long, toxic double"
    )
    return partial_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("holders", "toxic"))
    )


def _count_labels_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, TERM_SLICE_BYTES):
        terms, counts = count_terms(batch["text"])
        toxic = np.bincount(counts.term, batch["toxic"].to_numpy()[counts.row]).astype(
            float
        )
        yield pa.record_batch(
            {"term": terms, "holders": np.bincount(counts.term), "toxic": toxic}
        )


def _drop_examples_with_terms(examples: DataFrame, terms: list[str]) -> DataFrame:
    get_vocabulary = cache_per_worker(
        examples.sparkSession, pa.array, terms, pa.string()
    )

    def has_no_matching_terms(texts: pa.Array) -> pa.Array:
        _, counts = count_terms(texts, get_vocabulary())
        return pa.array(np.bincount(counts.row, minlength=len(texts)) == 0)

    return examples.filter(
        make_text_udf(has_no_matching_terms, "boolean", TERM_SLICE_BYTES)("text")
    )


def _collect_terms(terms_df: DataFrame, max_postings: int) -> list[str]:
    if (terms_df.agg(F.sum("holders")).first()[0] or 0) > max_postings:
        raise ValueError(
            f"the index would exceed {max_postings} postings; use fewer examples"
        )
    return sorted(terms_df.select("term").toArrow()["term"].to_pylist())
