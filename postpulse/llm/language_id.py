"""Language identification by selecting the byte-level PPM model that compresses a text best."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm import ppm
from postpulse.llm.batches import (
    cache_per_worker,
    slice_batches,
    make_struct_array,
    make_text_udf,
    to_utf8_bytes,
)
from postpulse.llm.documents import to_keyed_docs, restore_doc_columns
from postpulse.llm.sampling import bounded_sample
from postpulse.operators.partitions import repartition_small_input
from postpulse.sources.scratch import pin_as_table

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language context trees, stored as deepest-level ``lang``, ``gram`` and ``count`` rows.

    ``counts`` is a regular DataFrame. To reuse a model, save it and reload with the same ``order``.
    """

    counts: DataFrame
    order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, max_sample_bytes: int = 16 << 20
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, using contexts of up to ``order`` bytes.

        Rows missing a language or text are ignored. Whole texts are sampled from the rest up to
        ``max_sample_bytes``, split evenly across languages. Rows are not deduplicated.
        """
        if not 0 <= order <= ppm.MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {ppm.MAX_ORDER}")
        labelled = docs.select("doc_id", "text", F.col("lang").cast("string"))
        sample = bounded_sample(
            labelled.filter("lang IS NOT NULL AND text != ''"),
            draw=F.xxhash64("doc_id", "text"),
            cost=F.octet_length("text"),
            budget=max_sample_bytes,
            stratum=F.col("lang"),
        )
        count_grams = partial(_count_grams, order=order)
        partial_counts = sample.mapInArrow(
            count_grams, "lang string, gram long, count long"
        )
        counts = partial_counts.groupBy("lang", "gram").agg(
            F.sum("count").alias("count")
        )
        return cls(pin_as_table(counts), order)

    def predict(self, docs: DataFrame, max_grams: int = 8_000_000) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte``, scoring each full text independently.

        The score is the language's posterior probability given the code lengths and a uniform
        prior. Ties are broken by language name. High bits per byte mean that no language fits well.
        The prediction is ``und`` with score 0 if the text is null or has no letters, or if the
        model is empty. All rows are returned without a shuffle. The model is broadcast, and
        ``ValueError`` is raised if it has more than ``max_grams`` rows.
        """
        if self.counts.count() > max_grams:
            raise ValueError(f"the model has over {max_grams} grams; see max_grams")
        get_trees = cache_per_worker(
            docs.sparkSession, _build_context_trees, self.counts.toArrow(), self.order
        )
        order = self.order
        predict_udf = make_text_udf(
            lambda texts: _predict(get_trees(), texts, order), PREDICTION_SCHEMA
        )
        return restore_doc_columns(
            to_keyed_docs(repartition_small_input(docs)).withColumn(
                "best", predict_udf("text")
            ),
            docs,
            lang_pred=F.coalesce("best.lang", F.lit(UNDETERMINED)),
            score=F.coalesce("best.score", F.lit(0.0)),
            bits_per_byte=F.col("best.bits_per_byte"),
        )


def _count_grams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for lang in batch["lang"].unique():
            texts = to_utf8_bytes(batch["text"].filter(pc.equal(batch["lang"], lang)))
            for grams, counts in ppm.count_grams(texts, order):
                columns = [pa.repeat(lang, len(grams)), grams.view(np.int64), counts]
                yield pa.record_batch(columns, ["lang", "gram", "count"])


def _build_context_trees(
    counts: pa.Table, order: int
) -> dict[str, list[ppm.ContextLevel]]:
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        grams = lang_counts["gram"].to_numpy().view(np.uint64)
        trees[lang] = ppm.build_tree(grams, lang_counts["count"].to_numpy(), order)
    return trees


def _predict(
    trees: dict[str, list[ppm.ContextLevel]], texts: pa.Array, order: int
) -> pa.Array:
    if not trees:
        null_doubles = pa.nulls(len(texts), pa.float64())
        return make_struct_array(
            lang=pa.nulls(len(texts), pa.string()),
            score=null_doubles,
            bits_per_byte=null_doubles,
        )
    encoded = to_utf8_bytes(texts)
    bits = ppm.text_bits(list(trees.values()), encoded, order)
    min_bits = bits.min(axis=1)
    no_letter = ~np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    return make_struct_array(
        lang=pa.array(list(trees)).take(pa.array(bits.argmin(axis=1), mask=no_letter)),
        score=pa.array(
            1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), mask=no_letter
        ),
        bits_per_byte=pa.array(
            min_bits / [len(text) or 1 for text in encoded], mask=no_letter
        ),
    )
