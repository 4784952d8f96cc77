"""Test PPM code lengths against a bytewise reference coder, and language ID on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import ppm, queries
from postpulse.llm.batches import SLICE_BYTES
from postpulse.llm.language_id import LanguageModel
from postpulse.llm.sampling import bounded_sample
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

ORDER = 3
TRAINING_TEXTS = [b"abracadabra", b"", b"cadabra abra", "déjà vu".encode()]
ALPHABETS = {"xa": "abcdefgh", "xb": "efghijkl", "xc": "αβγδεζ"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def build_ppm_tree(texts):
    return ppm.build_tree(
        *map(np.concatenate, zip(*ppm.count_grams(texts, ORDER))), ORDER
    )


def contexts_and_bytes(text):
    padded = b"\xff" * ORDER + text
    return [(padded[pos : pos + ORDER], byte) for pos, byte in enumerate(text)]


def reference_bits(text):
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in TRAINING_TEXTS
        for pair in contexts_and_bytes(training_text)
    ):
        for skip in range(ORDER + 1):
            counts_by_context[context[skip:]][byte] += 1
    bits = 0.0
    for context, byte in contexts_and_bytes(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[skip:]] for skip in range(ORDER + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_coder():
    texts = [b"abracadabra", b"", b"barbara zz", "vu déjà".encode(), b"a"]
    bits = ppm.text_bits([build_ppm_tree(TRAINING_TEXTS)], texts, ORDER)[:, 0]
    assert bits == pytest.approx([reference_bits(text) for text in texts])


@pytest.mark.parametrize("context", [b"abr", b"zab", b"zzz", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(context):
    grams = np.arange(256, dtype=np.uint64) + (int.from_bytes(context, "big") << 8)
    assert np.exp2(
        -ppm.gram_bits(build_ppm_tree(TRAINING_TEXTS), grams)
    ).sum() == pytest.approx(1)


def test_long_text_is_not_truncated():
    repeats = SLICE_BYTES // 2
    texts = [b"abraz", b"abraz" * repeats, b"abraz" * 2]
    single_bits, repeated_bits, double_bits = ppm.text_bits(
        [build_ppm_tree(TRAINING_TEXTS)], texts, ORDER
    )[:, 0]
    assert repeated_bits == pytest.approx(
        single_bits + (repeats - 1) * (double_bits - single_bits)
    )


def test_fit_and_predict_handle_edge_case_rows(spark):
    training_rows = [
        (n, random_text(n, 80, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 4)
    ]
    training_rows += [
        training_rows[0],
        (None, "abc", "xa"),
        (20, None, "xd"),
        (21, "", "xd"),
        (22, "zz", None),
    ]
    model = LanguageModel.fit(make_df(spark, LABELLED_SCHEMA, training_rows))
    expected = {
        random_text(99, 20, letters): lang for lang, letters in ALPHABETS.items()
    }
    expected[
        f"{random_text(1, 2_000, ALPHABETS['xa'])} {random_text(2, 300_000, ALPHABETS['xb'])}"
    ] = "xb"
    expected |= dict.fromkeys([None, "", "12 + 3 😀"], "und")
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*expected] * 2])
    )
    predictions = model.predict(docs.withColumn("score", F.lit("old"))).collect()
    actual = Counter((row.text, row.lang_pred) for row in predictions)
    assert actual == Counter([*expected.items()] * 2)
    assert all(
        row.score == pytest.approx(float(row.lang_pred != "und")) for row in predictions
    )
    assert_conflicting_columns_preserved(predictions)
    assert model.predict(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="over 10 grams"):
        model.predict(docs, max_grams=10)


def test_predict_handles_ties_and_empty_model(spark):
    tied_df = make_df(spark, LABELLED_SCHEMA, [(1, "ab", "y"), (2, "ab", "x")])
    docs = documents(spark, [(1, "a")])
    assert collect_sorted(
        LanguageModel.fit(tied_df).predict(docs), "lang_pred", "score"
    ) == [("x", 0.5)]
    empty_model = LanguageModel.fit(tied_df.limit(0))
    assert collect_sorted(empty_model.predict(docs), "lang_pred", "score") == [
        ("und", 0.0)
    ]


def test_bounded_sample_respects_budget_and_preserves_rare_strata(spark):
    df = spark.range(20_000).withColumn("kind", F.expr("if(id < 30, 'rare', 'common')"))
    sample = bounded_sample(df, F.xxhash64("id"), F.lit(2), 2_000, F.col("kind"))
    sizes = dict(sample.groupBy("kind").count().collect())
    assert sizes["rare"] == 30 and 450 <= sizes["common"] <= 500


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    eval_df = predictions.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert eval_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.95
