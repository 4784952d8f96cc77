"""Test the block-max index against a full scan, and toxicity classification on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.llm import queries
from postpulse.llm.block_max import BlockMaxIndex
from postpulse.llm.term_selection import SIGNIFICANCE_THRESHOLD, select_predictive_terms
from postpulse.llm.terms import count_terms
from postpulse.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_df, collect_sorted

# Made-up insults.
INSULTS = ["zorvax", "wuzzty", "xyzzar"]
LABEL_SCHEMA = "doc_id long, toxic int"
TEXT_FRAGMENTS = [" stem", " Stem", "s", "éé", "7", ",", "+", "\n"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{random_text(n, 40)} {'' if n % 4 else INSULTS[n % 3]}" for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (0, 1),
        (None, 1),
        (241, None),
        (5, 7),
    ]
    return ToxicityModel.fit(
        documents(spark, with_edge_case_rows(texts)),
        make_df(spark, LABEL_SCHEMA, labels),
    )


@pytest.mark.parametrize("count", [1, 15, 2000])
def test_block_max_index_matches_full_scan_including_ties(count):
    rng = np.random.default_rng(count)
    # Small integer weights produce many tied dot products and avoid floating-point error.
    examples = rng.integers(1, 4, (1500, 40)) * (rng.random((1500, 40)) < 0.08)
    examples[:, 0] = 0
    example_ids, term_ids = np.nonzero(examples)
    index = BlockMaxIndex(
        term_ids, example_ids, examples[example_ids, term_ids].astype(float), 40
    )
    for query in rng.integers(1, 4, (60, 40)) * (rng.random((60, 40)) < 0.1):
        dot_products = examples @ query
        expected_ids = np.argsort(-dot_products, kind="stable")[
            : min(count, np.count_nonzero(dot_products))
        ]
        actual_ids, scores = index.nearest(
            np.flatnonzero(query), query[query > 0].astype(float), count
        )
        assert (
            actual_ids.tolist() == expected_ids.tolist()
            and scores.tolist() == dot_products[expected_ids].tolist()
        )


def test_count_terms_extracts_words_and_stems():
    terms, counts = count_terms(
        pa.array(["Élan, élan's to-do", None, "...", "twelve 12"])
    )
    actual = {(row, terms[term].as_py()): value for row, term, value in zip(*counts)}
    first_doc_counts = {"élan": 2, "élan*": 2, "s": 1, "to": 1, "do": 1}
    last_doc_terms = ["twelve", "twel*", "twelv*", "twelve*", "12"]
    assert actual == {(0, term): n for term, n in first_doc_counts.items()} | {
        (3, term): 1 for term in last_doc_terms
    }


def reference_counts(text):
    word_counts = Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
    counts = Counter(word_counts)
    form_counts = Counter()
    for word, frequency in word_counts.items():
        for stem in (f"{word[:size]}*" for size in range(4, min(len(word), 7) + 1)):
            counts[stem] += frequency
            form_counts[f"{stem}+"] += 1
    return counts + (form_counts - Counter(set(form_counts)))


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
    )
)
def test_term_counts_match_reference_with_and_without_vocabulary(texts):
    expected = [
        (row, *pair)
        for row, text in enumerate(texts)
        for pair in reference_counts(text).items()
    ]
    for vocab_terms in (
        None,
        [],
        ["unseen", *sorted({term for _, term, _ in expected})[::-2]],
    ):
        vocabulary = None if vocab_terms is None else pa.array(vocab_terms, pa.string())
        terms, counts = count_terms(pa.array(texts, pa.string()), vocabulary)
        actual = [
            (row, terms[term].as_py(), value) for row, term, value in zip(*counts)
        ]
        assert sorted(actual) == sorted(
            entry
            for entry in expected
            if vocab_terms is None or entry[1] in vocab_terms
        )
        assert list(zip(*counts)) == sorted(zip(*counts))


def test_term_selection_includes_rare_and_common_insults(spark):
    insults = [INSULTS[0]] * 100 + [INSULTS[1]] * 4 + [""] * 200
    rows = [
        (f"{random_text(n, 20)} {insult}", float(bool(insult)))
        for n, insult in enumerate(insults)
    ]
    examples = make_df(spark, "text string, toxic double", rows)
    terms = select_predictive_terms(examples, SIGNIFICANCE_THRESHOLD, max_postings=1000)
    assert [term for term in terms if term.isalpha()] == sorted(INSULTS[:2])
    with pytest.raises(ValueError, match="postings"):
        select_predictive_terms(examples, SIGNIFICANCE_THRESHOLD, max_postings=100)


def test_scores_unseen_texts_in_full_and_returns_evidence(spark, model):
    toxic_texts = [
        f"{random_text(500, 30)} ZORVAX!",
        "you wuzzties",
        f"{random_text(501, 400_000)} xyzzar",
    ]
    docs = documents(spark, with_edge_case_rows([random_text(502, 200), *toxic_texts]))
    scored = model.score(with_conflicting_columns(docs)).collect()
    assert len(scored) == docs.count()
    assert {row.text for row in scored if row.score >= 0.5} == set(toxic_texts)
    assert all(
        0 < row.score < 1 and bool(row.evidence) == (row.text in toxic_texts)
        for row in scored
    )
    evidence = next(row.evidence for row in scored if row.text == toxic_texts[0])
    assert len(evidence) == 15
    assert all(
        doc_id % 12 == 0 and label == 1 and round(cosine, 9) == 1
        for doc_id, label, cosine in evidence
    )
    assert_conflicting_columns_preserved(scored)


def test_drop_toxic_preserves_other_rows_and_columns(spark, model):
    docs = documents(spark, [(1, "zorvax"), (2, None), (3, "kind"), (3, "kind")])
    docs = docs.withColumn("score", F.lit("own"))
    assert collect_sorted(model.drop_toxic(docs)) == [
        (2, None, "own"),
        *[(3, "kind", "own")] * 2,
    ]
    assert model.drop_toxic(docs.limit(0)).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(1, 0), (2, 0)], 0.25)])
def test_model_without_toxic_examples_predicts_non_toxic(spark, labels, score):
    docs = documents(spark, [(1, "some words"), (2, "other words")])
    model = ToxicityModel.fit(
        docs if labels else docs.limit(0), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score] * 2
    )


@pytest.mark.parametrize(
    ("tables", "recall"), [("sample_dir", 0.5), ("larger_sample_dir", 0.88)]
)
def test_held_out_precision_and_recall_on_sample_tables(spark, request, tables, recall):
    data_dir = request.getfixturevalue(tables)
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    eval_df = scores.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    true_positives, predicted_positives, actual_positives = eval_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.9 * predicted_positives
        and true_positives >= recall * actual_positives
    )
