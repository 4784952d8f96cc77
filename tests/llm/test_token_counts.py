"""Test chunked token counts against reference counts from tokenizing each text in full."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postpulse.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER, tokenizer_file
from postpulse.llm.token_counts import count_tokens
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = ["the ", "ing", " ", "   ", "\n", "▁", "𠀀", "😀", "é", "世界"]
TEXT_FRAGMENTS += ["<s>", "<|endoftext|>", "'s", "1"]


def make_reference_counter(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer_file(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER, "byte_bpe_50k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rng = random.Random(1)
    mixed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(60, 900))) for _ in range(150)
    ]
    boundary_texts = [
        random_text(3, 200)[:size] for size in (199, 200, 201, 247, 248, 249, 400, 449)
    ]
    # Long runs of one character have no stable token boundary, so the chunk overlap must be widened.
    long_run_texts = [
        "a" * 2_001,
        " " * 1_500,
        f"{random_text(1, 90)} {'=' * 333} {random_text(2, 900)}",
    ]
    rows = with_edge_case_rows(
        [random_text(4, 5_000), *mixed_texts, *boundary_texts, *long_run_texts]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    result = count_tokens(
        docs, tokenizer_file(name), chunk_chars=200, overlap_chars=48
    ).collect()
    reference_counter = make_reference_counter(name)
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        rows, key=str
    )
    assert [row.n_tokens for row in result] == [
        reference_counter(row.text) for row in result
    ]
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_file(COUNTING_TOKENIZER)).collect()
        == []
    )
