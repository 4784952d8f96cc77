"""Test that token IDs match the reference tokenizer and round-trip through record files."""

import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postpulse.llm import tokenizing
from postpulse.llm.queries import TRAINING_TOKENIZER, tokenizer_file
from postpulse.llm.token_records import (
    frame,
    parse,
    iter_payloads,
    read_token_records,
    write_token_records,
)
from tests.llm.corpora import (
    documents,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    " ",
    "́",
    "'s",
    "Σ",
    "İ",
    "the",
    "12",
    "<|endoftext|>",
    "<|",
]
TEXT_FRAGMENTS += [", ", ".", "ß", "世", "\N{HEBREW LETTER SHIN WITH SHIN DOT}"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)
ROWS = with_edge_case_rows(
    [*(random_text(n, 7 * n + 1) for n in range(40)), random_text(41, 50_000)]
)


def make_reference_encoder(name=TRAINING_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("token records") / "set")
    docs = with_conflicting_columns(documents(spark, ROWS))
    write_token_records(
        docs, output_dir, tokenizer_file(TRAINING_TOKENIZER), end_id=1, shards=5
    )
    return output_dir


@pytest.mark.parametrize(
    ("name", "by_word"), [(TRAINING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_regardless_of_cache_state(
    monkeypatch, name, by_word
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2_000)
    encoder = tokenizing.Encoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), end_id=1
    )
    reference_encoder = make_reference_encoder(name)
    assert encoder.word_by_word == by_word

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.none() | TEXTS, min_size=1, max_size=5))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            *map(reference_encoder, texts)
        ]

    assert_matches_reference()


def test_unicode_characters_in_context_match_reference_encoding():
    tokenizer_json = Path(tokenizer_file(TRAINING_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    text = (
        " ".join(f"{c} A{c}. {c}Z?!" for c in map(chr, range(0x3100)))
        + " <|ENDOFTEXT|>"
    )
    ids, _ = tokenizing.Encoder(tokenizer_json, end_id=1).encode(pa.array([text]))
    assert ids.tolist() == make_reference_encoder()(text)


def test_round_trip_preserves_records_and_order(spark, location):
    records = read_token_records(spark, location).collect()
    reference_encoder = make_reference_encoder()
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.token_ids, "<u4"))) for row in records
    ]
    assert Counter(actual) == Counter(
        (doc_id, tuple(reference_encoder(text))) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in records] == [
        *sorted(doc_id for doc_id, _ in ROWS[:-2]),
        None,
        None,
    ]
    assert [row.n_tokens for row in records] == [len(ids) for _, ids in actual]
    assert [row.start for row in records] == [
        0,
        *accumulate(row.n_tokens for row in records[:-1]),
    ]

    files = sorted(Path(location, "records").iterdir())
    stored = [
        parse(payload) for file in files for payload in iter_payloads(file.read_bytes())
    ]
    assert (
        len(files) == 5 and [(doc_id, tuple(ids)) for doc_id, ids in stored] == actual
    )


def test_shuffled_read_is_a_deterministic_permutation(spark, location):
    stored, first_shuffle, second_shuffle = (
        read_token_records(spark, location, seed).collect() for seed in (None, 3, 3)
    )
    assert (
        first_shuffle
        == second_shuffle
        != stored
        == sorted(first_shuffle, key=lambda row: row.start)
    )


def test_frame_matches_documented_format_and_detects_corruption():
    def pack_masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)

    length = struct.pack("<Q", 3)
    record = frame(b"abc")
    assert record == length + pack_masked_crc(length) + b"abc" + pack_masked_crc(b"abc")
    for pos in range(len(record)):
        flipped = record[:pos] + bytes([record[pos] ^ 4]) + record[pos + 1 :]
        for corrupted in filter(None, (flipped, record[:pos])):
            with pytest.raises(ValueError, match="damaged or cut off"):
                list(iter_payloads(corrupted))


def test_write_handles_large_token_ids_empty_input_and_existing_path(
    spark, tmp_path, location
):
    tokenizer = tokenizer_file(TRAINING_TOKENIZER)
    docs = documents(spark, [(-5, None)])
    write_token_records(docs, str(tmp_path / "wide"), tokenizer, end_id=70_000)
    large_id_records = read_token_records(spark, str(tmp_path / "wide")).collect()
    assert [tuple(row) for row in large_id_records] == [
        (-5, 0, 1, struct.pack("<I", 70_000))
    ]
    write_token_records(docs.limit(0), str(tmp_path / "none"), tokenizer, end_id=1)
    assert read_token_records(spark, str(tmp_path / "none")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_records(docs, location, tokenizer, end_id=1)
