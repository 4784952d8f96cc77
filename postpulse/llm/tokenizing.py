"""Encode full texts to token ids that exactly match the output of a ``tokenizers`` file.

Each id sequence is stored as one binary value of little-endian unsigned 32-bit integers. Trainers
and ``numpy.frombuffer`` read this format directly, and Spark moves it without per-id overhead.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from postpulse.llm.batches import cache_per_worker, make_text_udf

ID_TYPE = np.dtype("<u4")
# The word cache is scanned once per slice, so larger slices mean fewer scans.
ENCODED_SLICE_BYTES = 4 << 20
REMEMBERED_BYTES = 64 << 20
WORDS_PER_CALL = 1024
PUNCTUATION = ".,:;!?"
# Latin, Greek and Cyrillic letters whose lowercase form is a single character.
LETTERS = "".join(
    c for c in map(chr, range(0x530)) if c.isalpha() and len(c.lower()) == 1
)
PROBE_TEXT = (
    " It's  two\twords,\n\nNew York 12 3.5 (a) e \N{COMBINING ACUTE ACCENT} 世 界 ! ? \r\n\x0b\x0c"
    f"so: so; so! so? so... {'. '.join(LETTERS)} "
)


def load_tokenizer(source: str) -> Tokenizer:
    """Load a tokenizer from JSON, single-threaded by default and without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    Many tokenizers discard whitespace and never merge across it. For those, each distinct word is
    encoded once and cached, which is several times faster than encoding the full text. If the
    tokenizer is also case-insensitive and splits off punctuation, "Word," needs no cache entry of
    its own. A probe text determines which of these optimisations apply.
    """

    def __init__(self, source: str, end_id: int) -> None:
        self._tokenizer = load_tokenizer(source)
        self._end_id = end_id
        self._remembered: list[pa.RecordBatch] = []
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(end_id, *vocabulary.values())
        self._is_final = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._is_final[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_parts = all(
            token.strip(LETTERS + PUNCTUATION) for token in added_tokens
        )
        self._by_parts &= self._passes_probe()
        self.word_by_word = all(token.split() == [token] for token in added_tokens)
        self.word_by_word &= self._passes_probe()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened ids and per-text offsets, ending with the total. Nulls count as empty."""
        texts = texts.fill_null("")
        id_lists = self._by_word(texts) if self.word_by_word else self._by_text(texts)
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _passes_probe(self) -> bool:
        return self._by_word(pa.array([PROBE_TEXT])) == self._by_text(
            pa.array([PROBE_TEXT])
        )

    def _by_text(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        encode_distinct = (
            self._encode_by_parts if self._by_parts else self._recall_or_encode
        )
        return _encode_and_concat(pc.ascii_split_whitespace(texts), encode_distinct)

    def _encode_by_parts(self, words: pa.Array) -> pa.ListArray:
        """Lowercase words made of ``LETTERS`` and encode their trailing punctuation separately."""
        stems = pc.ascii_rtrim(words, PUNCTUATION)
        is_alpha = pc.equal(pc.utf8_ltrim(stems, LETTERS), "")
        case_folded = pc.if_else(is_alpha, pc.ascii_lower(words), words).cast(
            pa.string()
        )
        # Reuse the data buffer with two offsets per word: one for its stem, one for the remainder.
        _, offsets_buffer, data_buffer = case_folded.buffers()
        offsets = np.repeat(np.frombuffer(offsets_buffer, np.int32, len(words) + 1), 2)[
            :-1
        ]
        offsets[1::2] += pc.binary_length(pc.if_else(is_alpha, stems, words)).to_numpy()
        parts = pa.StringArray.from_buffers(
            2 * len(words), pa.py_buffer(offsets), data_buffer
        )
        pairs = pa.ListArray.from_arrays(2 * np.arange(len(words) + 1), parts)
        return _encode_and_concat(pairs, self._recall_or_encode)

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        """Return the ids for each of the distinct ``words``, encoding only the cache misses."""
        word_indices, id_lists = [], []
        is_cache_miss = np.ones(len(words), bool)
        if self._remembered:
            cache = pa.Table.from_batches(self._remembered)
            hit_indices = pc.index_in(cache["word"], value_set=words)
            word_indices.append(hit_indices.drop_null().to_numpy())
            id_lists.extend(cache["ids"].filter(hit_indices.is_valid()).chunks)
            is_cache_miss[word_indices[0]] = False
            if cache.nbytes > REMEMBERED_BYTES:
                self._remembered.clear()
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        for mask, encode in (
            (is_alpha, self._as_one_text),
            (~is_alpha, self._one_by_one),
        ):
            word_indices.append(np.flatnonzero(is_cache_miss & mask))
            new_words = words.take(word_indices[-1]).cast(pa.string())
            id_lists.append(_encode_in_batches(new_words, encode))
            self._remembered.append(
                pa.record_batch({"word": new_words, "ids": id_lists[-1]})
            )
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.concatenate(word_indices)] = np.arange(len(words))
        return pa.concat_arrays(id_lists).take(inverse_order)

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokenized words and return the flattened ids and token count per word."""
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return np.array(encoded.ids, ID_TYPE), lengths

    def _as_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_one_by_one``, but faster for alphabetic words with one end-of-word token each."""
        if self._is_final.any():
            ids = np.array(self._ids(" ".join(words)), ID_TYPE)
            word_ends = np.flatnonzero(self._is_final[ids]) + 1
            if len(word_ends) == len(words):
                return ids, np.diff(word_ends, prepend=0)
        return self._one_by_one(words)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _encode_and_concat(
    string_lists: pa.ListArray, encode_distinct: Callable
) -> pa.ListArray:
    """Return the concatenated ids for each list of strings, encoding each distinct string once."""
    dict_array = string_lists.flatten().dictionary_encode()
    id_lists = encode_distinct(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(
        id_lists.offsets.take(string_lists.offsets), id_lists.values
    )


def _encode_in_batches(words: pa.Array, encode: Callable) -> pa.ListArray:
    results = [(np.empty(0, ID_TYPE), np.zeros(1, np.int64))]
    strings = words.to_numpy(zero_copy_only=False).tolist()
    for start in range(0, len(strings), WORDS_PER_CALL):
        results.append(encode(strings[start : start + WORDS_PER_CALL]))
    ids, lengths = map(np.concatenate, zip(*results))
    return pa.ListArray.from_arrays(np.cumsum(lengths, dtype=np.int32), ids)


def shared_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a getter for an ``Encoder`` cached per worker. Only the driver needs the file."""
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    return cache_per_worker(spark, Encoder, source, end_id)


def with_token_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Add ``token_ids``: each text's ids followed by ``end_id``. Null texts get only ``end_id``."""
    encoder = shared_encoder(docs.sparkSession, tokenizer_file, end_id)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder().encode(texts)
        buffers = [
            (offsets * ID_TYPE.itemsize).astype(np.int32),
            ids.astype(ID_TYPE, copy=False),
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
        )

    encode_udf = make_text_udf(encode, "binary", ENCODED_SLICE_BYTES)
    return docs.withColumn("token_ids", encode_udf("text"))
