"""Exact token counts, with very large documents encoded in parallel as overlapping chunks.

A chunk's first and last tokens may differ from those of the full text, so counts cannot simply be
summed. Instead, adjacent chunks are spliced at a shared token boundary inside their overlap. The
boundary must be *stable*: the tokenizer cannot merge across it, regardless of the text outside the
chunk. Between two stable boundaries, a chunk's tokens match those of the full text exactly. If an
overlap has no such boundary, the document is retried with wider overlaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import takewhile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postpulse.llm.batches import (
    cache_per_worker,
    slice_batches,
    make_text_udf,
    to_utf8_bytes,
)
from postpulse.llm.documents import to_keyed_docs, restore_doc_columns
from postpulse.llm.tokenizing import load_tokenizer
from postpulse.operators.partitions import repartition_small_input
from postpulse.sources.scratch import pin_as_table

CHUNK_SCHEMA = "row long, position long, is_last boolean, text string"
SPLICE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("row", "position", "head", "tail", "tokens")]
)
WIDENING_FACTOR = 8
SPACE_MARK = "▁"

# Yields (character offset, preceding token count) for each stable boundary in a character range.
BoundaryFinder = Callable[[int, int], Iterator[tuple[int, int]]]


class SentencePieceCounter:
    """Token counter backed by a SentencePiece model.

    A boundary is stable if no vocabulary piece matches the text spanning it, so that no merge can
    cross it, and normalisation leaves the surrounding text unchanged.
    """

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self._pieces = {
            self._model.id_to_piece(piece_id) for piece_id in range(len(self._model))
        }
        self._reach = max(map(len, self._pieces))

    def count(self, text: str) -> int:
        """Return the number of tokens in a full text."""
        return len(self._model.encode(text))

    def encode_chunk(self, chunk: str) -> tuple[int, BoundaryFinder]:
        """Return a chunk's token count and a function that finds its stable boundaries."""
        offsets = self._model.encode(chunk, out_type="offset_mapping")["offsets"]

        def find_boundaries(low: int, high: int) -> Iterator[tuple[int, int]]:
            starts = _token_starts(offsets, low + self._reach, high - self._reach)
            return (
                (offset, token_index)
                for offset, token_index in starts
                if self._is_stable(chunk, offset)
            )

        return len(offsets), find_boundaries

    def _is_stable(self, chunk: str, offset: int) -> bool:
        radius = self._reach
        context = chunk[offset - radius : offset + radius]
        escaped = context.replace(" ", SPACE_MARK)
        spans = (
            escaped[start:end]
            for start in range(1, radius)
            for end in range(radius + 1, start + radius + 1)
        )
        return escaped in self._model.normalize(context) and self._pieces.isdisjoint(
            spans
        )


class HuggingFaceCounter:
    """Token counter backed by a Hugging Face ``tokenizers`` file.

    The model encodes one pre-tokenized word at a time. A boundary is stable if it starts such a word
    at a single space between two letters, out of range of any longer match or added token.
    """

    def __init__(self, source: bytes) -> None:
        self._tokenizer = load_tokenizer(source.decode())
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._reach = max([2, *(len(token.content) for token in added_tokens)])

    def count(self, text: str) -> int:
        """Return the number of tokens in a full text."""
        return len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )

    def encode_chunk(self, chunk: str) -> tuple[int, BoundaryFinder]:
        """Return a chunk's token count and a function that finds its stable boundaries."""
        encoded = self._tokenizer.encode(chunk, add_special_tokens=False)
        offsets = encoded.offsets
        word_ids = encoded.word_ids

        def find_boundaries(low: int, high: int) -> Iterator[tuple[int, int]]:
            for offset, token_index in _token_starts(
                offsets, low + self._reach, high - self._reach
            ):
                space_offset = offset if chunk[offset] == " " else offset - 1
                left, middle, right = chunk[space_offset - 1 : space_offset + 2]
                starts_word = (
                    token_index > 0
                    and word_ids[token_index] != word_ids[token_index - 1]
                )
                if starts_word and middle == " " and (left + right).isalpha():
                    yield offset, token_index

        return len(offsets), find_boundaries


CounterFactory = Callable[[], SentencePieceCounter | HuggingFaceCounter]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, without adding special tokens.

    A ``.model`` file is loaded with SentencePiece and any other with ``tokenizers``. Texts of up to
    ``chunk_chars`` are counted map-side; only longer ones are shuffled. A text with no stable
    boundary for most of its length ends up as a single chunk. Null and empty texts have zero
    tokens. Ids are ignored, duplicate rows are preserved, and empty input gives empty output.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    counter_cls = (
        SentencePieceCounter
        if Path(tokenizer_file).suffix == ".model"
        else HuggingFaceCounter
    )
    counter = cache_per_worker(
        docs.sparkSession, counter_cls, Path(tokenizer_file).read_bytes()
    )

    def count_unchunked(texts: pa.Array) -> pa.Array:
        return pa.array(map(counter().count, _decode_texts(texts)), pa.int64())

    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    result_df = to_keyed_docs(repartition_small_input(docs)).filter(~is_long)
    result_df = result_df.withColumn(
        "n_tokens", make_text_udf(count_unchunked, "long")("text")
    )
    numbered_df = (
        to_keyed_docs(docs)
        .filter(is_long)
        .withColumn("row", F.monotonically_increasing_id())
    )
    long_df = pin_as_table(numbered_df)

    count_dfs, pending_df = [], long_df
    while not pending_df.isEmpty():
        stride = max(chunk_chars, 4 * overlap_chars)
        count_dfs.append(
            pin_as_table(_spliced_counts(pending_df, counter, stride, overlap_chars))
        )
        pending_df = long_df.join(
            count_dfs[-1].filter("n_tokens IS NULL"), "row", "semi"
        )
        overlap_chars *= WIDENING_FACTOR
    if count_dfs:
        spliced_df = reduce(DataFrame.union, count_dfs).filter("n_tokens IS NOT NULL")
        result_df = result_df.unionByName(long_df.join(spliced_df, "row").drop("row"))
    return restore_doc_columns(result_df, docs, n_tokens=F.col("n_tokens"))


def _spliced_counts(
    docs: DataFrame, counter: CounterFactory, stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``row``, or null if any of the row's chunks fail to align."""
    split = partial(_split_into_chunks, stride=stride, overlap=overlap)
    chunks_df = (
        docs.select("row", "text")
        .mapInArrow(split, CHUNK_SCHEMA)
        .repartition("row", "position")
    )
    find_splices = partial(
        _find_splice_points, counter=counter, stride=stride, overlap=overlap
    )
    splices_df = chunks_df.mapInArrow(
        find_splices, ", ".join(f"{name} long" for name in SPLICE_SCHEMA.names)
    )
    previous_tail = F.lag("tail", default=0).over(
        Window.partitionBy("row").orderBy("position")
    )
    aligned_df = splices_df.withColumn(
        "aligned", (previous_tail == F.col("head")).eqNullSafe(True)
    )
    return aligned_df.groupBy("row").agg(
        F.when(F.every("aligned"), F.sum("tokens")).alias("n_tokens")
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = stride + overlap
    for batch in slice_batches(batches):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "row": row_id,
                    "position": position,
                    "is_last": position + chunk_size >= len(text),
                    "text": text[position : position + chunk_size],
                }
                for row_id, text in zip(
                    batch["row"].to_pylist(), _decode_texts(batch["text"])
                )
                for position in range(0, max(len(text) - overlap, 1), stride)
            ]
        )


def _find_splice_points(
    batches: Iterable[pa.RecordBatch],
    counter: CounterFactory,
    stride: int,
    overlap: int,
) -> Iterator[pa.RecordBatch]:
    """Find the first stable boundary in each of a chunk's overlaps and count the tokens between."""
    for batch in slice_batches(batches):
        chunks = batch.to_pylist()
        for chunk in chunks:
            position = chunk["position"]
            n_tokens, find_boundaries = counter().encode_chunk(chunk["text"])
            head = next(find_boundaries(0, overlap), None) if position else (0, 0)
            tail = (len(chunk["text"]), n_tokens)
            if not chunk["is_last"]:
                tail = next(find_boundaries(stride, stride + overlap), None)
            if head and tail:
                chunk.update(
                    head=position + head[0],
                    tail=position + tail[0],
                    tokens=tail[1] - head[1],
                )
        yield pa.RecordBatch.from_pylist(chunks, SPLICE_SCHEMA)


def _token_starts(
    offsets: list[tuple[int, int]], low: int, high: int
) -> Iterator[tuple[int, int]]:
    """Yield (character offset, token index) for each token start in ``[low, high]``."""
    previous_end = 0
    for token_index, (start, end) in enumerate(
        takewhile(lambda span: span[0] <= high, offsets)
    ):
        # Byte-level tokens of one character share a start offset; yield only the first.
        if start >= max(low, previous_end):
            yield start, token_index
        previous_end = max(end, start + 1)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
