"""Store token ids as sharded, length-delimited records with an offset index for random access.

::

    location/records/part-00000.records ...   the documents, in ascending id order across shards
    location/index/                           Parquet: each record's shard, byte offset and size
    location/shards/                          Parquet: each shard's global token offset

All numbers are little-endian. The record layout is::

    uint64  payload length
    uint32  masked CRC-32 of the length
    payload: int64 doc_id, uint8 has-id flag, uint8 bytes per token id (2 or 4), the token ids
    uint32  masked CRC-32 of the payload

Checksums are masked (rotated and offset by a constant) because any data followed by its own CRC has
the same CRC. Each task writes to a unique temporary file and then renames it, so failed or retried
tasks are safe. ``shards`` is written last and marks the dataset as complete.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.batches import run_start_mask, slice_batches
from postpulse.llm.documents import DOC_KEY, to_keyed_docs
from postpulse.llm.tokenizing import (
    ENCODED_SLICE_BYTES,
    ID_TYPE,
    Encoder,
    shared_encoder,
)
from postpulse.sources.files import Folder

LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
HEADER_FORMAT = "<q?B"
# The rotation and constant that the Snappy framing format uses to mask its checksums.
MASK_ROTATION, MASK_DELTA = 15, 0xA282EAD8
READ_BYTES = 4 << 20
INDEX_SCHEMA = "doc_id long, shard int, offset long, size long, ids_before long"
SHARD_SCHEMA = "shard int, shard_start long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_records(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each document, append ``end_id`` and write it as a record under a new ``location``.

    Null texts are treated as empty. Duplicate rows each get a record, and null ids sort last. Empty
    input gives a complete, empty dataset. Spark picks the number of files unless ``shards`` is set.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.has("records") or folder.has("index"):
        raise FileExistsError(f"{location} already holds token records")
    keyed_df = to_keyed_docs(docs).select(
        *DOC_KEY, F.col("rest.doc_id").cast("long").alias("doc_id"), "text"
    )
    partitioned_df = (
        keyed_df.repartitionByRange(shards, *DOC_KEY)
        if shards
        else keyed_df.repartitionByRange(*DOC_KEY)
    )
    encoder = shared_encoder(spark, tokenizer_file, end_id)
    write_partition = partial(_write_shard, uri=folder.uri(), encoder=encoder)
    partitioned_df.sortWithinPartitions(*DOC_KEY).mapInArrow(
        write_partition, f"{INDEX_SCHEMA}, n_tokens long"
    ).write.parquet(folder.path("index"))

    # The unpartitioned window is safe because it only sees one row per shard.
    totals_df = (
        spark.read.parquet(folder.path("index")).groupBy("shard").sum("n_tokens")
    )
    shard_tokens = F.col("sum(n_tokens)")
    shard_start = (
        F.sum(shard_tokens).over(Window.orderBy("shard")) - shard_tokens
    ).alias("shard_start")
    totals_df.select("shard", shard_start).write.parquet(folder.path("shards"))


def read_token_records(
    spark: SparkSession, location: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for every record.

    ``start`` is the record's global token offset. Rows are returned in stored order, or in a
    reproducible random order if ``shuffle_seed`` is set; only the index is shuffled. Checksums are
    verified, and a corrupt record fails the read.
    """
    folder = Folder(spark, location)
    index_df = spark.read.schema(INDEX_SCHEMA).parquet(folder.path("index"))
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder.path("shards"))
    start = (F.col("shard_start") + F.col("ids_before")).alias("start")
    entries_df = index_df.join(shards, "shard").select("shard", "offset", "size", start)
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64("start", F.lit(shuffle_seed))
    )
    # The index is tiny compared with the records, so its size must not determine the task count.
    sorted_df = entries_df.repartitionByRange(
        max(shards.count(), 1), sort_key
    ).sortWithinPartitions(sort_key)
    return sorted_df.mapInArrow(
        partial(_read_entries, uri=folder.uri()), DOCUMENT_SCHEMA
    )


def frame(payload: bytes) -> bytes:
    """Frame ``payload`` as a length-prefixed record with checksums."""
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def iter_payloads(records: bytes) -> Iterator[bytes]:
    """Yield each record's payload. Raises ``ValueError`` on a corrupt or truncated record."""
    offset = 0

    def read_verified(size: int) -> bytes:
        nonlocal offset
        data, end = records[offset : offset + size], offset + size + CHECKSUM_BYTES
        if records[offset + size : end] != _masked_checksum(data):
            raise ValueError(
                f"a token record is damaged or cut off, {offset} bytes into the read"
            )
        offset = end
        return data

    while offset < len(records):
        yield read_verified(int.from_bytes(read_verified(LENGTH_BYTES), "little"))


def parse(payload: bytes) -> tuple[int | None, np.ndarray]:
    """Deserialize a record payload into its document id and token ids."""
    doc_id, has_id, bytes_per_id = struct.unpack_from(HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(HEADER_FORMAT)
    )
    return doc_id if has_id else None, ids


def _serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    return (
        struct.pack(HEADER_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    rotated = crc >> MASK_ROTATION | crc << (32 - MASK_ROTATION)
    return ((rotated + MASK_DELTA) % (1 << 32)).to_bytes(CHECKSUM_BYTES, "little")


def _shard_file(root: str, shard: int) -> str:
    return f"{root}/records/part-{shard:05d}.records"


def _write_shard(
    batches: Iterable[pa.RecordBatch], uri: str, encoder: Callable[[], Encoder]
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches, ENCODED_SLICE_BYTES)
    first_slice = next(slices, None)
    if first_slice is None:
        return
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(f"{root}/records")
    shard = TaskContext.get().partitionId()
    temp_path = f"{root}/records/.draft-{uuid.uuid4().hex}"
    bytes_per_id = 2 if encoder().highest_id < 1 << 16 else 4
    ids_written = 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for batch in chain([first_slice], slices):
            ids, token_offsets = encoder().encode(batch["text"])
            sequences = np.split(ids.astype(f"<u{bytes_per_id}"), token_offsets[1:-1])
            records = list(
                map(frame, map(_serialize, batch["doc_id"].to_pylist(), sequences))
            )
            sizes = np.array([len(record) for record in records])
            entries = {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard, np.int32),
                "offset": stream.tell() + np.cumsum(sizes) - sizes,
                "size": sizes,
                "ids_before": ids_written + token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
            }
            stream.write(b"".join(records))
            ids_written += len(ids)
            yield pa.record_batch(entries)
    fs.move(temp_path, _shard_file(root, shard))


def _read_entries(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        slice_ids = np.cumsum(batch["size"].to_numpy()) // READ_BYTES
        bounds = [*np.flatnonzero(run_start_mask(slice_ids)), len(batch)]
        for start, stop in zip(bounds, bounds[1:]):
            entries = batch[start:stop]
            doc_ids, sequences = zip(*map(parse, _fetch_payloads(fs, root, entries)))
            documents = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": entries["start"],
                "n_tokens": [len(ids) for ids in sequences],
                "token_ids": [ids.astype(ID_TYPE).tobytes() for ids in sequences],
            }
            yield pa.record_batch(documents)


def _fetch_payloads(
    fs: FileSystem, root: str, entries: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the payload for each index entry, coalescing contiguous records into a single read."""
    shard_ids, offsets, sizes = (
        entries[name].to_numpy() for name in ("shard", "offset", "size")
    )
    run_starts = np.flatnonzero(
        run_start_mask(shard_ids, offsets - (np.cumsum(sizes) - sizes))
    )
    for run_start, n_bytes in zip(
        run_starts, np.add.reduceat(sizes, run_starts).tolist()
    ):
        path = _shard_file(root, shard_ids[run_start])
        with fs.open_input_file(path) as file:
            records = file.read_at(n_bytes, int(offsets[run_start]))
        if len(records) < n_bytes:
            raise ValueError(f"{path} is cut off")
        yield from iter_payloads(records)
