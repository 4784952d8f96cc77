"""General helpers for building column expressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRIES_PER_BUCKET = 4


def collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or dict as a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def hashed_lookup(entries: Mapping[str, str]) -> Callable[[Column], Column]:
    """Build a function that looks up a key column in ``entries``, returning null if absent.

    Spark scans map keys linearly, so the entries are hash-bucketed into many small maps.
    This keeps lookup time constant as the number of entries grows.
    """
    buckets: list[dict[str, str]] = [
        {} for _ in range(len(entries) // ENTRIES_PER_BUCKET + 1)
    ]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_maps = collection_literal(buckets, "array<map<string, string>>")

    def lookup(key: Column) -> Column:
        bucket_index = (F.crc32(key) % len(buckets)).cast("int")
        return F.try_element_at(F.get(bucket_maps, bucket_index), key)

    return lookup
