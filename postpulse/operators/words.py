"""Inline and join-based word lookups for token arrays."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import hashed_lookup
from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import pin_as_table

MAX_INLINE_WORDS = 200_000


@dataclass(frozen=True)
class InlineWords:
    """A word lookup embedded in the query plan. It needs no shuffle and supports streaming."""

    values: Mapping[str, str]

    def replace(self, rows: DataFrame, tokens: str, into: str) -> DataFrame:
        """Set ``into`` to the array ``tokens`` with each matching word replaced by its value."""
        replaced = F.transform(
            tokens, lambda token: F.coalesce(self._lookup(token), token)
        )
        return rows.withColumn(into, replaced)

    def remove(self, rows: DataFrame, tokens: str, into: str) -> DataFrame:
        """Set ``into`` to the array ``tokens`` with matching words removed."""
        return rows.withColumn(
            into, F.filter(tokens, lambda token: self._lookup(token).isNull())
        )

    @cached_property
    def _lookup(self) -> Callable[[Column], Column]:
        return hashed_lookup(self.values)


@dataclass(frozen=True)
class JoinedWords:
    """A word lookup that joins tokens to a table of any size. Its words must be unique."""

    table: DataFrame

    def replace(self, rows: DataFrame, tokens: str, into: str) -> DataFrame:
        """Set ``into`` to the array ``tokens`` with each matching word replaced by its value."""
        return self._rebuild(rows, tokens, into, F.coalesce("value", "word"))

    def remove(self, rows: DataFrame, tokens: str, into: str) -> DataFrame:
        """Set ``into`` to the array ``tokens`` with matching words removed."""
        return self._rebuild(
            rows, tokens, into, F.when(F.col("value").isNull(), F.col("word"))
        )

    def _rebuild(
        self, rows: DataFrame, tokens: str, into: str, element: Column
    ) -> DataFrame:
        """Explode each distinct array and collect the non-null ``element`` values in order."""
        keyed = pin_as_table(rows.withColumn("_digest", F.sha2(F.to_json(tokens), 256)))
        arrays = keyed.select("_digest", tokens).distinct()
        words = arrays.select("_digest", F.posexplode(tokens).alias("position", "word"))
        ordered = F.sort_array(
            F.collect_list(F.struct("position", element.alias("element")))
        )
        rebuilt = (
            lookup_join(words, self.table.toDF("word", "value"), ["word"])
            .groupBy("_digest")
            .agg(F.array_compact(ordered["element"]).alias("_rebuilt"))
        )
        joined = lookup_join(keyed, rebuilt, ["_digest"])
        return joined.withColumn(into, F.coalesce("_rebuilt", tokens)).drop(
            "_digest", "_rebuilt"
        )


WordTable = InlineWords | JoinedWords


def collect_if_small(rows: DataFrame, limit: int) -> list[tuple] | None:
    """Collect the rows to the driver, or return None if there are more than ``limit``."""
    head = rows.limit(limit + 1).toArrow()
    return list(zip(*head.to_pydict().values())) if head.num_rows <= limit else None


def build_word_set(words: DataFrame, max_inline: int = MAX_INLINE_WORDS) -> WordTable:
    """Build a membership-only lookup from ``words``, which may contain duplicates."""
    entries = words.withColumn("value", F.lit(""))
    collected = collect_if_small(entries, max_inline)
    return (
        JoinedWords(entries.distinct())
        if collected is None
        else InlineWords(dict(collected))
    )
