"""Skew-tolerant row numbering and running aggregates that can split a key across tasks.

Rows are range-partitioned into blocks of similar size. Each block is processed independently,
and only one value per block is carried over to later blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.expressions import collection_literal
from postpulse.sources.scratch import Materializer, pin

BLOCK = "_block"
# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
ROWS_PER_PARTITION = 1 << 33


def assign_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    first: int = 1,
    materialize: Materializer = pin,
) -> DataFrame:
    """Assign consecutive row numbers starting at ``first``. ``order`` must have no ties.

    The sorted blocks are passed to ``materialize``, so the numbers are stable across actions.
    """
    blocks = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local_index = F.monotonically_increasing_id() % ROWS_PER_PARTITION
    blocks = materialize(
        blocks.withColumns({BLOCK: F.spark_partition_id(), name: local_index})
    )
    sizes = dict(blocks.groupBy(BLOCK).count().collect())
    preceding_sizes = (sizes.get(block, 0) for block in range(max(sizes, default=0)))
    offsets = collection_literal(
        list(accumulate(preceding_sizes, initial=first)), "array<bigint>"
    )
    return blocks.withColumn(name, F.get(offsets, BLOCK) + F.col(name)).drop(BLOCK)


def next_id(df: DataFrame, column: str) -> int:
    """Return the smallest positive integer greater than every value of ``column``."""
    return max(df.agg(F.max(column)).collect()[0][0] or 0, 0) + 1


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key, with support for running aggregates.

    Keys must not be null, and ``order`` must have no ties within a key.
    """

    blocks: DataFrame
    key: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> OrderedRows:
        """Range-partition ``df`` into blocks. A hot key can span multiple blocks."""
        blocks = df.repartitionByRange(*key, *order).withColumn(
            BLOCK, F.spark_partition_id()
        )
        return cls(pin(blocks), key, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.blocks.drop(BLOCK)

    def max_before(self, name: str, value: Column) -> OrderedRows:
        """Add the maximum ``value`` over the key's preceding rows; null for its first row."""
        return self._running(name, value, F.max, F.greatest, up_to=-1)

    def previous(self, name: str, *columns: str) -> OrderedRows:
        """Add a struct with ``columns`` of the key's previous row; null for its first row."""
        return self.max_before(name, F.struct(*self.order, *columns))

    def running_count(self, name: str, condition: Column) -> OrderedRows:
        """Add a per-key running count of rows matching ``condition``, including the current row."""
        return self.running_sum(name, condition.cast("long"))

    def running_sum(self, name: str, value: Column) -> OrderedRows:
        """Add a per-key running sum of the non-null ``value``, including the current row."""

        def add_carry(carry: Column, local_sum: Column) -> Column:
            return F.coalesce(carry, F.lit(0)) + local_sum

        return self._running(name, value, F.sum, add_carry, up_to=Window.currentRow)

    def _running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        up_to: int,
    ) -> OrderedRows:
        block_key = [*self.key, BLOCK]
        start = Window.unboundedPreceding
        carry_window = (
            Window.partitionBy(*self.key).orderBy(BLOCK).rowsBetween(start, -1)
        )
        block_window = (
            Window.partitionBy(*block_key)
            .orderBy(*self.order)
            .rowsBetween(start, up_to)
        )
        carryover = (
            self.blocks.groupBy(*block_key)
            .agg(aggregate(value).alias("_total"))
            .select(
                *block_key,
                aggregate(F.col("_total")).over(carry_window).alias("_carried"),
            )
            .filter(F.col("_carried").isNotNull())
        )
        # Only a block's first key can appear in earlier blocks: at most one broadcast row per block.
        blocks = self.blocks.join(F.broadcast(carryover), block_key, "left")
        result = combine(F.col("_carried"), aggregate(value).over(block_window))
        return replace(self, blocks=blocks.withColumn(name, result).drop("_carried"))
