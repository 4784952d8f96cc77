"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "rest",
    "row",
    "node",
    "cut",
    "best",
    "result",
    "words",
    "a.b`c",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "a\x0bb\x0cc\rd e f",
    "世界 😀 É",
    "\x00",
]


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` tuples."""
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Enumerate ``texts``, then add edge-case texts, a duplicate row, a duplicate id and two null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, random_text(901, 30)),
        (None, random_text(902, 30)),
        (None, rows[0][1]),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` to ``df``, with its own name as the value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that the collected rows preserve the columns added by ``with_conflicting_columns``."""
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
