"""Internal document schema that tolerates null or duplicate ids and arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1


def to_keyed_docs(docs: DataFrame) -> DataFrame:
    """Project ``docs`` to the ``DOC_KEY`` columns, ``text`` and a ``rest`` struct of all others.

    ``doc`` is the id, with nulls mapped to a sentinel that sorts last, and ``variant`` is a hash of
    the text. The key is therefore never null, and rows share it only if both id and text match.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias("doc"),
        F.xxhash64("text").alias("variant"),
        F.col("text").cast("string"),
        pack_columns(docs.drop("text")).alias("rest"),
    )


def restore_doc_columns(
    keyed_docs: DataFrame, docs: DataFrame, **result_cols: Column
) -> DataFrame:
    """Restore the original ``docs`` columns from ``keyed_docs`` and append ``result_cols``."""
    original_cols = [
        (F.col("text") if name.lower() == "text" else F.col("rest")[name]).alias(name)
        for name in docs.columns
        if name.lower() not in result_cols
    ]
    return keyed_docs.select(
        *original_cols, *(value.alias(name) for name, value in result_cols.items())
    )


def pack_columns(df: DataFrame) -> Column:
    """Pack all columns of ``df`` into a single struct."""
    return F.struct(*(f"`{name.replace('`', '``')}`" for name in df.columns))
