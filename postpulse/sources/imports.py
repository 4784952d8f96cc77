"""Import lexicons and models built outside Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.models.sentiment import SentimentModel


def read_wordnet_lexicon(
    spark: SparkSession, dictionary_dir: str, stop_words_path: str | None = None
) -> DataFrame:
    """Read lexicon entries from WordNet's ``index.noun`` and ``noun.exc``.

    ``stop_words_path`` points to an optional text file with one stop word per line.
    """

    def read_entries(location: str) -> DataFrame:
        # Skip the licence header, whose lines start with spaces.
        entries = spark.read.text(location).filter(F.col("value").rlike(r"\A\S"))
        fields = entries.select(F.split(F.trim("value"), r"\s+").alias("fields"))
        return fields.selectExpr(
            "fields[0] AS word", "slice(fields, 2, size(fields)) AS rest"
        )

    def read_word_list(location: str, kind: str) -> DataFrame:
        return read_entries(location).selectExpr(
            "word", f"'{kind}' AS kind", "string(NULL) AS base_form"
        )

    exceptions = read_entries(f"{dictionary_dir}/noun.exc")
    irregular = exceptions.selectExpr("word", "'irregular'", "explode(rest)")
    lexicon = read_word_list(f"{dictionary_dir}/index.noun", "noun").union(irregular)
    return (
        lexicon.union(read_word_list(stop_words_path, "stop"))
        if stop_words_path
        else lexicon
    )


def read_exported_model(
    spark: SparkSession, name: str, terms_csv: str, trees_csv: str
) -> SentimentModel:
    """Load a sentiment model from two CSV files with headers.

    ``terms_csv`` has ``feature``, ``term`` and ``idf``, where ``feature`` is the term's column
    index in the training matrix. ``trees_csv`` is the output of LightGBM's
    ``Booster.trees_to_dataframe()`` for a binary classifier.
    """
    terms = spark.read.csv(terms_csv, header=True).selectExpr(
        "'Column_' || feature AS split_feature", "term", "double(idf) AS idf"
    )
    raw_nodes = spark.read.csv(trees_csv, header=True).join(
        terms, "split_feature", "left"
    )
    is_root = F.col("parent_index").isNull()
    is_split = F.col("split_feature").isNotNull()
    missing_term_error = F.raise_error(
        F.concat(F.lit("no term is listed for "), "split_feature")
    )
    nodes = raw_nodes.select(
        F.col("tree_index").cast("int").alias("tree"),
        F.when(is_root, 0).otherwise(_parse_node_id("node_index")).alias("node"),
        F.when(is_split, F.coalesce("term", missing_term_error)).alias("term"),
        F.col("threshold").cast("double"),
        _parse_node_id("left_child").alias("low"),
        _parse_node_id("right_child").alias("high"),
        F.when(~is_split, F.col("value").cast("double")).alias("leaf"),
    )
    return SentimentModel.of(name, terms.select("term", "idf"), nodes)


def _parse_node_id(column: str) -> Column:
    """Map splits (``3-S5`` is tree 3, split 5) to even ids and leaves (``3-L5``) to odd ids."""
    index = F.regexp_extract(column, r"\d+\z", 0).cast("int")
    return 2 * index + F.col(column).contains("L").cast("int")
