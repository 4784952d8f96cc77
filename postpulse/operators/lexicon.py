"""Noun lemmas and stop words, from a lexicon table of ``word``, ``kind`` and ``base_form``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import collection_literal
from postpulse.functions.text import clean_tokens
from postpulse.operators.partitions import repartition_small_input
from postpulse.operators.words import (
    MAX_INLINE_WORDS,
    InlineWords,
    JoinedWords,
    WordTable,
    collect_if_small,
    build_word_set,
)

# Regular English plural suffixes, mapped to their singular suffixes.
PLURAL_SUFFIXES = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}


def build_lemma_lookup(lexicon: DataFrame) -> DataFrame:
    """Return ``token`` and ``lemma`` for every token that differs from its lemma.

    A token's lemma is the shortest lexicon noun among the token and its singular forms: the
    listed base forms if it is irregular, otherwise the results of reversing one plural suffix.
    Ties prefer the token itself, then code point order. Plurals are generated from the nouns, so
    the lookup can be built from the lexicon without scanning a corpus.
    """
    nouns = lexicon.filter("kind = 'noun'").selectExpr("word AS lemma")
    suffixes = F.explode(collection_literal(PLURAL_SUFFIXES, "map<string, string>"))
    regular = (
        nouns.select("lemma", suffixes.alias("plural", "singular"))
        .filter("endswith(lemma, singular)")
        .selectExpr(
            "left(lemma, length(lemma) - length(singular)) || plural",
            "lemma",
            "'regular'",
        )
    )
    irregular = (
        lexicon.filter("kind = 'irregular'")
        .join(nouns, F.expr("base_form = lemma"), "left")
        .selectExpr("word", "lemma", "'irregular'")
    )
    identity = nouns.selectExpr("lemma AS token", "lemma", "'itself' AS origin")

    def shortest_lemma(origin: str) -> Column:
        return F.expr(
            "min_by(lemma, struct(length(lemma), lemma != token, lemma))"
            f" FILTER (WHERE lemma IS NOT NULL AND origin IN ('itself', '{origin}'))"
        )

    is_irregular = F.expr("any(origin = 'irregular')")
    lemma = F.when(is_irregular, shortest_lemma("irregular")).otherwise(
        shortest_lemma("regular")
    )
    candidates = identity.union(regular).union(irregular)
    return (
        candidates.groupBy("token").agg(lemma.alias("lemma")).filter("lemma != token")
    )


def build_lemma_dict(entries: Sequence[tuple[str, str, str | None]]) -> dict[str, str]:
    """Build the same mapping as ``build_lemma_lookup`` on the driver, for a small lexicon."""
    nouns = {word for word, kind, _ in entries if kind == "noun"}
    regular = defaultdict(set)
    irregular = defaultdict(set)
    for plural, singular in PLURAL_SUFFIXES.items():
        for noun in nouns:
            if noun.endswith(singular):
                regular[noun.removesuffix(singular) + plural].add(noun)
    for word, kind, base_form in entries:
        if kind == "irregular":
            irregular[word].add(base_form)

    lemmas = {}
    for token, singulars in (regular | irregular).items():
        candidates = {token, *singulars} & nouns
        lemma = min(
            candidates, key=lambda noun: (len(noun), noun != token, noun), default=token
        )
        if lemma != token:
            lemmas[token] = lemma
    return lemmas


def with_clean_tokens(df: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Add ``tokens``: the cleaned words of ``text_col``, before lemmatization."""
    return repartition_small_input(df).withColumn(
        "tokens", clean_tokens(F.col(text_col))
    )


def explode_tokens(df: DataFrame, tokens_col: str, output_col: str) -> DataFrame:
    """Return one row per non-null element of the array ``tokens_col``.

    With a plain ``explode``, the optimizer would infer a filter for empty arrays that evaluates
    the text cleaning expression two more times per row.
    """
    return df.withColumn(output_col, F.explode_outer(tokens_col)).filter(
        F.col(output_col).isNotNull()
    )


class Lexicon:
    """Converts post text into tokens for models and reports.

    Word lists are loaded once. Lists with more than ``max_inline`` entries are joined as tables
    instead of being inlined.
    """

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_WORDS) -> None:
        self._entries = entries
        self._max_inline = max_inline

    @cached_property
    def lemmas(self) -> WordTable:
        """The token-to-lemma lookup, for tokens that differ from their lemma."""
        entries = collect_if_small(
            self._entries.select("word", "kind", "base_form"), self._max_inline
        )
        if entries is None:
            return JoinedWords(build_lemma_lookup(self._entries))
        return InlineWords(build_lemma_dict(entries))

    @cached_property
    def stop_words(self) -> WordTable:
        """The stop word set. Stop words are not removed for scoring."""
        return build_word_set(
            self._entries.filter("kind = 'stop'").select("word"), self._max_inline
        )

    def normalize(self, df: DataFrame, text_col: str = "tweet") -> DataFrame:
        """Add ``tokens``: the lemmas of the cleaned text in order, stop words included."""
        return self.lemmatize(with_clean_tokens(df, text_col))

    def lemmatize(self, df: DataFrame) -> DataFrame:
        """Replace the cleaned ``tokens`` of each row with their lemmas."""
        return self.lemmas.replace(df, "tokens", into="tokens")

    def with_content(self, df: DataFrame) -> DataFrame:
        """Add ``content``: the cleaned ``tokens`` after stop word removal and lemmatization."""
        df = self.stop_words.remove(df, "tokens", into="content")
        return self.lemmas.replace(df, "content", into="content")
