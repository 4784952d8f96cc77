"""Text cleaning, tokenization, and hashtag and mention extraction for posts."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import evaluate_once, collection_literal

# Emoticons mapped to the names used by the models, in replacement order. Text is lowercased
# first, so an emoticon with an uppercase letter can only match an earlier replacement's output.
EMOTICONS = {
    ":)": "smile",
    ":-)": "smile",
    ";d": "wink",
    ":-E": "vampire",
    ":(": "sad",
    ":-(": "sad",
    ":-<": "sad",
    ":-@": "shocked",
    ":@": "shocked",
    ":-$": "confused",
    ":\\": "annoyed",
    ":#": "mute",
    ":^)": "smile",
    ":-&": "confused",
    "$_$": "greedy",
    "@@": "eyeroll",
    ":-!": "confused",
    ":-0": "yell",
    "<(-_-)>": "robot",
    "d[-_-]b": "dj",
    ":'-)": "sadsmile",
    ";)": "wink",
    ";-)": "wink",
    "=^.^=": "cat",
}

# Patterns used in text cleaning to match URLs, mentions, repeated characters and tokens.
BARE_URL_PATTERN = r" www\.[^ ]*"
FULL_URL_PATTERN = r"https?://[^ ]*"
MENTION_PATTERN = r"(?U)@[^\s\x1c-\x1f]+"
REPEATED_CHAR_PATTERN = r"(?s)(.)\1\1+"
TOKEN_PATTERN = r"(?<!\p{Alnum})\p{Alpha}{3,}(?!\p{Alnum})"

HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"
HANDLE_PATTERN = r"(?<!\w)@(\w+)"


def mask_urls(text: Column) -> Column:
    """Replace each link with ``URL``. Only a space ends a link; a line break does not."""
    text = _replace_matches(text, BARE_URL_PATTERN, " URL", clue="www.")
    return _replace_matches(text, FULL_URL_PATTERN, " URL", clue="://")


def _replace_matches(text: Column, pattern: str, replacement: str, clue: str) -> Column:
    """Apply ``regexp_replace`` only if the text contains ``clue``, a substring of every match."""

    def replace(value: Column) -> Column:
        replaced = F.regexp_replace(value, pattern, replacement)
        return F.when(value.contains(clue), replaced).otherwise(value)

    return evaluate_once(text, replace)


def name_emoticons(text: Column, emoticons: Mapping[str, str] = EMOTICONS) -> Column:
    """Replace emoticons with ``EMOJI<name>`` sequentially, without adding spaces.

    Most posts have no emoticons, so a cheap regex pre-check skips the replacements when possible.
    """
    if not emoticons:
        return text
    rules = collection_literal(
        [
            {"face": emoticon, "marker": f"EMOJI{name}"}
            for emoticon, name in emoticons.items()
        ],
        "array<struct<face: string, marker: string>>",
    )

    def apply_rule(acc: Column, rule: Column) -> Column:
        replaced = F.replace(acc, rule["face"], rule["marker"])
        return F.when(acc.contains(rule["face"]), replaced).otherwise(acc)

    def replace_all(value: Column) -> Column:
        replaced = F.aggregate(rules, value, apply_rule)
        return F.when(
            value.rlike(_emoticon_prefix_pattern(emoticons)), replaced
        ).otherwise(value)

    return evaluate_once(text, replace_all)


def _emoticon_prefix_pattern(emoticons: Iterable[str]) -> str:
    """Build a regex for the first two characters of ``emoticons``, skipping leading letters."""
    prefixes = [
        (emoticon.lstrip(string.ascii_lowercase) or emoticon)[:2]
        for emoticon in emoticons
    ]
    return "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in zip(*prefixes)
    )


def mask_mentions(text: Column) -> Column:
    """Replace ``@`` and everything up to the next whitespace with ``USER``, even inside words."""
    return _replace_matches(text, MENTION_PATTERN, " USER", clue="@")


def mask_text(text: Column) -> Column:
    """Lowercase the text and replace URLs, emoticons and mentions with uppercase markers."""
    return mask_mentions(name_emoticons(mask_urls(F.lower(text))))


def strip_symbols(text: Column) -> Column:
    """Replace every character other than an ASCII letter or digit with a space."""
    return F.regexp_replace(text, r"\P{Alnum}", " ")


def collapse_repeated_chars(text: Column) -> Column:
    """Collapse each run of three or more identical characters to two."""
    return F.regexp_replace(text, REPEATED_CHAR_PATTERN, "$1$1")


def tokenize(text: Column) -> Column:
    """Extract words of three or more ASCII letters, dropping any word that contains a digit.

    Symbols delimit words just as spaces do, so there is no need to call ``strip_symbols`` first.
    """
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def clean_tokens(text: Column) -> Column:
    """Clean and tokenize a raw post for lemmatization. Null input returns null."""
    return tokenize(collapse_repeated_chars(mask_text(text)))


def join_tokens(tokens: Column) -> Column:
    """Join tokens with spaces, including a trailing space. An empty array returns ``''``."""
    return F.array_join(F.array_append(tokens, ""), " ")


def distinct_non_marker_tokens(tokens: Column) -> Column:
    """Return the distinct tokens that contain no marker. Only markers have uppercase letters."""
    return F.array_distinct(F.filter(tokens, lambda token: token == F.lower(token)))


def model_terms(tokens: Column) -> Column:
    """Return the lowercase unigrams and bigrams used as model features."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    return evaluate_once(
        F.transform(tokens, lambda token: F.lower(token)), append_bigrams
    )


def hashtags(text: Column) -> Column:
    """Extract the distinct hashtags from a raw post, lowercased and without the ``#``."""
    return _extract_distinct_lowercase(text, HASHTAG_PATTERN)


def mentioned_handles(text: Column) -> Column:
    """Extract the distinct lowercased handles a raw post mentions, ignoring email addresses."""
    return _extract_distinct_lowercase(text, HANDLE_PATTERN)


def _extract_distinct_lowercase(text: Column, pattern: str) -> Column:
    matches = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.array_distinct(F.transform(matches, lambda match: F.lower(match)))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return F.nullif(text, F.lit(""))
