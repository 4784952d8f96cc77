"""Tests for cleaning and tokenizing post text."""

import random
import re

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text
from tests.support import evaluate

TOKEN_CASES = {
    "plain": ("Great DEBATE tonight!", "great debate tonight"),
    "link": ("read https://example.com/a?b=1 now", "read URL now"),
    "upper-case link": ("HTTP://EXAMPLE.COM wow", "URL wow"),
    "link swallows a line break": (
        "see http://example.com/x\nvote today",
        "see URL today",
    ),
    "www after a space": ("visit www.example.com today", "visit URL today"),
    "www at the start is no link": ("www.example.com rocks", "example com rocks"),
    "emoticon": ("nice :) day", "nice EMOJIsmile day"),
    "emoticon is not padded": ("nice:)day", "niceEMOJIsmileday"),
    "emoticon inside prose": ("wait;done", "waitEMOJIwinkone"),
    "emoticons with capitals never match": ("lol :P :-D O.o", "lol"),
    "angel reads as smile": ("O:-)", "oEMOJIsmile"),
    "replacements cascade": (":-:)", "EMOJIvampireMOJIsmile"),
    "regex metacharacters": ("$_$ =^.^= :\\", "EMOJIgreedy EMOJIcat EMOJIannoyed"),
    "emoticon before mention": ("cc:@sam @@kim", "ccEMOJIshockedsam EMOJIeyerollkim"),
    "mention": ("@sam_1, thanks", "USER thanks"),
    "mail address is a mention": ("mail sam@example.com", "mail sam USER"),
    "mention ends at a no-break space": ("@sam\xa0hello", "USER hello"),
    "mention ends at a unit separator": ("@sam\x1fhello", "USER hello"),
    "stretched words": ("Heyyyyy sooooo goooood", "heyy soo good"),
    "squeezed before the length test": ("zzz aaaa yes", "yes"),
    "a digit drops the token": ("#vote2020 #vote 100 2020vote", "vote"),
    "short words and apostrophes": ("no I don't, not me", "don not"),
    "accents split words": ("café señora", "caf ora"),
    "dotted capital I": ("İstanbul", "stanbul"),
    "nothing survives": ("😀 !!", ""),
    "empty": ("", ""),
    "long text is cleaned to its end": (
        "blah " * 20_000 + "end",
        "blah " * 20_000 + "end",
    ),
    "long run of one letter": ("no" + "o" * 100_000, "noo"),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    raw = [post for post, _ in TOKEN_CASES.values()]
    return dict(zip(TOKEN_CASES, evaluate(spark, text.clean_tokens, raw)))


@pytest.mark.parametrize("case", TOKEN_CASES)
def test_clean_tokens(cleaned, case):
    assert cleaned[case] == TOKEN_CASES[case][1].split()


def test_null_text_stays_null(spark):
    assert evaluate(spark, text.clean_tokens, [None]) == [None]


def test_emoticon_fast_path_matches_sequential_replacement(spark):
    rng = random.Random(3)
    fragments = [*text.EMOTICONS, *":;-()d@ a"]
    posts = [
        *text.EMOTICONS,
        *("".join(rng.choices(fragments, k=4)) for _ in range(500)),
    ]

    def replace_sequentially(column):
        for emoticon, name in text.EMOTICONS.items():
            column = F.replace(column, F.lit(emoticon), F.lit(f"EMOJI{name}"))
        return column

    assert evaluate(spark, text.name_emoticons, posts) == evaluate(
        spark, replace_sequentially, posts
    )


@pytest.mark.parametrize(
    ("emoticons", "expected"),
    [
        ({}, "xd ♥"),
        ({"xd": "grin"}, "EMOJIgrin ♥"),
        ({"♥": "love", "]^": "odd"}, "xd EMOJIlove"),
    ],
)
def test_custom_emoticon_mapping(spark, emoticons, expected):
    actual = evaluate(
        spark, lambda post: text.name_emoticons(post, emoticons), ["xd ♥"]
    )
    assert actual == [expected]


def test_tokenize_matches_alphabetic_words_of_stripped_text(spark):
    rng = random.Random(5)
    posts = ["".join(rng.choices("abcXY1_é😀 \n", k=30)) for _ in range(300)]
    stripped = evaluate(spark, text.strip_symbols, posts)
    expected = [
        [word for word in post.split() if re.fullmatch(r"\D{3,}", word)]
        for post in stripped
    ]
    assert evaluate(spark, text.tokenize, posts) == expected


def test_join_tokens_appends_space_after_each_token(spark):
    joined = evaluate(
        spark, text.join_tokens, [["one", "two"], [], None], "array<string>"
    )
    assert joined == ["one two ", "", None]


def test_model_terms_are_lowercase_unigrams_and_bigrams(spark):
    posts = [["USER", "not", "bad"], ["one"], []]
    terms = evaluate(spark, text.model_terms, posts, "array<string>")
    assert terms == [["user", "not", "bad", "user not", "not bad"], ["one"], []]


def test_hashtags_are_deduplicated_and_keep_accents(spark):
    assert evaluate(spark, text.hashtags, ["#Vote #vote a#b ##Café_1 # x"]) == [
        ["vote", "b", "café_1"]
    ]


def test_email_addresses_are_not_handles(spark):
    assert evaluate(
        spark, text.mentioned_handles, ["(@Ann) me@example.com @bo@cy é@dee"]
    ) == [["ann", "bo", "dee"]]
