"""Lemmatization and stop word removal, with the lexicon inlined in the plan or joined to the tokens."""

import random

import pytest

from postpulse import schemas
from postpulse.models.sentiment import Scorer, SentimentModel
from postpulse.operators.lexicon import (
    Lexicon,
    build_lemma_dict,
    build_lemma_lookup,
    with_clean_tokens,
)
from postpulse.operators.words import MAX_INLINE_WORDS
from postpulse.sources.warehouse import Warehouse
from tests.odd_tables import LEXICON
from tests.support import make_df, collect_sorted


@pytest.fixture(params=[MAX_INLINE_WORDS, 1], ids=["inline", "joined"])
def lexicon(spark, request):
    return Lexicon(make_df(spark, schemas.LEXICON_ENTRY_SCHEMA, LEXICON), request.param)


def posts(spark, *texts):
    return make_df(spark, "post int, tweet string", enumerate(texts))


def test_tokens_are_lemmatized_to_shortest_known_noun(spark, lexicon):
    lemmas = {
        "votes": "vote",
        "taxes": "tax",
        "parties": "party",
        "children": "child",
        "glasses": "glass",
        "leaves": "leaf",
        "axes": "axe",
        "wolves": "wolves",
        "women": "women",
        "was": "wa",
        "voting": "voting",
        "@ann": "USER",
    }
    normalized = lexicon.normalize(posts(spark, " ".join(lemmas), "!", None))
    assert collect_sorted(normalized, "post", "tokens") == [
        (0, list(lemmas.values())),
        (1, []),
        (2, None),
    ]


def test_stop_words_are_matched_case_sensitively_before_lemmatization(spark, lexicon):
    df = posts(spark, "the thes was http://a.example votes", "the very", None)
    content = collect_sorted(
        lexicon.with_content(with_clean_tokens(df)), "post", "content"
    )
    assert content == [(0, ["the", "URL", "vote"]), (1, []), (2, None)]


def test_empty_lexicon_leaves_tokens_unchanged(spark):
    empty_lexicon = Lexicon(make_df(spark, schemas.LEXICON_ENTRY_SCHEMA, []))
    assert collect_sorted(
        empty_lexicon.normalize(posts(spark, "the votes")), "tokens"
    ) == [(["the", "votes"],)]


def test_lemma_dict_matches_spark_lookup_on_overlapping_entries(spark):
    rng = random.Random(4)
    suffixes = ["", *"s e es x xe xes f ve ves y ie ies man men".split()]
    words = [
        stem + suffix
        for stem in ["", "a", "b", "B", "é", "😀", "ch"]
        for suffix in suffixes
    ]
    kinds = ["noun", "noun", "noun", "irregular", "stop"]
    entries = [
        (rng.choice(words), rng.choice(kinds), rng.choice([*words, None]))
        for _ in range(200)
    ]
    spark_lemmas = dict(
        collect_sorted(
            build_lemma_lookup(make_df(spark, schemas.LEXICON_ENTRY_SCHEMA, entries))
        )
    )
    assert build_lemma_dict(entries) == spark_lemmas


def test_inline_and_joined_lexicons_match_on_sample_corpus(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    archive = warehouse.read("post_archive").select("archive_id", "tweet")
    inline, joined = (
        Lexicon(warehouse.read("lexicon"), limit) for limit in (MAX_INLINE_WORDS, 1)
    )
    assert collect_sorted(inline.normalize(archive)) == collect_sorted(
        joined.normalize(archive)
    )


def test_scorer_lemmatizes_exactly_once(spark, odd_dir, lexicon):
    warehouse = Warehouse(spark, odd_dir)
    model = SentimentModel.load(warehouse.read("sentiment_models"))
    archive = warehouse.read("post_archive").select("archive_id", "tweet")
    normalized = lexicon.normalize(archive)
    scorer = Scorer(lexicon, model)
    expected = normalized.withColumns(
        {
            "margin": model.margin("tokens"),
            "weights": model.vocabulary.weights("tokens"),
        }
    )
    for actual, column in (
        (scorer.score(archive), "margin"),
        (scorer.weigh(archive), "weights"),
    ):
        assert collect_sorted(actual, "archive_id", column) == collect_sorted(
            expected, "archive_id", column
        )
