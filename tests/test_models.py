"""Model loading, training and tuning, and topic modelling."""

import json
import math
import random
from contextlib import contextmanager
from functools import partial
from itertools import product

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from postpulse.models.sentiment import (
    MAX_ENTRIES_SETTING,
    Scorer,
    SentimentModel,
    margin_to_probability,
)
from postpulse.models.training import (
    Trainer,
    TrainingSettings,
    labelled_examples,
    mark_held_out,
)
from postpulse.operators.messages import decode_posts, is_scorable
from postpulse.operators.partitions import estimate_size_bytes
from postpulse.plans import model_fitting
from postpulse.plans.model_checks import evaluate_stored_models, import_exported_model
from postpulse.plans.wording import discover_post_topics
from postpulse.session import run_concurrently
from postpulse.sources.warehouse import Warehouse
from postpulse.streaming.rollout import retrain_and_score_stream, stream_model_swap
from postpulse.streaming.runner import cached
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    NOON,
    query_duckdb,
    evaluate,
    make_df,
    post_payload,
    collect_sorted,
    write_tables,
)

TRAINING_SCHEMA = "tokens array<string>, label int"


@pytest.fixture
def models(spark, odd_dir):
    return Warehouse(spark, odd_dir).read("sentiment_models")


def test_loading_unknown_or_oversized_model_raises(models):
    with pytest.raises(LookupError, match="'missing'"):
        SentimentModel.load(models, "missing")
    with pytest.raises(ValueError, match="more than 10 terms and nodes"):
        SentimentModel.load(models, max_entries=10)


def test_model_size_limit_is_read_from_session_config(spark, odd_dir, configure):
    configure(MAX_ENTRIES_SETTING, "10")
    with pytest.raises(ValueError, match="'current' has more than 10"):
        Scorer.load(Warehouse(spark, odd_dir))
    with pytest.raises(ValueError, match="table of models has more than 10"):
        evaluate_stored_models(spark, odd_dir)


def test_model_import_is_idempotent_and_quarantines_invalid_exports(spark, tmp_path):
    def make_export(feature=1, decision="<=", classes=1, **settings):
        node = {"leaf_value": 1}
        for depth in range(30):
            split = {
                "split_feature": feature,
                "threshold": 0.6,
                "decision_type": decision,
            }
            node = {**split, "left_child": {"leaf_value": -depth}, "right_child": node}
        trees = [{"tree_structure": root} for root in (node, {"leaf_value": 0.5})]
        vectoriser = {
            "vocabulary": {"good": 1, "bad": 0},
            "idf": [4, 3.0],
            "ngram_range": [1, 2],
        }
        vectoriser |= {"norm": "l2", "sublinear_tf": False, **settings}
        return json.dumps(vectoriser), json.dumps(
            {"num_class": classes, "tree_info": trees}
        )

    invalid_exports = {
        "the classifier is not valid JSON": (make_export()[0], make_export()[1][:-1]),
        "the vectoriser is not valid JSON": (None, make_export()[1]),
        "norm null is not supported": make_export(norm=None),
        "sublinear_tf true is not supported": make_export(sublinear_tf=True),
        "ngram_range [1, 3] is not supported": make_export(ngram_range=[1, 3]),
        "num_class 3 is not supported": make_export(classes=3),
        'decision_type "==" is not supported': make_export(decision="=="),
        "the term 'good' has no idf": make_export(idf=[1.0]),
        "split_feature 2 is no term": make_export(feature=2),
    }
    data_dir = write_tables(
        tmp_path,
        model_exports=[
            ("sound", *make_export()),
            *((reason, *export) for reason, export in invalid_exports.items()),
        ],
        labeled_posts=[(1, "Good!", None), (2, "good bad", 1), (3, None, 0)],
        lexicon=[],
    )
    expected = [("sound", 1, 1.5, 1), ("sound", 2, -28.5, 0), ("sound", 3, None, None)]
    for _ in range(2):
        assert (
            collect_sorted(import_exported_model(spark, data_dir, data_dir)) == expected
        )
    quarantined = spark.read.parquet(f"{data_dir}/quarantined_exports/snapshot-000002")
    assert collect_sorted(quarantined, "model_name", "reason") == sorted(
        zip(invalid_exports, invalid_exports)
    )


def test_feature_selection_keeps_all_predictive_or_frequent_terms(spark):
    rows = [([f"w{number}", "both"], number % 2) for number in range(400)] * 12
    rows += [(["neither"], 0), (["neither"], 1)]
    examples = make_df(spark, TRAINING_SCHEMA, rows)
    trainer = Trainer(examples, TrainingSettings())
    vocabulary_terms = set(trainer.vocabulary.entries.field("term").to_pylist())
    assert len(vocabulary_terms) == 802 and vocabulary_terms - set(
        trainer.feature_terms
    ) == {"neither"}
    assert (
        len(Trainer(examples, TrainingSettings(max_examples=400)).vocabulary.entries)
        < 400
    )


def test_accuracy_and_agreement_given_five_thousand_examples(spark, larger_sample_dir):
    jobs = [model_fitting.train_sentiment_model, model_fitting.tune_sentiment_model]
    runs = (
        partial(job, spark, larger_sample_dir)
        for job in [*jobs, retrain_and_score_stream]
    )
    predictions, tuning_results, shadow_scores = run_concurrently(spark, *runs)
    assert predictions.selectExpr("avg(int(prediction = label))").first()[0] >= 0.70
    best = tuning_results.filter("chosen").first()
    assert best.train_examples >= 5000 and best.accuracy >= 0.70
    assert (
        shadow_scores.selectExpr("avg(int(new_sentiment = stored_sentiment))").first()[
            0
        ]
        >= 0.65
    )


def test_bigrams_do_not_span_posts_and_weights_are_l2_normalized(spark, models):
    weights = SentimentModel.load(models).vocabulary.weights
    posts = [["not"], ["bad"], None, [], ["good", "good", "good", "USER"]]
    results = evaluate(spark, weights, posts * 3, "array<string>")
    counts = [{term: count for term, count, _ in result} for result in results]
    assert (
        counts == [{}, {"bad": 1}, {}, {}, {"good": 3, "good good": 2, "user": 1}] * 3
    )
    assert sum(weight**2 for _, _, weight in results[-1]) == pytest.approx(1)


def test_duplicate_texts_are_assigned_to_same_split(spark):
    rows = [
        (5, "a", 1),
        (6, "a", 0),
        (7, "b", 1),
        (10, "b", 1),
        (0, "b", None),
        (15, None, 1),
    ]
    labeled = make_df(spark, "example_id long, tweet string, sentiment int", rows)
    held_out_flags = collect_sorted(
        mark_held_out(labelled_examples(labeled)), "example_id", "held_out"
    )
    assert held_out_flags == [(5, True), (6, True), (7, False), (10, False)]


def test_converted_model_matches_fitted_classifier_probabilities(spark, monkeypatch):
    expected = []
    original_fit = GBTClassifier.fit

    def fit_and_predict(classifier, df):
        fitted = original_fit(classifier, df)
        expected.extend(
            collect_sorted(
                fitted.transform(df).select(vector_to_array("probability")[1])
            )
        )
        return fitted

    monkeypatch.setattr(GBTClassifier, "fit", fit_and_predict)
    texts = {
        "good day": 1,
        "bad day": 0,
        "not bad": 1,
        "not good": 0,
        "good good bad": 1,
        "": 0,
    }
    rows = [(text.split(), label) for text, label in texts.items()] * 3 + [
        (["bad", "day"], 1)
    ]
    examples = make_df(spark, TRAINING_SCHEMA, rows)
    model = Trainer(examples, TrainingSettings(trees=3, max_depth=2)).fit("small")
    actual = collect_sorted(
        examples.select(margin_to_probability(model.margin(F.col("tokens"))))
    )
    assert [prob for (prob,) in actual] == pytest.approx([prob for (prob,) in expected])


@pytest.fixture
def fitted_cells(monkeypatch):
    """Cap tasks at 200 cells and record the cell count (rows x features) of each fit's largest partition."""
    cell_counts, original_fit = [], GBTClassifier.fit

    def measure_and_fit(classifier, df):
        partition_sizes = df.groupBy(F.spark_partition_id()).count()
        cell_counts.append(
            partition_sizes.agg(F.max("count")).first()[0] * len(df.first().features)
        )
        return original_fit(classifier, df)

    monkeypatch.setattr(GBTClassifier, "fit", measure_and_fit)
    monkeypatch.setattr(
        "postpulse.models.training.MAX_CELLS_PER_TASK", 200, raising=False
    )
    return cell_counts


@pytest.fixture
def one_file_dir(tmp_path):
    """Return a data directory with 300 labelled posts in a single small file."""
    write_edge_case_tables(tmp_path)
    posts = [(n, ["awful", "great"][n % 2] + " " * n, n % 2) for n in range(300)]
    return write_tables(tmp_path, labeled_posts=posts)


def test_feature_vectors_store_only_weights_of_present_terms(spark):
    texts = ["good day", "bad day", "good good bad", "", "day"]
    examples = make_df(
        spark, TRAINING_SCHEMA, [(text.split(), n % 2) for n, text in enumerate(texts)]
    )
    vocabulary = Trainer(examples, TrainingSettings()).vocabulary
    tokens = F.col("tokens")
    terms = ["good", "bad"]
    features_df = examples.select(
        vocabulary.features(tokens, terms), vocabulary.weights(tokens)
    )
    for vector, weights in features_df.collect():
        expected = {
            terms.index(entry.term): entry.weight
            for entry in weights
            if entry.term in terms
        }
        assert list(zip(vector.indices, vector.values)) == sorted(expected.items())


def test_training_limits_partition_size(spark, one_file_dir, fitted_cells):
    predictions = model_fitting.train_sentiment_model(
        spark, one_file_dir, trees=2
    ).collect()
    assert [row.prediction == row.label for row in predictions] == [True] * 60
    assert max(fitted_cells) <= 200


def test_tuning_limits_partition_size(spark, one_file_dir, fitted_cells):
    tuning_results = model_fitting.tune_sentiment_model(
        spark, one_file_dir, tree_counts=[2]
    )
    assert (
        collect_sorted(tuning_results, "train_examples", "accuracy") == [(240, 1.0)] * 2
    )
    assert len(fitted_cells) == 2 and max(fitted_cells) <= 200


def test_retraining_limits_partition_size(spark, one_file_dir, fitted_cells):
    assert retrain_and_score_stream(spark, one_file_dir).count() > 0
    assert max(fitted_cells) <= 200


def test_training_on_large_dataset_uses_all_examples(spark):
    examples = spark.range(600_000).selectExpr(
        "array(if(id < 200000, 'good', 'bad')) AS tokens", "int(id < 200003) AS label"
    )
    model = Trainer(examples, TrainingSettings(trees=1, max_depth=1)).fit("large")
    idf = [math.log(600_001 / (1 + doc_freq)) + 1 for doc_freq in (400_000, 200_000)]
    assert model.vocabulary.entries.field("idf").to_pylist() == pytest.approx(
        idf, abs=1e-12
    )
    leaves = sorted(model.nodes.field("leaf").drop_null().to_pylist())
    assert leaves == pytest.approx([2 * (3 - 399_997) / 400_000, 2], abs=1e-12)


@pytest.fixture
def fit_sparsely(monkeypatch):
    """Return a function that forces the large-data sparse training path, with 200 weights per task."""

    def lower_limits():
        monkeypatch.setattr("postpulse.models.training.MAX_DENSE_EXAMPLES", 0)
        monkeypatch.setattr("postpulse.models.training.MAX_WEIGHTS_PER_TASK", 200)

    return lower_limits


def test_sparse_boosting_matches_mllib_margins(spark, fit_sparsely, monkeypatch):
    rng = random.Random(3)
    texts = [rng.sample("abcdef", rng.randrange(4)) for _ in range(500)]
    rows = [
        (text, int(("a" in text) ^ ("b" in text) ^ (rng.random() < 0.2)))
        for text in texts
    ]
    examples = make_df(spark, TRAINING_SCHEMA, rows)
    # With two bins, both implementations split on term presence.
    settings = TrainingSettings(trees=3, max_depth=2, max_bins=2)
    dense = Trainer(examples, settings).fit("dense")
    fit_sparsely()
    monkeypatch.setattr("postpulse.models.boosting.MAX_SUMS_PER_TASK", 1)
    sparse = Trainer(examples, settings).fit("sparse")
    margins = examples.select(
        *(model.margin(F.col("tokens")) for model in (sparse, dense))
    )
    actual, expected = zip(*margins.collect())
    assert actual == pytest.approx(expected, abs=1e-5)


def test_sparse_boosting_splits_on_weight_magnitude(spark, fit_sparsely):
    fit_sparsely()
    rows = [(["good"] * 5 + ["bad"] * 2, 1), (["good"] * 2 + ["bad"] * 5, 0)] * 2 + [
        ([], 0)
    ]
    examples = make_df(spark, TRAINING_SCHEMA, rows)
    model = Trainer(examples, TrainingSettings(trees=1, max_bins=2)).fit(
        "graded", max_bins=8
    )
    scored = examples.select("label", model.margin(F.col("tokens")))
    assert collect_sorted(scored) == [(0, -2.0)] * 3 + [(1, 2.0)] * 2


def test_tuning_on_large_dataset_uses_sparse_boosting(
    spark, one_file_dir, fitted_cells, fit_sparsely
):
    fit_sparsely()
    tuning_results = model_fitting.tune_sentiment_model(
        spark, one_file_dir, tree_counts=[1]
    )
    actual = collect_sorted(
        tuning_results, "max_depth", "train_examples", "accuracy", "chosen"
    )
    assert actual == [(3, 240, 1.0, True), (5, 240, 1.0, False)] and not fitted_cells


def test_retraining_on_large_dataset_uses_sparse_boosting(
    spark, one_file_dir, fitted_cells, fit_sparsely, tmp_path
):
    fit_sparsely()
    streamed = retrain_and_score_stream(spark, one_file_dir, str(tmp_path / "out"))
    warehouse = Warehouse(spark, one_file_dir, str(tmp_path / "out"))
    scorer = Scorer.load(warehouse, "candidate")
    batch = scorer.score(
        decode_posts(warehouse.read("post_messages")).filter(is_scorable())
    )
    expected = collect_sorted(batch, "message_id", "sentiment")
    assert (
        collect_sorted(streamed, "message_id", "new_sentiment") == expected
        and not fitted_cells
    )
    predictions = scorer.score(make_df(spark, "tweet string", [("awful",), ("great",)]))
    assert collect_sorted(predictions, "tweet", "sentiment") == [
        ("awful", 0),
        ("great", 1),
    ]


def test_training_raises_on_insufficient_examples(spark):
    with pytest.raises(ValueError, match="no term occurs"):
        Trainer(make_df(spark, TRAINING_SCHEMA, [(["alone"], 1)]), TrainingSettings())


def test_training_and_tuning_learn_synthetic_signal_despite_edge_case_rows(
    spark, tmp_path
):
    rng = random.Random(2)
    phrase_labels = {
        "great": 1,
        "lovely :)": 1,
        "not awful": 1,
        "awful": 0,
        "POOOOR": 0,
    }
    fillers = ["today", "the debate", "@ann", "#vote", "señora 😀"]
    texts = [
        (f"{rng.choice(fillers)} {phrase} {number}", label)
        for number in range(40)
        for phrase, label in phrase_labels.items()
    ]
    texts += [("great", 1)] * 100 + [
        (None, 1),
        ("awful", None),
        ("awful", 2),
        ("", 0),
        ("!", 0),
    ]
    examples = [
        (number, *text) for number, text in enumerate(rng.sample(texts, len(texts)))
    ]
    data_dir = write_tables(tmp_path, labeled_posts=examples, lexicon=[])

    predictions = model_fitting.train_sentiment_model(
        spark, data_dir, trees=3
    ).collect()
    assert predictions and all(row.prediction == row.label for row in predictions)
    tuning_results = model_fitting.tune_sentiment_model(
        spark, data_dir, depths=[1, 4], tree_counts=[1, 2]
    )
    best = collect_sorted(
        tuning_results.filter("chosen"),
        "max_depth",
        "trees",
        "test_examples",
        "accuracy",
    )
    assert best == [(4, 1, len(predictions), 1.0)]


def test_trained_model_predicts_held_out_posts(spark, sample_dir, tmp_path):
    predictions = model_fitting.train_sentiment_model(
        spark, sample_dir, str(tmp_path)
    ).collect()
    held_out = query_duckdb(
        sample_dir,
        "SELECT example_id FROM labeled_posts WHERE tweet IS NOT NULL AND sentiment IN (0, 1)"
        " QUALIFY min(example_id) OVER (PARTITION BY tweet) % 5 = 0 ORDER BY 1",
    )
    assert (
        sorted(row.example_id for row in predictions)
        == held_out["example_id"].to_pylist()
    )
    assert all(row.prediction == (row.probability > 0.5) for row in predictions)
    accuracy = sum(row.prediction == row.label for row in predictions) / len(
        predictions
    )
    assert accuracy >= 0.62

    warehouse = Warehouse(spark, sample_dir, str(tmp_path))
    stored_metrics = warehouse.output(
        "model_accuracy", model_fitting.MODEL_ACCURACY
    ).read()
    assert collect_sorted(stored_metrics) == [
        ("trained", len(predictions), pytest.approx(accuracy))
    ]
    names = collect_sorted(warehouse.read("sentiment_models"), "model_name")
    assert names == [("current",), ("previous",), ("trained",)]


def test_tuning_stores_most_accurate_model_preferring_smallest_on_ties(
    spark, sample_dir, tmp_path
):
    results = model_fitting.tune_sentiment_model(
        spark, sample_dir, str(tmp_path)
    ).collect()
    assert {(row.max_depth, row.trees) for row in results} == {
        (3, 10),
        (3, 20),
        (5, 10),
        (5, 20),
    }
    best = min(results, key=lambda row: (-row.accuracy, row.trees, row.max_depth))
    assert [row for row in results if row.chosen] == [best]
    assert best.accuracy >= 0.62 and best.train_examples > best.test_examples > 0

    stored_model = Scorer.load(
        Warehouse(spark, sample_dir, str(tmp_path)), "tuned"
    ).model
    assert len(stored_model.nodes.field("tree").unique()) == best.trees


def test_shadow_scores_match_batch_scores_for_each_model(spark, odd_dir, tmp_path):
    streamed = retrain_and_score_stream(spark, odd_dir, str(tmp_path))
    warehouse = Warehouse(spark, odd_dir, str(tmp_path))
    decoded = decode_posts(warehouse.read("post_messages"))
    for column, model_name in (
        ("stored_sentiment", "current"),
        ("new_sentiment", "candidate"),
    ):
        batch = Scorer.load(warehouse, model_name).score(decoded.filter(is_scorable()))
        assert collect_sorted(streamed, "message_id", column) == collect_sorted(
            batch, "message_id", "sentiment"
        )
    assert (
        streamed.count() + warehouse.read("rejected_messages").count()
        == decoded.count()
    )


@pytest.mark.parametrize("job", [retrain_and_score_stream, stream_model_swap])
def test_micro_batch_caches_payloads_only_for_rejected_messages(
    spark, tmp_path, monkeypatch, job
):
    cached_sizes = []

    @contextmanager
    def cache_and_measure(df):
        with cached(df) as cached_df:
            yield cached_df
            cached_sizes.append(estimate_size_bytes(cached_df.select("*")))

    monkeypatch.setattr("postpulse.streaming.rollout.cached", cache_and_measure)
    # The long posts and invalid payloads are synthetic test data.
    valid_messages = [
        (n, "ada", NOON, post_payload(f"{n} " + "good day " * 500)) for n in range(100)
    ]
    invalid_messages = [
        (100, "ada", NOON, b'{"tweet": "cut'),
        (101, "bob", NOON, post_payload(None)),
    ]
    write_edge_case_tables(tmp_path)
    examples = [(n, ["awful", "great"][n % 2], n % 2) for n in range(4)]
    data_dir = write_tables(
        tmp_path,
        post_messages=valid_messages + invalid_messages,
        labeled_posts=examples,
    )
    scores = job(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted(scores, "message_id", "name", "state") == [
        (n, "ada", "Ohio") for n in range(100)
    ]
    rejected = Warehouse(spark, data_dir, str(tmp_path / "out")).read(
        "rejected_messages"
    )
    assert collect_sorted(rejected) == [
        (*invalid_messages[0], "malformed"),
        (*invalid_messages[1], "no_text"),
    ]
    assert 0 < sum(cached_sizes) < 200 * len(valid_messages)


def test_posts_with_disjoint_vocabularies_get_different_topics(spark, tmp_path):
    texts = {
        "farm": "wheat barn tractor harvest",
        "port": "ship crane cargo dock",
        "mute": "!",
    }
    posts = [*texts.items()] * 60 + [("mute", None)]
    archive = [
        {"archive_id": n, "subject": s, "tweet": text}
        for n, (s, text) in enumerate(posts)
    ]
    write_edge_case_tables(tmp_path)
    data_dir = write_tables(tmp_path, post_archive=archive)
    topics = discover_post_topics(spark, data_dir, themes=2, max_share=0.5).collect()

    farm, mute, port = sorted(topics, key=lambda row: row.subject)
    assert [row.posts for row in topics] == [60] * 3
    assert {farm.topic, port.topic, mute.topic} == {0, 1, None}
    for row in (farm, port):
        assert set(row.top_words.split()[:4]) == set(texts[row.subject].split())


def test_archive_without_tokens_has_only_null_topic(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    archive = [{"archive_id": 1, "subject": "ada", "tweet": "!"}]
    topics = discover_post_topics(spark, write_tables(tmp_path, post_archive=archive))
    assert collect_sorted(topics, "subject", "topic", "posts") == [("ada", None, 1)]


def test_posts_with_only_rare_words_are_assigned_topics(spark, tmp_path):
    words = [
        "".join(letters)
        for letters in product("bcdfghjk", "aeiou", "lmnpqrtv", "wxyzaeiou")
    ]
    archive = [
        {"archive_id": n, "subject": "ada", "tweet": word}
        for n, word in enumerate(words)
    ]
    write_edge_case_tables(tmp_path)
    topics = discover_post_topics(
        spark, write_tables(tmp_path, post_archive=archive), iterations=2
    )
    assert (
        sum(row.posts for row in topics.collect() if row.top_words) == len(words) > 2500
    )
