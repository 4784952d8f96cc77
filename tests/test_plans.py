"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from postpulse.catalog import discover_jobs
from postpulse.models.sentiment import Scorer
from postpulse.operators.items import (
    ITEM_KEY,
    get_archived_post_keys,
    prefilter_by_keys,
    prefilter_items,
)
from postpulse.operators.partitions import repartition_small_input
from postpulse.sources.warehouse import Warehouse
from tests.support import final_plan, make_df, collect_sorted

TEXT_REPORTS = [
    "mask_post_text",
    "remove_stop_words",
    "copied_text_campaigns",
    "vocabulary_drift",
]
TEXT_REPORTS += ["distinctive_state_terms"]
MODEL_REPORTS = [
    "tfidf_vectors",
    "compare_model_scores",
    "top_posts_by_state",
    "hashtag_sentiment",
]
MODEL_REPORTS += [
    "author_stance_by_state",
    "evaluate_stored_models",
    "sampled_state_sentiment",
]
SCORE_REPORTS = ["state_leaders", "weekly_state_swings", "volume_spikes"]


@pytest.fixture(autouse=True)
def print_plans_in_full(configure):
    configure("spark.sql.maxMetadataStringLength", "1000")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TEXT_REPORTS + MODEL_REPORTS)
def test_text_is_cleaned_once_and_only_models_use_python_udfs(spark, odd_dir, name):
    result_df = discover_jobs()[name](spark, odd_dir)
    plan = get_executed_plan(result_df)
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("https?://")
        == 1
    )
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"] * (
        name in MODEL_REPORTS
    )
    assert not re.search("CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("name", SCORE_REPORTS)
def test_payloads_are_parsed_once(spark, odd_dir, name):
    plan = get_executed_plan(discover_jobs()[name](spark, odd_dir))
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<payload:binary>" in plan
    assert "SinglePartition" not in plan


def test_large_input_is_scored_without_shuffle(spark, odd_dir):
    posts_df = spark.range(10**12).selectExpr("string(id) AS tweet")
    assert "Exchange" not in get_executed_plan(
        Scorer.load(Warehouse(spark, odd_dir)).score(posts_df)
    )


def test_single_small_file_is_repartitioned(spark, sample_dir):
    items_df = Warehouse(spark, sample_dir).read("scraped_posts")
    assert repartition_small_input(items_df).rdd.getNumPartitions() >= min(
        spark.sparkContext.defaultParallelism, 2
    )


def test_archived_post_lookup_reads_only_key_columns(spark, odd_dir):
    plan = final_plan(
        get_archived_post_keys(Warehouse(spark, odd_dir).read("post_archive"))
    )
    assert "ReadSchema: struct<subject:string,tweet_id:string>" in plan


def test_small_load_pushes_down_dataset_filter(spark, odd_dir):
    datasets_df = make_df(spark, "dataset_id string", [("d1",), ("d2",)])
    items_df = prefilter_items(
        Warehouse(spark, odd_dir).read("scraped_posts"), datasets_df, 2
    )
    assert "PushedFilters: [In(dataset_id, [d1,d2])]" in get_executed_plan(items_df)


def test_pending_datasets_pushes_down_dataset_filter(spark, odd_dir):
    plan = get_executed_plan(discover_jobs()["pending_datasets"](spark, odd_dir))
    (scan,) = (line for line in plan.splitlines() if "scraped_posts" in line)
    assert "In(dataset_id, [" in scan


def test_prefilter_by_keys_does_not_shuffle_items(spark, odd_dir, as_on_large_data):
    items_df = Warehouse(spark, odd_dir).read("scraped_posts")
    selected_keys = collect_sorted(items_df, *ITEM_KEY)[:1]
    filtered_df = prefilter_by_keys(
        items_df, make_df(spark, "dataset_id string, item_pos long", selected_keys), 1
    )
    assert set(collect_sorted(filtered_df, *ITEM_KEY)) == set(selected_keys)
    assert "Exchange hashpartitioning" not in final_plan(filtered_df)


def test_geocoding_prunes_author_struct_to_location(spark, odd_dir):
    plan = get_executed_plan(discover_jobs()["geocode_posts"](spark, odd_dir))
    assert (
        "struct<dataset_id:string,item_pos:bigint,author:struct<location:string>>"
        in plan
    )


def test_country_filter_is_pushed_down(spark, odd_dir):
    plan = get_executed_plan(discover_jobs()["state_rule_conflicts"](spark, odd_dir))
    assert "EqualTo(country,United States)" in plan
