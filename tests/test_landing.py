"""Ingestion of scraper files, dictionaries and exported models.

All file contents, including the truncated ones, are synthetic test data.
"""

import gzip
import json

import pytest
from pyspark.sql import functions as F

from postpulse.plans.landing import (
    land_downloads,
    land_item_lines,
    land_listings,
    land_pages,
    land_raw_downloads,
    stage_landed_items,
)
from postpulse.sources.imports import read_exported_model, read_wordnet_lexicon
from postpulse.sources.json_lines import SMALL_FILE_BYTES, read_json_lines
from postpulse.sources.landing import LANDED_ITEM_SCHEMA, read_landed_items
from postpulse.sources.scratch import pin_as_table
from postpulse.sources.warehouse import Warehouse
from tests.support import (
    after,
    evaluate,
    listing_body,
    collect_sorted,
    write_file,
    write_tables,
)

SAMPLE_ITEM = {
    "id": "t1",
    "createdAt": "Mon Apr 01 10:15:30 +0000 2024",
    "text": "",
    "likeCount": 3,
    "retweetCount": 4,
    "lang": "en",
    "author": {
        "id": "u1",
        "userName": "ann",
        "name": "Ann A",
        "followers": 5,
        "location": "Ohio",
    },
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "data"), str(tmp_path / "data"))


def test_landed_items_are_flattened_and_deduplicated(warehouse, tmp_path):
    items = [
        {**SAMPLE_ITEM, "item_pos": 0},
        {**SAMPLE_ITEM, "item_pos": 0},
        {"item_pos": 1, "author": None},
    ]
    lines = "\n".join(json.dumps({**item, "subject": "ada"}) for item in items)
    write_file(tmp_path / "landing/dataset_id=007/items.json", lines)
    write_file(tmp_path / "landing/dataset_id=empty/items.json", "")
    post = (
        "t1",
        SAMPLE_ITEM["createdAt"],
        "",
        3,
        4,
        "u1",
        "ann",
        "Ann A",
        None,
        None,
        5,
        "Ohio",
    )
    assert collect_sorted(stage_landed_items(warehouse, str(tmp_path / "landing"))) == [
        ("007", 0, "ada", *post),
        ("007", 1, "ada", *[None] * 12),
    ]


def test_only_large_landed_files_are_scanned_directly(spark, tmp_path):
    line = json.dumps({**SAMPLE_ITEM, "subject": "ada", "item_pos": 0}) + "\n"
    num_lines = SMALL_FILE_BYTES // len(line) + 1
    for number in range(100):
        write_file(
            tmp_path / f"shelf={number % 3}/dataset_id={number}/items.json", line
        )
    write_file(tmp_path / "shelf=0/dataset_id=a%2Fb/bulk[1].json", line * num_lines)
    items = read_landed_items(spark, str(tmp_path))
    assert sum(file.endswith(".json") for file in items.inputFiles()) == 1
    counts = dict(collect_sorted(items.groupBy("dataset_id").count()))
    assert counts == {"a/b": num_lines, **{str(number): 1 for number in range(100)}}


def test_read_json_lines_matches_spark_on_edge_case_lines_and_paths(spark, tmp_path):
    edge_case_item = {
        **SAMPLE_ITEM,
        "dataset_id": "inner",
        "text": "señora\u2028😀",
        "likeCount": "many",
    }
    lines = [
        json.dumps(edge_case_item, ensure_ascii=False),
        " ",
        '{"id": "cut',
        "5",
        "[]",
        '[{"id": 1}, {}]',
    ]
    text = "\ufeff" + "\r\n".join(lines)
    for name in ("007", "a%2Fb c+%25", "__HIVE_DEFAULT_PARTITION__"):
        for file in (
            "items.json",
            "_SUCCESS",
            ".hidden/items.json",
            "more.json._COPYING_",
        ):
            write_file(tmp_path / f"dataset_id={name}/{file}", text)
    (tmp_path / "dataset_id=007/packed.json.gz").write_bytes(
        gzip.compress(text.encode())
    )
    expected = (
        spark.read.schema(LANDED_ITEM_SCHEMA)
        .json(str(tmp_path))
        .select(*LANDED_ITEM_SCHEMA.names)
    )
    actual = read_json_lines(spark, str(tmp_path), LANDED_ITEM_SCHEMA, pin_as_table)
    assert sorted(actual.toJSON().collect()) == sorted(expected.toJSON().collect())
    glob_df = read_json_lines(
        spark, f"{tmp_path}/*/items.json", LANDED_ITEM_SCHEMA, pin_as_table
    )
    assert (actual.count(), glob_df.count()) == (20, 15)


def test_land_downloads_is_idempotent_and_retries_malformed_files(warehouse, tmp_path):
    def write_download(dataset_id, text):
        write_file(
            tmp_path / f"raw/subject=ada/dataset_id={dataset_id}/items.json", text
        )

    def land_and_get_statuses():
        land_downloads(warehouse, str(tmp_path / "raw"))
        return dict(
            collect_sorted(
                warehouse.read("dataset_fetches"), "dataset_id", "http_status"
            )
        )

    write_download(
        "full", json.dumps([SAMPLE_ITEM, {"id": 2, "likeCount": "many"}, 5], indent=1)
    )
    write_download("empty", "[]")
    write_download("cut", json.dumps([SAMPLE_ITEM])[:-1])
    assert land_and_get_statuses() == {"full": 200, "empty": 200, "cut": None}
    write_download("cut", json.dumps([SAMPLE_ITEM]))
    assert land_and_get_statuses() == {"full": 200, "empty": 200, "cut": 200}
    columns = ["dataset_id", "item_pos", "id", "like_count", "author.user_name"]
    assert collect_sorted(warehouse.read("scraped_posts"), *columns) == [
        ("cut", 0, "t1", 3, "ann"),
        ("full", 0, "t1", 3, "ann"),
        ("full", 1, "2", None, None),
        ("full", 2, None, None, None),
    ]


@pytest.fixture
def paged_dir(tmp_path):
    edge_case_json = '{"id":12345678901234567890,"text":1.5,"likeCount":"3","retweetCount":2147483648,'
    edge_case_json += '"createdAt":true,"Text":"no","x":{"a":1,"a":2},"author":{"followers":-1,"name":{}}}'
    pages = [
        (
            "bulk",
            2,
            200,
            f'[{edge_case_json}, "{{}}", {{"id":"t4","likeCount":1.0,"author":"{{}}"}}]',
        ),
        ("bulk", 0, 500, None),
        ("bulk", 1, 200, " [\n] "),
        ("bulk", 0, 200, json.dumps([SAMPLE_ITEM, SAMPLE_ITEM], indent=1)),
        ("empty", 0, 200, "[]"),
        ("cut", 0, 200, "[{}]"),
        ("cut", 0, 200, "[{}"),
        ("trailing", 0, 200, "[{}] more"),
        ("gap", 0, 200, "[{}]"),
        ("gap", 2, 200, "[{}]"),
        ("failed", 0, 503, "[{}]"),
        ("failed", 1, 404, None),
        ("failed", 2, None, None),
    ]
    downloads = [
        (
            download_id,
            f"s{download_id}",
            dataset_id,
            page,
            after(download_id),
            status,
            body,
        )
        for download_id, (dataset_id, page, status, body) in enumerate(pages)
    ]
    return write_tables(tmp_path / "data", raw_downloads=downloads)


def test_items_are_numbered_across_pages_and_incomplete_datasets_quarantined(
    spark, paged_dir
):
    post = (
        "t1",
        SAMPLE_ITEM["createdAt"],
        "",
        3,
        4,
        "u1",
        "ann",
        "Ann A",
        None,
        None,
        5,
        "Ohio",
    )
    bulk_fetch = ("s3", after(3), 200)
    null_fields = [None] * 13
    for _ in range(2):
        assert collect_sorted(land_raw_downloads(spark, paged_dir, paged_dir)) == [
            ("bulk", 0, *bulk_fetch, True, *post),
            ("bulk", 1, *bulk_fetch, True, *post),
            (
                "bulk",
                2,
                *bulk_fetch,
                True,
                "12345678901234567890",
                *[None] * 9,
                -1,
                None,
            ),
            ("bulk", 3, *bulk_fetch, False, *[None] * 12),
            ("bulk", 4, *bulk_fetch, False, "t4", *[None] * 11),
            ("cut", None, "s6", after(6), None, *null_fields),
            ("empty", None, "s4", after(4), 200, *null_fields),
            ("failed", None, "s12", after(12), 503, *null_fields),
            ("gap", None, "s9", after(9), None, *null_fields),
            ("trailing", None, "s7", after(7), None, *null_fields),
        ]
    quarantined = spark.read.parquet(
        f"{paged_dir}/quarantined_downloads/snapshot-000002"
    )
    assert collect_sorted(quarantined, "download_id") == [*zip(range(5, 13))]


def test_land_pages_loads_complete_datasets_idempotently(warehouse, paged_dir):
    for _ in range(2):
        land_pages(warehouse)
    assert collect_sorted(warehouse.read("scraped_posts"), "item_pos") == [
        *zip(range(5))
    ]
    complete = warehouse.read("dataset_fetches").filter("http_status = 200")
    assert collect_sorted(complete, "dataset_id") == [("bulk",), ("empty",)]


def test_land_listings_is_idempotent(warehouse, tmp_path):
    for listing_id in (1, 2):
        path = tmp_path / f"raw/subject=ada/listing_id={listing_id}/runs.json"
        write_file(path, listing_body(f"d{listing_id}"))
        land_listings(warehouse, str(tmp_path / "raw"))
    landed = collect_sorted(
        warehouse.read("run_listings"), "listing_id", "subject", "body"
    )
    assert landed == [(1, "ada", listing_body("d1")), (2, "ada", listing_body("d2"))]


def test_land_item_lines_loads_only_complete_datasets_idempotently(warehouse, tmp_path):
    lines = "\n".join(
        json.dumps({"subject": "ada", "item_pos": n, **SAMPLE_ITEM}) for n in range(2)
    )
    write_file(tmp_path / "lines/dataset_id=007/part.json", lines)
    for text, status, item_count in (
        (lines[:-9], None, 2),
        (lines, 200, 4),
        (lines, 200, 4),
    ):
        write_file(tmp_path / "lines/dataset_id=cut/part.json", text)
        land_item_lines(warehouse, str(tmp_path / "lines"))
        statuses = collect_sorted(
            warehouse.read("dataset_fetches"), "dataset_id", "http_status"
        )
        assert statuses == [("007", 200), ("cut", status)]
        assert (
            collect_sorted(warehouse.read("scraped_posts"), "id", "like_count")
            == [("t1", 3)] * item_count
        )


def test_reads_wordnet_dictionary_as_lexicon(spark, tmp_path):
    write_file(
        tmp_path / "index.noun", "  1 licence text\naxe n 1 2 @ ~ 1 0 00000001  \n"
    )
    write_file(tmp_path / "noun.exc", "axes ax axis\n")
    stop_words_path = write_file(tmp_path / "stop.txt", "the\n\n")
    assert collect_sorted(
        read_wordnet_lexicon(spark, str(tmp_path), stop_words_path)
    ) == [
        ("axe", "noun", None),
        ("axes", "irregular", "ax"),
        ("axes", "irregular", "axis"),
        ("the", "stop", None),
    ]


def test_exported_trees_produce_expected_margins(spark, tmp_path):
    terms_path = write_file(
        tmp_path / "terms.csv", "feature,term,idf\n0,bad,1.0\n1,good,1.0\n"
    )
    trees_path = write_file(
        tmp_path / "trees.csv",
        "tree_index,node_index,left_child,right_child,parent_index,split_feature,threshold,value\n"
        "0,0-S0,0-S1,0-L1,,Column_1,1e-35,9\n"
        "0,0-S1,0-L0,0-L2,0-S0,Column_0,0.5,9\n"
        "0,0-L0,,,0-S1,,,0.25\n"
        "0,0-L2,,,0-S1,,,-2\n"
        "0,0-L1,,,0-S0,,,1\n"
        "1,1-L0,,,,,,0.5\n",
    )
    model = read_exported_model(spark, "imported", terms_path, trees_path)
    margins = evaluate(
        spark, lambda word: model.margin(F.array(word)), ["good", "bad", "other"]
    )
    assert margins == [1.5, -1.5, 0.75]
