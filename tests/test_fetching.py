"""Tests for fetching listings, datasets and locations, with services stubbed by local files.

The file contents and the credential are synthetic.
"""

import json
import time
from urllib.error import HTTPError
from urllib.request import HTTPRedirectHandler

import pytest

from postpulse.cli import main
from postpulse.plans.fetching import fetch_locations, fetch_scrapes
from postpulse.plans.ingest import read_published_posts
from postpulse.sources import web
from postpulse.sources.warehouse import POST_TOPICS, Warehouse
from tests.support import (
    make_df,
    geocoder_body,
    listing_body,
    scraped_item,
    collect_sorted,
    write_file,
    write_tables,
)

TEXAS_RESPONSE = geocoder_body("Austin, Texas, United States")


@pytest.fixture
def service(tmp_path):
    def make_service(folder, rate=1000):
        url = (tmp_path / folder).as_uri() + "/{}.json"
        return web.Service(url, connections=2, requests_per_second=rate)

    return make_service


def make_warehouse(spark, folder, **tables):
    data_dir = write_tables(folder / "data", **tables)
    return Warehouse(spark, data_dir, data_dir)


def download(*post_ids):
    author = {"location": "Austin"}
    return json.dumps(
        [{"id": post_id, "text": "hi", "author": author} for post_id in post_ids]
    )


def test_keys_are_url_encoded_and_failed_request_has_null_status(
    spark, tmp_path, service
):
    keys = ["a b+c", "é?x=1#2", "100%", ""]
    for key in keys:
        write_file(tmp_path / "places" / f"{key}.json", f"about {key}")
    keys_df = make_df(spark, "key string", [(key,) for key in [*keys, "unreachable"]])
    responses = collect_sorted(
        service("places").fetch(keys_df, "key"), "key", "http_status", "body"
    )
    expected = [(key, 200, f"about {key}") for key in keys] + [
        ("unreachable", None, None)
    ]
    assert responses == sorted(expected)


def test_rate_limit_applies_across_all_connections(spark, service):
    keys_df = spark.range(6).selectExpr("string(id) AS key")
    start_time = time.monotonic()
    service("places", rate=1).fetch(keys_df, "key").collect()
    assert time.monotonic() - start_time >= 4


def test_redirect_drops_headers_and_http_error_returns_status(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.get_header("Authorization"), timeout) == ("Bearer made-up", 5)
        redirected = HTTPRedirectHandler().redirect_request(
            request, None, 302, "", {}, "https://x"
        )
        assert not redirected.has_header("Authorization")
        raise HTTPError(request.full_url, 429, "slow down", None, None)

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    assert web.get(
        "https://scraper.invalid", {"Authorization": "Bearer made-up"}, 5
    ) == (429, None)


def test_fetches_only_missing_datasets_and_retries_truncated_downloads(
    spark, tmp_path, service
):
    ledger = [(1, "ada", "loaded", 1), (2, "bob", "pending", 0)]
    warehouse = make_warehouse(spark, tmp_path, dataset_ledger=ledger)
    write_file(tmp_path / "runs/a.json", listing_body("loaded", "new", "cut"))
    bodies = {
        "loaded": download("t0"),
        "pending": "[]",
        "new": download("t1"),
        "cut": "[{",
    }

    def fetch():
        for name, body in bodies.items():
            write_file(tmp_path / "datasets" / f"{name}.json", body)
        fetch_scrapes(
            warehouse, {"ada": "a", "bob": "down"}, service("runs"), service("datasets")
        )
        return dict(
            collect_sorted(
                warehouse.read("dataset_fetches"), "dataset_id", "http_status"
            )
        )

    assert fetch() == {"pending": 200, "new": 200, "cut": None}
    bodies.update(cut=download("t2", "t3"), new=download("not asked for again"))
    assert fetch() == {"pending": 200, "new": 200, "cut": 200}
    items = collect_sorted(
        warehouse.read("scraped_posts"), "id", "subject", "dataset_id", "item_pos"
    )
    assert items == [
        ("t1", "ada", "new", 0),
        ("t2", "ada", "cut", 0),
        ("t3", "ada", "cut", 1),
    ]
    assert collect_sorted(warehouse.read("run_listings"), "listing_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_fetches_most_frequent_locations_first_and_caches_successes(
    spark, tmp_path, service
):
    locations = ["known", "rare", "failed", "failed", None]
    items = [
        scraped_item("d", n, "t", author={"location": loc})
        for n, loc in enumerate(locations)
    ]
    responses = [("failed", 503, None), ("known", 200, "[]")]
    warehouse = make_warehouse(
        spark, tmp_path, scraped_posts=items, geocoder_responses=responses
    )
    for location in locations:
        write_file(tmp_path / "places" / f"{location}.json", TEXAS_RESPONSE)

    expected = [("failed", 200, TEXAS_RESPONSE), ("known", 200, "[]")]
    fetch_locations(warehouse, service("places"), max_requests=1)
    assert collect_sorted(warehouse.read("geocoder_responses")) == expected
    fetch_locations(warehouse, service("places"))
    assert collect_sorted(warehouse.read("geocoder_responses")) == [
        *expected,
        ("rare", 200, TEXAS_RESPONSE),
    ]


def test_cli_fetches_ingests_and_publishes_scraped_posts(spark, tmp_path, service):
    write_file(tmp_path / "runs/a.json", listing_body("d1"))
    write_file(tmp_path / "datasets/d1.json", download("t1"))
    write_file(tmp_path / "places/Austin.json", TEXAS_RESPONSE)
    warehouse = make_warehouse(spark, tmp_path)
    args_file = "@" + write_file(
        tmp_path / "shared.args", f"--data={tmp_path / 'data'}\n"
    )
    url_args = [
        "--listing-url",
        service("runs").url,
        "--dataset-url",
        service("datasets").url,
    ]

    main(["fetch-scrapes", args_file, "--job", "ada=a", *url_args])
    main(["fetch-places", args_file, "--url", service("places").url])
    main(["ingest", args_file])
    assert collect_sorted(read_published_posts(warehouse.topics(POST_TOPICS))) == [
        ("ada", "hi", "Texas", "TX")
    ]
