"""Tests that sketch and sample estimates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from postpulse.duckdb_sql import build_statement
from postpulse.plans import estimates
from tests.odd_tables import write_edge_case_tables
from tests.support import NOON, query_duckdb, scraped_item, collect_sorted, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables whose author cardinality is too high for a sketch to stay exact."""
    folder = tmp_path_factory.mktemp("crowded")
    write_edge_case_tables(folder)
    authors = [f"u{number % 30_000}" for number in range(45_000)]
    items = [
        scraped_item(
            "bulk",
            n,
            "t",
            like_count=n * n % 9973,
            author={"id": user, "location": "DC"},
        )
        for n, user in enumerate(authors)
    ]
    common_fields = {"subject": "ada", "state_2": "Ohio", "country": "United States"}
    archive = [
        {
            "archive_id": n,
            "user_id": user,
            "created_at": NOON + timedelta(days=n % 11),
            "tweet": ["good votes", "not bad", "the taxes :)", "@ann"][n // 12_000],
            **common_fields,
        }
        for n, user in enumerate(authors)
    ]
    return write_tables(folder, scraped_posts=items, post_archive=archive)


@pytest.fixture(params=["odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, name):
    """Run the named DuckDB query and return its rows keyed by the first two columns."""
    rows = zip(*query_duckdb(data_dir, build_statement(name)).to_pydict().values())
    return {row[:2]: row[2:] for row in rows}


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_values = exact(data_dir, "exact_engagement_values")
    rows = estimates.approx_engagement_quantiles(spark, data_dir).collect()
    assert len(rows) == len(exact_values) * len(estimates.PERCENTILES)
    for subject, metric, percentile, observations, estimate in rows:
        (values,) = exact_values[subject, metric]
        rank = percentile / 100 * len(values)
        tolerance = 0.002 * len(values) + 1
        assert observations == len(values) and estimate in values
        assert bisect_left(values, estimate) <= rank + tolerance
        assert bisect_right(values, estimate) >= rank - tolerance


def test_samples_are_deterministic_and_exact_for_small_groups(
    spark, data_dir, configure
):
    rows = collect_sorted(estimates.sampled_state_sentiment(spark, data_dir))
    expected = {
        key: (
            posts,
            min(posts, 400),
            pytest.approx(share, abs=0.125 if posts > 400 else 0),
        )
        for key, (posts, share) in exact(data_dir, "exact_state_sentiment").items()
    }
    assert {row[:2]: row[2:] for row in rows} == expected
    configure("spark.sql.shuffle.partitions", "3")
    assert collect_sorted(estimates.sampled_state_sentiment(spark, data_dir)) == rows
