"""Tests that streaming jobs write the same rows to every sink and restart without loss or duplicates."""

from datetime import datetime, timedelta
from functools import partial
from itertools import product
from zoneinfo import ZoneInfo

import pytest

from postpulse import schemas
from postpulse.duckdb_sql import build_statement
from postpulse.models.sentiment import Scorer
from postpulse.operators.geocoding import build_gazetteer
from postpulse.plans.ingest import read_published_posts
from postpulse.session import run_concurrently
from postpulse.sources.warehouse import POST_TOPICS, Warehouse
from postpulse.streaming import dashboards, hygiene, ingestion, scoring
from postpulse.streaming.replay import arrival_bucket, replay
from postpulse.streaming.runner import AVAILABLE_NOW, start_query
from tests.support import (
    NOON,
    after,
    query_duckdb,
    assert_same_rows,
    make_df,
    post_payload,
    score_payload,
    scraped_item,
    collect_sorted,
)


class StreamHarness:
    """Delivers messages to a streaming job, which resumes from its checkpoint for each delivery."""

    def __init__(self, spark, base_dir, start, schema=schemas.POST_MESSAGE_SCHEMA):
        self.inbox = Warehouse(spark, str(base_dir), str(base_dir)).output(
            "inbox", schema
        )
        self.checkpoint = base_dir / "checkpoint"
        self.start = start
        self.delivered = 0

    def deliver(self, *messages):
        indexed_messages = enumerate(messages, self.delivered)
        rows = [
            (message_id, "ada", *message) for message_id, message in indexed_messages
        ]
        self.delivered += len(rows)
        self.inbox.append(make_df(self.inbox.spark, self.inbox.schema, rows))
        self.resume()

    def resume(self):
        options = {"checkpoint": str(self.checkpoint), "trigger": AVAILABLE_NOW}
        self.start(self.inbox.read_stream(), **options).awaitTermination()

    def replay_last_batch(self):
        """Simulate a restart after a failure between a batch's writes and its checkpoint commit."""
        commit_file = max((self.checkpoint / "commits").glob("[0-9]*"))
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        self.resume()
        assert commit_file.exists()


@pytest.fixture
def warehouse(spark, odd_dir, tmp_path):
    return Warehouse(spark, odd_dir, str(tmp_path / "out"))


def make_score_message(seconds, **fields):
    return NOON, score_payload(after(seconds), **fields)


def create_dashboard_harness(warehouse, base_dir, name, **options):
    dashboard = dashboards.DASHBOARDS[name]
    table = warehouse.output(name, dashboard.schema, dashboard.layout)
    start = partial(dashboard.start, table=table, **options)
    return (
        StreamHarness(
            warehouse.spark, base_dir, start, schemas.TABLE_SCHEMAS[dashboard.source]
        ),
        table,
    )


def test_scoring_is_idempotent_across_replays_and_idle_restarts(
    spark, warehouse, tmp_path
):
    job = scoring.ScoringJob.of(warehouse)
    harness = StreamHarness(spark, tmp_path, job.start)
    harness.deliver(
        (NOON, post_payload("good")), (NOON, b"junk"), (NOON, post_payload(None))
    )
    harness.replay_last_batch()
    harness.deliver((NOON, post_payload("")))
    files = sorted((tmp_path / "out").rglob("*"))
    harness.resume()

    assert sorted((tmp_path / "out").rglob("*")) == files
    assert collect_sorted(job.published(), "message_id", "message_key") == [
        (0, "ada"),
        (3, "ada"),
    ]
    assert collect_sorted(job.rejects.read(), "message_id", "payload", "outcome") == [
        (1, b"junk", "malformed"),
        (2, post_payload(None), "no_text"),
    ]


def test_two_queries_can_share_one_output(spark, warehouse, tmp_path):
    job = scoring.ScoringJob.of(warehouse)
    for query_name in ("first", "second"):
        StreamHarness(spark, tmp_path / query_name, job.start).deliver(
            (NOON, post_payload("good"))
        )
    assert job.published().count() == 2


def test_console_shows_published_rows_without_truncation(
    spark, tmp_path, warehouse, capsys
):
    base_job = scoring.ScoringJob.of(warehouse)
    job = scoring.ScoringJob(
        base_job.scorer, base_job.output, base_job.rejects, console_rows=5
    )
    state = "A state whose name is well over twenty characters long"
    StreamHarness(spark, tmp_path, job.start).deliver(
        (NOON, post_payload("good", state))
    )

    (score,) = collect_sorted(job.published(), *schemas.SCORE_PAYLOAD_SCHEMA.names)
    (line,) = (line for line in capsys.readouterr().out.splitlines() if state in line)
    assert [cell.strip() for cell in line.strip("|").split("|")] == list(
        map(str, score)
    )
    now = datetime.now(ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))).replace(
        tzinfo=None
    )
    assert abs(now - datetime.fromisoformat(score[3])) < timedelta(minutes=10)


def test_monitor_prints_and_counts_every_batch(spark, odd_dir, capsys):
    totals = scoring.stream_console_monitor(spark, odd_dir).toArrow().to_pydict()
    expected = query_duckdb(odd_dir, build_statement("score_post_stream"))[
        "sentiment"
    ].to_pylist()
    assert (sum(totals["scores"]), sum(totals["positives"])) == (
        len(expected),
        sum(expected),
    )
    assert capsys.readouterr().out.count("Batch ") == len(set(totals["batch_no"])) == 3


def test_scorer_streaming_output_matches_batch(spark, warehouse, tmp_path):
    scorer = Scorer.load(warehouse)
    stream_df = scorer.score(warehouse.stream_plain("post_archive"))
    output_dir = str(tmp_path / "scores")
    checkpoint = str(tmp_path / "checkpoint")
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(output_dir, checkpointLocation=checkpoint).awaitTermination()
    batch_df = scorer.score(warehouse.read("post_archive"))
    assert collect_sorted(spark.read.parquet(output_dir)) == collect_sorted(batch_df)


def test_routing_resumes_and_writes_replayed_batch_once(spark, warehouse, tmp_path):
    topics = warehouse.topics(POST_TOPICS)
    routes = warehouse.output(
        "routes", ingestion.ROUTED_ITEM_SCHEMA, partition_by=["route"]
    )
    gazetteer = build_gazetteer(warehouse.read("geocoder_responses"))
    start = partial(
        ingestion.start_routing, gazetteer=gazetteer, topics=topics, routes=routes
    )
    harness = StreamHarness(spark, tmp_path, start, schemas.SCRAPED_ITEM_SCHEMA)
    for item in (scraped_item("d1", 0, None), scraped_item("d1", 1, "t1")):
        harness.inbox.append(make_df(spark, schemas.SCRAPED_ITEM_SCHEMA, [item]))
        harness.resume()
    harness.replay_last_batch()
    assert collect_sorted(routes.read(), "item_pos", "route") == [
        (0, "rejected"),
        (1, "publish"),
    ]
    assert collect_sorted(read_published_posts(topics)) == [
        ("ada", "post t1", "Texas", "TX")
    ]


def test_totals_count_replayed_batch_once(warehouse, tmp_path):
    harness, table = create_dashboard_harness(warehouse, tmp_path, "state_totals")
    harness.deliver(make_score_message(60), make_score_message(0, state=None))
    harness.deliver(
        make_score_message(-9000, sentiment=0), make_score_message(0, state=None)
    )
    harness.replay_last_batch()
    assert collect_sorted(table.read()) == [
        ("ada", None, 2, 2, 1.0, NOON),
        ("ada", "Ohio", 2, 1, 0.5, after(60)),
    ]


def test_late_score_updates_hourly_window_and_rewrites_only_its_partition(
    warehouse, tmp_path
):
    harness, table = create_dashboard_harness(warehouse, tmp_path, "hourly_totals")
    harness.deliver(make_score_message(0), make_score_message(360_000))
    harness.deliver(make_score_message(3599))
    assert collect_sorted(table.read(), "window_start", "scores") == [
        (NOON, 2),
        (after(360_000), 1),
    ]
    rewritten_partitions = (tmp_path / "out/hourly_totals").glob(
        "*/version=2/window_date=*"
    )
    assert [partition.name for partition in rewritten_partitions] == [
        "window_date=2024-04-01"
    ]


def test_late_score_merges_two_sessions(warehouse, tmp_path):
    harness, table = create_dashboard_harness(warehouse, tmp_path, "feed_activity")
    harness.deliver(make_score_message(0), make_score_message(3600))
    sessions_df = dashboards.sessionize_activity(table.read())
    assert collect_sorted(sessions_df, "scores", "silence_seconds") == [
        (1, None),
        (1, 3600),
    ]
    harness.deliver(make_score_message(1800))
    sessions_df = dashboards.sessionize_activity(table.read())
    assert collect_sorted(sessions_df) == [("ada", "Ohio", NOON, after(3600), 3, None)]


def test_hashtag_outside_top_n_keeps_its_count(warehouse, tmp_path):
    harness, table = create_dashboard_harness(
        warehouse, tmp_path, "trending_hashtags", top=1
    )
    harness.deliver((NOON, post_payload("#a #b")))
    assert collect_sorted(table.read(), "hashtag", "messages") == [("a", 1)]
    harness.deliver((NOON, post_payload("#b")), (after(-86_400), post_payload("#a #b")))
    harness.replay_last_batch()
    ranking = collect_sorted(table.read(), "hashtag", "messages", "previous_messages")
    assert ranking == [("a", 1, 0), ("b", 2, 1)]
    assert "RocksDBStateStoreProvider" in (harness.checkpoint / "offsets/0").read_text()


def test_deduplication_compares_with_previous_identical_message(
    spark, warehouse, tmp_path
):
    deduped_table = warehouse.output("kept", schemas.POST_MESSAGE_SCHEMA)
    seen_table = warehouse.output("seen", hygiene.SEEN_MESSAGE_SCHEMA)
    start = partial(
        hygiene.start_dropping_resends,
        kept=deduped_table,
        seen=seen_table,
        compact_every=3,
    )
    harness = StreamHarness(spark, tmp_path, start)
    harness.deliver((NOON, b"a"), (after(600), b"a"), (NOON, b"b"), (NOON, None))
    harness.deliver((after(1200), b"a"), (after(-9000), b"b"))
    harness.replay_last_batch()
    harness.deliver((after(1800.5), b"a"), (NOON, b"b"))
    harness.deliver((after(1300), b"a"))
    assert collect_sorted(deduped_table.read(), "message_id") == [
        (0,),
        (2,),
        (5,),
        (6,),
        (7,),
    ]


def test_deduplication_scopes_message_ids_by_subject(spark, warehouse, tmp_path):
    deduped_table = warehouse.output("kept", schemas.POST_MESSAGE_SCHEMA)
    seen_table = warehouse.output("seen", hygiene.SEEN_MESSAGE_SCHEMA)
    harness = StreamHarness(
        spark,
        tmp_path,
        partial(hygiene.start_dropping_resends, kept=deduped_table, seen=seen_table),
    )
    harness.inbox.append(
        make_df(spark, schemas.POST_MESSAGE_SCHEMA, [(1, "bob", NOON, b"a")])
    )
    harness.deliver((NOON, b"a"), (NOON, b"a"))
    assert collect_sorted(deduped_table.read(), "message_id", "subject") == [
        (0, "ada"),
        (1, "bob"),
    ]
    harness.delivered -= 1
    with pytest.raises(Exception, match="have the same message_id"):
        harness.deliver((NOON, b"a"))


def test_max_event_time_persists_across_restarts(spark, warehouse, tmp_path):
    late_table = warehouse.output("late", hygiene.LATE_SCORE_SCHEMA)
    max_event_time_table = warehouse.output("newest", hygiene.LATEST_SCORE_SCHEMA)
    start = partial(
        hygiene.start_diverting_late_scores,
        late=late_table,
        newest=max_event_time_table,
    )
    harness = StreamHarness(spark, tmp_path, start, schemas.SCORE_MESSAGE_SCHEMA)
    harness.deliver(make_score_message(0), make_score_message(5000))
    harness.replay_last_batch()
    harness.deliver(
        make_score_message(4400),
        make_score_message(4399),
        make_score_message(0, name="bob"),
    )
    assert collect_sorted(late_table.read()) == [
        (3, "ada", after(4399), after(5000), 601)
    ]


@pytest.mark.parametrize("count", [0, 1, 30])
def test_arrival_bucket_preserves_all_rows_in_order(spark, count):
    df = spark.range(count)
    bucketed_rows = collect_sorted(df.select(arrival_bucket(df, "id", 3), "id"))
    assert [row_id for _, row_id in bucketed_rows] == list(range(count))
    assert len({bucket for bucket, _ in bucketed_rows}) == min(count, 3)


def collect_replayed_batches(spark, base_dir, files):
    """Replay a table of 60 messages twice and return the message IDs in each batch."""
    messages_df = make_df(
        spark, schemas.POST_MESSAGE_SCHEMA, [(n, "ada", NOON, b"") for n in range(60)]
    )
    messages_df.repartition(files).write.parquet(
        str(base_dir / "post_messages.parquet")
    )
    batches = []

    def record_batch(batch_df, _batch_id):
        batches.append(
            [message_id for (message_id,) in collect_sorted(batch_df, "message_id")]
        )

    start = partial(start_query, name="record", write_batch=record_batch)
    for _ in range(2):
        replay(
            Warehouse(spark, str(base_dir), str(base_dir)),
            "post_messages",
            "record",
            start,
        )
    return batches


def test_ordered_replay_splits_larger_table_into_more_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("postpulse.streaming.replay.full_batch_bytes", lambda _: 1200)
    batches = collect_replayed_batches(spark, tmp_path, files=4)
    assert len(batches) > 3 and sum(batches, []) == list(range(60))


def test_resumed_dashboards_match_batch_results_after_source_append(
    spark, odd_dir, tmp_path
):
    jobs = [
        dashboards.stream_state_totals,
        dashboards.stream_hourly_sentiment,
        dashboards.stream_sliding_subject_gap,
        dashboards.stream_scoring_sessions,
        dashboards.stream_trending_hashtags,
    ]
    runs = [partial(job, spark, str(tmp_path), str(tmp_path / "out")) for job in jobs]
    for remainders in ([0, 1], [2]):
        for name, remainder in product(
            ["post_messages", "sentiment_messages"], remainders
        ):
            df = (
                Warehouse(spark, odd_dir)
                .read(name)
                .filter(f"pmod(message_id, 3) = {remainder}")
            )
            df.write.parquet(str(tmp_path / f"{name}.parquet"), mode="append")
        results = run_concurrently(spark, *runs)
    for job, result_df in zip(jobs, results):
        assert_same_rows(
            result_df.toArrow(), query_duckdb(odd_dir, build_statement(job.__name__))
        )


def test_dashboard_state_store_ignores_large_shuffle_partition_setting(
    spark, warehouse, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "5000")
    harness, _ = create_dashboard_harness(warehouse, tmp_path, "state_totals")
    harness.deliver(make_score_message(0))
    state_partitions = list((harness.checkpoint / "state/0").glob("[0-9]*"))
    assert len(state_partitions) == max(spark.sparkContext.defaultParallelism, 8)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
