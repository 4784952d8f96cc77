"""Tests for file-backed topics and conversion to and from Kafka records."""

import pytest

from postpulse.sources.topics import FolderTopics, KafkaTopics
from postpulse.streaming.runner import AVAILABLE_NOW, start_query
from tests.support import NOON, make_df, collect_sorted

OUTGOING_SCHEMA = "topic string, message_key string, payload binary, message_id long"


@pytest.fixture
def topics(spark, tmp_path):
    return FolderTopics(spark, str(tmp_path / "topics"))


@pytest.fixture
def kafka(spark):
    # Placeholder broker address; these tests never connect to it.
    return KafkaTopics(
        spark, "broker.invalid:9092", {"ada": "posts.ada", "bob": "posts.bob"}
    )


def make_outgoing_df(spark, **ids):
    return make_df(
        spark,
        OUTGOING_SCHEMA,
        [(topic, None, b"{}", message_id) for topic, message_id in ids.items()],
    )


def consume(topics, checkpoint, **options):
    """Run a query from ``checkpoint`` and return the message IDs in each non-empty batch."""
    batches = []

    def record_batch(batch_df, _batch_id):
        batches.append(
            [message_id for (message_id,) in collect_sorted(batch_df, "message_id")]
        )

    stream_df = topics.subscribe(str(checkpoint), **options)
    start_query(
        stream_df, "consume", record_batch, str(checkpoint), AVAILABLE_NOW
    ).awaitTermination()
    return [batch for batch in batches if batch]


def test_publish_with_batch_id_is_idempotent_per_topic(spark, topics):
    assert collect_sorted(topics.read()) == []
    topics.publish(make_outgoing_df(spark, ada=1), "batch-1")
    topics.publish(make_outgoing_df(spark, ada=1, bob=2), "batch-1")
    topics.publish(make_outgoing_df(spark, ada=1))
    assert collect_sorted(topics.read(), "topic", "message_id") == [
        ("ada", 1),
        ("ada", 1),
        ("bob", 2),
    ]


def test_large_topic_with_special_characters_appends_after_last_segment(
    spark, topics, tmp_path
):
    topic_name = "Zoë {a,b} [*]?/%"
    topics.publish(make_outgoing_df(spark, **{topic_name: 1}), "batch-1")
    (topic_dir,) = (tmp_path / "topics").iterdir()
    for segment_number in range(500, 1, -1):
        (topic_dir / f"segment={segment_number:010d}-older").mkdir()
    for message_id, batch_id in ((1, "batch-1"), (2, "1")):
        topics.publish(make_outgoing_df(spark, **{topic_name: message_id}), batch_id)
    assert max(topic_dir.iterdir()).name == "segment=0000000501-1"
    assert collect_sorted(topics.read(), "topic", "message_id") == [
        (topic_name, 1),
        (topic_name, 2),
    ]


def test_latest_skips_backlog_only_on_first_start(spark, topics, tmp_path):
    topics.publish(make_outgoing_df(spark, ada=1))
    assert consume(topics, tmp_path / "query") == []
    topics.publish(make_outgoing_df(spark, ada=2, bob=3))
    assert consume(topics, tmp_path / "query") == [[2, 3]]
    assert consume(topics, tmp_path / "query", start="earliest") == []
    assert consume(topics, tmp_path / "other", start="earliest") == [[1, 2, 3]]


def test_max_per_batch_limits_batch_size(spark, topics, tmp_path):
    topics.publish(make_outgoing_df(spark, ada=1, bob=2))
    batches = consume(topics, tmp_path / "query", start="earliest", max_per_batch=1)
    assert sorted(batches) == [[1], [2]]


def test_running_query_discovers_new_topics(spark, topics, tmp_path):
    received = []
    checkpoint = str(tmp_path / "query")

    def record_batch(batch_df, _batch_id):
        received.extend(collect_sorted(batch_df, "topic", "message_id"))

    query = start_query(
        topics.subscribe(checkpoint), "consume", record_batch, checkpoint, "0.1 seconds"
    )
    try:
        topics.publish(make_outgoing_df(spark, ada=1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert received == [("ada", 1)]


def test_kafka_consumer_options(kafka):
    assert kafka.subscription("latest", 500) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "posts.ada,posts.bob",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }


def test_each_subject_is_routed_to_its_own_kafka_topic(spark, kafka):
    records_df = kafka.to_records(make_outgoing_df(spark, ada=1, bob=2))
    assert records_df.dtypes == [
        ("topic", "string"),
        ("key", "string"),
        ("value", "binary"),
    ]
    assert collect_sorted(records_df) == [
        ("posts.ada", None, b"{}"),
        ("posts.bob", None, b"{}"),
    ]
    with pytest.raises(Exception, match="no Kafka topic is set for cy"):
        kafka.to_records(make_outgoing_df(spark, cy=3)).collect()


def test_kafka_records_are_converted_to_messages(spark, kafka):
    records_df = spark.sql(
        "SELECT 'posts.bob' AS topic, 9L AS offset, binary('k') AS key, binary('{}') AS value,"
        " TIMESTAMP '2024-04-01 12:00:00Z' AS timestamp"
    )
    assert collect_sorted(kafka.from_records(records_df)) == [
        (9, "k", NOON, b"{}", "bob")
    ]
